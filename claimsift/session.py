"""Spark session configuration and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Condition
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12

# Options that can only be set at session startup.
STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tuning options that the jobs need at scale. None of them affects results.
SCALE_OPTIONS = {
    # Optimize skewed joins even when that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile methods above this size, which our widest projections would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state holds every version seen so far, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended options; ``spark-submit`` may supply the master."""
    builder = SparkSession.builder.appName("claimsift")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_OPTIONS, **(options or {})}).getOrCreate()
    apply_scale_options(spark)
    return spark


def apply_scale_options(
    spark: SparkSession, options: Mapping[str, str] = SCALE_OPTIONS
) -> None:
    """Set each option unless it is already configured on the session."""
    for key, value in options.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs in a thread pool so that small stages can share the cluster.

    Results are returned in the order of ``jobs``. The first failure is raised, and jobs that have
    not started by then are cancelled.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
        return list(pool.map(lambda job: job(), wrapped_jobs))


class WeightedSemaphore:
    """Limits the total weight of concurrent jobs. A job that exceeds the capacity runs alone."""

    def __init__(self) -> None:
        self._changed = Condition()
        self._used = 0

    @contextmanager
    def occupied(self, weight: int, capacity: int) -> Iterator[None]:
        with self._changed:
            self._changed.wait_for(
                lambda: not self._used or self._used + weight <= capacity
            )
            self._used += weight
        try:
            yield
        finally:
            with self._changed:
                self._used -= weight
                self._changed.notify_all()
