"""Output directory for a job's reports, tables and models."""

import json
import uuid
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimsift.session import run_concurrently
from claimsift.sources.csv_files import csv_writer
from claimsift.sources.filesystem import HadoopPath
from claimsift.sources.scratch import get_shared_dir


class OutputFolder:
    """Manages named outputs under a root, by default a new subfolder of the shared directory.

    Writing the same name again overwrites that output. Paths that this class did not create are
    never overwritten, even if they match an output's name.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            root.rstrip("/")
            if root
            else f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def folder(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, self.path(name))

    def reserve(self, name: str) -> str:
        """Reserve and return an output path. Fail if it exists but was not previously reserved."""
        marker = HadoopPath(self.spark, self.path(f"_outputs/{name}"))
        if not marker.exists():
            if HadoopPath(self.spark, self.path(name)).exists():
                raise FileExistsError(
                    f"{self.path(name)} exists and is not an earlier output"
                )
            marker.touch()
        return self.path(name)

    def write_table(
        self, df: DataFrame, name: str, compression: str | None = None
    ) -> DataFrame:
        """Write Parquet and return the written table, so that ``df`` is computed only once."""
        df.write.mode("overwrite").parquet(self.reserve(name), compression=compression)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write several independent tables concurrently."""

        def build_and_write(name: str) -> DataFrame:
            return self.write_table(builders[name](), name)

        tables = run_concurrently(
            self.spark, [partial(build_and_write, name) for name in builders]
        )
        return dict(zip(builders, tables, strict=True))

    def write_csv(self, df: DataFrame, name: str) -> str:
        """Write CSV part files and return their directory path."""
        csv_writer(df).mode("overwrite").save(self.reserve(name))
        return self.path(name)

    def write_document(self, document: dict[str, Any], name: str) -> None:
        """Write a small JSON document, such as model metadata."""
        json_df = self.spark.range(1, numPartitions=1).select(lit(json.dumps(document)))
        json_df.write.mode("overwrite").text(self.reserve(name))

    def read_document(self, name: str) -> dict[str, Any]:
        return json.loads(self.spark.read.text(self.path(name)).first()[0])
