"""DataFrame idioms that the corpus operators share."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    row_number,
    transform,
    xxhash64,
)

from claimsift.llm.words import release_memory_after, slices
from claimsift.sources.scratch import broadcast_if_small, materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once.

    A plain expression inside a lambda is evaluated again for every element, which is quadratic in
    the length of a text. A named column is no cure, as the optimizer may inline it.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(rows: DataFrame, name: str) -> str:
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, in place of any columns that have their names."""
    packed = unique_column_name(rows, "fields")
    widened = rows.withColumn(packed, struct)
    names = widened.schema[packed].dataType.fieldNames()
    return widened.withColumns({name: col(packed)[name] for name in names}).drop(packed)


def map_texts(
    text: Column | str, function: Callable[[pa.Array], pa.Array], returns: str
) -> Column:
    """``map_bytes`` for a function that decodes. It gets U+FFFD for bytes that are not UTF-8."""
    return map_bytes(make_valid_utf8(text), function, returns)


def map_bytes(
    text: Column | str, function: Callable[[pa.Array], pa.Array], returns: str
) -> Column:
    """Apply a function of an Arrow array of texts, never to more than a small slice at once."""

    def over_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in release_memory_after(batches):
            for rows in slices(texts):
                yield function(texts[rows])

    over_slices.__name__ = function.__name__
    return arrow_udf(over_slices, returns)(text)


def stored(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` in the shared folder, and free the shuffle files that led to them."""
    options = rows.sparkSession.conf
    before = options.get(_SHUFFLE_CLEANUP_CONF)
    options.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame reads the option when it is made, hence the fresh projection.
        return materialize(rows.select("*"))
    finally:
        options.set(_SHUFFLE_CLEANUP_CONF, before)


def write_new_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write Parquet where there is nothing yet, and return the written table."""
    rows.write.partitionBy(*partition_by).parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Store the small side of a join. It is broadcast only if its measured size allows.

    Otherwise both sides are plain shuffles, in which adaptive execution splits the hot keys.
    """
    return broadcast_if_small(stored(rows))


def bounded_sample(rows: DataFrame, limit: int, by: Sequence[str] = ()) -> DataFrame:
    """Per group, the ``limit`` distinct rows with the lowest hashes, however rows are partitioned.

    Groups are first thinned to about twice the limit, so a large one is never sorted or shuffled.
    """
    drawn = rows.select(
        F.struct("*").alias("row"),
        xxhash64(lit(0), *by).alias("group"),
        (xxhash64("*") / 2.0**64 + 0.5).alias("draw"),
    )
    sizes = drawn.groupBy("group").agg(approx_count_distinct("draw").alias("size"))
    thinned = drawn.join(materialize_lookup(sizes), "group").filter(
        col("draw") * col("size") <= 2 * limit
    )
    place = row_number().over(Window.partitionBy("group").orderBy("draw"))
    ranked = thinned.distinct().withColumn("place", place)
    return ranked.filter(col("place") <= limit).select("row.*")
