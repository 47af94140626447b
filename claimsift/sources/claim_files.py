"""Parse delivered CSV files, each with its own header, line by line into the claim schema.

Spark's CSV reader applies one header to all files and tolerates malformed quoting, so lines are
read as text and joined to their own file's header. Each line is then parsed independently, so even
a file that holds a third of the delivery is processed in parallel, with one task per input split.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, StructField

from claimsift.operators.ordering import with_rank
from claimsift.schema import CLAIM_COLUMNS, HISTORY_COLUMNS, HISTORY_SCHEMA, LINE_SCHEMA
from claimsift.sources.csv_files import NULL_MARKERS
from claimsift.sources.scratch import as_lookup, materialize

# Expected columns for the files in each delivery subfolder.
DELIVERY_FOLDERS = {"history": HISTORY_COLUMNS, "current": CLAIM_COLUMNS}

# Possessive quantifiers avoid backtracking and deep recursion on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_WHOLE_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.0++)?\z"

# Ordered from narrowest to widest; a column gets the widest type among its values.
_INFERRED_TYPES = ("empty", "integer", "double", "string")


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files in the ``history`` and ``current`` subfolders as numbered lines."""
    text_df = spark.read.text(f"{folder.rstrip('/')}/*/*.csv", lineSep="\n")
    lines_df = text_df.select(
        substring_index("_metadata.file_path", "/", -2).alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("raw_line"),
    )
    line_order = [col("block"), col("place")]
    numbered_df = with_rank(
        materialize(lines_df), line_order, "line_no", by=["file_name"]
    )
    return numbered_df.select(LINE_SCHEMA.names)


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return a lookup table of each file's ``header``, which is null if it cannot be parsed."""
    first_lines_df = _with_fields(lines_df.filter(col("line_no") == 1))
    return as_lookup(first_lines_df.select("file_name", col("fields").alias("header")))


def check_headers(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Report the missing and unknown columns in each file's header."""
    is_current = col("file_name").startswith("current/")
    expected = when(is_current, lit([*CLAIM_COLUMNS])).otherwise(
        lit([*HISTORY_COLUMNS])
    )
    actual = coalesce("header", array())
    files_df = (
        lines_df.select("file_name").distinct().join(headers_df, "file_name", "left")
    )
    return files_df.select(
        "file_name",
        col("header").isNotNull().alias("has_header"),
        array_except(expected, actual).alias("missing_columns"),
        array_except(actual, expected).alias("unknown_columns"),
    )


def parse_claims(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse each non-empty data line into typed claim columns.

    Invalid lines get null claim columns, and ``problem`` is set to the first failed check:
    ``shape`` (malformed quoting, no header or the wrong number of fields), ``number`` (a numeric
    field that is not a plain number of its type) or ``no_id`` (missing claim ID).
    """
    positions = transform(
        lit([*HISTORY_COLUMNS]), lambda name: array_position("header", name)
    )
    data_df = _get_data_lines(
        lines_df, headers_df.withColumn("places", positions.cast("array<int>"))
    )
    field_exprs = [
        f"get(fields, places[{i}] - 1) AS {name}"
        for i, name in enumerate(HISTORY_COLUMNS)
    ]
    raw_df = data_df.selectExpr(*LINE_SCHEMA.names, "fits_header", *field_exprs)
    raw_df = raw_df.withColumns(
        {name: _replace_null_markers(name) for name in HISTORY_COLUMNS}
    )
    typed_df = raw_df.withColumn("claim", struct(*map(_try_cast_field, HISTORY_SCHEMA)))
    cast_failed = " OR ".join(
        f"({c} IS NOT NULL AND claim.{c} IS NULL)" for c in HISTORY_COLUMNS
    )
    validated_df = typed_df.withColumn(
        "problem",
        when(~col("fits_header"), "shape")
        .when(expr(cast_failed), "number")
        .when(col("claim_id").isNull(), "no_id"),
    )
    claim_exprs = [
        f"if(problem IS NULL, claim.{name}, NULL) AS {name}" for name in HISTORY_COLUMNS
    ]
    return validated_df.selectExpr(*LINE_SCHEMA.names, "problem", *claim_exprs)


def infer_column_types(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, including unknown columns.

    Malformed lines and repeated header lines are ignored.
    """
    is_data_row = col("fits_header") & (col("fields") != col("header"))
    values_df = _get_data_lines(lines_df, headers_df).select(
        "file_name", posexplode(when(is_data_row, col("fields"))).alias("place", "text")
    )
    text = col("text")
    type_rank = (
        when(text.isin(*NULL_MARKERS), _INFERRED_TYPES.index("empty"))
        .when(text.rlike(_INTEGER_PATTERN), _INFERRED_TYPES.index("integer"))
        .when(text.rlike(_DECIMAL_PATTERN), _INFERRED_TYPES.index("double"))
        .otherwise(_INFERRED_TYPES.index("string"))
    )
    stats_df = values_df.groupBy("file_name", "place").agg(
        count("*").alias("data_lines"),
        count(_replace_null_markers("text")).alias("non_null"),
        F.max(type_rank).alias("width"),
    )
    columns_df = headers_df.select(
        "file_name", posexplode("header").alias("place", "column_name")
    )
    defaults_df = columns_df.withColumns(
        dict.fromkeys(("data_lines", "non_null", "width"), lit(0))
    )
    return (
        defaults_df.unionByName(stats_df, allowMissingColumns=True)
        .groupBy("file_name", "place")
        .agg(
            F.max("column_name").alias("column_name"),
            (col("place") + 1).alias("column_no"),
            F.sum("data_lines").alias("data_lines"),
            F.sum("non_null").alias("non_null"),
            get(lit([*_INFERRED_TYPES]), F.max("width")).alias("inferred_type"),
        )
        .drop("place")
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Drop empty lines and add an unquoted ``fields`` array, null if the quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw, text = col("raw_line"), col("text")
    without_cr = when(raw.endswith("\r"), left(raw, length(raw) - 1)).otherwise(raw)
    quoted_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    fields = when(~text.contains('"'), split(text, ",")).when(
        text.rlike(_VALID_LINE_PATTERN), transform(quoted_fields, unquote)
    )
    non_empty_df = lines_df.filter(~raw.isin("", "\r")).withColumn("text", without_cr)
    return non_empty_df.withColumn("fields", fields).drop("text")


def _get_data_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    data_df = _with_fields(lines_df.filter(col("line_no") > 1)).join(
        headers_df, "file_name", "left"
    )
    fits_header = coalesce(array_size("fields") == array_size("header"), lit(False))
    return data_df.withColumn("fits_header", fits_header)


def _replace_null_markers(column: str) -> Column:
    return expr(f"if({column} IN {NULL_MARKERS}, NULL, {column})")


def _try_cast_field(field: StructField) -> Column:
    """Cast a string column to the field's type; invalid numeric values become null."""
    value = col(field.name)
    if field.dataType == DoubleType():
        value = when(value.rlike(_DECIMAL_PATTERN), value).try_cast("double")
    elif field.dataType == IntegerType():
        integer_part = substring_index(value, ".", 1)
        value = when(value.rlike(_WHOLE_NUMBER_PATTERN), integer_part).try_cast("int")
    return value.alias(field.name)
