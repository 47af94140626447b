"""CSV I/O for analysts. Writes preserve values, and reads match columns by header name."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, regexp_replace, when
from pyspark.sql.types import IntegerType, StructField, StructType

from claimsift.functions.numbers import number
from claimsift.schema import validate_schema
from claimsift.sources.scratch import materialize, repartition_for_parallelism

CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")

# Strings that upstream sources use to represent a missing value.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Match a line that ends inside a quoted field: complete fields followed by an unclosed quote.
_QUOTED_TEXT_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT_PATTERN}\z'
)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for CSV part files with headers.

    Sort order is preserved across part files taken in file name order. Nulls, NaNs and empty
    strings are all written as empty fields.
    """
    columns = [
        number(name).alias(name) if dtype == "double" else name
        for name, dtype in df.dtypes
    ]
    return (
        df.select(columns)
        .write.format("csv")
        .options(lineSep="\n", emptyValue="", **_CSV_OPTIONS)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``csv_writer`` output, failing if a header or field does not match the schema."""
    return spark.read.csv(
        path,
        schema,
        lineSep="\n",
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def read_claims(
    spark: SparkSession,
    path: str,
    expected_schema: StructType,
    multi_line: bool = False,
) -> DataFrame:
    """Read a table of claims: CSV if the path ends in one of ``CSV_SUFFIXES``, otherwise Parquet.

    CSV is parsed once and materialized. Columns may appear in any order, and the types of extra
    columns are inferred. A value that cannot be cast to its type fails the job. By default, file
    splits are read in parallel and a line break inside a quoted field is an error. ``multi_line``
    allows such line breaks, but limits parallelism to one task per file.
    """
    if not path.rstrip("/").lower().endswith(CSV_SUFFIXES):
        return validate_schema(spark.read.parquet(path), expected_schema, path)

    has_unclosed_quote = col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
    if not multi_line and spark.read.text(path).filter(has_unclosed_quote).count():
        raise ValueError(
            f"{path} has line breaks within fields, and needs the multi-line option"
        )
    options = {
        **_CSV_OPTIONS,
        "multiLine": multi_line,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    raw_df = spark.read.csv(path, **options)
    fields_by_name = {field.name: field for field in expected_schema}
    if not fields_by_name.keys() >= set(raw_df.columns):
        inferred_schema = spark.read.csv(path, inferSchema=True, **options).schema
        fields_by_name = {
            field.name: field for field in inferred_schema
        } | fields_by_name
    typed_df = raw_df.select(
        [_cast_field(fields_by_name[name]) for name in raw_df.columns]
    )
    return materialize(
        repartition_for_parallelism(validate_schema(typed_df, expected_schema, path))
    )


def _cast_field(field: StructField) -> Column:
    raw_value = col(f"`{field.name}`")
    value = when(~raw_value.isin(*NULL_MARKERS), raw_value)
    if field.dataType == IntegerType():
        value = regexp_replace(value, r"\.0+\z", "")
    return value.cast(field.dataType).alias(field.name)
