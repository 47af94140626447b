"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
CURRENT = "current"
HELD_OUT_SPLITS = (VALIDATION, TEST)
HISTORY_SPLITS = (TRAIN, *HELD_OUT_SPLITS)

CATEGORY_COLUMNS = ("payer_id", "payer_type", "visit_type")
SEGMENT_COLUMNS = ("payer_type", "visit_type")


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


CLAIM_SCHEMA = StructType(
    _make_fields(StringType(), "claim_id", *CATEGORY_COLUMNS)
    + _make_fields(DoubleType(), "total_billed", "expected_payment")
    + _make_fields(
        IntegerType(),
        "num_procedures",
        "num_diagnoses",
        "prior_auth_required",
        "has_prior_auth",
        "referral_required",
        "referral_present",
        "eligibility_verified",
        "is_in_network",
        "missing_documentation_flag",
        "days_to_submit",
    )
    + _make_fields(StringType(), "service_month")
)
LABELLED_SCHEMA = StructType(
    CLAIM_SCHEMA.fields
    + _make_fields(StringType(), "split")
    + _make_fields(IntegerType(), "is_denied")
)
HISTORY_SCHEMA = StructType(
    LABELLED_SCHEMA.fields + _make_fields(StringType(), "denial_reason")
)
FEED_SCHEMA = StructType(
    _make_fields(LongType(), "feed_id")
    + _make_fields(TimestampType(), "changed_at", "received_at")
    + CLAIM_SCHEMA.fields
)
DECISION_SCHEMA = StructType(
    _make_fields(LongType(), "decision_id")
    + _make_fields(StringType(), "claim_id")
    + _make_fields(TimestampType(), "decided_at")
    + _make_fields(IntegerType(), "is_denied")
    + _make_fields(StringType(), "denial_reason")
)
SCORE_SCHEMA = StructType(
    _make_fields(StringType(), "claim_id", "model_name")
    + _make_fields(DoubleType(), "score")
)
LINE_SCHEMA = StructType(
    _make_fields(StringType(), "file_name")
    + _make_fields(LongType(), "line_no")
    + _make_fields(StringType(), "raw_line")
)
TREE_SCHEMA = StructType(
    _make_fields(LongType(), "node_id", "tree_id")
    + _make_fields(StringType(), "model_name")
    + _make_fields(IntegerType(), "is_leaf")
    + _make_fields(StringType(), "feature")
    + _make_fields(DoubleType(), "threshold")
    + _make_fields(LongType(), "left_id", "right_id")
    + _make_fields(DoubleType(), "cover", "node_value")
)

CLAIM_COLUMNS = tuple(CLAIM_SCHEMA.names)
HISTORY_COLUMNS = tuple(HISTORY_SCHEMA.names)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def validate_schema(
    df: DataFrame, expected_schema: StructType, table_name: str
) -> DataFrame:
    """Return ``df`` if it has every expected column and type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name} does not fit its schema: {'; '.join(errors)}")
    return df
