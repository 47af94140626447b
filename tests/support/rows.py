"""Builders for small test tables. All claims, payers and denial reasons are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsift.schema import HISTORY_SCHEMA

CLEAN_CLAIM = {
    "payer_id": "P1",
    "payer_type": "Employer Group",
    "visit_type": "Office Visit",
    "total_billed": 100.0,
    "expected_payment": 80.0,
    "num_procedures": 1,
    "num_diagnoses": 1,
    "prior_auth_required": 0,
    "has_prior_auth": 0,
    "referral_required": 0,
    "referral_present": 0,
    "eligibility_verified": 1,
    "is_in_network": 1,
    "missing_documentation_flag": 0,
    "days_to_submit": 5,
    "service_month": "2024-03",
}
EMPTY_CLAIM = dict.fromkeys(CLEAN_CLAIM)


def claim(claim_id: str | None, **overrides) -> dict:
    """Build a clean, non-denied claim in the train split, with ``overrides`` applied."""
    return {
        "claim_id": claim_id,
        **CLEAN_CLAIM,
        "split": "train",
        "is_denied": 0,
        **overrides,
    }


def timestamp_at_hour(hour: float | None) -> datetime | None:
    return (
        None
        if hour is None
        else datetime(2025, 10, 1, tzinfo=UTC) + timedelta(hours=hour)
    )


def version(
    feed_id: int, claim_id: str | None, changed_hour: float | None, **overrides
) -> dict:
    timestamps = {
        "changed_at": timestamp_at_hour(changed_hour),
        "received_at": timestamp_at_hour(changed_hour or 0),
    }
    return claim(claim_id, feed_id=feed_id, **(timestamps | overrides))


def make_decision(
    decision_id: int, claim_id: str, decided_hour: float | None, is_denied: int | None
) -> dict:
    return {
        "decision_id": decision_id,
        "claim_id": claim_id,
        "decided_at": timestamp_at_hour(decided_hour),
        "is_denied": is_denied,
        "denial_reason": f"reason {decision_id}" if is_denied else None,
    }


def arrow(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(arrow(rows, schema), schema)


def create_df_from_columns(spark: SparkSession, **columns) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def append_table_file(data_dir: Path, table_name: str, rows: pa.Table) -> None:
    """Append ``rows`` to a Parquet table in ``data_dir`` as a new part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def create_sample_history(spark: SparkSession) -> DataFrame:
    """Create synthetic claims with nulls, exact duplicates and copies differing in ID and year."""
    claims = [
        claim(
            f"H{n}",
            payer_id=f"P{n % 3}" if n % 17 else None,
            total_billed=100.0 + 7 * n if n % 19 else None,
            service_month="2024-03",
            is_denied=int(n % 5 == 0),
            split={0: "validation", 1: "test"}.get(n % 7, "train"),
        )
        for n in range(140)
    ]
    near_duplicates = [
        c | {"claim_id": f"T{n}", "service_month": "2023-03"}
        for n, c in enumerate(claims)
    ]
    return create_df(spark, claims + claims[:20] + near_duplicates[:30], HISTORY_SCHEMA)
