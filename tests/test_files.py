"""Test claim file ingestion and CSV export for analysts."""

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from claimsift.plans import ingest
from claimsift.schema import CLAIM_SCHEMA, HISTORY_SCHEMA, SchemaError
from claimsift.sources.claim_files import read_delivery
from claimsift.sources.csv_files import read_claims
from claimsift.sources.tables import TableCatalog
from tests.support.compare import read_parquet, index_rows_by_key
from tests.support.rows import claim


def test_malformed_lines_report_first_validation_error(spark, awkward_dir):
    loaded_df = ingest.load_claim_files(spark, awkward_dir).where(
        "file_name = 'history/odd.csv'"
    )
    lines = index_rows_by_key(loaded_df, "line_no")

    assert {line_no: line.problem for line_no, line in lines.items()} == {
        **dict.fromkeys([2, 3, 4, 18]),
        **dict.fromkeys([7, 8, 9, 10, 11, 12], "shape"),
        **dict.fromkeys([13, 14, 15, 16, 17, 19, 21, 22], "number"),
        20: "no_id",
    }
    first, second = lines[2], lines[3]
    assert (first.total_billed, first.days_to_submit, first.payer_id) == (-1.5, 3, None)
    assert first.denial_reason == 'a "quoted", reason'
    assert (second.claim_id, second.total_billed, second.denial_reason) == (
        " B ",
        None,
        None,
    )
    assert lines[4].denial_reason == '"' * 20_000


def test_each_line_is_written_to_exactly_one_table_after_rerun(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        loaded_df = ingest.load_claim_files(spark, awkward_dir, str(tmp_path))
    catalog = TableCatalog(spark, str(tmp_path))
    quarantine = read_parquet(tmp_path / "quarantine")

    assert (
        catalog.history().count() + catalog.current().count() + len(quarantine)
        == loaded_df.count()
    )
    invalid_number_row = ("history/odd.csv", 13, "1,J,1e3,1,,", "number")
    assert invalid_number_row in [tuple(line.values()) for line in quarantine]
    headers = {row["file_name"]: row for row in read_parquet(tmp_path / "header_check")}
    assert headers["history/odd.csv"]["unknown_columns"] == ["note"]
    assert "split" in headers["history/odd.csv"]["missing_columns"]
    assert "split" not in headers["current/only_header.csv"]["missing_columns"]
    assert not headers["history/no_header.csv"]["has_header"]


def test_line_numbers_are_preserved_across_partitions(spark, tmp_path, small_slices):
    lines = ["claim_id\r", "", *(f"C{n}" for n in range(500))]
    (tmp_path / "history").mkdir()
    (tmp_path / "history" / "a.csv").write_text("\n".join(lines), newline="")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 300)

    numbered_lines = sorted(read_delivery(session, str(tmp_path)).collect())
    assert numbered_lines == [
        ("history/a.csv", n, line) for n, line in enumerate(lines, start=1)
    ]


def test_csv_history_matches_parquet_history(spark, small_dir, tmp_path):
    history = pd.read_parquet(f"{small_dir}/claims_history.parquet")
    history.iloc[:, ::-1].assign(age=7).to_csv(
        tmp_path / "history.csv", index=False, na_rep="NA"
    )

    csv_df = read_claims(
        spark, str(tmp_path / "history.csv"), HISTORY_SCHEMA, multi_line=True
    )
    assert dict(csv_df.dtypes)["age"] == "int"
    pd.testing.assert_frame_equal(
        csv_df.orderBy("claim_id").toArrow().to_pandas()[history.columns],
        history.sort_values("claim_id", ignore_index=True),
    )


def test_single_csv_file_is_read_in_multiple_partitions(spark, small_dir, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "current.csv")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    current_claims = pd.read_parquet(f"{small_dir}/current_claims.parquet")
    current_claims.assign(note='a 5" nail, ""bent""').to_csv(path, index=False)

    partitioned_df = read_claims(session, path, CLAIM_SCHEMA)
    assert partitioned_df.rdd.getNumPartitions() >= 30
    assert set(partitioned_df.collect()) == set(
        read_claims(spark, path, CLAIM_SCHEMA, True).collect()
    )
    assert partitioned_df.count() == len(current_claims)


def test_quoted_newline_requires_multi_line_option(spark, tmp_path):
    """The text after the newline is crafted to look like a complete claim record."""
    path = str(tmp_path / "claims.csv")
    embedded_record = (
        pd.DataFrame([claim("b", note="x")]).to_csv(index=False, header=False).strip()
    )
    pd.DataFrame([claim("a", note=f"see\n{embedded_record}")]).to_csv(path, index=False)
    with pytest.raises(ValueError, match="multi-line"):
        read_claims(spark, path, CLAIM_SCHEMA)
    assert read_claims(spark, path, CLAIM_SCHEMA, multi_line=True).count() == 1


def test_rejects_csv_with_schema_mismatch(spark, tmp_path):
    path = tmp_path / "claims.csv"
    pd.DataFrame([claim("a")]).drop(columns="payer_id").to_csv(path, index=False)
    with pytest.raises(SchemaError, match="payer_id is missing"):
        read_claims(spark, str(path), CLAIM_SCHEMA)

    pd.DataFrame([claim("a", days_to_submit="soon")]).to_csv(path, index=False)
    with pytest.raises(PySparkException, match="soon"):
        read_claims(spark, str(path), CLAIM_SCHEMA).collect()
