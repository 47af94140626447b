"""Test incremental, repeated and interrupted merges into stored tables."""

import pyarrow.parquet as pq
import pytest

from claimsift.plans import merges, merges_sql
from tests.support.compare import assert_same_rows, read_parquet, run_sql
from tests.support.rows import append_table_file

MERGE_CASES = [
    (
        merges.merge_claim_corrections,
        "claim_feed",
        "current_claims",
        merges_sql.CORRECTED_BATCH,
    ),
    (
        merges.merge_decisions_into_history,
        "claim_decisions",
        "claims_history",
        merges_sql.MERGED_HISTORY,
    ),
]


@pytest.mark.parametrize(
    ("job", "changes", "stored", "statement"), MERGE_CASES, ids=["feed", "labels"]
)
def test_merge_is_idempotent_and_handles_late_data_and_interrupted_writes(
    spark, awkward_dir, tmp_path, job, changes, stored, statement
):
    change_rows = pq.read_table(f"{awkward_dir}/{changes}.parquet")
    for batch_name, batch in (
        ("newer", change_rows[::2]),
        ("older", change_rows[1::2]),
    ):
        append_table_file(tmp_path / batch_name, changes, batch)
        for table_name in ("current_claims", "claims_history"):
            append_table_file(
                tmp_path / batch_name,
                table_name,
                pq.read_table(f"{awkward_dir}/{table_name}.parquet"),
            )
    output_dir = tmp_path / "out"
    expected = run_sql(statement, awkward_dir)

    first_run_df = job(spark, str(tmp_path / "newer"), str(output_dir))
    # Simulate the partial output of an interrupted write with a dummy Parquet file.
    (output_dir / stored / "version-00000001").mkdir()
    (output_dir / stored / "version-00000001" / "part-0.parquet").write_bytes(b"PAR1")

    assert_same_rows(job(spark, str(tmp_path / "older"), str(output_dir)), expected)
    assert_same_rows(job(spark, str(tmp_path / "newer"), str(output_dir)), expected)
    assert_same_rows(first_run_df, run_sql(statement, tmp_path / "newer"))


@pytest.mark.parametrize(
    ("job", "changes", "stored", "statement"), MERGE_CASES, ids=["feed", "labels"]
)
def test_rerun_with_new_base_table_rows_matches_fresh_run(
    spark, awkward_dir, tmp_path, job, changes, stored, statement
):
    append_table_file(
        tmp_path, changes, pq.read_table(f"{awkward_dir}/{changes}.parquet")
    )
    for table_name in ("current_claims", "claims_history"):
        append_table_file(
            tmp_path,
            table_name,
            pq.read_table(f"{awkward_dir}/{table_name}.parquet")[::2],
        )
    job(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path / "out")), run_sql(statement, awkward_dir)
    )


def test_unmatched_changes_are_quarantined(spark, awkward_dir, tmp_path):
    merges.merge_claim_corrections(spark, awkward_dir, str(tmp_path))
    merges.merge_decisions_into_history(spark, awkward_dir, str(tmp_path))

    null_key_query = "SELECT DISTINCT feed_id FROM claim_feed WHERE claim_id IS NULL"
    quarantined_ids = [
        row["feed_id"] for row in read_parquet(tmp_path / "versions_without_claim_id")
    ]
    assert sorted(quarantined_ids) == sorted(
        run_sql(null_key_query, awkward_dir)["feed_id"].to_pylist()
    )
    unmatched_query = """SELECT DISTINCT decision_id FROM claim_decisions
        ANTI JOIN claims_history USING (claim_id) ANTI JOIN current_claims USING (claim_id)"""
    quarantined_ids = [
        r["decision_id"] for r in read_parquet(tmp_path / "decisions_on_unknown_claims")
    ]
    assert sorted(quarantined_ids) == sorted(
        run_sql(unmatched_query, awkward_dir)["decision_id"].to_pylist()
    )
