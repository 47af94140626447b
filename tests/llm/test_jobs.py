"""Test the corpus jobs against reference SQL, on edge-case data, and through the CLI."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimsift.llm import jobs, jobs_sql
from claimsift.llm.__main__ import JOBS, main
from tests.support.compare import assert_same_rows, read_parquet, run_sql
from tests.support.rows import append_table_file

SQL_BY_JOB = {
    jobs.benchmark_leaks: jobs_sql.BENCHMARK_LEAKS,
    jobs.archive_round_trip: jobs_sql.ARCHIVE_RECORDS,
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.fixture(scope="module")
def corpus_dir(small_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    for name, text_column in (
        ("documents", "text"),
        ("pages", "html"),
        ("benchmark", "text"),
    ):
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        values = [None, "", "", "Éa b", "ÉA  B", *table[text_column][:3].to_pylist()]
        edge_case_rows = [
            {table.column_names[0]: -n, text_column: value}
            for n, value in enumerate(values, 1)
        ]
        append_table_file(folder, name, table)
        append_table_file(
            folder, name, pa.Table.from_pylist(edge_case_rows, table.schema)
        )
    return str(folder)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    assert_same_rows(job(spark, corpus_dir), run_sql(SQL_BY_JOB[job], corpus_dir))


@pytest.fixture(scope="module")
def garbled_dir(small_dir, tmp_path_factory) -> str:
    """Data directory whose text columns are deliberately corrupted with invalid UTF-8 bytes."""
    folder = tmp_path_factory.mktemp("garbled")
    for name in ("documents", "pages", "benchmark"):
        columns = pq.read_table(f"{small_dir}/{name}.parquet")[:15].to_pydict()
        for column in columns.keys() & {"text", "html", "url"}:
            corrupted = [
                value.encode().replace(b"e", b"\xff\xc3", 9)
                for value in columns[column]
            ]
            columns[column] = pa.array(corrupted).view(pa.string())
        append_table_file(folder, name, pa.table(columns))
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_job_tolerates_invalid_utf8(spark, garbled_dir, name):
    rows = JOBS[name](spark, garbled_dir).collect()
    assert len(rows) == 15 or name == "benchmark_leaks"


def test_cli_writes_job_result_alongside_manifest(spark, corpus_dir, tmp_path):
    main(["archive_round_trip", f"--data={corpus_dir}", f"--output={tmp_path}"])
    record_count = sum(
        archive["records"] for archive in read_parquet(tmp_path / "manifest")
    )
    assert record_count == len(read_parquet(tmp_path / "archive_round_trip")) > 8
