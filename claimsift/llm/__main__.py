"""Run a corpus job on a directory of tables and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from claimsift.llm import jobs
from claimsift.llm.frames import write_new_table
from claimsift.session import build_session
from claimsift.sources.outputs import OutputFolder

JOBS = {
    job.__name__: job
    for job in (
        jobs.url_verdicts,
        jobs.archive_round_trip,
        jobs.main_texts,
        jobs.document_languages,
        jobs.quality_verdicts,
        jobs.near_duplicate_groups,
        jobs.repeated_passages,
        jobs.benchmark_leaks,
        jobs.token_round_trip,
        jobs.document_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m claimsift.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="folder for all that is written"
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit supplies it"
    )
    options = parser.parse_args(argv)

    spark = build_session(options.master)
    job = JOBS[options.job]
    writes_files = "output_dir" in inspect.signature(job).parameters
    result = job(
        spark, options.data, **({"output_dir": options.output} if writes_files else {})
    )
    write_new_table(
        result, OutputFolder(spark, options.output).path(options.job)
    ).show()


if __name__ == "__main__":
    main()
