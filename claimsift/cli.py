"""Command-line interface: train and triage, score with a saved model, ingest files, or run a job."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from claimsift import plans
from claimsift.operators.denial_model import DenialModel
from claimsift.operators.explanations import TextWriter
from claimsift.plans.ingest import ingest_lines
from claimsift.plans.triage import (
    DEFAULT_TRIAGE,
    TriageSettings,
    run_triage,
    triage_batch,
)
from claimsift.schema import CLAIM_SCHEMA, HELD_OUT_SPLITS
from claimsift.session import build_session
from claimsift.settings import ColumnRoles
from claimsift.sources.claim_files import read_delivery
from claimsift.sources.csv_files import read_claims
from claimsift.sources.outputs import OutputFolder


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("claimsift").setLevel(logging.INFO)
    options.command(build_session(options.master), options)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` that take ``(spark, data_dir, ...)``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[name] = function
    return jobs


def _triage(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = TriageSettings(
        capacity=options.capacity,
        seed=options.seed,
        folds=options.folds,
        trials=options.trials,
        roles=ColumnRoles(tuple(options.categorical), tuple(options.exclude)),
        pool=options.pool,
        judging_split=options.judging_split,
        writer=TextWriter.hosted(spark),
        multi_line=options.multi_line,
    )
    run_triage(spark, options.history, options.current, options.output, settings)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    model = DenialModel.load(spark, options.model)
    claims = read_claims(spark, options.current, CLAIM_SCHEMA, options.multi_line)
    outputs = OutputFolder(spark, options.output)
    triage_batch(model, claims, outputs, options.capacity, TextWriter.hosted(spark))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    lines = read_delivery(spark, options.delivery)
    ingest_lines(lines, OutputFolder(spark, options.output)).groupBy(
        "problem"
    ).count().show()


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    writes_files = "output_dir" in inspect.signature(job).parameters
    result = job(
        spark, options.data, **({"output_dir": options.output} if writes_files else {})
    )
    OutputFolder(spark, options.output).write_table(result, options.job).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimsift", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit supplies it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--output", required=True, help="folder for all that is written"
        )
        return subparser

    defaults = DEFAULT_TRIAGE
    triage = add_command(
        "triage", _triage, "train, choose a champion and queue the new claims"
    )
    triage.add_argument(
        "--history", required=True, help="labelled claims, Parquet or .csv"
    )
    triage.add_argument("--seed", type=int, default=defaults.seed)
    triage.add_argument("--folds", type=int, default=defaults.folds)
    triage.add_argument(
        "--trials", type=int, default=defaults.trials, help="per model family"
    )
    triage.add_argument("--categorical", nargs="+", default=defaults.roles.categorical)
    triage.add_argument("--exclude", nargs="+", default=defaults.roles.excluded)
    triage.add_argument(
        "--pool", nargs="+", default=defaults.pool, help="models that may win"
    )
    triage.add_argument(
        "--judging-split", choices=HELD_OUT_SPLITS, default=defaults.judging_split
    )

    score = add_command("score", _score, "queue new claims with a stored model")
    score.add_argument(
        "--model", required=True, help="the model folder of an earlier run"
    )
    for subparser in (triage, score):
        subparser.add_argument(
            "--current", required=True, help="new claims, Parquet or .csv"
        )
        subparser.add_argument(
            "--capacity",
            type=float,
            default=defaults.capacity,
            help="share of claims to review",
        )
        subparser.add_argument(
            "--multi-line",
            action="store_true",
            help="CSV fields hold line breaks: a task per file",
        )

    ingest = add_command(
        "ingest", _ingest, "turn delivered CSV files into typed tables"
    )
    ingest.add_argument(
        "--delivery", required=True, help="folder with history/ and current/"
    )

    run = add_command("run", _run, "run one job over a folder of Parquet tables")
    run.add_argument(
        "job", choices=sorted(discover_jobs()), metavar="job", help="%(choices)s"
    )
    run.add_argument("--data", required=True, help="folder of the input tables")
    return parser
