"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from claimsift.operators import ordering
from claimsift.operators.experiment import Experiment
from claimsift.session import build_session
from claimsift.sources.tables import TableCatalog
from tests.support.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    """Data directory with enough training rows to evaluate model quality."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_dir), folder)
    return str(folder)


@pytest.fixture(scope="session")
def tables(spark, awkward_dir) -> TableCatalog:
    return TableCatalog(spark, awkward_dir)


@pytest.fixture(scope="session")
def experiment(tables) -> Experiment:
    return Experiment.prepare(tables.history())


@pytest.fixture
def small_slices(monkeypatch):
    """Reduce the slice size so that small tables are split into many slices, like large ones."""
    monkeypatch.setattr(ordering, "KEYS_PER_SLICE", 12)
