"""Training jobs checkpoint claims to scratch space rather than the much wider feature vectors."""

import pytest

from claimsift.operators import learners
from claimsift.operators.experiment import Experiment
from claimsift.schema import CLAIM_SCHEMA, DECISION_SCHEMA
from tests.support.compare import assert_same_rows
from tests.support.families import FAST_FOREST
from tests.support.rows import claim, make_decision, create_df, create_sample_history


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("varied")
    tables = {
        "claims_history": create_sample_history(spark),
        "current_claims": create_df(spark, [claim("N1")], CLAIM_SCHEMA),
        "claim_decisions": create_df(
            spark, [make_decision(1, "N1", 1, 1)], DECISION_SCHEMA
        ),
    }
    for table_name, df in tables.items():
        df.write.parquet(f"{base_dir}/{table_name}.parquet")
    return str(base_dir)


@pytest.fixture
def stored_columns(spark, monkeypatch) -> list[str]:
    """Record the column names of every DataFrame checkpointed during the test."""
    column_names, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        column_names.extend(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return column_names


def test_large_forest_disables_node_id_cache_without_changing_scores(
    spark, monkeypatch
):
    experiment = Experiment.prepare(create_sample_history(spark))
    [cached_model] = experiment.fit_baselines([FAST_FOREST])
    monkeypatch.setattr(learners, "_NODE_IDS_PER_CORE", 1)
    [uncached_model] = experiment.fit_baselines([FAST_FOREST])
    assert [
        m.classifier.model.getCacheNodeIds() for m in (cached_model, uncached_model)
    ] == [True, False]
    assert_same_rows(
        experiment.score([uncached_model], "test"),
        experiment.score([cached_model], "test"),
    )
