"""Test that approximate results stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from claimsift.plans import evaluation, evaluation_sql
from tests.support.compare import run_sql

METRICS = ["recall_at_k", "roc_auc", "average_precision"]


def assert_rank_within(
    values: pd.Series, estimate: float, quantile: float, relative_error: float
) -> None:
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


def test_approx_capacity_thresholds_are_within_rank_error(spark, medium_dir):
    scores = run_sql(
        f"FROM {evaluation_sql.labelled_scores_query('validation')}", medium_dir
    ).to_pandas()
    result = evaluation.approx_capacity_thresholds(spark, medium_dir).toPandas()

    assert len(result) == 4 * scores.model_name.nunique()
    for model_name, rows in result.sort_values("capacity_pct").groupby("model_name"):
        model_scores = scores.score[scores.model_name == model_name]
        assert rows.threshold.is_monotonic_decreasing
        for row in rows.itertuples():
            assert row.claims == len(model_scores)
            assert_rank_within(
                model_scores, row.threshold, 1 - row.capacity_pct / 100, 0.001
            )


def test_approx_ranking_metrics_are_close_to_exact_metrics(spark, awkward_dir):
    scores_query = evaluation_sql.labelled_scores_query("validation", "test")
    key_cols = ["model_name", "split"]
    exact = run_sql(
        evaluation_sql.scorecards_query(scores_query, ", ".join(key_cols)), awkward_dir
    ).to_pandas()
    result = evaluation.approx_ranking_metrics(spark, awkward_dir).toPandas()
    exact, result = (pdf.set_index(key_cols).sort_index() for pdf in (exact, result))
    pd.testing.assert_frame_equal(result, exact[result.columns], rtol=0, atol=0.005)
