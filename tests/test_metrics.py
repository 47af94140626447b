"""Test metrics and model selection against small hand-computed examples."""

import pyarrow.parquet as pq
import pytest

from claimsift.operators import metrics, selection
from claimsift.plans import evaluation
from tests.support.compare import read_csv_parts, read_parquet, index_rows_by_key
from tests.support.rows import create_df_from_columns, append_table_file


def labelled(spark, scores, labels, model_name="m", split="test"):
    num_rows = len(scores)
    return create_df_from_columns(
        spark,
        model_name=[model_name] * num_rows,
        split=[split] * num_rows,
        claim_id=[f"{split}-{n}" for n in range(num_rows)],
        score=scores,
        is_denied=labels,
    )


def test_scorecard_matches_hand_computed_values(spark):
    scored_df = labelled(
        spark, [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2], [1, 0, 1, 0, 0, 1, 0, 0]
    )
    assert metrics.compute_scorecards(scored_df, []).first().asDict() == pytest.approx(
        {
            "claims": 8,
            "denials": 3,
            "recall_at_k": 1 / 3,
            "precision_at_k": 1 / 2,
            "lift_at_k": 4 / 3,
            "roc_auc": 11 / 15,
            "average_precision": 13 / 18,
            "brier": 0.23,
        }
    )
    assert metrics.compute_review_thresholds(
        scored_df, []
    ).first().threshold == pytest.approx(0.725)


def test_tied_scores_select_one_claim_by_rank_and_all_by_threshold(spark):
    scored_df = labelled(spark, [0.5] * 4, [0, 1, 0, 1])
    assert [
        row.claim_id for row in metrics.select_top_fraction(scored_df, []).collect()
    ] == ["test-0"]
    overshoot = metrics.compute_threshold_overshoot(scored_df, ["model_name"]).first()
    assert (overshoot.capacity, overshoot.flagged) == (1, 4)


def test_metrics_are_zero_or_null_without_denials(spark):
    scorecard = metrics.compute_scorecards(
        labelled(spark, [0.1, 0.2], [0, 0]), []
    ).first()
    assert (
        scorecard.recall_at_k,
        scorecard.lift_at_k,
        scorecard.average_precision,
    ) == (0, 0, 0)
    assert scorecard.roc_auc is None


@pytest.mark.parametrize("capacity", [0, -0.1, 25])
def test_rejects_out_of_range_capacity(spark, capacity):
    with pytest.raises(ValueError, match="capacity"):
        metrics.select_top_fraction(labelled(spark, [0.5], [1]), [], capacity)


def test_champion_tie_is_broken_by_pool_order_even_at_zero_capture_rate(spark):
    scored_df = labelled(spark, [0.1], [1], "a").union(labelled(spark, [0.1], [1], "b"))
    for model_name in "ab":
        scored_df = scored_df.union(
            labelled(spark, [0.8, 0.9], [0, 1], model_name, "validation")
        )
    result = selection.select_champion_model(scored_df, pool=["b", "a"])
    assert (result.champion, result.threshold) == ("b", pytest.approx(0.875))
    assert {row.capture_rate for row in result.standings.collect()} == {0}


def test_select_champion_writes_champion_and_test_reports(spark, small_dir, tmp_path):
    candidate_models = ["linear_base", "forest_base"]
    leaderboard_df = evaluation.select_champion(
        spark, small_dir, str(tmp_path), candidate_models, 0.1, "validation"
    )

    rows_by_champion_flag = index_rows_by_key(leaderboard_df, "is_champion")
    assert {row.model_name for row in rows_by_champion_flag.values()} == set(
        candidate_models
    )
    [champion] = read_parquet(tmp_path / "champion")
    assert (champion["model_name"], champion["threshold"]) == rows_by_champion_flag[1][
        :2
    ]
    scorecards_by_model = index_rows_by_key(
        evaluation.model_scorecards(spark, small_dir, 0.1), "model_name"
    )
    [scorecard] = read_parquet(tmp_path / "test_scorecard")
    assert scorecard == pytest.approx(
        scorecards_by_model[champion["model_name"]].asDict()
    )
    assert len(read_parquet(tmp_path / "classification_report")) == 4


def test_denial_reason_report_is_sorted_by_ascending_capture_rate(
    spark, awkward_dir, tmp_path
):
    report_df = evaluation.capture_by_denial_reason(spark, awkward_dir, str(tmp_path))
    written_pcts = [
        float(row["capture_pct"])
        for row in read_csv_parts(tmp_path / "capture_by_reason")
    ]
    assert written_pcts == sorted(row.capture_pct for row in report_df.collect())


def test_denial_reason_report_is_skipped_without_reason_column(
    spark, small_dir, tmp_path
):
    history = pq.read_table(f"{small_dir}/claims_history.parquet")
    append_table_file(tmp_path, "claims_history", history.drop_columns("denial_reason"))
    append_table_file(
        tmp_path, "model_scores", pq.read_table(f"{small_dir}/model_scores.parquet")
    )
    report_df = evaluation.capture_by_denial_reason(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert report_df.count() == 0
    assert not (tmp_path / "out").exists()
