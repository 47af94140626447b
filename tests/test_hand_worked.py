"""Test reports against hand-computed results on small tables."""

import pytest

from claimsift.plans import evaluation, features
from claimsift.schema import CLAIM_SCHEMA, HISTORY_SCHEMA, SCORE_SCHEMA
from tests.support.compare import index_rows_by_key
from tests.support.rows import arrow, claim, append_table_file

# With five validation claims, each model's threshold is its fourth-lowest score and its top 25%
# is the two highest-scoring claims. The models capture 1, 2 and 1 of the two denials, respectively.
MODELS = ("forest_base", "forest_tuned", "linear_base")
SCORED_CLAIMS = [
    (claim("v1", split="validation", is_denied=1), (0.9, 0.9, 0.3)),
    (claim("v2", split="validation", is_denied=1), (0.1, 0.5, 0.1)),
    (claim("v3", split="validation"), (0.8, 0.3, 0.2)),
    (claim("v4", split="validation"), (0.2, 0.2, 0.1)),
    (claim("v5", split="validation"), (0.2, 0.1, 0.1)),
    (claim("t1", split="test", is_denied=1, payer_type="A"), (0.9, 0.75, 0.2)),
    (
        claim("t2", split="test", is_denied=1, payer_type="A", service_month="2024-3"),
        (0.9, 0.5, 0.2),
    ),
    (claim("t3", split="test", is_denied=1, payer_type="B"), (0.9, 0.6, 0.2)),
    (claim("t4", split="test", is_denied=1, payer_type="B"), (0.9, 0.4, 0.2)),
    (
        claim(
            "t5", split="test", is_denied=1, payer_type=None, service_month="2024-13"
        ),
        (0.9, 0.2, 0.1),
    ),
    (claim("t6", split="test", service_month="2024-04"), (0.9, 0.85, 0.1)),
]


@pytest.fixture(scope="module")
def scored_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("scored")
    scores = [
        row | {"model_name": model_name, "score": score}
        for row, claim_scores in SCORED_CLAIMS
        for model_name, score in zip(MODELS, claim_scores, strict=True)
    ]
    append_table_file(
        data_dir,
        "claims_history",
        arrow([row for row, _ in SCORED_CLAIMS + SCORED_CLAIMS[5:6]], HISTORY_SCHEMA),
    )
    append_table_file(
        data_dir, "model_scores", arrow(scores + scores[-9:], SCORE_SCHEMA)
    )
    return str(data_dir)


def index_values_by_key(df, *key_cols: str) -> dict:
    return {
        key: row[len(key_cols) :]
        for key, row in index_rows_by_key(df, *key_cols).items()
    }


def filter_tuned_forest(df):
    return df.filter("model_name = 'forest_tuned'").drop("model_name")


def test_monthly_capture_trend(spark, scored_dir):
    trend_df = filter_tuned_forest(evaluation.monthly_capture_trend(spark, scored_dir))
    assert index_values_by_key(trend_df, "service_period") == {
        "2024-03": (4, 4, 3, 3, 0.75),
        "2024-04": (1, 0, 1, 0, None),
        "unknown": (1, 1, 0, 0, 0.0),
    }


def test_champion_is_selected_only_from_family_finalists(spark, scored_dir):
    assert index_values_by_key(
        evaluation.family_finalist_champion(spark, scored_dir), "family"
    ) == {
        "forest": ("forest_tuned", pytest.approx(1.0), 0.5, 0.6, 0),
        "linear": ("linear_base", pytest.approx(0.5), 0.2, 0.8, 1),
    }


def test_missed_versus_captured_mix(spark, scored_dir):
    mix_df = evaluation.missed_versus_captured_mix(spark, scored_dir)
    assert index_values_by_key(mix_df, "dimension", "segment") == {
        ("payer_type", "A"): (0, 2, 0.0, 0.667),
        ("payer_type", "B"): (1, 1, 1.0, 0.333),
        ("visit_type", "Office Visit"): (2, 3, 1.0, 1.0),
    }


def test_risk_tier_calibration(spark, scored_dir):
    tiers_df = filter_tuned_forest(evaluation.risk_tier_calibration(spark, scored_dir))
    assert index_values_by_key(tiers_df, "risk_tier") == {
        "High Risk": pytest.approx((2, 1, 0.8, 0.5, 0.2)),
        "Moderate Risk": pytest.approx((2, 2, 0.55, 1.0, 0.4)),
        "Low Risk": pytest.approx((2, 2, 0.3, 1.0, 0.4)),
    }


def test_unseen_category_audit(spark, tmp_path):
    history = [claim("a"), *[claim("v", split="validation", payer_id="p1")] * 2]
    current_claims = [
        claim("seen"),
        claim("gap", is_in_network=0),
        claim("new", visit_type="X", payer_id=None),
    ]
    append_table_file(tmp_path, "claims_history", arrow(history, HISTORY_SCHEMA))
    append_table_file(tmp_path, "current_claims", arrow(current_claims, CLAIM_SCHEMA))
    assert index_values_by_key(
        features.unseen_category_audit(spark, str(tmp_path)), "split"
    ) == {
        "validation": (2, 2, 0, 0, 0, 2),
        "test": (0, 0, 0, 0, 0, 0),
        "current": (3, 0, 0, 1, 1, 2),
    }
