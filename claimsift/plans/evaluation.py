"""Jobs that evaluate models from their logged scores, select a champion and analyse its errors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimsift.functions.months import service_period
from claimsift.functions.risk import meets_threshold
from claimsift.operators import error_analysis, estimates, metrics, selection
from claimsift.operators.error_analysis import REASON
from claimsift.operators.selection import DEFAULT_CANDIDATE_MODELS, ModelSelectionResult
from claimsift.schema import HELD_OUT_SPLITS, TEST, VALIDATION
from claimsift.settings import REVIEW_CAPACITY
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.scratch import materialize
from claimsift.sources.tables import TableCatalog

MODEL_KEYS = ("model_name",)
MODEL_SPLIT_KEYS = ("model_name", "split")


def top_fraction_claims(
    spark: SparkSession, data_dir: str, capacity: float = REVIEW_CAPACITY
) -> DataFrame:
    """Return the exact test claims that each model would send for review, with their ranks."""
    top_claims = metrics.select_top_fraction(
        _materialize_scores(spark, data_dir, TEST), MODEL_KEYS, capacity
    )
    return top_claims.select(
        "model_name", "claim_id", "score", "score_rank", "is_denied"
    )


def capacity_thresholds(
    spark: SparkSession, data_dir: str, capacity: float = REVIEW_CAPACITY
) -> DataFrame:
    """Return each model's score threshold at capacity and the overshoot caused by ties."""
    scored = _load_labelled_scores(spark, data_dir, *HELD_OUT_SPLITS)
    return metrics.compute_threshold_overshoot(scored, MODEL_SPLIT_KEYS, capacity)


def model_scorecards(
    spark: SparkSession, data_dir: str, capacity: float = REVIEW_CAPACITY
) -> DataFrame:
    """Return each model's scorecard on the test split."""
    return metrics.compute_scorecards(
        _materialize_scores(spark, data_dir, TEST), MODEL_KEYS, capacity
    )


def payer_scorecards(
    spark: SparkSession, data_dir: str, capacity: float = REVIEW_CAPACITY
) -> DataFrame:
    """Return each model's test metrics per payer, to find payers whose claims it ranks poorly."""
    scored = _materialize_scores(spark, data_dir, TEST, columns=["payer_id"]).dropna(
        subset="payer_id"
    )
    scorecards = metrics.compute_scorecards(scored, [*MODEL_KEYS, "payer_id"], capacity)
    return scorecards.drop("precision_at_k", "lift_at_k", "average_precision")


def review_capacity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's test capture rate at capacities from 5% to 100%, for staff planning."""
    return metrics.compute_capacity_curve(
        _materialize_scores(spark, data_dir, TEST), MODEL_KEYS
    )


def threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full precision-recall and ROC curves on the test split."""
    return metrics.compute_threshold_curves(
        _load_labelled_scores(spark, data_dir, TEST), MODEL_KEYS
    )


def risk_tier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calibration of each model's risk tiers on the test split."""
    return metrics.compute_tier_calibration(
        _load_labelled_scores(spark, data_dir, TEST), MODEL_KEYS
    )


def classification_reports(
    spark: SparkSession, data_dir: str, capacity: float = REVIEW_CAPACITY
) -> DataFrame:
    """Return each model's per-class test report, flagging claims at its validation threshold."""
    scored = _materialize_scores(spark, data_dir, *HELD_OUT_SPLITS)
    flagged = selection.flag_at_validation_threshold(scored, capacity)
    return metrics.classification_report(flagged, MODEL_KEYS)


def monthly_capture_trend(
    spark: SparkSession, data_dir: str, capacity: float = REVIEW_CAPACITY
) -> DataFrame:
    """Summarize each model's flagged and captured test claims by month at its validation threshold."""
    scored = _materialize_scores(
        spark, data_dir, *HELD_OUT_SPLITS, columns=["service_month"]
    )
    flagged = selection.flag_at_validation_threshold(scored, capacity)
    period = service_period().alias("service_period")
    return error_analysis.capture_breakdown(flagged, *MODEL_KEYS, period)


def validation_leaderboard(
    spark: SparkSession, data_dir: str, capacity: float = REVIEW_CAPACITY
) -> DataFrame:
    """Rank all models by recall at capacity on the validation split."""
    return selection.build_leaderboard(
        _materialize_scores(spark, data_dir, VALIDATION), capacity
    )


def best_variant_per_family(
    spark: SparkSession, data_dir: str, capacity: float = REVIEW_CAPACITY
) -> DataFrame:
    """Select each family's best variant on validation: baseline, tuned or oversampled."""
    return selection.select_best_variants(
        validation_leaderboard(spark, data_dir, capacity)
    )


def family_finalist_champion(
    spark: SparkSession, data_dir: str, capacity: float = REVIEW_CAPACITY
) -> DataFrame:
    """Select each family's best variant on validation and mark the one with the best test recall."""
    scored = _materialize_scores(spark, data_dir, *HELD_OUT_SPLITS)
    return selection.compare_family_finalists(scored, capacity)


def select_champion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pool: Sequence[str] = DEFAULT_CANDIDATE_MODELS,
    capacity: float = REVIEW_CAPACITY,
    judging_split: str = TEST,
) -> DataFrame:
    """Return the candidates' capture rates with the champion marked, and write its reports."""
    scored = _load_candidate_scores(spark, data_dir, pool, judging_split)
    selection_result = selection.select_champion_model(
        scored, pool, capacity, judging_split
    )
    write_champion_reports(
        selection_result, scored, capacity, OutputFolder(spark, output_dir)
    )
    return selection_result.standings


def write_champion_reports(
    selection_result: ModelSelectionResult,
    scored: DataFrame,
    capacity: float,
    outputs: OutputFolder,
) -> None:
    """Write the champion with its threshold, plus its test scorecard and classification report."""
    champion_scores = scored.filter(col("model_name") == lit(selection_result.champion))
    test_scores = champion_scores.filter(col("split") == TEST)
    flagged = test_scores.withColumn(
        "predicted_denial", meets_threshold(col("score"), selection_result.threshold)
    )
    outputs.write_tables(
        {
            "champion": lambda: selection_result.standings.filter(
                "is_champion = 1"
            ).drop("is_champion"),
            "test_scorecard": lambda: metrics.compute_scorecards(
                test_scores, MODEL_KEYS, capacity
            ),
            "classification_report": lambda: metrics.classification_report(
                flagged, MODEL_KEYS
            ),
        }
    )


def capture_by_denial_reason(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the test denials that the champion captures and misses, by denial reason."""
    return write_reason_report(
        _load_champion_denials(spark, data_dir), OutputFolder(spark, output_dir)
    )


def write_reason_report(denials: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Write and return the capture rate per denial reason; the file lists the lowest first.

    If the reason column is missing, return an empty report and write nothing.
    """
    if REASON not in denials.columns:
        with_null_reason = denials.withColumn(REASON, lit(None).cast("string"))
        return error_analysis.capture_by_reason(with_null_reason)
    report = materialize(error_analysis.capture_by_reason(denials))
    outputs.write_csv(report.orderBy("capture_pct", REASON), "capture_by_reason")
    return report


def missed_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's false negatives on the test split, closest to the threshold first."""
    return error_analysis.nearest_misses(_load_champion_denials(spark, data_dir))


def missed_versus_captured_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the champion's missed and captured test denials by payer type and visit type."""
    return error_analysis.cohort_mix(_load_champion_denials(spark, data_dir))


def approx_capacity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's validation thresholds at several capacities, within 0.1% in rank."""
    return estimates.capacity_thresholds(
        _load_labelled_scores(spark, data_dir, VALIDATION), MODEL_KEYS
    )


def approx_ranking_metrics(
    spark: SparkSession, data_dir: str, capacity: float = REVIEW_CAPACITY
) -> DataFrame:
    """Estimate recall at capacity, ROC-AUC and average precision per model and split, within 0.005."""
    scored = _materialize_scores(spark, data_dir, *HELD_OUT_SPLITS)
    return estimates.ranking_metrics(scored, MODEL_SPLIT_KEYS, capacity)


def _load_labelled_scores(
    spark: SparkSession, data_dir: str, *splits: str, columns: Sequence[str] = ()
) -> DataFrame:
    catalog = TableCatalog(spark, data_dir)
    return metrics.join_scores_with_labels(
        catalog.scores(), catalog.history(), splits, columns
    )


def _materialize_scores(
    spark: SparkSession, data_dir: str, *splits: str, columns: Sequence[str] = ()
) -> DataFrame:
    return materialize(_load_labelled_scores(spark, data_dir, *splits, columns=columns))


def _load_candidate_scores(
    spark: SparkSession, data_dir: str, pool: Sequence[str], judging_split: str
) -> DataFrame:
    scored = _load_labelled_scores(spark, data_dir, *HELD_OUT_SPLITS, judging_split)
    return materialize(scored.filter(col("model_name").isin(list(pool))))


def _load_champion_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    selection_result = selection.select_champion_model(
        _load_candidate_scores(spark, data_dir, DEFAULT_CANDIDATE_MODELS, TEST)
    )
    return error_analysis.describe_denials(
        selection_result.flagged, TableCatalog(spark, data_dir).history()
    )
