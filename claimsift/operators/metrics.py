"""Evaluation metrics for denial scores, grouped by any combination of model, split, fold or payer.

Each operator takes labelled scores (``claim_id``, ``score`` and ``is_denied``) and the grouping
columns. Claims are ranked by descending score, with ties broken by claim ID. Ranking operators scan
their input several times, so it should be a stored or materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from claimsift.functions.risk import risk_tier
from claimsift.operators.merging import deduplicate_claims
from claimsift.operators.ordering import (
    compute_exact_quantiles,
    take_top_fraction,
    fraction_to_row_count,
    value_counts,
    with_rank,
    with_running_totals,
)
from claimsift.operators.tallies import count_denials
from claimsift.settings import REVIEW_CAPACITY, validate_capacity
from claimsift.sources.scratch import as_lookup, materialize

# Added to the denominators of recall and lift, so that a group with no denials gets 0.
ZERO_DENIALS_EPSILON = 1e-9


def join_scores_with_labels(
    scores_df: DataFrame,
    history: DataFrame,
    splits: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Join deduplicated model scores to the label, split and ``extra_cols`` of claims in ``splits``.

    Both sides are first aggregated to one row per claim. Duplicates are therefore combined before
    the shuffle and cannot fan out, and the join needs no additional shuffle.
    """
    splits_df = history.filter(col("split").isin(*splits))
    labels_df = deduplicate_claims(
        splits_df.select("claim_id", "split", "is_denied", *extra_cols)
    )
    model_scores = collect_set(struct("model_name", "score")).alias("all")
    claim_scores_df = scores_df.groupBy("claim_id").agg(model_scores)
    return claim_scores_df.join(labels_df, "claim_id").select(
        "claim_id", inline("all"), *labels_df.columns[1:]
    )


def select_top_fraction(
    scored_df: DataFrame, by: Sequence[str], capacity: float = REVIEW_CAPACITY
) -> DataFrame:
    """Return each group's top-scoring claims with their rank, exactly filling the review capacity."""
    return take_top_fraction(
        scored_df, _score_desc_order(), validate_capacity(capacity), "score_rank", by
    )


def compute_scorecards(
    scored_df: DataFrame, by: Sequence[str], capacity: float = REVIEW_CAPACITY
) -> DataFrame:
    """Compute recall, precision and lift at capacity, ROC-AUC, average precision and Brier score.

    All metrics share a single ranking. The areas are exact: tied scores form one point on each curve.
    """
    label = col("is_denied")
    ranked_df = with_running_totals(
        scored_df.select(*by, "claim_id", "score", "is_denied"),
        _score_desc_order(),
        {"flagged": lit(1), "captured": label},
        by,
    )
    within_capacity = col("flagged") <= fraction_to_row_count(
        col("flagged_total"), validate_capacity(capacity)
    )
    score_counts_df = ranked_df.groupBy(*by, "score").agg(
        count("*").alias("row_count"),
        F.sum(label).alias("denials"),
        count_if(within_capacity & (label == 1)).alias("reviewed_denials"),
        F.max("flagged").alias("flagged"),
        F.max("captured").alias("captured"),
    )

    claim_count = F.sum("row_count")
    denial_count = F.sum("denials")
    squared_errors = expr(
        "denials * pow(1 - score, 2) + (row_count - denials) * pow(score, 2)"
    )
    return score_counts_df.groupBy(*by).agg(
        claim_count.alias("claims"),
        denial_count.alias("denials"),
        *_metrics_at_capacity(
            F.sum("reviewed_denials"),
            fraction_to_row_count(claim_count, capacity),
            denial_count,
            claim_count,
        ),
        roc_auc().alias("roc_auc"),
        average_precision().alias("average_precision"),
        (F.sum(squared_errors) / claim_count).alias("brier"),
    )


def roc_auc() -> Column:
    """Aggregate per-score counts into ROC-AUC: the probability a denial outranks an accepted claim.

    Expects one row per distinct score, with its ``row_count`` and ``denials``, and the cumulative
    ``flagged`` and ``captured`` counts at or above that score.
    """
    negatives = col("row_count") - col("denials")
    concordant_pairs = F.sum(negatives * (col("captured") - col("denials") / 2))
    return try_divide(
        concordant_pairs, F.sum(negatives).cast("double") * F.sum("denials")
    )


def average_precision() -> Column:
    """Aggregate per-score counts (see ``roc_auc``) into the mean precision at each denial."""
    precision_sum = F.sum(col("captured") / col("flagged") * col("denials"))
    return zeroifnull(try_divide(precision_sum, F.sum("denials")))


def compute_capacity_curve(
    scored_df: DataFrame, by: Sequence[str], percents: Sequence[int] = range(5, 101, 5)
) -> DataFrame:
    """Compute each group's captured denials, recall, precision and lift at each capacity percentage."""
    ranked_df = with_rank(scored_df, _score_desc_order(), "place", by)
    review_count_exprs = {
        p: f"ceil({validate_capacity(p / 100)!r}D * place_total)" for p in percents
    }
    points = [
        expr(
            f"struct({percent} AS capacity_pct, max({count_expr}) AS reviewed,"
            f" count_if(is_denied = 1 AND place <= {count_expr}) AS captured)"
        )
        for percent, count_expr in review_count_exprs.items()
    ]
    totals_df = ranked_df.groupBy(*by).agg(
        count("*").alias("claims"),
        F.sum("is_denied").alias("denials"),
        array(*points).alias("points"),
    )
    count_cols = map(col, ("captured", "reviewed", "denials", "claims"))
    return totals_df.select("*", inline("points")).select(
        *by, "capacity_pct", "reviewed", "captured", *_metrics_at_capacity(*count_cols)
    )


def compute_threshold_curves(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute full precision-recall and ROC curves, with one point per group and distinct score."""
    score_counts_df = materialize(
        count_denials(scored_df, *by, col("score").alias("cutoff"))
    )
    sum_cols = {"flagged": col("row_count"), "captured": col("denials")}
    return with_running_totals(
        score_counts_df, [-col("cutoff")], sum_cols, by
    ).selectExpr(
        *by,
        "cutoff",
        "flagged",
        "captured",
        "captured / flagged AS precision_score",
        "try_divide(captured, captured_total) AS recall_score",
        "try_divide(flagged - captured, flagged_total - captured_total) AS false_positive_rate",
    )


def compute_review_thresholds(
    scored_df: DataFrame,
    by: Sequence[str],
    capacity: float = REVIEW_CAPACITY,
    score_col: str = "score",
) -> DataFrame:
    """Compute each group's ``threshold`` as the exact ``1 - capacity`` quantile of its scores."""
    quantiles = {"threshold": 1 - validate_capacity(capacity)}
    return compute_exact_quantiles(
        value_counts(scored_df, score_col, by), score_col, quantiles, by
    )


def compute_threshold_overshoot(
    scored_df: DataFrame, by: Sequence[str], capacity: float = REVIEW_CAPACITY
) -> DataFrame:
    """Return each group's threshold, its capacity in claims, and the number actually flagged."""
    score_counts_df = value_counts(scored_df, "score", by)
    thresholds_df = compute_exact_quantiles(
        score_counts_df, "score", {"threshold": 1 - validate_capacity(capacity)}, by
    )
    claim_count = F.sum("row_count")
    return (
        score_counts_df.join(as_lookup(thresholds_df), list(by))
        .groupBy(*by)
        .agg(
            claim_count.alias("claims"),
            F.max("threshold").alias("threshold"),
            fraction_to_row_count(claim_count, capacity).alias("capacity"),
            expr("sum(row_count) FILTER (WHERE score >= threshold)").alias("flagged"),
        )
    )


def classification_report(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Report per-class precision, recall and F1 of ``predicted_denial``, their means, and accuracy."""
    label = col("is_denied")
    prediction = col("predicted_denial")
    claim_count = count("*")

    def compute_class_metrics(class_label: int) -> dict[str, Column]:
        true_positives = count_if((label == class_label) & (prediction == class_label))
        actual_count = count_if(label == class_label)
        predicted_count = count_if(prediction == class_label)
        ratios = {
            "precision_score": try_divide(true_positives, predicted_count),
            "recall_score": try_divide(true_positives, actual_count),
            "f1_score": try_divide(2 * true_positives, actual_count + predicted_count),
        }
        return {name: zeroifnull(ratio) for name, ratio in ratios.items()}

    accepted_metrics = compute_class_metrics(0)
    denied_metrics = compute_class_metrics(1)

    def average_metrics(denial_weight: Column | float) -> dict[str, Column]:
        return {
            n: accepted_metrics[n] * (1 - denial_weight)
            + denied_metrics[n] * denial_weight
            for n in denied_metrics
        }

    def build_report_row(
        name: str, metrics: dict[str, Column], support: Column
    ) -> Column:
        metric_cols = (
            metric.alias(metric_name) for metric_name, metric in metrics.items()
        )
        return struct(
            lit(name).alias("report_row"), *metric_cols, support.alias("support")
        )

    report_rows = array(
        build_report_row("0", accepted_metrics, count_if(label == 0)),
        build_report_row("1", denied_metrics, count_if(label == 1)),
        build_report_row("macro avg", average_metrics(0.5), claim_count),
        build_report_row("weighted avg", average_metrics(avg(label)), claim_count),
    )
    accuracy = try_divide(count_if(label == prediction), claim_count)
    reports_df = predictions_df.groupBy(*by).agg(
        report_rows.alias("lines"), accuracy.alias("accuracy")
    )
    return reports_df.select(*by, inline("lines"), "accuracy")


def compute_tier_calibration(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare the predicted and observed denial rates in each risk tier."""
    tiers_df = scored_df.groupBy(*by, risk_tier(col("score")).alias("risk_tier")).agg(
        count("*").alias("claims"),
        F.sum("is_denied").alias("denials"),
        avg("score").alias("mean_score"),
        avg("is_denied").alias("denial_rate"),
    )
    total_denials = F.sum("denials").over(Window.partitionBy(*by))
    return tiers_df.withColumn("denial_share", try_divide("denials", total_denials))


def _score_desc_order() -> list[Column]:
    return [-col("score"), col("claim_id")]


def _metrics_at_capacity(
    captured_count: Column,
    reviewed_count: Column,
    denial_count: Column,
    claim_count: Column,
) -> list[Column]:
    precision = captured_count / reviewed_count
    return [
        (captured_count / (denial_count + ZERO_DENIALS_EPSILON)).alias("recall_at_k"),
        precision.alias("precision_at_k"),
        (precision / (denial_count / claim_count + ZERO_DENIALS_EPSILON)).alias(
            "lift_at_k"
        ),
    ]
