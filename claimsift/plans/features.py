"""Jobs that derive features, payer statistics and category encodings."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimsift.operators import encoding, payers, row_features
from claimsift.operators.coverage import audit_unseen_categories
from claimsift.operators.feature_matrix import FeatureModel
from claimsift.schema import CATEGORY_COLUMNS, CURRENT, HELD_OUT_SPLITS, HISTORY_SPLITS
from claimsift.settings import DEFAULT_ROLES, ColumnRoles
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.scratch import materialize
from claimsift.sources.tables import TableCatalog


def compliance_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compliance gap flags and counts for each history row."""
    return _select_added_columns(
        row_features.with_compliance_features, TableCatalog(spark, data_dir).history()
    )


def financial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost ratios, clinical intensity and high-cost flags for each history row."""
    return _select_added_columns(
        row_features.with_financial_features, TableCatalog(spark, data_dir).history()
    )


def timeliness_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-submission flags and the service month and year for each history row."""
    return _select_added_columns(
        row_features.with_timeliness_features, TableCatalog(spark, data_dir).history()
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interactions of compliance, timeliness and cost features for each history row."""
    features_df = row_features.with_basic_features(
        TableCatalog(spark, data_dir).history()
    )
    return _select_added_columns(row_features.with_interaction_features, features_df)


def payer_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate training claims per payer, with separate accepted and rejected columns."""
    return payers.summarize_outcomes(TableCatalog(spark, data_dir).train())


def train_payer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's training-set volume, amounts, requirement rates and denial rate."""
    return payers.build_labelled_profile(TableCatalog(spark, data_dir).train())


def batch_payer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payer profiles for the current batch, with denial rates from the training set."""
    tables = TableCatalog(spark, data_dir)
    return payers.build_batch_profile(tables.current(), tables.train())


def importance_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training-set denial rates by compliance gap, payer, payer type and visit type."""
    denial_counts = payers.count_denials_by_gap(TableCatalog(spark, data_dir).train())
    return payers.build_importance_table(payers.cell_rates(denial_counts))


def fit_label_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a label encoding on the training set and write it to ``label_codes``."""
    codes = encoding.label_codes(_count_train_categories(spark, data_dir))
    return OutputFolder(spark, output_dir).write_table(codes, "label_codes")


def fit_target_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a smoothed target encoding on the training set and write it to ``target_encoding``."""
    rates = encoding.target_encoding(_count_train_categories(spark, data_dir))
    return OutputFolder(spark, output_dir).write_table(rates, "target_encoding")


def encode_current_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply label and target encodings fitted on the training set to the current claims."""
    encoder = encoding.CategoryEncoder.fit(
        _count_train_categories(spark, data_dir), CATEGORY_COLUMNS
    )
    return encoder.transform(TableCatalog(spark, data_dir).current()).select(
        "claim_id",
        *map(encoding.code_column, CATEGORY_COLUMNS),
        *map(encoding.rate_column, CATEGORY_COLUMNS),
    )


def build_feature_matrix(
    spark: SparkSession, data_dir: str, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Build the feature matrix for the train, validation and test splits and the current batch.

    Current claims get the split ``current``, a null label and their own batch's payer profile.
    """
    tables = TableCatalog(spark, data_dir)
    passthrough_cols = ["claim_id", "split", "is_denied"]
    model = FeatureModel.fit(tables.train(), roles)
    history = tables.history().filter(col("split").isin(*HISTORY_SPLITS))
    current = _with_current_split(tables.current())
    return model.transform(history, passthrough_cols).union(
        model.transform(current, passthrough_cols, batch_profile=True)
    )


def unseen_category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out and current claims that get default features due to unseen categories."""
    tables = TableCatalog(spark, data_dir)
    claims = tables.history().unionByName(
        _with_current_split(tables.current()), allowMissingColumns=True
    )
    return audit_unseen_categories(claims, tables.train(), [*HELD_OUT_SPLITS, CURRENT])


def _select_added_columns(
    transform: Callable[[DataFrame], DataFrame], claims: DataFrame
) -> DataFrame:
    return transform(claims).drop(
        *(name for name in claims.columns if name != "claim_id")
    )


def _count_train_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        encoding.count_by_category(
            TableCatalog(spark, data_dir).train(), CATEGORY_COLUMNS
        )
    )


def _with_current_split(current: DataFrame) -> DataFrame:
    return current.withColumns(
        {"split": lit(CURRENT), "is_denied": lit(None).cast("int")}
    )
