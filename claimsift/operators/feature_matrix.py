"""Build the feature matrix from raw claims, using statistics fitted on the train split only."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, NumericType

from claimsift.operators import encoding, payers
from claimsift.operators.encoding import CategoryEncoder
from claimsift.operators.row_features import with_gap_flags, with_row_features
from claimsift.schema import SchemaError
from claimsift.session import run_concurrently
from claimsift.settings import DEFAULT_ROLES, ColumnRoles
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.scratch import (
    as_lookup,
    broadcast_if_small,
    fits_broadcast,
    materialize,
)

NON_FEATURE_COLUMNS = ("claim_id", "split", "is_denied", "denial_reason")

# Derived columns used in reports but excluded from models as too rare, redundant or period-specific.
UNUSED_FEATURES = (
    "cf_all4",
    "triple_risk",
    "auth_extreme_late",
    "svc_year",
    "late_60",
    "num_procedures_min_rejected",
    "num_procedures_min_accepted",
    "overutilization_risk",
    "auth_late",
    "miss_extreme_late",
)


@dataclass(frozen=True)
class FeatureModel:
    """Lookup tables and encoders fitted on the train split, plus the ordered feature names.

    Each lookup is broadcast if its measured size allows, so ``transform`` normally scans the claims
    once without a shuffle. No claim is dropped: features with no match in train default to 0.
    """

    payer_statistics: DataFrame
    cell_rates: DataFrame
    encoder: CategoryEncoder
    names: tuple[str, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> Self:
        """Fit on labelled claims in two aggregation passes."""
        spark = train_df.sparkSession

        def fit_payer_stats() -> tuple[DataFrame, tuple[str, ...]]:
            payer_stats = as_lookup(payers.payer_statistics(train_df))
            return payer_stats, _feature_order(train_df, payer_stats, roles)

        def fit_denial_rates() -> list:
            counts_df = materialize(
                payers.count_denials_by_gap(train_df, roles.categorical)
            )
            category_counts = encoding.roll_up_categories(counts_df, roles.categorical)
            return run_concurrently(
                spark,
                [
                    lambda: as_lookup(payers.cell_rates(counts_df)),
                    lambda: CategoryEncoder.fit(category_counts, roles.categorical),
                ],
            )

        (payer_stats, feature_names), (cell_rates, encoder) = run_concurrently(
            spark, [fit_payer_stats, fit_denial_rates]
        )
        return cls(payer_stats, cell_rates, encoder, feature_names)

    @property
    def spark(self) -> SparkSession:
        return self.cell_rates.sparkSession

    @cached_property
    def keeps_partitions(self) -> bool:
        """Whether every lookup is broadcast, in which case ``transform`` preserves partitioning."""
        lookups = (
            self.payer_statistics,
            self.cell_rates,
            *self.encoder.lookups.values(),
        )
        return all(
            run_concurrently(
                self.spark, [partial(fits_broadcast, df) for df in lookups]
            )
        )

    def inputs(self, claims: DataFrame) -> list[str]:
        """Return the columns of ``claims`` that can be used as feature inputs."""
        return [name for name in claims.columns if name not in NON_FEATURE_COLUMNS]

    def transform(
        self,
        claims: DataFrame,
        keep: Sequence[str] = ("claim_id",),
        batch_profile: bool = False,
    ) -> DataFrame:
        """Return each claim's ``keep`` columns, followed by its features as non-null doubles.

        With ``batch_profile``, payer volume, prices and requirements are computed from ``claims``
        instead of the train split, so a claim's features depend on the rest of its batch.
        """
        payer_stats = (
            self._statistics_within(claims) if batch_profile else self.payer_statistics
        )
        # Join first, while the rows are still narrow.
        df = self.encoder.transform(claims)
        df = payers.with_importances(with_gap_flags(df), self.cell_rates)
        df = with_row_features(df.join(payer_stats, "payer_id", "left"))
        available_cols = set(df.columns)
        feature_exprs = [
            (
                f"coalesce(nanvl(double(`{name}`), 0D), 0D) AS `{name}`"
                if name in available_cols
                else f"0D AS `{name}`"
            )
            for name in self.names
        ]
        return df.selectExpr(*keep, *feature_exprs)

    def examples(
        self,
        claims: DataFrame,
        keep: Sequence[str] = ("claim_id",),
        batch_profile: bool = False,
    ) -> DataFrame:
        """Apply ``transform`` and assemble the features, in order, into a ``features`` array."""
        features_df = self.transform(claims, keep, batch_profile)
        return features_df.selectExpr(
            *keep, f"array(`{'`, `'.join(self.names)}`) AS features"
        )

    def of_known_payers(self, claims: DataFrame) -> DataFrame:
        """Filter to claims whose payer was seen in training, to avoid scoring unseen payers."""
        return claims.join(self.payer_statistics, "payer_id", "left_semi").select(
            claims.columns
        )

    def save(self, path: str) -> None:
        folder = OutputFolder(self.spark, path)
        folder.write_tables(
            {
                "payer_statistics": lambda: self.payer_statistics,
                "cell_rates": lambda: self.cell_rates,
                "encodings": lambda: self.encoder.table,
            }
        )
        metadata = {
            "global_rate": self.encoder.global_rate,
            "categorical": list(self.encoder.lookups),
            "features": self.names,
        }
        folder.write_document(metadata, "description")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        folder = OutputFolder(spark, path)

        def read_lookup(name: str) -> DataFrame:
            return broadcast_if_small(spark.read.parquet(folder.path(name)))

        metadata = folder.read_document("description")
        categorical_cols = metadata["categorical"]
        feature_names = tuple(metadata["features"])
        encoder = CategoryEncoder.of(
            read_lookup("encodings"), metadata["global_rate"], categorical_cols
        )
        return cls(
            read_lookup("payer_statistics"),
            read_lookup("cell_rates"),
            encoder,
            feature_names,
        )

    def _statistics_within(self, batch_df: DataFrame) -> DataFrame:
        batch_stats = payers.build_unlabelled_profile(batch_df)
        train_stats = self.payer_statistics.drop(
            *(c for c in batch_stats.columns if c != "payer_id")
        )
        return as_lookup(batch_stats.join(train_stats, "payer_id", "left"))


class PrecomputedFeatures:
    """Pass-through replacement for ``FeatureModel`` when rows already have a ``features`` array."""

    keeps_partitions = True

    def inputs(self, df: DataFrame) -> list[str]:
        return ["features"]

    def examples(self, df: DataFrame, keep: Sequence[str] = ("claim_id",)) -> DataFrame:
        return df.select(*keep, "features")


# A raw claim is much smaller than its feature vector, so operators that receive claims and a feature
# model shuffle and store the raw claims, and compute the features on read.
FeatureSource = FeatureModel | PrecomputedFeatures
PRECOMPUTED_FEATURES = PrecomputedFeatures()


def _feature_order(
    train_df: DataFrame, payer_stats: DataFrame, roles: ColumnRoles
) -> tuple[str, ...]:
    """Return the feature names in model order.

    Input columns come first, then the outcome summary, row features, payer profile, importances
    and target encodings.
    """
    excluded_cols = {*NON_FEATURE_COLUMNS, *UNUSED_FEATURES, *roles.excluded}
    input_fields = [
        field for field in train_df.schema if field.name not in excluded_cols
    ]
    for field in input_fields:
        is_numeric = isinstance(field.dataType, NumericType | BooleanType)
        if not is_numeric and field.name not in roles.categorical:
            raise SchemaError(
                f"{field.name} is not a number: list it as categorical or excluded"
            )
    feature_names = [
        *(
            encoding.code_column(f.name) if f.name in roles.categorical else f.name
            for f in input_fields
        ),
        *(
            c
            for c in payer_stats.columns
            if c not in ("payer_id", *payers.PROFILE_COLUMNS)
        ),
        *(c for c in with_row_features(train_df).columns if c not in train_df.columns),
        *payers.PROFILE_COLUMNS,
        *payers.IMPORTANCE_COLUMNS,
        *map(encoding.rate_column, roles.categorical),
    ]
    return tuple(name for name in feature_names if name not in excluded_cols)
