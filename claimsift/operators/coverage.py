"""Count claims that fall back to default features because their categories are unseen in training."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit

from claimsift.operators import payers
from claimsift.operators.row_features import with_gap_flags
from claimsift.operators.tallies import unpivot_columns, fill_missing_keys
from claimsift.schema import CATEGORY_COLUMNS
from claimsift.sources.scratch import as_lookup, materialize

UNSEEN_COUNT_COLUMNS = {
    "payer_id": "unseen_payer",
    "payer_type": "unseen_payer_type",
    "visit_type": "unseen_visit_type",
}


def audit_unseen_categories(
    claims: DataFrame, train: DataFrame, splits: Sequence[str]
) -> DataFrame:
    """Count each split's rows with an unseen category, a null category or missing importances."""
    denial_counts = materialize(payers.count_denials_by_gap(train))
    seen_df = as_lookup(
        unpivot_columns(
            denial_counts, CATEGORY_COLUMNS, "column", "value", []
        ).distinct()
    )

    df = with_gap_flags(claims.filter(col("split").isin(*splits)))
    df = payers.with_importances(df, as_lookup(payers.cell_rates(denial_counts)))
    conditions = {"row_count": lit(True)}
    for name, count_col in UNSEEN_COUNT_COLUMNS.items():
        lookup_df = seen_df.filter(col("column") == name).select(
            col("value").alias(f"seen_{name}")
        )
        df = df.join(lookup_df, col(name) == col(f"seen_{name}"), "left")
        conditions[count_col] = isnotnull(name) & isnull(f"seen_{name}")
    conditions["null_category"] = reduce(or_, map(isnull, CATEGORY_COLUMNS))
    conditions["no_importances"] = isnull(payers.IMPORTANCE_COLUMNS[0])

    counts = df.groupBy("split").agg(
        *(count_if(c).alias(n) for n, c in conditions.items())
    )
    return fill_missing_keys(counts, "split", splits, zeros=list(conditions))
