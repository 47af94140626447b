"""Range-partitioned ranks and quantiles match a global sort, regardless of slice boundaries."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from claimsift.operators import ordering
from claimsift.sources.scratch import materialize
from tests.support.rows import create_df_from_columns


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    """Return data with a null group, a single-row group and one value in a third of all rows."""
    rng = np.random.default_rng(1)
    return pd.DataFrame(
        {
            "team": ["alone", *rng.choice(np.array(["a", "é", None]), 1199)],
            "name": [f'{n}"\\é' for n in rng.permutation(1200)],
            "value": np.where(
                rng.random(1200) < 1 / 3, 0.1, rng.normal(size=1200) * 1e3
            ),
            "amount": rng.integers(0, 9, 1200),
        }
    )


@pytest.mark.parametrize(("keys", "slices"), [(1, 9999), (40, 9999), (1, 4), (1e9, 9)])
def test_running_totals_are_independent_of_slice_boundaries(
    spark, values, monkeypatch, keys, slices
):
    monkeypatch.setattr(ordering, "KEYS_PER_SLICE", keys)
    monkeypatch.setattr(ordering, "MAX_SLICES", slices)
    order_by = [-col("value"), col("name")]
    sum_cols = {"so_far": col("amount")}
    input_df = materialize(create_df_from_columns(spark, **values))
    result_df = ordering.with_running_totals(input_df, order_by, sum_cols, ["team"])

    expected = values.sort_values(["value", "name"], ascending=[False, True]).set_index(
        "name"
    )
    amounts_by_team = expected.groupby("team", dropna=False).amount
    actual = result_df.toPandas().set_index("name").loc[expected.index]
    assert actual.so_far.tolist() == amounts_by_team.cumsum().tolist()
    assert actual.so_far_total.tolist() == amounts_by_team.transform("sum").tolist()


def test_skewed_sort_key_is_split_across_slices(spark, values, small_slices):
    order_by = [col("value"), col("name")]
    sliced_df = ordering._with_slice_totals(
        create_df_from_columns(spark, **values), order_by, {"n": lit(1)}, []
    )
    assert sliced_df.agg(F.max("n_within")).first()[0] < len(values) / 10


def test_quantile_interpolation_matches_numpy(spark, values, small_slices):
    levels = {"lowest": 0, "third": 1 / 3, "median": 0.5, "high": 0.93, "highest": 1}
    counts_df = ordering.value_counts(
        create_df_from_columns(spark, **values), "value", ["team"]
    )
    result = ordering.compute_exact_quantiles(
        counts_df, "value", levels, ["team"]
    ).collect()

    assert len(result) == 4
    for team, *quantiles in result:
        team_values = values.value[
            values.team.isna() if team is None else values.team == team
        ]
        assert quantiles == pytest.approx(
            np.quantile(team_values, list(levels.values())), rel=1e-12
        )


def test_top_fraction_row_count_rounds_up_in_double_precision(spark, small_slices):
    top_df = ordering.take_top_fraction(spark.range(100), [col("id")], 0.07, "place")
    assert sorted(top_df.collect()) == [(n, n + 1) for n in range(8)]


def test_ranks_are_correct_at_max_slices(spark, monkeypatch):
    monkeypatch.setattr(ordering, "KEYS_PER_SLICE", 1)
    ranked_df = ordering.with_rank(
        spark.range(1, 2 * ordering.MAX_SLICES), [col("id")], "place"
    )
    assert ranked_df.where("place = id").count() == 2 * ordering.MAX_SLICES - 1


@pytest.mark.parametrize("size", [2_000, 20_000])
def test_ranking_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, size):
    monkeypatch.setattr(ordering, "KEYS_PER_SLICE", 20)
    monkeypatch.setattr(ordering, "KEYS_PER_TASK", 250)
    input_df = spark.range(size).selectExpr("id", "id % 2 AS team")
    ranked_df = ordering.with_rank(input_df, [col("id")], "place", ["team"])
    actual = ranked_df.withColumn("task", spark_partition_id()).toPandas()
    assert (actual.place == actual.id // 2 + 1).all()
    assert actual.task.value_counts().max() < 1_000
