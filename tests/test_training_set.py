"""Tests for how training rows are partitioned for the learners."""

import pytest

from claimsift.operators.feature_matrix import FeatureModel
from claimsift.operators.training_set import MIN_PARTITIONS, TrainingSet
from claimsift.sources import scratch
from tests.support.rows import create_df_from_columns, create_sample_history


def test_class_balancing_preserves_partitioning_of_small_training_set(spark):
    features = [[float(n)] for n in range(200)]
    labels = [n % 2 for n in range(200)]
    training_set = TrainingSet.of(
        create_df_from_columns(spark, features=features, is_denied=labels)
    )
    original_partitions, balanced_partitions = (
        [
            [row.features[0] for row in partition]
            for partition in df.rdd.glom().collect()
        ]
        for df in (training_set.rows, training_set.balanced())
    )
    assert (
        len(balanced_partitions) == MIN_PARTITIONS
        and balanced_partitions == original_partitions
    )


@pytest.mark.parametrize("broadcast_bytes", [scratch.MAX_BROADCAST_BYTES, 0])
def test_claims_and_precomputed_features_are_partitioned_identically(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", broadcast_bytes)
    claims_df = create_sample_history(spark)
    feature_model = FeatureModel.fit(claims_df)
    from_claims_df = TrainingSet.of(claims_df, feature_model).rows
    from_features_df = TrainingSet.of(
        feature_model.examples(claims_df, ["is_denied"])
    ).rows
    assert from_claims_df.rdd.glom().collect() == from_features_df.rdd.glom().collect()
