"""Test tree scores and Shapley values against brute-force traversal and subset enumeration."""

from itertools import count

import numpy as np
import pandas as pd
import pytest

from claimsift.operators.attribution import Explainer, top_risk_features
from claimsift.operators.trees import TreeEnsemble, Vote
from claimsift.schema import TREE_SCHEMA, SchemaError
from tests.support import brute_force
from tests.support.compare import read_parquet
from tests.support.rows import create_df_from_columns, create_df

FEATURES = ["a", "b", "c", "d", "e", "f"]


def generate_random_trees(depths: list[int]) -> dict[int, dict]:
    """Generate trees whose paths can split on a feature repeatedly, even contradictorily."""
    rng = np.random.default_rng(4)
    node_ids = count(1)
    nodes = {}

    def build_subtree(depth: int, cover: float, root_id: int | None = None) -> int:
        node_id = next(node_ids)
        node = {
            "node_id": node_id,
            "tree_id": root_id or node_id,
            "model_name": "m",
            "cover": cover,
        }
        nodes[node_id] = node | {"is_leaf": 1, "feature": "", "threshold": 0.0}
        nodes[node_id] |= {
            "left_id": node_id,
            "right_id": node_id,
            "node_value": rng.normal(),
        }
        if depth and (root_id is None or rng.random() < 0.8):
            left_cover = cover * rng.uniform(0.001, 0.999)
            nodes[node_id] |= {
                "is_leaf": 0,
                "feature": str(rng.choice(FEATURES)),
                "threshold": float(rng.integers(0, 3)),
                "left_id": build_subtree(depth - 1, left_cover, root_id or node_id),
                "right_id": build_subtree(
                    depth - 1, cover - left_cover, root_id or node_id
                ),
            }
        return node_id

    for depth in depths:
        build_subtree(depth, 100.0)
    return nodes


def read_model_nodes(data_dir: str, model_name: str) -> dict[int, dict]:
    nodes = read_parquet(f"{data_dir}/saved_trees.parquet")
    return {node["node_id"]: node for node in nodes if node["model_name"] == model_name}


@pytest.mark.parametrize("depths", [[0], [0, 1, 4, 9]])
def test_shapley_values_match_brute_force_on_random_trees(spark, depths):
    nodes = generate_random_trees(depths)
    nodes_df = create_df(spark, list(nodes.values()), TREE_SCHEMA)
    model = TreeEnsemble.load(nodes_df, "m", Vote.MEAN_PROBABILITY, FEATURES)
    values = np.random.default_rng(5).integers(0, 4, (len(FEATURES), 30)).astype(float)
    features_df = create_df_from_columns(
        spark, **dict(zip(FEATURES, values, strict=True))
    )
    explainer = Explainer.of_trees(model)
    result_df = explainer.attribute(
        features_df.withColumn("p", model.probability()), [*FEATURES, "p"]
    )

    def compute_expected_output(known_features: dict) -> float:
        root_ids = {node["tree_id"] for node in nodes.values()}
        return np.mean(
            [
                brute_force.compute_expected_tree_output(nodes, root_id, known_features)
                for root_id in root_ids
            ]
        )

    assert explainer.base_value == pytest.approx(compute_expected_output({}))
    for row in result_df.collect():
        shapley_sums = brute_force.compute_shapley_values(nodes, row.asDict())
        expected = {name: value / len(depths) for name, value in shapley_sums.items()}
        assert dict(zip(row.feature, row.attribution)) == pytest.approx(
            expected, abs=1e-12
        )
        assert row.p == pytest.approx(compute_expected_output(row.asDict()))


def test_load_rejects_invalid_ensemble(spark):
    nodes_df = create_df(spark, list(generate_random_trees([2]).values()), TREE_SCHEMA)
    aggregation = Vote.SUM_OF_LOG_ODDS
    with pytest.raises(SchemaError, match="unknown features"):
        TreeEnsemble.load(nodes_df, "m", aggregation, ["z"])
    with pytest.raises(ValueError, match="not stored"):
        TreeEnsemble.load(nodes_df.where("node_id != 2"), "m", aggregation, FEATURES)
    with pytest.raises(ValueError, match="between 1 and"):
        TreeEnsemble.load(nodes_df, "other", aggregation, FEATURES)


def test_top_risk_features_breaks_near_ties_by_name_and_drops_negligible_attributions(
    spark,
):
    attributions_df = create_df_from_columns(
        spark,
        feature=[["b", "a", "c", "d"]],
        feature_value=[[0.0] * 4],
        attribution=[[0.5 + 1e-13, 0.5, 1e-10, -1.0]],
    )
    assert [row[:2] for row in top_risk_features(attributions_df).collect()] == [
        (1, "a"),
        (2, "b"),
    ]
