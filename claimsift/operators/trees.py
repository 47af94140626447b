"""Store tree models as node tables and use them to score a feature matrix."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, exp, lit

from claimsift.functions.vectors import take_unchecked, to_matrix
from claimsift.schema import SchemaError

# Caps the model size: it is sent to every executor, at about 50 bytes per node.
MAX_NODES = 4_000_000


class Vote(Enum):
    """How a claim's leaf values are aggregated into the model's output."""

    SUM_OF_LOG_ODDS = "sum of log-odds"
    MEAN_PROBABILITY = "mean probability"


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A model's nodes as parallel arrays, indexed by position.

    ``features`` lists the feature names used in splits, and ``feature`` indexes into it. A claim
    goes to the first of a node's ``children`` when its feature value is at most ``threshold``.
    A leaf's child pointers refer to the leaf itself.
    """

    vote: Vote
    features: tuple[str, ...]
    roots: np.ndarray
    is_leaf: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    cover: np.ndarray
    value: np.ndarray

    @classmethod
    def load(
        cls,
        nodes: DataFrame,
        name: str,
        aggregation: Vote,
        available_features: Sequence[str],
    ) -> Self:
        """Load one model from a node table, limiting the rows collected to the driver."""
        table = nodes.where(col("model_name") == name).limit(MAX_NODES + 1).toArrow()
        if not 0 < table.num_rows <= MAX_NODES:
            raise ValueError(
                f"model {name!r} must have between 1 and {MAX_NODES} stored nodes"
            )
        return cls.of_nodes(table, name, aggregation, available_features)

    @classmethod
    def of_nodes(
        cls,
        table: pa.Table,
        name: str,
        aggregation: Vote,
        available_features: Sequence[str],
    ) -> Self:
        """Build a model from its nodes, checking that all referenced nodes and features exist."""
        nodes_pdf = table.to_pandas().set_index("node_id").sort_index()
        is_leaf = nodes_pdf["is_leaf"].to_numpy() == 1
        features = sorted(set(nodes_pdf["feature"][~is_leaf]))
        if unknown := [
            feature for feature in features if feature not in available_features
        ]:
            raise SchemaError(
                f"model {name!r} needs unknown features: {', '.join(unknown)}"
            )
        roots = nodes_pdf.index.get_indexer(np.unique(nodes_pdf["tree_id"]))
        children = np.column_stack(
            [nodes_pdf.index.get_indexer(nodes_pdf[c]) for c in ("left_id", "right_id")]
        )
        children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
        if min(roots.min(), children.min()) < 0:
            raise ValueError(f"model {name!r} refers to nodes that are not stored")

        feature_index = {feature: i for i, feature in enumerate(features)}
        return cls(
            vote=aggregation,
            features=tuple(features),
            roots=roots,
            is_leaf=is_leaf,
            feature=nodes_pdf["feature"]
            .map(feature_index)
            .fillna(0)
            .to_numpy(np.int64),
            threshold=nodes_pdf["threshold"].to_numpy(),
            children=children,
            cover=nodes_pdf["cover"].to_numpy(),
            value=nodes_pdf["node_value"].to_numpy(),
        )

    def nodes(self, spark: SparkSession, name: str) -> DataFrame:
        """Return the model as a node table that ``load`` can read back."""
        num_nodes = len(self.value)
        columns = {
            "node_id": np.arange(num_nodes),
            "tree_id": self._root_of_each_node(),
            "is_leaf": self.is_leaf.astype(np.int32),
            "feature": pa.array(["", *self.features]).take(
                (self.feature + 1) * ~self.is_leaf
            ),
            "threshold": self.threshold,
            "left_id": self.children[:, 0],
            "right_id": self.children[:, 1],
            "cover": self.cover,
            "node_value": self.value,
        }
        return spark.createDataFrame(pa.table(columns)).withColumn(
            "model_name", lit(name)
        )

    def inputs(self) -> Column:
        """Return the features that the model splits on as one array column."""
        return array(*self.features).cast("array<double>")

    def probability(self, inputs: Column | None = None) -> Column:
        """Return the denial probability for each row of a feature matrix or prebuilt ``inputs``.

        Nested ``CASE`` expressions exceed the JVM's method size limit at a few thousand nodes,
        so an Arrow UDF traverses the trees a batch at a time instead.
        """

        @arrow_udf("double")
        def leaf_total(vectors: pa.Array) -> pa.Array:
            return pa.array(self._leaf_total(to_matrix(vectors)))

        total = leaf_total(self.inputs() if inputs is None else inputs)
        if self.vote is Vote.MEAN_PROBABILITY:
            return total / len(self.roots)
        return 1 / (1 + exp(-total))

    def _root_of_each_node(self) -> np.ndarray:
        root = np.arange(len(self.value))
        level = self.roots
        while len(level := level[~self.is_leaf[level]]):
            root[self.children[level]] = root[level, None]
            level = self.children[level].ravel()
        return root

    def _leaf_total(self, matrix: np.ndarray) -> np.ndarray:
        """Sum leaf values in tree order, so the same leaves give identical totals in any batch."""
        num_rows, num_features = matrix.shape
        flat_matrix = matrix.ravel()
        row_start = np.arange(num_rows) * num_features
        children = self.children.ravel()
        total = np.zeros(num_rows)
        for root in self.roots:
            node = np.full(num_rows, root)
            while not take_unchecked(self.is_leaf, node).all():
                values = take_unchecked(
                    flat_matrix, row_start + take_unchecked(self.feature, node)
                )
                node = take_unchecked(
                    children, 2 * node + (values > take_unchecked(self.threshold, node))
                )
            total += self.value[node]
        return total
