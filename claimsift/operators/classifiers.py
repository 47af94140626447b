"""Fitted classifiers that score a feature array and can be saved and loaded."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Self

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    get,
    lit,
    shiftleft,
    when,
    zeroifnull,
    zip_with,
)

from claimsift.operators.tree_shapes import Tree
from claimsift.operators.trees import TreeEnsemble, Vote
from claimsift.sources.outputs import OutputFolder

_ARTIFACT_NAME = "classifier"


class Classifier(ABC):
    """Base class for fitted classifiers. ``names`` is always the ordered list of feature names."""

    @abstractmethod
    def score(self, examples: DataFrame, column: str = "score") -> DataFrame:
        """Replace the ``features`` array column with the predicted denial probability."""

    @abstractmethod
    def save(self, folder: OutputFolder, names: Sequence[str]) -> None:
        """Write the classifier to the folder as a single artifact."""

    @classmethod
    @abstractmethod
    def load(cls, folder: OutputFolder, names: Sequence[str]) -> Self:
        """Load a classifier written by ``save``."""


@dataclass(frozen=True)
class LinearClassifier(Classifier):
    intercept: float
    coefficients: tuple[float, ...]

    def score(self, examples: DataFrame, column: str = "score") -> DataFrame:
        products = zip_with(
            "features", lit(np.array(self.coefficients)), lambda x, w: x * w
        )
        margin = aggregate(products, lit(self.intercept), lambda acc, x: acc + x)
        return examples.withColumn(column, 1 / (1 + exp(-margin))).drop("features")

    def save(self, folder: OutputFolder, names: Sequence[str]) -> None:
        weights = dict(zip(names, self.coefficients, strict=True))
        folder.write_document(
            {"intercept": self.intercept, "coefficients": weights}, _ARTIFACT_NAME
        )

    @classmethod
    def load(cls, folder: OutputFolder, names: Sequence[str]) -> Self:
        document = folder.read_document(_ARTIFACT_NAME)
        return cls(
            document["intercept"],
            tuple(document["coefficients"][name] for name in names),
        )


class TreeClassifier(Classifier):
    @abstractmethod
    def trees(self, spark: SparkSession, names: Sequence[str]) -> TreeEnsemble:
        """Return the full ensemble. No size limit applies, as executors already score with it."""


@dataclass(frozen=True)
class EnsembleClassifier(TreeClassifier):
    """A classifier whose ``ensemble`` references features by their index in the feature array."""

    vote: ClassVar[Vote]
    ensemble: TreeEnsemble

    def score(self, examples: DataFrame, column: str = "score") -> DataFrame:
        probability = self.ensemble.probability(col("features"))
        return examples.withColumn(column, probability).drop("features")

    def trees(self, spark: SparkSession, names: Sequence[str]) -> TreeEnsemble:
        return replace(self.ensemble, features=tuple(names))

    def save(self, folder: OutputFolder, names: Sequence[str]) -> None:
        folder.write_table(
            self.trees(folder.spark, names).nodes(folder.spark, _ARTIFACT_NAME),
            _ARTIFACT_NAME,
        )

    @classmethod
    def load(cls, folder: OutputFolder, names: Sequence[str]) -> Self:
        node_table = folder.spark.read.parquet(folder.path(_ARTIFACT_NAME)).toArrow()
        ensemble = TreeEnsemble.of_nodes(node_table, _ARTIFACT_NAME, cls.vote, names)
        feature_indices = np.array([*map(names.index, ensemble.features), 0])
        return cls(
            replace(ensemble, features=(), feature=feature_indices[ensemble.feature])
        )


class BoostedClassifier(EnsembleClassifier):
    vote = Vote.SUM_OF_LOG_ODDS

    @classmethod
    def of(cls, trees: Sequence[Tree], edges: np.ndarray) -> Self:
        """Build a classifier from trees that split on bins and each feature's upper bin edges."""
        shapes, values, covers = zip(*trees, strict=True)
        roots = np.cumsum([0, *map(len, values[:-1])])
        children = np.concatenate(
            [shape.children + root for shape, root in zip(shapes, roots)]
        )
        is_leaf = children[:, 0] == children[:, 1]
        feature = np.concatenate([shape.feature for shape in shapes])
        split_bin = np.concatenate([shape.cut for shape in shapes])
        threshold = np.zeros(len(split_bin))
        threshold[~is_leaf] = edges[feature[~is_leaf], split_bin[~is_leaf]]
        arrays = (
            is_leaf,
            feature,
            threshold,
            children,
            *map(np.concatenate, (covers, values)),
        )
        return cls(TreeEnsemble(cls.vote, (), roots, *arrays))


class LargeForestClassifier(EnsembleClassifier):
    vote = Vote.MEAN_PROBABILITY


@dataclass(frozen=True)
class ForestClassifier(TreeClassifier):
    model: RandomForestClassificationModel

    def score(self, examples: DataFrame, column: str = "score") -> DataFrame:
        vectors_df = examples.withColumn("features", array_to_vector(col("features")))
        probability = vector_to_array(col("probability"))[1].alias(column)
        return self.model.transform(vectors_df).select(
            *examples.drop("features").columns, probability
        )

    def trees(self, spark: SparkSession, names: Sequence[str]) -> TreeEnsemble:
        """Save the model and read its nodes back, as Spark ML only exposes them in saved form."""
        model_path = OutputFolder(spark).path("trees")
        self.model.save(model_path)
        stats = col("impurityStats")
        is_leaf = col("leftChild") < 0
        local_id = col("id")
        root_id = shiftleft(col("treeID").cast("long"), 32)
        raw_nodes_df = spark.read.parquet(f"{model_path}/data").select(
            "treeID", "nodeData.*"
        )
        nodes_df = raw_nodes_df.select(
            (root_id + local_id).alias("node_id"),
            root_id.alias("tree_id"),
            is_leaf.cast("int").alias("is_leaf"),
            get(lit(list(names)), "split.featureIndex").alias("feature"),
            zeroifnull(get("split.leftCategoriesOrThreshold", 0)).alias("threshold"),
            (root_id + when(is_leaf, local_id).otherwise(col("leftChild"))).alias(
                "left_id"
            ),
            (root_id + when(is_leaf, local_id).otherwise(col("rightChild"))).alias(
                "right_id"
            ),
            (stats[0] + stats[1]).alias("cover"),
            (stats[1] / (stats[0] + stats[1])).alias("node_value"),
        )
        return TreeEnsemble.of_nodes(
            nodes_df.toArrow(), _ARTIFACT_NAME, Vote.MEAN_PROBABILITY, names
        )

    def save(self, folder: OutputFolder, names: Sequence[str]) -> None:
        self.model.write().overwrite().save(folder.reserve(_ARTIFACT_NAME))

    @classmethod
    def load(cls, folder: OutputFolder, names: Sequence[str]) -> Self:
        return cls(RandomForestClassificationModel.load(folder.path(_ARTIFACT_NAME)))


CLASSIFIER_TYPES: dict[str, type[Classifier]] = {
    classifier_type.__name__: classifier_type
    for classifier_type in (
        LinearClassifier,
        BoostedClassifier,
        ForestClassifier,
        LargeForestClassifier,
    )
}
