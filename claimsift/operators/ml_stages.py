"""Spark ML stages for claim features and recall at capacity, for use in custom pipelines."""

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from claimsift.operators.feature_matrix import FeatureModel
from claimsift.operators.metrics import compute_scorecards
from claimsift.settings import DEFAULT_ROLES, REVIEW_CAPACITY, ColumnRoles
from claimsift.sources.scratch import materialize


class ClaimFeaturizer(Estimator):
    """Fits the feature model on all labelled input claims, so each fold is fitted independently."""

    def __init__(self, roles: ColumnRoles = DEFAULT_ROLES) -> None:
        super().__init__()
        self.roles = roles

    def _fit(self, dataset: DataFrame) -> "ClaimFeaturizerModel":
        return ClaimFeaturizerModel(FeatureModel.fit(dataset, self.roles))


class ClaimFeaturizerModel(Model, MLReadable, MLWritable):
    """Adds the ``features`` vector to raw claims."""

    def __init__(self, features: FeatureModel) -> None:
        super().__init__()
        self.features = features

    def _transform(self, dataset: DataFrame) -> DataFrame:
        examples_df = self.features.examples(
            dataset.withColumn("raw", struct("*")), ["raw"]
        )
        return examples_df.select(
            "raw.*", array_to_vector(col("features")).alias("features")
        )

    def write(self) -> MLWriter:
        return _FeaturizerWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _FeaturizerReader()


class RecallAtCapacity(Evaluator):
    """Evaluates recall at review capacity from ``claim_id``, ``is_denied`` and ``probability``."""

    def __init__(self, capacity: float = REVIEW_CAPACITY) -> None:
        super().__init__()
        self.capacity = capacity

    def _evaluate(self, dataset: DataFrame) -> float:
        score = vector_to_array(col("probability"))[1].alias("score")
        scored_df = materialize(
            dataset.select("claim_id", "is_denied", score).distinct()
        )
        return (
            compute_scorecards(scored_df, [], self.capacity).first().recall_at_k or 0.0
        )


class _FeaturizerWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.features.save(path)


class _FeaturizerReader(MLReader):
    def load(self, path: str) -> ClaimFeaturizerModel:
        return ClaimFeaturizerModel(FeatureModel.load(self.sparkSession, path))
