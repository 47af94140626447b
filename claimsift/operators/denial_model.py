"""A fitted classifier bundled with everything needed to score raw claims, saved as one folder."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, struct

from claimsift.operators.attribution import Explainer
from claimsift.operators.classifiers import (
    CLASSIFIER_TYPES,
    Classifier,
    LinearClassifier,
)
from claimsift.operators.feature_matrix import FeatureModel
from claimsift.operators.review import PROBABILITY_COLUMN
from claimsift.schema import CLAIM_SCHEMA, validate_schema
from claimsift.sources.outputs import OutputFolder


@dataclass(frozen=True)
class DenialModel:
    """Lookups, encoders, feature order and classifier, so scoring needs no historical data."""

    name: str
    features: FeatureModel
    classifier: Classifier

    def score(
        self,
        claims: DataFrame,
        batch_profile: bool = True,
        column: str = PROBABILITY_COLUMN,
    ) -> DataFrame:
        """Return the claims with their predicted denial probability appended as ``column``."""
        packed_df = validate_schema(claims, CLAIM_SCHEMA, "claims").withColumn(
            "raw", struct("*")
        )
        examples = self.features.examples(packed_df, ["raw"], batch_profile)
        return self.classifier.score(examples, column).select("raw.*", column)

    def save(self, path: str) -> None:
        """Save the model under ``path``, overwriting any existing model."""
        folder = OutputFolder(self.features.spark, path)
        # Mark the model incomplete first, so a mix of old and new artifacts is never loaded.
        folder.write_document({"name": self.name, "complete": False}, "description")
        self.features.save(folder.path("features"))
        self.classifier.save(folder, self.features.names)
        type_name = type(self.classifier).__name__
        folder.write_document(
            {"name": self.name, "kind": type_name, "complete": True}, "description"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        folder = OutputFolder(spark, path)
        metadata = folder.read_document("description")
        if not metadata["complete"]:
            raise ValueError(f"saving the model at {path} was never finished")
        features = FeatureModel.load(spark, folder.path("features"))
        classifier = CLASSIFIER_TYPES[metadata["kind"]].load(folder, features.names)
        return cls(metadata["name"], features, classifier)

    def coefficients(self) -> dict[str, float]:
        """Return a linear model's coefficient for each unscaled feature."""
        return dict(zip(self.features.names, self.classifier.coefficients, strict=True))

    def explainer(self, train: DataFrame) -> Explainer:
        """Build this model's explainer. Only linear models read ``train``, for the feature means."""
        names = self.features.names
        if isinstance(self.classifier, LinearClassifier):
            means = self.features.transform(train).agg(*map(avg, names)).first()
            return Explainer.of_linear(
                self.coefficients(), self.classifier.intercept, means
            )
        return Explainer.of_trees(self.classifier.trees(self.features.spark, names))

    def tree_nodes(self) -> DataFrame:
        """Return a forest or boosted model's nodes in the schema of the ``saved_trees`` table."""
        spark = self.features.spark
        return self.classifier.trees(spark, self.features.names).nodes(spark, self.name)
