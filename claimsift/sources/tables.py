"""Readers for the input tables in a data folder, with schema validation on read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from claimsift import schema
from claimsift.session import apply_scale_options


@dataclass(frozen=True)
class TableCatalog:
    """Reads tables from a folder containing one ``<name>.parquet`` file or directory per table.

    Every job starts here, so this class also applies the scale options to user-supplied sessions.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_scale_options(self.spark)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def history(self) -> DataFrame:
        """Read decided claims with their split, label and optional denial reason.

        Rows with the same claim ID are duplicates.
        """
        return self._read("claims_history", schema.LABELLED_SCHEMA)

    def train(self) -> DataFrame:
        """Read the training split of the history, used to fit statistics and models."""
        return self.history().filter(col("split") == schema.TRAIN)

    def current(self) -> DataFrame:
        """Read the batch of new claims to score, one row per claim."""
        return self._read("current_claims", schema.CLAIM_SCHEMA)

    def scores(self) -> DataFrame:
        """Read logged denial probabilities. Rows with the same claim and model are duplicates."""
        return self._read("model_scores", schema.SCORE_SCHEMA)

    def delivered_lines(self) -> DataFrame:
        """Read the raw, numbered lines of delivered CSV files."""
        return self._read("claim_csv_lines", schema.LINE_SCHEMA)

    def feed(self) -> DataFrame:
        """Read the change feed. Each row is a full version of a new or corrected claim."""
        return self._read("claim_feed", schema.FEED_SCHEMA)

    def decisions(self) -> DataFrame:
        """Read payer decisions and appeals. A null label means that the outcome is pending."""
        return self._read("claim_decisions", schema.DECISION_SCHEMA)

    def tree_nodes(self) -> DataFrame:
        """Read saved tree models, one row per node."""
        return self._read("saved_trees", schema.TREE_SCHEMA)

    def _read(self, name: str, expected_schema: StructType) -> DataFrame:
        return schema.validate_schema(
            self.spark.read.parquet(self.path(name)), expected_schema, name
        )
