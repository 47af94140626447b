"""Jobs that ingest delivered CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from claimsift.schema import LINE_SCHEMA
from claimsift.sources import claim_files
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.scratch import (
    materialize_as_parquet,
    repartition_for_parallelism,
)
from claimsift.sources.tables import TableCatalog

# Target table for the valid rows from each delivery folder.
TARGET_TABLES = {
    "history": "claims_history.parquet",
    "current": "current_claims.parquet",
}


def load_claim_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the delivered CSV lines and ingest them with ``ingest_lines``."""
    return ingest_lines(
        TableCatalog(spark, data_dir).delivered_lines(), OutputFolder(spark, output_dir)
    )


def infer_claim_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from its values to detect senders that violate the schema."""
    lines = TableCatalog(spark, data_dir).delivered_lines()
    return claim_files.infer_column_types(
        repartition_for_parallelism(lines), claim_files.extract_file_headers(lines)
    )


def ingest_lines(lines: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Write the output tables and return every data line with its typed values or validation error.

    Valid rows are written to the history and current batch tables, so the output folder can serve
    as another job's ``data_dir``. Invalid rows go to ``quarantine``, and header validation results
    go to ``header_check``.
    """
    headers = claim_files.extract_file_headers(lines)
    is_valid = col("problem").isNull()
    typed_df = claim_files.parse_claims(repartition_for_parallelism(lines), headers)
    parsed_df = materialize_as_parquet(
        typed_df.withColumn("raw_line", when(~is_valid, col("raw_line")))
    )

    def select_valid_rows(folder: str) -> DataFrame:
        valid_df = parsed_df.filter(
            is_valid & col("file_name").startswith(f"{folder}/")
        )
        return valid_df.select(*claim_files.DELIVERY_FOLDERS[folder])

    outputs.write_tables(
        {
            **{
                table: partial(select_valid_rows, folder)
                for folder, table in TARGET_TABLES.items()
            },
            "quarantine": lambda: parsed_df.filter(~is_valid).select(
                *LINE_SCHEMA.names, "problem"
            ),
            "header_check": lambda: claim_files.check_headers(lines, headers),
        }
    )
    return parsed_df.drop("raw_line")
