"""Corpus pipeline: language filtering, document and passage dedup, decontamination, tokenization.

Each stage takes the Spark session, the full output of the previous stage and the data directory.
Every stage except the last preserves its input columns, including any extra ones. All stages
accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, size, struct, when

from claimsift.llm.decontamination import drop_contaminated
from claimsift.llm.frames import write_new_table
from claimsift.llm.jobs import load_codec, configure_session, read_table
from claimsift.llm.language import LanguageModel, filter_by_language
from claimsift.llm.near_duplicates import drop_near_duplicates
from claimsift.llm.passages import remove_repeated_passages
from claimsift.sources.outputs import OutputFolder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and keep confidently classified documents.

    Null texts and texts with no letters are dropped. A missing label does not exclude a document.
    """
    configure_session(spark)
    return filter_by_language(docs, LanguageModel.fit(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the smallest ID in each group.

    Duplicate rows collapse to one. Texts with no words never match other texts and are kept.
    """
    configure_session(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each repeated passage from all but its earliest document and update ``n_chars``.

    Documents reduced to whitespace are dropped. Those with nothing removed are returned unchanged.
    """
    configure_session(spark)
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = col("removed_chars") == 0
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    row = when(is_unchanged, col("row")).otherwise(updated_row)
    return filtered_df.select(inline(array(row)))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the benchmark in ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. A null text yields zero tokens."""
    configure_session(spark)
    return (
        load_codec(spark)
        .encode(docs)
        .withColumn("n_tokens", size("token_ids").cast("long"))
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing each result as Parquet.

    Tables are named after their stages and written under ``output_dir``, which defaults to the
    shared folder. Existing tables are never overwritten.
    """
    outputs = OutputFolder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_new_table(stage(spark, docs, sf_dir), outputs.path(name))
    return docs
