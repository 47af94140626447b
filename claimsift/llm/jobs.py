"""Jobs that run each corpus operator with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html) and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, arrow_udf, col, crc32, lit, size, when

from claimsift.llm import html_extraction, quality, sharding, url_filter, warc
from claimsift.llm.bpe import BytePairCodec
from claimsift.llm.decontamination import find_leaks
from claimsift.llm.language import LanguageModel
from claimsift.llm.near_duplicates import group_near_duplicates
from claimsift.llm.passages import remove_repeated_passages
from claimsift.llm.url_filter import ALLOW, BLOCK, site_rule
from claimsift.session import apply_scale_options
from claimsift.sources.outputs import OutputFolder

NUM_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
VOCABULARY_FILE = "byte_bpe_50k.json"
SITE_RULES = (
    site_rule(BLOCK, "net"),
    site_rule(ALLOW, "example.net", "/en/"),
    site_rule(BLOCK, "example.com", "/de/"),
    site_rule(ALLOW, "org", "/fr/"),
)

# Cap Arrow batches by size: the default of 10,000 documents is far too large for a Python worker.
_TEXT_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def configure_session(spark: SparkSession) -> None:
    """Set the Spark options the operators need at scale, without overriding user settings."""
    apply_scale_options(spark)
    apply_scale_options(spark, _TEXT_SPARK_CONF)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    configure_session(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def load_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec.load(spark, os.path.join(vocabulary_dir, VOCABULARY_FILE))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on the pages with article markup."""
    pages_df = read_table(spark, data_dir, "pages")
    model = html_extraction.train_extractor(
        html_extraction.label_by_landmarks(pages_df)
    )
    extracted_df = html_extraction.extract_main_text(pages_df, model)
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs_df, benchmark_df)


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and summarize each record's payload."""
    pages_df = read_table(spark, data_dir, "pages")
    manifest = warc.write_archives(pages_df, OutputFolder(spark, output_dir))
    return warc.summarize_records(warc.read_chunks(manifest)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token IDs and decoded text."""
    round_trip_df = load_codec(spark, tokenizer_dir).round_trip(
        read_table(spark, data_dir, "documents")
    )
    # Spark runs this UDF in the same Python worker as the codec, so only the digests are sent back.
    digests_udf = arrow_udf(
        _token_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    return round_trip_df.select("doc_id", digests_udf("round_trip").alias("of")).select(
        "doc_id", "of.*"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict by the longest matching site ``rule``, else by ``abuse`` rules."""
    rules = [*url_filter.sort_by_specificity(SITE_RULES), *url_filter.ABUSE_RULES]
    verdicts_df = url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"), rules
    )
    rule_col = col("rule")
    is_site_rule = rule_col.isin([rule.name for rule in SITE_RULES])
    site_rule_col = when(is_site_rule, rule_col).alias("rule")
    abuse_rule_col = when(~is_site_rule, rule_col)
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        site_rule_col,
        "verdict",
        abuse_rule_col.alias("abuse"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it fails a base rule and whether it passes all rules."""
    verdicts_df = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    base_rule_names = lit([rule.name for rule in quality.BASE_RULES])
    base_failed = arrays_overlap("failed_rules", base_rule_names).alias("base_failed")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts_df.select(
        "doc_id", *count_columns, base_failed, "kept", "failed_rules"
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to shards with equal row counts and return their shard assignments."""
    docs_df = read_table(spark, data_dir, "documents")
    output_folder = OutputFolder(spark, output_dir)
    return sharding.write_shards(
        docs_df, output_folder, SHARD_DIMENSIONS, NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's passages that occur in an earlier one, and its text without them."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    passage_count = size("passages").alias("n_passages")
    return deduplicated_df.select(
        "doc_id", passage_count, "removed_chars", "passages", "text"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` split."""
    docs_df = read_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % 5
    predictions_df = LanguageModel.fit(docs_df.filter(fold != 0)).identify(docs_df)
    held_out = fold.eqNullSafe(0).alias("held_out")
    return predictions_df.select("doc_id", held_out, "lang_pred", "score")


def _token_digests(round_trips: Iterator[pa.Array]) -> Iterator[pa.Array]:
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [sha256(text).hexdigest() for text in texts.cast(pa.binary()).to_pylist()]
        )

    for token_ids, decoded in (batch.flatten() for batch in round_trips):
        fields = {
            "n_tokens": token_ids.value_lengths().cast(pa.int64()),
            "ids_sha256": hash_texts(
                pc.binary_join(token_ids.cast(pa.list_(pa.string())), ",")
            ),
            "decoded_sha256": hash_texts(decoded),
        }
        yield pa.StructArray.from_arrays(fields.values(), fields)
