"""Read and write WARC archives as a table of chunks, one row per record id and chunk number.

Payloads are streamed in chunks of bounded size, so a task reading an archive never has to hold a
large record in memory. Each chunk includes the running digest of its record's payload.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    md5,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from claimsift.llm.frames import let, materialize_lookup, stored, write_new_table
from claimsift.llm.warc_format import REVISIT, ArchiveWriter, read_archive
from claimsift.sources.filesystem import HadoopPath
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.scratch import force_shuffle_join

CHUNK_BYTES = 64 * 1024
ARCHIVE_BYTES = 1024**3
MIN_REVISIT_BYTES = 100

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "data": pa.binary(),
    }
)
_BATCH_BYTES, _BATCH_ROWS = 4 * 1024 * 1024, 4096


def write_archives(
    pages: DataFrame,
    outputs: OutputFolder,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write one WARC record per page under ``archives`` and return the file ``manifest``.

    The payload is the UTF-8 encoded ``html``, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: every row with the smallest ``page_id`` is written as a
    response record, and the rest, including null ids, as revisit records. Rows with the same id,
    URL and payload share a record id. A missing URL becomes ``about:blank``; other columns are
    ignored.

    Each task attempt writes its own files, and the manifest lists only those from committed
    attempts. A lost executor can therefore leave an orphaned file, but never a missing or duplicate
    record. Fails if the output folder already contains a manifest.
    """
    archive_dir = HadoopPath(outputs.spark, outputs.path("archives")).qualified()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
            if writer is None:
                path = f"{archive_dir}/{uuid.uuid4().hex}.warc.gz"
                writer = ArchiveWriter(path, date, compression_level)
            writer.write(chunk)
            if chunk["is_last"] and writer.size >= archive_bytes:
                yield pa.RecordBatch.from_pylist([writer.close()])
                writer = None
        if writer is not None:
            yield pa.RecordBatch.from_pylist([writer.close()])

    chunks = _split_into_chunks(_records(pages, min_revisit_bytes), chunk_bytes)
    manifest = chunks.mapInArrow(write_files, "path string, records long, bytes long")
    return write_new_table(manifest, outputs.path("manifest"))


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the files in the ``path`` column into ``CHUNK_SCHEMA`` rows, one task per file.

    An empty payload yields one empty chunk. A corrupt file or SHA-256 mismatch fails the job.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for chunk in read_archive(path, chunk_bytes):
                buffer.append(chunk)
                buffered_bytes += len(chunk["data"])
                if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)

    paths = archives.select("path")
    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    return partitioned_paths.mapInArrow(read_files, from_arrow_schema(CHUNK_SCHEMA))


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record with ``payload_bytes`` and ``payload_digest`` of its full payload.

    A revisit record takes both from the response it references, and ``refers_to`` is that
    response's page id. All three are null if the response is missing from ``chunks``.
    """
    records = stored(
        chunks.where("is_last").selectExpr(
            "record_id",
            "record_type",
            "page_id",
            "url",
            "refers_to AS response_id",
            "bytes_so_far AS payload_bytes",
            "digest_so_far AS payload_digest",
        )
    )
    is_revisit = col("record_type") == REVISIT
    payload_cols = ("payload_bytes", "payload_digest")
    responses = records.where(~is_revisit)
    lookup = responses.selectExpr(
        "record_id AS response_id", "page_id AS refers_to", *payload_cols
    )
    revisits = records.where(is_revisit).drop(*payload_cols)
    resolved = revisits.join(
        force_shuffle_join(stored(lookup.distinct())), "response_id", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def _records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select(
        col("page_id").cast("long"),
        _sanitize_header_url(
            coalesce(nullif("url", lit("")), lit("about:blank"))
        ).alias("url"),
        payload.alias("payload"),
        length(payload).alias("payload_bytes"),
        sha2(payload, 256).alias("digest"),
    ).withColumn("record_id", _record_id("digest", "url", "page_id"))

    page_id = col("page_id")
    sort_key = struct(page_id.isNull(), page_id, "record_id")
    originals = (
        records.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), count("*").alias("pages"))
        .where("pages > 1")
    )
    refers_to = when(
        ~page_id.eqNullSafe(col("original.page_id")), col("original.record_id")
    )
    joined = records.join(materialize_lookup(originals), "digest", "left")
    return joined.select(*records.columns, refers_to.alias("refers_to"))


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``payload`` into consecutive ``data`` chunks; a revisit gets one empty chunk."""
    body_bytes = when(col("refers_to").isNull(), col("payload_bytes")).otherwise(0)
    starts = sequence(lit(1), greatest(body_bytes, lit(1)), lit(chunk_bytes))
    size = least(body_bytes, lit(chunk_bytes))
    slices = let(
        col("payload"), lambda body: transform(starts, lambda n: body.substr(n, size))
    )
    chunks = records.select("*", posexplode(slices).alias("chunk_no", "data")).drop(
        "payload"
    )
    return chunks.withColumn(
        "is_last", body_bytes - col("chunk_no") * chunk_bytes <= chunk_bytes
    )


def _record_id(*columns: str) -> Column:
    """Build a deterministic name-based UUID so that record ids are stable across task retries."""
    digest = md5(to_json(struct(*columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _sanitize_header_url(url: Column) -> Column:
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return make_valid_utf8(url)
