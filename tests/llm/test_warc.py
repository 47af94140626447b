"""Tests for WARC round trips, chunked reads, revisit records and corruption handling."""

import gzip
import tracemalloc
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.errors import AnalysisException

from claimsift.llm import jobs, warc
from claimsift.llm.warc_format import CorruptArchiveError, read_archive
from claimsift.sources.outputs import OutputFolder
from tests.llm.corpus import (
    create_df,
    generate_random_text,
    read_table_rows,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def get_payload_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), sha256(payload).hexdigest()


def record(payload: bytes, digest: str) -> bytes:
    """Build a synthetic WARC record, as a third-party tool might write it."""
    header = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n"
        f"WARC-Payload-Digest: {digest}\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def test_payloads_round_trip_in_chunks_with_running_digests(spark, tmp_path):
    payloads = [
        None,
        "",
        "é" * 500,
        "x" * 64,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_random_text(0, 20_000),
    ]
    pages_df = create_df(
        spark,
        [(n, f"http://h/{n}", html) for n, html in enumerate(payloads)],
        PAGE_SCHEMA,
    )
    outputs = OutputFolder(spark, str(tmp_path / "odd name %20"))
    manifest_df = warc.write_archives(
        pages_df, outputs, chunk_bytes=333, archive_bytes=500
    )
    assert manifest_df.count() > 2
    chunks = warc.read_chunks(manifest_df, chunk_bytes=64).orderBy("chunk_no").collect()

    for page_id, html in enumerate(payloads):
        page_chunks, running_digest = [
            chunk for chunk in chunks if chunk.page_id == page_id
        ], sha256()
        assert b"".join(chunk.data for chunk in page_chunks) == (html or "").encode()
        assert len({chunk.record_id for chunk in page_chunks}) == 1
        for chunk_no, chunk in enumerate(page_chunks):
            running_digest.update(chunk.data)
            assert len(chunk.data) <= 64
            assert (chunk.chunk_no, chunk.is_last) == (
                chunk_no,
                chunk is page_chunks[-1],
            )
            assert chunk.digest_so_far == running_digest.hexdigest()


def test_large_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, tmp_path, no_broadcasts
):
    large_html, small_html = "é" * 50, "x" * 99
    rows = [
        (7, "a", large_html),
        (3, None, large_html),
        (3, None, large_html),
        (None, "", large_html),
        (9, "a", large_html),
    ]
    rows += [
        (1, "http://h/ x\r\nWARC-Type: revisit", small_html),
        (2, "b", small_html),
        (4, "c", None),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, PAGE_SCHEMA), "digest", "payload", "refers_to"
    )
    manifest_df = warc.write_archives(pages_df, OutputFolder(spark, str(tmp_path)))
    records_df = warc.summarize_records(warc.read_chunks(manifest_df))

    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert Counter(map(tuple, records_df.select(*columns).collect())) == Counter(
        (
            page_id,
            *get_payload_length_and_digest(html),
            *(("revisit", 3) if page_id in (7, 9, None) else ("response", None)),
        )
        for page_id, _, html in rows
    )
    written_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert written_bytes.count(large_html.encode()) == 2
    assert written_bytes.count(b"WARC/1.1\r\n") == len(rows)


def test_ignores_orphaned_files_and_does_not_overwrite_committed_archives(
    spark, tmp_path
):
    pages_df = create_df(spark, [(1, "u", "a")], PAGE_SCHEMA)
    outputs = OutputFolder(spark, str(tmp_path))
    # Simulate a partial file left by a lost executor, using synthetic bytes.
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives" / "stray.warc.gz").write_bytes(b"\x1f\x8b")
    manifest_df = warc.write_archives(pages_df, outputs)
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(pages_df, outputs)
    assert warc.summarize_records(warc.read_chunks(manifest_df)).count() == 1


def test_empty_input_produces_no_archives(spark):
    manifest_df = warc.write_archives(
        create_df(spark, [], PAGE_SCHEMA), OutputFolder(spark)
    )
    assert (
        manifest_df.count()
        == warc.summarize_records(warc.read_chunks(manifest_df)).count()
        == 0
    )


def test_streams_large_record_with_bounded_memory(tmp_path):
    payload = bytes(64 * 1024**2)
    path = tmp_path / "huge.warc.gz"
    path.write_bytes(gzip.compress(record(payload, "sha1:OTHER"), compresslevel=1))
    tracemalloc.start()
    [last_chunk] = (
        chunk for chunk in read_archive(str(path), 65536) if chunk["is_last"]
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert last_chunk["bytes_so_far"] == len(payload)
    assert last_chunk["digest_so_far"] == sha256(payload).hexdigest()
    assert peak_bytes < 4 * 1024**2


# These corrupt archives are synthetic.
@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("cut.warc", record(b"payload", "sha1:OTHER")[:-8]),
        ("cut.warc.gz", gzip.compress(record(b"payload", "sha1:OTHER"), mtime=0)[:-12]),
        ("changed.warc", record(b"payload", "sha256:" + "0" * 64)),
        ("other.warc", b"<html>"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_raises_on_corrupt_archive(tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(CorruptArchiveError, match=name):
        list(read_archive(str(tmp_path / name), 4))


def test_job_round_trips_every_page(spark, medium_dir):
    rows = jobs.archive_round_trip(spark, medium_dir).collect()
    pages = read_table_rows(medium_dir, "pages")
    expected = [
        (page["page_id"], *get_payload_length_and_digest(page["html"]))
        for page in pages
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
