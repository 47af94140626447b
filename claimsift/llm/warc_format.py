"""Streaming reader and writer for WARC 1.1 files with one gzip member per record."""

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

from pyarrow import fs

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_LINE_BYTES = 16 * 1024 * 1024


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, malformed, or has a payload digest mismatch."""


class ArchiveWriter:
    """Write records from their ordered chunks, holding at most one chunk in memory."""

    def __init__(self, path: str, date: str, compression_level: int) -> None:
        filesystem, fs_path = _resolve_filesystem(path)
        filesystem.create_dir(fs_path.rpartition("/")[0])
        self._file = filesystem.open_output_stream(
            fs_path, compression=None, buffer_size=1 << 20
        )
        self._path = path
        self._date = date
        self._level = compression_level
        self._member = None
        self._records = 0
        self.size = 0

    def write(self, chunk: Mapping[str, Any]) -> None:
        if chunk["chunk_no"] == 0:
            self._member = zlib.compressobj(self._level, wbits=_GZIP_WBITS)
            self.size += self._file.write(
                self._member.compress(_build_record_header(chunk, self._date))
            )
        self.size += self._file.write(self._member.compress(chunk["data"]))
        if chunk["is_last"]:
            trailer = self._member.compress(b"\r\n\r\n") + self._member.flush()
            self.size += self._file.write(trailer)
            self._records += 1

    def close(self) -> dict[str, Any]:
        """Close the file and return its manifest entry."""
        self._file.close()
        return {"path": self._path, "records": self._records, "bytes": self.size}


def read_archive(path: str, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    """Yield the payload chunks of every record in an uncompressed or gzipped archive, in order."""
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_stream(fs_path, compression=None) as file:
        stream = (
            gzip.GzipFile(fileobj=file)
            if path.endswith(".gz")
            else io.BufferedReader(file)
        )
        try:
            while line := stream.readline(_MAX_LINE_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record(stream, chunk_bytes)
                elif line.strip():
                    raise ValueError(f"expected a record, found {line[:40]!r}")
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"{path}: {error!r}") from error


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    headers, _ = _read_header_fields(stream, _MAX_LINE_BYTES)
    length = int(headers["content-length"])
    if headers.get("content-type", "").startswith("application/http"):
        length -= _read_header_fields(stream, min(length, _MAX_LINE_BYTES))[1]
    record = {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
    }
    algorithm, _, expected = headers.get("warc-payload-digest", "").partition(":")
    verifiable = (
        record["record_type"] != REVISIT
        and algorithm == "sha256"
        and len(expected) == 64
    )

    digest = hashlib.sha256()
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        stop = min(start + chunk_bytes, length)
        data = stream.read(stop - start)
        if len(data) < stop - start:
            raise EOFError(f"record {record['record_id']} is cut short")
        digest.update(data)
        if stop == length and verifiable and digest.hexdigest() != expected.lower():
            raise ValueError(f"record {record['record_id']} does not fit its digest")
        yield record | {
            "chunk_no": chunk_no,
            "is_last": stop == length,
            "bytes_so_far": stop,
            "digest_so_far": digest.hexdigest(),
            "data": data,
        }


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Read headers up to a blank line; return them keyed by lowercase name, and the bytes read."""
    headers, bytes_read = {}, 0
    while True:
        line = stream.readline(max_bytes - bytes_read)
        bytes_read += len(line)
        if not line.strip():
            return headers, bytes_read
        name, _, value = line.decode(errors="replace").partition(":")
        headers[name.lower()] = value.strip(" \t\r\n")


def _build_record_header(record: Mapping[str, Any], date: str) -> bytes:
    http_header = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {record['payload_bytes']}\r\n\r\n"
    )
    is_revisit = record["refers_to"] is not None
    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": record["url"],
        "WARC-Payload-Digest": f"sha256:{record['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record["refers_to"],
        "Page-ID": record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header)
        + (0 if is_revisit else record["payload_bytes"]),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n{http_header}".encode()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path, which is not URL-encoded, to an Arrow filesystem and path."""
    scheme, _, rest = path.partition(":")
    if path.startswith("/") or scheme == "file":
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)
