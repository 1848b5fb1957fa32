"""Parse and build binary WARC records (ISO 28500), and read and write WARC files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.columns import with_columns_no_pushdown
from tallygate.llm.batches import make_arrow_udf
from tallygate.sources.folders import change_suffixes

# Terminates both a record's header and the record itself.
BLANK_LINE = b"\r\n\r\n"

_VERSION_PREFIX = b"WARC/1."
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE
)
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")
_RECORD_BATCH_SIZE = 256
_MALFORMED_CHUNK_BYTES = 1 << 16
# A gzip member ends with its uncompressed size, whose last byte is zero for sizes below 16 MiB.
_GZIP_MEMBER_END = b"\0"


class Message(NamedTuple):
    """A WARC record or an HTTP message."""

    first_line: str
    headers: list[tuple[str, str]]
    by_name: dict[str, str]
    """The first value of each header, keyed by lowercase name."""
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        separator = _HEADER_END_PATTERN.search(data)
        first_line, *lines = _FOLDED_LINE_PATTERN.sub(
            " ", data[: separator.start()].decode(errors="replace")
        ).split("\n")
        headers = [
            (name.strip(), value.strip())
            for name, _, value in (line.partition(":") for line in lines)
        ]
        by_name = {name.lower(): value for name, value in reversed(headers)}
        return cls(first_line.strip(), headers, by_name, data[separator.end() :])


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def is_digest_mismatch(declared_digest: str | None, data: bytes) -> bool:
    """Return whether a base32 or hex digest fails to match ``data``. False for None or an unknown algorithm."""
    algorithm, _, value = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual_digest = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") not in (
        actual_digest.hex(),
        base64.b32encode(actual_digest).decode().lower().rstrip("="),
    )


def build_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Build a record with the non-null headers plus Content-Length. Line breaks in values are percent-encoded."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return b"".join(
        (
            f"{header_text}\r\nContent-Length: {len(block)}".encode(),
            BLANK_LINE,
            block,
            BLANK_LINE,
        )
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.gz`` and ``.warc`` files at ``path`` into rows of ``file``, uncompressed ``offset`` and ``record``.

    Each file streams through one task and can be of any size; only uncompressed files are shuffled. Records are split
    by their declared length, so payloads can contain arbitrary bytes. Malformed sections become separate rows, but a
    file that cannot be fully decompressed fails the read with an error that names the file.
    """
    gzip_chunks = _read_chunks(spark, path, "*.gz", BLANK_LINE).withColumn(
        "size", F.lit(None)
    )
    # Spark splits uncompressed files across tasks. A single-byte separator keeps the split boundaries unambiguous.
    plain_chunks = _read_chunks(spark, path, "*.warc", b"\n").withColumn(
        "piece_no", F.monotonically_increasing_id()
    )
    sorted_chunks = (
        plain_chunks.repartition("file")
        .sortWithinPartitions("file", "split", "piece_no")
        .drop("piece_no")
    )
    chunks = gzip_chunks.unionByName(sorted_chunks).select("file", "size", "piece")
    return chunks.mapInArrow(
        _parse_record_batches, "file string, offset bigint, record binary"
    )


def write_warc(records: DataFrame, path: str, *partition_by: str) -> None:
    """Write the non-null values of ``record`` to a new directory of ``.warc.gz`` files.

    Each record is a separate gzip member, as the standard recommends, so other tools can index and seek to it.
    """
    gzip_member = make_arrow_udf(_gzip_without_last_byte, pa.binary())("record")
    compressed_records = with_columns_no_pushdown(
        records.select(*partition_by, "record"), member=gzip_member
    )
    lines = compressed_records.filter("member IS NOT NULL").select(
        *partition_by, F.col("member").cast("string")
    )
    lines.write.partitionBy(*partition_by).text(
        path, compression="none", lineSep=_GZIP_MEMBER_END.decode()
    )
    change_suffixes(records.sparkSession, path, ".txt", ".warc.gz")


def _gzip_without_last_byte(record: bytes | None) -> bytes | None:
    """Gzip a record and drop the trailing zero byte, which the text writer adds back as the line separator.

    If the record is so large that the last byte is not zero, an empty gzip member is appended first.
    """
    if record is None:
        return None
    gzip_member = gzip.compress(record, compresslevel=1, mtime=0)
    if not gzip_member.endswith(_GZIP_MEMBER_END):
        gzip_member += gzip.compress(b"", mtime=0)
    return gzip_member.removesuffix(_GZIP_MEMBER_END)


def _read_chunks(
    spark: SparkSession, path: str, glob_pattern: str, separator: bytes
) -> DataFrame:
    """Read files as byte chunks ending in ``separator``, which is appended to a file's last chunk if missing."""
    return spark.read.text(
        path, lineSep=separator.decode(), pathGlobFilter=glob_pattern
    ).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.concat(F.col("value").cast("binary"), F.lit(separator)).alias("piece"),
    )


def _parse_record_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Parse each file's chunks into records, truncating at the uncompressed file size when it is known."""
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for (file, file_size), file_rows in groupby(rows, itemgetter(0, 1)):
        records = _split_records(map(itemgetter(2), file_rows), file_size)
        while batch_records := list(islice(records, _RECORD_BATCH_SIZE)):
            offsets, values = zip(*batch_records)
            yield pa.record_batch(
                {
                    "file": [file] * len(batch_records),
                    "offset": offsets,
                    "record": values,
                }
            )


def _split_records(
    chunks: Iterable[bytes], file_size: int | None
) -> Iterator[tuple[int, bytes]]:
    buffer, offset = bytearray(), 0
    for chunk in chunks:
        buffer += (
            chunk if file_size is None else chunk[: file_size - offset - len(buffer)]
        )
        while 0 < (length := _next_record_length(buffer)) <= len(buffer):
            if not (record := bytes(buffer[:length])).isspace():
                yield offset, record
            del buffer[:length]
            offset += length
    if buffer.strip():
        yield offset, bytes(buffer)


def _next_record_length(data: bytearray) -> int:
    """Return the length of the record or malformed section at the start of ``data``, or -1 if more data is needed."""
    if not data.startswith(_VERSION_PREFIX):
        record_start = data.find(_VERSION_PREFIX)
        return (
            len(data)
            if record_start < 0 and len(data) > _MALFORMED_CHUNK_BYTES
            else record_start
        )
    header_end = data.find(BLANK_LINE)
    if header_end < 0:
        return -1
    length_match = _CONTENT_LENGTH_PATTERN.search(data[:header_end])
    return (
        header_end + int(length_match[1]) + 2 * len(BLANK_LINE)
        if length_match
        else data.find(_VERSION_PREFIX, header_end)
    )
