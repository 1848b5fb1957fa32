"""Derive linked metadata and plain-text conversion records from WARC response records."""

from __future__ import annotations

import json
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.llm.batches import make_arrow_udf
from tallygate.llm.warc import (
    Message,
    build_record,
    is_digest_mismatch,
    digest,
    read_warc,
    write_warc,
)
from tallygate.llm.web_text import parse_page, decode_chunked
from tallygate.sources.folders import publish

_DERIVED_SCHEMA = pa.struct(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "source_payload_digest": pa.string(),
        "block_digest": pa.string(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


def derive_records(records: DataFrame) -> DataFrame:
    """Return one row per record derived from the responses in the binary column ``record``, without a shuffle.

    Every response produces a metadata record, whose JSON contains all WARC and HTTP headers, the digests, the title
    and the links. An HTML or plain-text response, even an empty one, also produces a conversion record with its full
    text. Both reference the response by ID, target URI and date, and the metadata record references the conversion.
    IDs are deterministic, so reruns are byte-identical and duplicate responses produce duplicate rows.

    ``problem`` reports a truncated record, a digest mismatch or a body that cannot be decompressed. A null or
    non-WARC value produces a row with only ``problem`` set. A response without an ID is referenced by one generated
    from its content. Other record types and other columns are ignored.
    """
    return records.select(
        F.inline(make_arrow_udf(_derive_rows, pa.list_(_DERIVED_SCHEMA))("record"))
    )


def derive_files(spark: SparkSession, path: str, output_dir: str) -> None:
    """Atomically publish the records derived from the WARC files at ``path``, one directory per ``warc_type``."""
    derived = derive_records(read_warc(spark, path))
    publish(
        spark,
        output_dir,
        lambda staging_dir: write_warc(derived, staging_dir, "warc_type"),
    )


def _derive_rows(data: bytes | None) -> list[dict]:
    source = Message.parse(data or b"")
    warc_headers = source.by_name
    if (
        not source.first_line.startswith("WARC/")
        or not warc_headers.get("content-length", "").isdecimal()
    ):
        return [{"problem": "not a WARC record"}]
    if warc_headers.get("warc-type") != "response":
        return []

    metadata, text = _extract_metadata_and_text(source)
    target_uri = warc_headers.get("warc-target-uri")
    date = warc_headers.get("warc-date")
    source_id = warc_headers.get("warc-record-id") or _make_record_id(
        target_uri, date, metadata["block_digest"]
    )
    blocks = {"metadata": json.dumps(metadata, ensure_ascii=False)} | (
        {} if text is None else {"conversion": text}
    )
    record_ids = {
        warc_type: _make_record_id(warc_type, source_id, metadata["block_digest"])
        for warc_type in blocks
    }

    rows = []
    for warc_type, content in blocks.items():
        block = content.encode(errors="replace")
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_ids[warc_type],
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": (
                record_ids.get("conversion") if warc_type == "metadata" else None
            ),
            "WARC-Block-Digest": digest(block),
            "Content-Type": _CONTENT_TYPES[warc_type],
        }
        rows.append(
            {
                "warc_type": warc_type,
                "record_id": record_ids[warc_type],
                "refers_to": source_id,
                "target_uri": target_uri,
                "source_payload_digest": metadata["payload_digest"],
                "block_digest": headers["WARC-Block-Digest"],
                "problem": metadata["problem"],
                "record": build_record(headers, block),
            }
        )
    return rows


def _extract_metadata_and_text(source: Message) -> tuple[dict, str | None]:
    """Return a response's metadata and its extracted text, if any."""
    warc_headers = source.by_name
    block = source.body[: int(warc_headers["content-length"])]
    # A non-HTTP response has no headers of its own, so its content type comes from the WARC headers.
    response = (
        Message.parse(block)
        if block.startswith(b"HTTP/")
        else Message("", [], warc_headers, block)
    )
    problem = _detect_corruption(warc_headers, block, response.body)
    try:
        page = parse_page(response.by_name, response.body)
    except ValueError as error:
        page, problem = None, problem or str(error)
    metadata = {
        "warc_headers": source.headers,
        "http_status_line": response.first_line,
        "http_headers": response.headers,
        "block_digest": warc_headers.get("warc-block-digest") or digest(block),
        "payload_digest": warc_headers.get("warc-payload-digest")
        or digest(response.body),
        "payload_length": len(response.body),
        "problem": problem,
        "title": page.title if page else None,
        "links": page.links if page else [],
    }
    return metadata, page.text if page else None


def _detect_corruption(
    warc_headers: dict[str, str], block: bytes, payload: bytes
) -> str | None:
    if len(block) < int(warc_headers["content-length"]):
        return "truncated"
    if is_digest_mismatch(warc_headers.get("warc-block-digest"), block):
        return "block digest differs"
    # Crawlers disagree on whether the payload digest is computed before or after chunked decoding.
    expected_digest = warc_headers.get("warc-payload-digest")
    if is_digest_mismatch(expected_digest, payload) and is_digest_mismatch(
        expected_digest, decode_chunked(payload)
    ):
        return "payload digest differs"
    return None


def _make_record_id(*parts: str | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(filter(None, parts)))}>"
