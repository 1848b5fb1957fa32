"""Tests for WARC processing. All pages and records, including the malformed ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import zlib

import pytest

from tallygate.llm import web_text
from tallygate.llm.warc import Message, read_warc, write_warc
from tallygate.llm.warc_derivatives import derive_files, derive_records
from tallygate.llm.web_text import parse_page
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, settings

PAGE = (
    b'<!DOCTYPE html><title>A &amp; B</title><script>var t="</p>";</script><!-- <a href="/hidden"> -->'
    b"<p title='1 > 0'>Caf\xc3\xa9\n  <b>op</b>en<br>1 < 2 <A class=x HREF='/menu?a=1&amp;b=2'>menu</A></p>"
)


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    record_id, body=PAGE, http="Content-Type: text/html", kind="response", extra=""
):
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{record_id}>\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n"
        f"WARC-Target-URI: http://example.org/{record_id}\r\n{extra}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def make_records_df(spark, records):
    return spark.createDataFrame([(record,) for record in records], "record binary")


def parse_and_verify_record(record):
    """Verify a record's framing and block digest, then return its headers and content block."""
    message = Message.parse(record)
    block = message.body[:-4]
    terminator = message.body[-4:]
    assert (len(block), terminator) == (
        int(message.by_name["content-length"]),
        b"\r\n\r\n",
    )
    assert message.by_name["warc-block-digest"] == sha1(block)
    return message.by_name, block


def test_conversion_and_metadata_records_reference_source_response(spark):
    http = "Content-Type: text/html\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2;\r\n Secure"
    source = response(1, http=http, extra=f"WARC-Payload-Digest: {sha1(PAGE)}\r\n")
    conversion, metadata = sorted(
        derive_records(make_records_df(spark, [source])).collect()
    )
    for row in (conversion, metadata):
        headers, _ = parse_and_verify_record(row.record)
        assert (headers["warc-type"], headers["warc-record-id"]) == (
            row.warc_type,
            row.record_id,
        )
        assert headers["warc-refers-to"] == row.refers_to == "<urn:test:1>"
        assert (headers["warc-target-uri"], headers["warc-date"]) == (
            "http://example.org/1",
            "2024-05-06T07:08:09Z",
        )
        assert (row.source_payload_digest, row.problem) == (sha1(PAGE), None)
    assert (
        parse_and_verify_record(conversion.record)[1].decode()
        == "A & B\nCafé open\n1 < 2 menu"
    )

    headers, block = parse_and_verify_record(metadata.record)
    payload = json.loads(block)
    assert headers["warc-concurrent-to"] == conversion.record_id != metadata.record_id
    assert list(map(tuple, payload["warc_headers"])) == Message.parse(source).headers
    assert payload["http_headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2; Secure"],
    ]
    assert (payload["title"], payload["links"]) == ("A & B", ["/menu?a=1&b=2"])


@pytest.mark.parametrize(
    ("headers", "body", "text"),
    [
        ({"content-type": "text/html; charset=ISO-8859-1"}, b"caf\xe9", "café"),
        ({}, b'<meta charset="koi8-r">\xc4\xc1', "да"),
        ({"content-type": "text/html; charset=nonsense"}, b"\xef\xbb\xbfa\xff", "a�"),
        ({"content-type": "text/plain"}, b"<b> stays", "<b> stays"),
        (
            {"transfer-encoding": "chunked"},
            b"2\r\nab\r\n3;x=y\r\ncde\r\n0\r\n\r\n",
            "abcde",
        ),
        ({"transfer-encoding": "chunked"}, b"<p>undone already", "undone already"),
        ({"content-encoding": "gzip"}, gzip.compress(b"<p>packed", mtime=0), "packed"),
        ({}, b"shown<script>never closed", "shown"),
        pytest.param(
            {}, b"<a " * 100_000, "<a " * 99_999 + "<a", id="many unclosed tags"
        ),
    ],
)
def test_extracts_page_text(headers, body, text):
    assert parse_page(headers, body).text == text


def test_rejects_decompression_bomb(monkeypatch):
    monkeypatch.setattr(web_text, "MAX_UNPACKED_BYTES", 100)
    with pytest.raises(ValueError, match="bomb"):
        parse_page({"content-encoding": "gzip"}, gzip.compress(b"a" * 101))


def test_handles_edge_case_records(spark):
    records = [
        None,
        b"junk",
        response(1, kind="request"),
        response(2, b"\x89PNG", "Content-Type: image/png"),
        *[response(3, b"")] * 2,
        response(4)[:-20],
        response(5, extra=f"WARC-Payload-Digest: {sha1(b'other')}\r\n"),
        response(6, http="Content-Encoding: gzip"),
    ]
    result_df = derive_records(
        with_conflicting_columns(make_records_df(spark, records))
    )
    expected_per_type = [("<urn:test:3>", None)] * 2 + [
        ("<urn:test:4>", "truncated"),
        ("<urn:test:5>", "payload digest differs"),
    ]
    assert_rows(
        result_df.select("warc_type", "refers_to", "problem"),
        [
            *[(None, None, "not a WARC record")] * 2,
            ("metadata", "<urn:test:2>", None),
            ("metadata", "<urn:test:6>", "damaged compressed body"),
            *(
                (warc_type, *row)
                for row in expected_per_type
                for warc_type in ("metadata", "conversion")
            ),
        ],
    )
    assert result_df.filter("refers_to = '<urn:test:3>'").distinct().count() == 2
    assert derive_records(make_records_df(spark, [])).isEmpty()


def test_records_round_trip_with_arbitrary_content(spark, tmp_path):
    records = [
        response(1, response(9)),
        response(2, bytes(range(256)) + b"\r\n\r\n\r\n\r"),
        response(3, b""),
    ]
    write_warc(make_records_df(spark, [*records, None]), str(tmp_path / "written"))
    assert_rows(
        read_warc(spark, str(tmp_path / "written")).select("record"), zip(records)
    )

    chunks = [records[0], b"junk\r\n\r\nbetween", *records[1:]]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/plain.warc").write_bytes(b"".join(chunks))
    (tmp_path / "crawl/members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, chunks))
    )
    chunks_with_offsets = [
        (sum(map(len, chunks[:i])), chunk) for i, chunk in enumerate(chunks)
    ]
    assert_rows(
        read_warc(spark, str(tmp_path / "crawl")).drop("file"), chunks_with_offsets * 2
    )


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    rng = random.Random(3)
    records = [response(i, rng.randbytes(rng.randrange(300))) for i in range(5_000)]
    records.insert(7, response(-1, b"x" * (17 << 20)))
    write_warc(make_records_df(spark, records), str(tmp_path / "written"))
    files = sorted((tmp_path / "written").glob("part-*"))
    assert all(file.name.endswith(".warc.gz") for file in files)
    members = [
        member
        for file in files
        for member in iter_gzip_members(file.read_bytes())
        if member
    ]
    assert list(map(sha1, members)) == list(map(sha1, records))
    digests_df = read_warc(spark, str(tmp_path / "written")).selectExpr("sha1(record)")
    assert_rows(digests_df, [(hashlib.sha1(record).hexdigest(),) for record in records])


def test_empty_input_round_trips(spark, tmp_path):
    write_warc(make_records_df(spark, []), str(tmp_path / "written"))
    assert read_warc(spark, str(tmp_path / "written")).isEmpty()


def test_reads_truncated_uncompressed_file_across_splits(spark, tmp_path):
    records = [
        response(i, b"\r\n" * i + response(0, bytes(range(256)))) for i in range(12)
    ]
    records[-1] = records[-1][:-30]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "101"}):
        assert [
            row.record for row in sorted(read_warc(spark, str(tmp_path)).collect())
        ] == records


def test_truncated_gzip_error_includes_file_name(spark, tmp_path):
    (tmp_path / "broken.warc.gz").write_bytes(gzip.compress(response(1))[:-40])
    with pytest.raises(Exception, match=r"FAILED_READ_FILE.*broken\.warc\.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_non_warc_content_is_returned_in_chunks(spark, tmp_path):
    invalid_content = b"no record\r\n\r\n" * 20_000
    (tmp_path / "junk.gz").write_bytes(gzip.compress(invalid_content))
    chunks = [row.record for row in sorted(read_warc(spark, str(tmp_path)).collect())]
    assert len(chunks) > 1 and b"".join(chunks) == invalid_content


def test_derive_files_end_to_end_with_large_page(spark, tmp_path):
    (tmp_path / "in.warc.gz").write_bytes(
        gzip.compress(response(1, b"<p>line" * 200_000))
    )
    derive_files(spark, str(tmp_path / "in.warc.gz"), str(tmp_path / "out"))
    (conversion_file,) = tmp_path.glob("out/warc_type=conversion/*.gz")
    assert parse_and_verify_record(gzip.decompress(conversion_file.read_bytes()))[
        1
    ] == b"\n".join([b"line"] * 200_000)
    assert read_warc(spark, str(tmp_path / "out")).count() == 2
