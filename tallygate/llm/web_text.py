"""Extract the plain text, title and links from an HTTP response body."""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

# A body that decompresses to more than this is treated as a decompression bomb.
MAX_UNPACKED_BYTES = 1 << 28

# HTML elements that begin or end a line of text.
_BLOCKS = (
    "address article aside blockquote br dd div dl dt figcaption figure footer form h[1-6] header hr li main nav "
    "ol option p pre section table td th title tr ul"
).split()

# Disallow "<" anywhere inside a tag to keep matching linear on malformed HTML.
_ATTRIBUTES = r"""(?:[^<>"']++|"[^<"]*+"|'[^<']*+'|["'])*+"""
_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)(?=[\s/>]).*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_BLOCK_TAG = re.compile(rf"</?(?:{'|'.join(_BLOCKS)})(?=[\s/>]){_ATTRIBUTES}>", re.I)
_TAG = re.compile(rf"<[/!?]?[A-Za-z]{_ATTRIBUTES}>")
_TITLE = re.compile(rf"<title(?=[\s>]){_ATTRIBUTES}>([^<]*)", re.I)
_LINK = re.compile(
    r"""<a\s(?:[^<>]*?\s)?href\s*=\s*(?:"([^<"]*)"|'([^<']*)'|([^\s<>]+))""", re.I
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I)
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")


class Page(NamedTuple):
    text: str
    title: str | None
    links: list[str]


def parse_page(headers: Mapping[str, str], body: bytes) -> Page | None:
    """Parse an HTML or plain-text body, or return ``None`` for other types. The content type defaults to HTML.

    ``headers`` must have lowercase keys. Raises ``ValueError`` if the body cannot be decompressed.
    """
    content_type = headers.get("content-type", "text/html").lower()
    if "html" not in content_type and not content_type.startswith("text/plain"):
        return None
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = decode_chunked(body)
    text = _decode(
        _decompress(body, headers.get("content-encoding", "").lower()), content_type
    )
    return _parse_html(text) if "html" in content_type else Page(text, None, [])


def decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, unless the crawler has already done so."""
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        position = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if chunks else body


def _decompress(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    try:
        decompressed = zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(
            body, MAX_UNPACKED_BYTES + 1
        )
    except zlib.error as error:
        raise ValueError("damaged compressed body") from error
    if len(decompressed) > MAX_UNPACKED_BYTES:
        raise ValueError("decompression bomb")
    return decompressed


def _decode(body: bytes, content_type: str) -> str:
    """Decode with the header's charset, else one declared in the first 1024 bytes (per the HTML spec), else UTF-8."""
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    try:
        text = body.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = body.decode("utf-8", "replace")
    return text.removeprefix("\N{BYTE ORDER MARK}")


def _parse_html(source: str) -> Page:
    visible = _HIDDEN.sub("", source)
    title = _TITLE.search(visible)
    links = [
        html.unescape("".join(href_groups)) for href_groups in _LINK.findall(visible)
    ]
    lines = (_strip_markup(block) for block in _BLOCK_TAG.split(visible) if block)
    return Page(
        "\n".join(filter(None, lines)),
        _strip_markup(title[1]) if title else None,
        links,
    )


def _strip_markup(markup: str) -> str:
    return " ".join(html.unescape(_TAG.sub("", markup)).split())
