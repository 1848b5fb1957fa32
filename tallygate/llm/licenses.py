"""Scan documents for license notices and SPDX tags in a single Aho-Corasick pass over the normalized text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping
from functools import partial, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygate.errors import ConfigError
from tallygate.llm.batches import make_arrow_udf, to_utf8_bytes
from tallygate.llm.corpus import repartition_if_small
from tallygate.llm.license_expressions import (
    RESTRICTION_SCORES,
    LicenseTerms,
    combine,
    evaluate,
    get_license_terms,
)

SPDX_TAG = "spdx license identifier"

# Maps common license notice phrases to their license expressions.
NOTICES = {
    "mit license": "MIT",
    "mit licence": "MIT",
    "permission is hereby granted free of charge": "MIT",
    "apache license": "Apache",
    "apache licence": "Apache",
    "bsd license": "BSD",
    "redistribution and use in source and binary forms": "BSD",
    "isc license": "ISC",
    "general public license": "GPL",
    "general public licence": "GPL",
    "lesser general public license": "LGPL",
    "library general public license": "LGPL",
    "affero general public license": "AGPL",
    "free documentation license": "GFDL",
    "mozilla public license": "MPL",
    "eclipse public license": "EPL",
    "cc0 1 0": "CC0-1.0",
    "cc by 3 0": "CC-BY-3.0",
    "cc by 4 0": "CC-BY-4.0",
    "cc by sa": "CC-BY-SA",
    "cc by nc": "CC-BY-NC",
    "cc by nd": "CC-BY-ND",
    "creative commons attribution": "CC-BY",
    "creative commons attribution sharealike": "CC-BY-SA",
    "creative commons attribution noncommercial": "CC-BY-NC",
    "creative commons attribution noderivatives": "CC-BY-ND",
    "free and unencumbered software released into the public domain": "Unlicense",
    "all rights reserved": "Proprietary",
}

# Words consist of digits, ASCII letters and non-ASCII characters. The table applies the same tokenization to bytes.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_TAG_SUFFIX_PATTERN = re.compile(r"[ \t]*:?")

_FINDING_SCHEMA = pa.struct(
    {
        "phrase": pa.string(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "expression": pa.string(),
    }
)
_SCAN_SCHEMA = pa.struct(
    {
        "n_words": pa.int64(),
        "findings": pa.list_(_FINDING_SCHEMA),
        "labels": pa.list_(pa.string()),
        "expression": pa.string(),
        "terms": pa.string(),
        "restriction": pa.float64(),
    }
)


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Detect the license terms declared in each row's text. The scan requires no shuffle.

    A phrase matches when its words appear consecutively, ignoring ASCII case and any ASCII punctuation or whitespace
    between them. An SPDX tag resolves to the expression that follows it, or to NOASSERTION if that is malformed.

    Returns ``doc_id``, ``n_words``, ``findings`` (each with its phrase, first word index and zero-based, half-open
    character span) and ``labels`` (the sorted license families of all findings). ``expression`` combines the findings
    with AND, excluding those nested in a longer phrase. ``terms`` is its license category and ``restriction`` is
    that category's score from 0 to 1.

    Null or empty text yields zero words, a null expression and a restriction of 0. Each input row produces one output
    row regardless of its ID. Other columns are ignored.
    """
    automaton = ahocorasick.Automaton()
    for phrase, expression in {**notices, SPDX_TAG: None}.items():
        words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
        if not words:
            raise ConfigError(f"The notice {phrase!r} has no word.")
        key = _join_padded_words(words)
        automaton.add_word(key, (len(key), len(words), phrase, expression))
    automaton.make_automaton()
    scan_result = make_arrow_udf(partial(_scan, automaton=automaton), _SCAN_SCHEMA)(
        to_utf8_bytes("text")
    )
    return (
        repartition_if_small(docs.select("doc_id", "text"))
        .select("doc_id", scan_result.alias("scan"))
        .select("doc_id", "scan.*")
    )


def _join_padded_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match. Latin-1 decoding keeps one character per byte."""
    return (b" %b " % b" ".join(words)).decode("latin-1")


def _find_phrase_matches(
    words: list[bytes], automaton: ahocorasick.Automaton
) -> Iterator[tuple[int, int, str, str | None]]:
    """Yield each match's first and last word index, phrase and expression, ordered by start, then longest first."""
    padded_text = _join_padded_words(words)
    matches = sorted(
        (end - length + 1, -word_count, *notice)
        for end, (length, word_count, *notice) in automaton.iter(padded_text)
    )
    first_word = prev_start = 0
    for start, neg_word_count, phrase, expression in matches:
        first_word = first_word + padded_text.count(" ", prev_start, start)
        prev_start = start
        yield first_word, first_word - neg_word_count - 1, phrase, expression


def _scan(content: bytes, automaton: ahocorasick.Automaton) -> tuple:
    words = content.translate(_NORMALIZATION_TABLE).split()
    matches = list(_find_phrase_matches(words, automaton))
    if not matches:
        return len(words), [], [], None, "none found", RESTRICTION_SCORES["none found"]

    text = content.decode(errors="replace")
    spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    findings = []
    labels = set()
    declared_terms = {}
    last_covered_word = -1
    for first_word, last_word, phrase, expression in matches:
        start = spans[first_word][0]
        end = spans[last_word][1]
        terms = (
            _read(expression, 0)
            if expression
            else _read(text, _TAG_SUFFIX_PATTERN.match(text, end).end())
        )
        findings.append((phrase, first_word, start, end, terms.text))
        labels |= terms.labels
        if last_word > last_covered_word:
            declared_terms[terms.text], last_covered_word = terms, last_word
    combined = reduce(partial(combine, "AND"), declared_terms.values())
    return (
        len(words),
        findings,
        sorted(labels),
        combined.text,
        combined.kind,
        RESTRICTION_SCORES[combined.kind],
    )


def _read(text: str, start: int) -> LicenseTerms:
    try:
        return evaluate(text, start)
    except ValueError:
        return get_license_terms("NOASSERTION")
