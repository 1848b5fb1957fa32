"""Tests for license detection. All license notices and tags are synthetic test data; none applies to this file."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallygate.llm import queries
from tallygate.llm.license_expressions import RESTRICTION_SCORES, evaluate
from tallygate.llm.licenses import scan_licenses
from tests.llm.corpora import documents, read_table_rows, with_conflicting_columns
from tests.support import assert_rows

SPDX_TAG = "SPDX-License-Identifier:"


@pytest.mark.parametrize(
    ("given_text", "text", "kind"),
    [
        ("MIT OR GPL-3.0 AND CC-BY-NC-4.0", None, "permissive"),
        ("(MIT OR GPL-3.0) AND CC-BY-NC-4.0", None, "restricted"),
        ("MIT AND GPL-2.0+ WITH Classpath-exception-2.0", None, "weak copyleft"),
        (
            "((Apache-2.0)) or (cc0-1.0 and MIT) */",
            "Apache-2.0 OR cc0-1.0 AND MIT",
            "permissive",
        ),
        ("LGPL-2.1-or-later. And so on", "LGPL-2.1-or-later", "weak copyleft"),
        ("MIT) see below", "MIT", "permissive"),
        ("MIT\nAND GPL-3.0", "MIT", "permissive"),
        ("MITNFA AND LicenseRef-own", None, "unknown"),
    ],
)
def test_normalizes_and_classifies_expressions(given_text, text, kind):
    assert evaluate(given_text)[:2] == (text or given_text, kind)


@pytest.mark.parametrize(
    "text",
    ["", "MIT AND", "OR MIT", "(MIT", "()", "(MIT OR ISC) WITH x", "GPL WITH a WITH b"],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(ValueError):
        evaluate(text)


def joined(parts):
    (left, left_score), operator, (right, right_score) = parts
    return f"({left} {operator} {right})", (min if operator == "OR" else max)(
        left_score, right_score
    )


LICENSES = st.sampled_from(
    [
        ("CC0-1.0", 0.1),
        ("MIT", 0.2),
        ("GPL-2.0 WITH an-exception", 0.5),
        ("AGPL-3.0", 0.7),
    ]
)


@given(
    st.recursive(
        LICENSES,
        lambda trees: st.tuples(trees, st.sampled_from(["AND", "OR"]), trees).map(
            joined
        ),
    )
)
def test_expression_round_trip_preserves_restriction_score(tree):
    terms = evaluate(tree[0])
    assert RESTRICTION_SCORES[terms.kind] == tree[1]
    assert evaluate(terms.text)[:3] == terms[:3]


def test_finding_offsets_match_source_text(spark):
    text = f"é GNU Lesser General\nPublic-LICENSE; submit license, mit licenses\n// {SPDX_TAG} (MIT OR ISC)"
    (scan,) = scan_licenses(documents(spark, [(1, text)])).collect()
    assert [
        (finding.word, text[finding.start : finding.end], finding.expression)
        for finding in scan.findings
    ] == [
        (2, "Lesser General\nPublic-LICENSE", "LGPL"),
        (3, "General\nPublic-LICENSE", "GPL"),
        (10, SPDX_TAG[:-1], "MIT OR ISC"),
    ]
    assert scan.labels == ["gpl", "isc", "lgpl", "mit"]
    assert (scan.expression, scan.terms) == ("LGPL AND (MIT OR ISC)", "weak copyleft")


def test_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (None, f"{SPDX_TAG} ("),
        *[(3, "MIT License")] * 2,
        (4, "mit license " * 50_000),
    ]
    scans = scan_licenses(with_conflicting_columns(documents(spark, docs)))
    actual = scans.selectExpr(
        "doc_id", "n_words", "size(findings)", "expression", "restriction"
    )
    unidentified = [
        (1, 0, 0, None, 0.0),
        (2, 0, 0, None, 0.0),
        (None, 3, 1, "NOASSERTION", 0.8),
    ]
    assert_rows(
        actual,
        [*unidentified, *[(3, 2, 1, "MIT", 0.2)] * 2, (4, 100_000, 50_000, "MIT", 0.2)],
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_matches_reference_on_sample_tables(spark, medium_dir):
    phrases = {
        b"mit license": "mit",
        b"apache license": "apache",
        b"general public license": "gpl",
    }
    expected = []
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text"):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
        ngrams = (
            (start, b" ".join(words[start : start + size]))
            for size in (2, 3)
            for start in range(len(words))
        )
        matches = {start: phrases[ngram] for start, ngram in ngrams if ngram in phrases}
        match_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *match_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    actual = queries.license_report(spark, medium_dir).collect()
    assert_rows([row[:6] for row in actual], expected)
    assert all(
        set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        for row in actual
    )
    assert {"cc-by-nc", "proprietary", "gpl"} <= {row.labels for row in actual}
