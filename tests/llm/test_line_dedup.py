import random

import pytest

from tallygate.llm import queries
from tallygate.llm.line_dedup import dedupe_lines
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows


def reference_line_dedup(docs, min_lines, min_words, longest=None):
    """Scan documents in ID order and remove previously seen runs of lines that reach ``min_lines`` or ``min_words``."""
    seen = set()
    for doc_id, text in sorted(docs):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        deleted = set()
        for start in range(len(nonblank_indices)):
            for end in range(
                start,
                min(len(nonblank_indices), start + (longest or len(nonblank_indices))),
            ):
                run = tuple(lines[i].strip() for i in nonblank_indices[start : end + 1])
                if run in seen and (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                ):
                    deleted |= set(
                        range(nonblank_indices[start], nonblank_indices[end] + 1)
                    )
                seen.add(run)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        )


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 50), (5, 7)])
def test_matches_reference_with_many_duplicate_lines(
    cluster_like, min_lines, min_words
):
    rng = random.Random(4)
    lines = ["a", " a\r", "b", "c c", "d d d", "e e e e e e e", "", "  "]
    docs = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(1, 16))))
        for doc_id in range(70)
    ]
    actual = dedupe_lines(documents(cluster_like, docs), min_lines, min_words)
    assert_rows(actual, reference_line_dedup(docs, min_lines, min_words))


def test_detects_duplicate_run_when_lines_first_occur_separately(spark):
    docs = [
        (1, "a\n1\nb\n2\nc\n3\nd"),
        (2, "x\na\nb\nc\nd"),
        (3, "y\nz\na\nb\n\nc\nd\nend"),
        (4, "a\nb\nother"),
    ]
    actual = dedupe_lines(documents(spark, docs), runs_column="runs")
    assert_rows(
        actual,
        [
            (*docs[0], []),
            (*docs[1], []),
            (3, "y\nz\nend", [(2, 7, 2, 1)]),
            (*docs[3], []),
        ],
    )


def test_edge_case_rows(spark):
    long_line = generate_text(random.Random(5), 50)
    short_line = generate_text(random.Random(6), 49)
    unchanged = [
        (1, None),
        (2, ""),
        (3, "\n\n\n\n"),
        *[(4, "a\nb\nc")] * 2,
        (5, f"{long_line}\n-\n{short_line}"),
    ]
    docs = [
        *unchanged,
        (None, "a\nb\nc\nd"),
        (6, "a\nb\nc\n "),
        (7, f"{short_line}\n{long_line}"),
        (8, "z\n" * 100_000),
    ]
    actual = dedupe_lines(
        with_conflicting_columns(documents(spark, docs)), drop_emptied=True
    )
    assert actual.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_rows(
        actual,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in [*unchanged, (None, "d"), (7, short_line), (8, "z\n")]
        ],
    )


def test_empty_table(spark):
    assert dedupe_lines(documents(spark, []), runs_column="runs").isEmpty()


def test_matches_reference_on_sample_tables(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    actual = queries.deduplicated_lines(spark, medium_dir).collect()
    assert_rows(
        [(row.doc_id, row.text) for row in actual],
        reference_line_dedup(docs, 3, 50, longest=6),
    )
    original_texts = dict(docs)
    assert all(
        (row.text != original_texts[row.doc_id]) == (row.lines_removed > 0)
        for row in actual
    )
    assert any(row.runs_removed for row in actual)
