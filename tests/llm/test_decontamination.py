import hashlib
import math
import random
import re

import pytest

from tallygate import ConfigError
from tallygate.llm import queries
from tallygate.llm.decontamination import (
    OverlapRule,
    measure_contamination,
    drop_contaminated,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def make_ngrams(words, n):
    return [words[start : start + n] for start in range(max(len(words) - n + 1, 1))]


def matches_window(passage, window, rule):
    shingle_size = min(rule.shingle_words, len(window))
    expected = make_ngrams(window, shingle_size)
    actual = make_ngrams(passage, shingle_size)
    slack = len(expected) - math.ceil(round(len(expected) * rule.containment, 9))
    missing = [
        shingle
        for i, shingle in enumerate(expected)
        if shingle not in actual[max(i - slack, 0) : i + slack + 1]
    ]
    return len(missing) <= slack


def reference_contamination(text, items, rule):
    words = tokenize_words(text)
    hits = set()
    item_ids = set()
    for item_id, item in items:
        for window in filter(
            None, make_ngrams(tokenize_words(item), rule.window_words)
        ):
            for start, passage in enumerate(make_ngrams(words, len(window))):
                if matches_window(passage, window, rule):
                    hits |= set(range(start, start + len(passage)))
                    item_ids |= {item_id} - {None}
    return (
        len(words),
        len(hits),
        sorted(item_ids),
        bool(hits) and 100 * len(hits) >= rule.hit_percent * len(words),
    )


@pytest.mark.parametrize(
    "rule", [OverlapRule(6, 3, hit_percent=40), OverlapRule(8, 2, 0.7, hit_percent=40)]
)
def test_matches_reference_with_many_duplicate_shingles(cluster_like, rule):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(rng, size, 4))
        for item_id, size in enumerate([2, 3, 5, 6, 9, 14, 20])
    ]
    items += [
        (None, generate_text(rng, 4, 4)),
        (3, generate_text(rng, 6, 4)),
        items[4],
        (8, None),
        (9, "?!"),
        (10, "Alone"),
    ]
    docs = [
        (doc_id, generate_text(rng, rng.randrange(40), 4)) for doc_id in range(80)
    ] + [(80, "ALONE."), (81, items[6][1])]
    actual = measure_contamination(
        documents(cluster_like, docs), benchmark(cluster_like, items), rule
    )
    assert_rows(
        actual.drop("spans"),
        [
            (doc_id, *reference_contamination(text, items, rule))
            for doc_id, text in docs
        ],
    )


def test_repeated_shared_instruction_does_not_cause_join_explosion(any_route):
    instruction = " ".join(f"rule{i}" for i in range(40))
    items = [(item_id, f"{instruction} question{item_id}") for item_id in range(1_000)]
    items.append((1_000, "a question alone"))
    # Joining every occurrence of the instruction's 28 windows to every item would produce 140 million rows.
    docs = [
        (1, f"{instruction} gap " * 5_000),
        (2, f"{instruction} question7"),
        (3, "A question alone?"),
        (4, "none"),
    ]
    assert_rows(
        measure_contamination(
            documents(any_route, docs), benchmark(any_route, items)
        ).drop("spans"),
        [
            (1, 205_000, 200_000, list(range(1_000)), True),
            (2, 41, 41, list(range(1_000)), True),
            (3, 3, 3, [1_000], True),
            (4, 1, 0, [], False),
        ],
    )


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    docs = [
        (code, f"a{chr(code)}b")
        for code in [*range(0x101), 0x2028, 0xFFFF, 0x1F600, 0x10FFFF]
    ]
    actual = measure_contamination(
        documents(spark, docs), benchmark(spark, [(1, "a b")])
    )
    assert_rows(
        actual.drop("spans"),
        [
            (code, *reference_contamination(text, [(1, "a b")], OverlapRule()))
            for code, text in docs
        ],
    )


def test_threshold_boundaries_and_edge_case_rows(spark):
    item = " ".join(f"é{i}" for i in range(14))
    first_13_words = item.rsplit(" ", 1)[0]
    first_12_words = item.rsplit(" ", 2)[0]
    docs = [
        (1, "x " * 247 + first_13_words),
        (2, "x " * 248 + first_13_words),
        (3, first_12_words),
        (4, item.upper()),
        (5, item.replace(" ", "_,\n")),
        (6, None),
        (7, ""),
        (None, item),
        (8, "x " * 300_000 + item),
        *[(9, "clean")] * 2,
        (9, item),
    ]
    docs_df = with_conflicting_columns(documents(spark, docs))
    items_df = with_conflicting_columns(benchmark(spark, [(70, item)]))
    assert_rows(
        measure_contamination(docs_df, items_df),
        [
            (1, 260, 13, [70], [(247, 260)], True),
            (2, 261, 13, [70], [(248, 261)], False),
            (3, 12, 0, [], [], False),
            (4, 14, 0, [], [], False),
            (5, 14, 14, [70], [(0, 14)], True),
            (6, 0, 0, [], [], False),
            (7, 0, 0, [], [], False),
            (None, 14, 14, [70], [(0, 14)], True),
            (8, 300_014, 14, [70], [(300_000, 300_014)], False),
            (9, 1, 0, [], [], False),
            (9, 14, 14, [70], [(0, 14)], True),
        ],
    )
    clean = [(*docs[i], *CONFLICTING_COLUMNS) for i in (1, 2, 3, 5, 6, 8, 9, 10)]
    assert_rows(drop_contaminated(docs_df, items_df), clean)


def test_empty_tables(spark):
    assert_rows(
        measure_contamination(documents(spark, [(1, "a b")]), benchmark(spark, [])),
        [(1, 2, 0, [], [], False)],
    )
    assert measure_contamination(
        documents(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()


def test_rejects_zero_containment():
    with pytest.raises(ConfigError):
        OverlapRule(containment=0)


def test_matches_reference_on_sample_tables(spark, medium_dir):
    ngram_index = {}
    for item_id, text in read_table_rows(medium_dir, "benchmark", "item_id", "text"):
        for window in make_ngrams(tokenize_words(text), 13):
            ngram_index.setdefault(window, set()).add(str(item_id))
    expected = []
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text"):
        words = tokenize_words(text)
        starts = [
            start
            for start, passage in enumerate(make_ngrams(words, 13))
            if passage in ngram_index
        ]
        num_hits = len({start + offset for start in starts for offset in range(13)})
        item_ids = sorted(
            {
                item
                for start in starts
                for item in ngram_index[words[start : start + 13]]
            }
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                num_hits,
                len(item_ids),
                digest,
                num_hits > 0 and 20 * num_hits >= len(words),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_contamination(spark, medium_dir), expected)
