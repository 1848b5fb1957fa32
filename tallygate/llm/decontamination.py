"""Benchmark decontamination using a prefix-filtered set similarity join and only built-in Spark functions.

Benchmark items are split into sliding windows, each represented as a set of word shingles with their offsets. A
passage of the same length matches a window if at most ``slack`` shingles are missing, where each shingle may be
shifted by up to ``slack`` words. A match must therefore contain one of any ``slack + 1`` shingles of the window,
so only the ``slack + 1`` least frequent in the corpus are used as join keys (Chaudhuri, Ganti and Kaushik, 2006).
Length and positional filters prune most candidates (Xiao, Wang, Lin and Yu, 2008), and the rest are verified
against the actual words.

The corpus is scanned twice: once for shingle frequencies and once for prefix matches. A bounded-size Bloom filter
is applied map-side, which avoids shuffling the full shingle set or the texts regardless of benchmark size.
Windows shared by many items, such as instructions, are deduplicated first, and item IDs are joined back at the end.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.errors import ConfigError
from tallygate.functions.columns import with_columns_no_pushdown
from tallygate.llm.corpus import doc_key, repartition_if_small, packed
from tallygate.llm.spans import merge_spans
from tallygate.operators.bloom import BloomFilter
from tallygate.operators.joins import many_to_many_join, skew_join
from tallygate.sources.folders import materialize, workspace

# Matches digits, a-z and all non-ASCII characters. Java uses a lookup table for explicitly listed characters; the
# same character class written as negated ranges is up to 20x slower.
_WORD_PATTERN = "[" + string.digits + string.ascii_lowercase + r"\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class OverlapRule:
    """Matching parameters and thresholds for flagging a document as contaminated."""

    window_words: int = 13
    """Window size in words. A benchmark item shorter than this forms a single window."""
    shingle_words: int = 4
    containment: float = 1.0
    """Minimum fraction of a window's shingles that a passage must contain. 1 requires an exact word match."""
    hit_percent: float = 5
    """Minimum percentage of a document's words in matching passages for it to be flagged as contaminated."""

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ConfigError(
                "Windows and shingles need a word or more, and containment must lie in (0, 1]."
            )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Measure each document's overlap with ``benchmark``, which must have ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (number of words in matching passages), ``item_ids`` (sorted),
    ``spans`` (matches as zero-based, half-open word ranges) and ``contaminated``.

    Matching is case-insensitive for A-Z, and non-alphanumeric ASCII characters are word separators. Null text has
    no words, so a null document is clean and a null item matches nothing. Rows with the same ID and text are
    deduplicated into one output row. Items that share an ID are treated as one item; an item with a null ID
    contributes matches but is omitted from ``item_ids``. Other columns in either input are ignored.
    """
    with workspace(docs.sparkSession) as persist_result:
        item_windows = materialize(_item_windows(benchmark, rule))
        report = _build_overlap_report(docs, item_windows, rule)
        report_with_items = report.join(
            _collect_matched_items(report, item_windows), "doc", "left"
        )
        item_ids = F.coalesce("item_ids", F.array()).alias("item_ids")
        return persist_result(
            report_with_items.select(
                "doc.doc_id", "n_words", "n_hit", item_ids, "spans", "contaminated"
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows not flagged by :func:`measure_contamination`, unchanged and including duplicates."""
    with workspace(docs.sparkSession) as persist_result:
        contaminated = persist_result(
            _build_overlap_report(docs, _item_windows(benchmark, rule), rule)
            .filter("contaminated")
            .select("doc")
        )
    return (
        packed(docs, doc_key()).join(contaminated, "doc", "left_anti").select("row.*")
    )


def _build_overlap_report(
    docs: DataFrame, item_windows: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Materialize the contamination flag, word counts, matched spans and matched ``item_sets`` for each ``doc``."""
    with workspace(docs.sparkSession) as persist_result:
        item_shingles = materialize(
            _item_shingles(_distinct_windows(item_windows), rule)
        )
        # Items shorter than a shingle use their own length as the width, so at most shingle_words rows are collected.
        widths = sorted(
            row.width for row in item_shingles.select("width").distinct().collect()
        )
        doc_shingles = _doc_shingles(docs, widths or [rule.shingle_words])
        prefixes = materialize(_select_rarest_prefixes(item_shingles, doc_shingles))
        prefix_matches = materialize(_find_prefix_matches(doc_shingles, prefixes, rule))

        candidates = many_to_many_join(
            prefix_matches.filter("maybe_known"), prefixes, ["shingle"]
        )
        spans = merge_spans(
            _verify_candidates(_filter_within_bounds(candidates)),
            F.collect_set("item_set").alias("item_sets"),
        )
        hits = spans.groupBy("doc").agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.array_distinct(F.flatten(F.collect_list("item_sets"))).alias("item_sets"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
        doc_lengths = (
            prefix_matches.filter("position = 0")
            .groupBy("doc")
            .agg(F.max("n_words").cast("long").alias("n_words"))
        )
        report = doc_lengths.join(hits, "doc", "left").fillna(0, "n_hit")
        is_contaminated = (F.col("n_hit") > 0) & (
            F.col("n_hit") * 100 >= F.col("n_words") * rule.hit_percent
        )
        return persist_result(
            report.withColumns(
                {
                    "spans": F.coalesce("spans", F.array()),
                    "contaminated": is_contaminated,
                }
            )
        )


def _collect_matched_items(report: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Collect the sorted ``item_ids`` for each ``doc`` with matches, expanding each item set once per document."""
    text_windows = item_windows.withColumn("window", F.array_join("window", " "))
    item_set_members = materialize(
        skew_join(text_windows, _distinct_windows(text_windows), ["window"])
        .drop("window")
        .distinct()
    )
    doc_items = many_to_many_join(
        report.select("doc", F.explode("item_sets").alias("item_set")),
        item_set_members,
        ["item_set"],
    )
    return doc_items.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def _tokenize() -> Column:
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _sliding_windows(words_col: str, width: Column) -> Column:
    """Return all sliding windows of ``width`` words. A shorter array is returned as a single window."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words_col) - width + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.slice(words_col, start, width))


def _item_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the distinct (``item_id``, ``window``) pairs in the benchmark."""
    items = with_columns_no_pushdown(
        benchmark.select("item_id", "text"), words=_tokenize()
    ).filter(F.size("words") > 0)
    return items.select(
        "item_id",
        F.explode(_sliding_windows("words", F.lit(rule.window_words))).alias("window"),
    ).distinct()


def _distinct_windows(item_windows: DataFrame) -> DataFrame:
    """Deduplicate by ``window``, adding ``item_set``, a hash of the IDs of all items that contain it."""
    return item_windows.groupBy("window").agg(
        F.bit_xor(F.xxhash64("item_id")).alias("item_set")
    )


def _item_shingles(windows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode each ``window`` into one row per hashed ``shingle``."""
    width = F.least(F.size("window"), F.lit(rule.shingle_words))
    shingle_count = F.size("window") - width + 1
    min_matches = F.ceil(F.round(shingle_count * rule.containment, 9)).cast("int")
    # A single passage shingle can match all of its duplicates in the window.
    duplicate_count = shingle_count - F.size(
        F.array_distinct(_sliding_windows("window", width))
    )
    with_thresholds = windows.withColumns(
        {
            "width": width,
            "needed": min_matches,
            "slack": shingle_count - min_matches,
            "fewest_words": min_matches - duplicate_count + width - 1,
        }
    )
    shingles = with_thresholds.select(
        "*",
        F.posexplode(_sliding_windows("window", F.col("width"))).alias(
            "offset", "shingle"
        ),
    )
    return shingles.withColumn("shingle", F.xxhash64("shingle"))


def _doc_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one hashed ``shingle`` per document, ``position`` and width. Empty documents still get position 0."""
    tokenized = repartition_if_small(docs.select("doc_id", "text")).select(
        doc_key(), _tokenize().alias("words")
    )
    positions = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))
    with_positions = tokenized.withColumn("position", F.explode(positions))
    shingles = [
        F.xxhash64(F.slice("words", F.col("position") + 1, width)) for width in widths
    ]
    return with_positions.withColumn("shingle", F.explode(F.array(*shingles)))


def _select_rarest_prefixes(
    item_shingles: DataFrame, doc_shingles: DataFrame
) -> DataFrame:
    """Select the ``slack + 1`` shingles of each window with the lowest corpus frequency."""
    flagged = BloomFilter.for_broadcast(item_shingles, "shingle").mark(
        doc_shingles.select("shingle"), "shingle"
    )
    frequencies = (
        flagged.filter("maybe_known")
        .groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
    )
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    with_frequencies = skew_join(item_shingles, frequencies, ["shingle"], "left")
    ranked = with_frequencies.withColumn("rank", F.row_number().over(by_frequency))
    return ranked.filter("rank <= slack + 1").drop("frequency", "rank")


def _find_prefix_matches(
    doc_shingles: DataFrame, prefixes: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Find candidate prefix matches and their context words. Position 0 is always kept for the document length."""
    flagged = BloomFilter.for_broadcast(prefixes, "shingle").mark(
        doc_shingles, "shingle"
    )
    context_start = F.greatest(F.col("position") - rule.window_words + 1, F.lit(0))
    return flagged.filter("maybe_known OR position = 0").select(
        "doc",
        "position",
        "shingle",
        "maybe_known",
        F.size("words").alias("n_words"),
        context_start.alias("context_start"),
        F.when(
            F.col("maybe_known"),
            F.slice("words", context_start + 1, 2 * rule.window_words - 1),
        ).alias("context"),
    )


def _filter_within_bounds(candidates: DataFrame) -> DataFrame:
    """Apply the length and positional filters, returning one row per feasible passage ``start``."""
    position = F.col("position")
    slack = F.col("slack")
    length = F.size("window")
    aligned_start = position - F.col("offset")
    min_start = F.greatest(
        aligned_start - slack, position + F.col("width") - length, F.lit(0)
    )
    max_start = F.least(
        aligned_start + slack, position, F.greatest(F.col("n_words") - length, F.lit(0))
    )
    feasible = candidates.filter("n_words >= fewest_words").filter(
        min_start <= max_start
    )
    return feasible.withColumn("start", F.explode(F.sequence(min_start, max_start)))


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the passages that meet the containment threshold, comparing words rather than hashes."""
    width, slack = F.col("width"), F.col("slack")
    passage = F.slice(
        "context", F.col("start") - F.col("context_start") + 1, F.size("window")
    )
    passages = with_columns_no_pushdown(candidates, passage=passage)
    passages = with_columns_no_pushdown(
        passages, found=F.when(slack > 0, _sliding_windows("passage", width))
    )

    def is_in_passage(shingle: Column, offset: Column) -> Column:
        min_offset = F.greatest(offset - slack, F.lit(0))
        return F.array_contains(
            F.slice("found", min_offset + 1, offset + slack - min_offset + 1), shingle
        )

    meets_threshold = F.size(
        F.filter(_sliding_windows("window", width), is_in_passage)
    ) >= F.col("needed")
    # With zero slack, containment reduces to array equality, which is much cheaper to check.
    matches = passages.filter(
        F.when(slack > 0, meets_threshold).otherwise(
            F.col("passage") == F.col("window")
        )
    )
    return matches.select(
        "doc", "item_set", "start", (F.col("start") + F.size("passage")).alias("end")
    )
