"""Deduplicate runs of lines across a corpus using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of lines that meets the length threshold uses its minimum line hash as a fingerprint. Identical windows
select the same line, so a duplicate run is guaranteed to share a fingerprint with its first occurrence. Positions
with shared fingerprints are joined and extended in both directions, and adjacent matches are merged into maximal runs.

Matches are grouped by their extended content and compared only with the earliest in each group. This finds the same
duplicates as an all-pairs comparison without generating pairs, even if a third of the corpus shares a line.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.errors import ConfigError
from tallygate.functions.columns import with_columns_no_pushdown
from tallygate.llm.batches import make_arrow_udf, to_utf8_bytes
from tallygate.llm.corpus import doc_key, repartition_if_small, packed
from tallygate.llm.spans import merge_spans
from tallygate.operators.joins import skew_join
from tallygate.sources.folders import materialize, workspace

MIN_LINES = 3
MIN_WORDS = 50

# Schema for a line selected by winnowing: its fingerprint, the checksums and line numbers of the surrounding lines,
# and the left and right bounds of each window that selected it, as one-based indices into those arrays.
_POSITION_SCHEMA = pa.struct(
    {
        "fingerprint": pa.int64(),
        "checks": pa.list_(pa.int64()),
        "numbers": pa.list_(pa.int32()),
        "lefts": pa.list_(pa.int32()),
        "rights": pa.list_(pa.int32()),
    }
)


def dedupe_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    drop_emptied: bool = False,
    runs_column: str | None = None,
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, leaving other columns unchanged.

    A run qualifies if it has at least ``min_lines`` lines or at least ``min_words`` words. Lines are split on LF,
    stripped of surrounding whitespace and compared by 128-bit hash. Blank lines neither count toward nor break a run.
    The first occurrence by ID (nulls last) and line number is kept, including within a document. Rows with the same
    ID and text are treated as one document and get the same result. Null and empty texts are unchanged.

    If ``drop_emptied`` is set, rows left with only blank lines after a removal are dropped. ``runs_column`` adds or
    replaces a column listing the removed runs as zero-based, half-open line ranges, each with the location where
    the start of the run first occurred.
    """
    runs = _find_repeated_runs(docs, min_lines, min_words)
    # Use a shuffle hash join with the runs as the build side to avoid sorting the texts.
    joined = packed(docs, doc_key()).join(runs.hint("shuffle_hash"), "doc", "left")
    is_unchanged = F.isnull("runs")
    joined = joined.withColumn(
        "lines", F.when(~is_unchanged, F.split("row.text", "\n"))
    )
    joined = with_columns_no_pushdown(
        joined, text=F.when(is_unchanged, F.col("row.text")).otherwise(_remove_runs())
    )
    if drop_emptied:
        joined = joined.filter(is_unchanged | F.col("text").rlike(r"\S"))
    row = F.col("row").withField("text", F.col("text"))
    if runs_column:
        row = row.withField(runs_column, F.coalesce("runs", F.array()))
    return joined.select(row.alias("row")).select("row.*")


def _find_repeated_runs(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Materialize the sorted duplicate ``runs`` for each ``doc`` that has any, excluding first occurrences."""
    if min(min_lines, min_words) < 1:
        raise ConfigError("A run needs a line and a word or more.")
    winnow_udf = make_arrow_udf(
        partial(_winnow, min_lines=min_lines, min_words=min_words),
        pa.list_(_POSITION_SCHEMA),
    )
    with workspace(docs.sparkSession) as persist_result:
        texts = repartition_if_small(docs.select("doc_id", "text"))
        positions = materialize(
            texts.select(doc_key(), F.inline_outer(winnow_udf(to_utf8_bytes("text"))))
        )
        shared_fingerprints = materialize(
            positions.groupBy("fingerprint").count().filter("count > 1").drop("count")
        )
        matches = materialize(
            _extend_matches(
                skew_join(positions, shared_fingerprints, ["fingerprint"], "left_semi")
            )
        )

        location = F.struct("doc", "start")
        content_keys = ["fingerprint", "extension"]
        groups = matches.groupBy(content_keys).agg(
            F.min(location).alias("first"), F.count("*").alias("count")
        )
        first_occurrences = materialize(groups.filter("count > 1").drop("count"))
        duplicates = skew_join(matches, first_occurrences, content_keys).filter(
            location != F.col("first")
        )

        runs = merge_spans(
            duplicates,
            F.min_by("first", F.struct("start", -F.col("end"))).alias("first"),
        )
        origin_cols = F.col("first.doc.doc_id").alias("first_doc_id"), F.col(
            "first.start"
        ).alias("first_line")
        run = F.struct("start", "end", *origin_cols)
        return persist_result(
            runs.groupBy("doc").agg(F.sort_array(F.collect_list(run)).alias("runs"))
        )


def _winnow(text: bytes, min_lines: int, min_words: int) -> list[tuple]:
    """Select the line with the minimum hash in each window, taking the rightmost on ties."""
    line_numbers = []
    hashes = []
    checksums = []
    word_counts = []
    for line_number, line in enumerate(map(bytes.strip, text.split(b"\n"))):
        if line:
            line_hash, checksum = struct.unpack("<qq", xxhash.xxh3_128_digest(line))
            line_numbers.append(line_number)
            hashes.append(line_hash)
            checksums.append(checksum)
            word_counts.append(len(line.split(maxsplit=min_words)))

    # Two-line windows cover the blank lines in between, so they are needed even when min_lines is 1.
    windows_by_line = defaultdict(list)
    max_window_lines = max(min_lines, 2)
    for left in range(len(hashes)):
        min_index, word_count = left, 0
        for right in range(left, min(left + max_window_lines, len(hashes))):
            word_count += word_counts[right]
            if hashes[right] <= hashes[min_index]:
                min_index = right
            if word_count >= min_words or right - left + 1 >= min_lines:
                windows_by_line[min_index].append((left, right))

    positions = []
    for min_index, windows in windows_by_line.items():
        lefts, rights = zip(*windows)
        context = slice(lefts[0], max(rights) + 1)
        relative_bounds = (
            [index - context.start + 1 for index in bounds]
            for bounds in (lefts, rights)
        )
        positions.append(
            (
                hashes[min_index],
                checksums[context],
                line_numbers[context],
                *relative_bounds,
            )
        )
    return positions


def _extend_matches(positions: DataFrame) -> DataFrame:
    """Extend each position to the bounds of each of its windows, hashing the window's content as ``extension``."""
    left = F.col("ends.lefts")
    right = F.col("ends.rights")
    return positions.withColumn(
        "ends", F.explode(F.arrays_zip("lefts", "rights"))
    ).select(
        "doc",
        "fingerprint",
        F.xxhash64(F.slice("checks", left, right - left + 1)).alias("extension"),
        F.element_at("numbers", left).alias("start"),
        (F.element_at("numbers", right) + 1).alias("end"),
    )


def _remove_runs() -> Column:
    starts = F.array_prepend("runs.end", 0)
    ends = F.array_append("runs.start", F.size("lines"))
    retained_slices = F.zip_with(
        starts, ends, lambda start, end: F.slice("lines", start + 1, end - start)
    )
    return F.array_join(F.flatten(retained_slices), "\n")
