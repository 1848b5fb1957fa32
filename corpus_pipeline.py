"""Build a training mix from raw documents by removing toxic text, repeated lines, near-duplicates and benchmark leaks.

Each stage takes the previous stage's output, plus the data directory that holds its labels or benchmark. All stages
but the last preserve the input columns, whatever their names. Empty input produces empty output. Texts are never
truncated.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallygate.llm import mixing
from tallygate.llm.corpus import read_table
from tallygate.llm.decontamination import drop_contaminated
from tallygate.llm.line_dedup import dedupe_lines
from tallygate.llm.queries import source_mix_plan, toxicity_model
from tallygate.llm.simhash import drop_near_duplicates
from tallygate.llm.toxicity import drop_toxic
from tallygate.sources.folders import publish, workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a toxicity model trained on the labelled documents. Null texts are scored as empty."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later repeats of 3 lines or 50 words and drop rows this empties. Null and empty input texts are kept."""
    return dedupe_lines(docs, drop_emptied=True)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per SimHash group. Duplicate rows, and texts with no words, also form groups."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap benchmark passages. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, with up to 3 copies per row indexed by ``copy_no``. Null counts as a source."""
    return mixing.mix(docs, source_mix_plan(mixing.measure(docs)))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's output is materialized in the shared directory and deleted as soon as the next one is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, last_stage) = stages
        with workspace(spark) as materialize:
            return materialize(last_stage(spark, run_stages(upstream_stages), sf_dir))

    return run_stages(STAGES)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output in ``output_dir``. Reruns skip completed stages."""

    def write_stage(stage: Callable, docs: DataFrame, path: str) -> None:
        with workspace(spark):
            stage(spark, docs, sf_dir).write.parquet(path)

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        publish(spark, f"{output_dir}/{name}", partial(write_stage, stage, docs))
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
