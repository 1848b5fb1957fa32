"""Queries that apply the corpus operators to the tables in a data directory, using production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.llm import mixing
from tallygate.llm.bag_classifier import BagClassifier
from tallygate.llm.corpus import read_table
from tallygate.llm.decontamination import measure_contamination
from tallygate.llm.licenses import scan_licenses
from tallygate.llm.line_dedup import dedupe_lines
from tallygate.llm.quality import score_quality, train_quality
from tallygate.llm.simhash import find_near_duplicate_groups
from tallygate.llm.toxicity import score_toxicity, train_toxicity
from tallygate.llm.vector_search import quantize, top_inner_products

SOURCE_WEIGHTS = (5, 2, 1)

# (number of folds, fold held out of training). Documents are assigned to folds by the CRC-32 of their id.
TOXICITY_HOLDOUT = (4, 2)
QUALITY_HOLDOUT = (3, 1)

# Notices that the license report counts separately.
BASE_NOTICES = ("mit license", "apache license", "general public license")


def _is_held_out(fold_count: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % fold_count == fold).alias(
        "held_out"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> BagClassifier:
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out(*TOXICITY_HOLDOUT)
    )
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def source_mix_plan(doc_sizes: DataFrame) -> DataFrame:
    return mixing.plan_mix(
        doc_sizes,
        mixing.assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS),
        budget=1.0,
        max_repeats=3,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it was held out of training."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _is_held_out(*TOXICITY_HOLDOUT), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(*QUALITY_HOLDOUT)
    model = train_quality(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out, "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which items they match."""
    report = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's MIT, Apache and GPL notices, all of its license labels, and its restriction score."""
    scan_results = scan_licenses(read_table(spark, data_dir, "documents"))
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    base_labels = F.sort_array(
        F.array_distinct(F.transform("base.expression", lambda name: F.lower(name)))
    )
    return scan_results.withColumn("base", base_findings).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("restriction").alias("score"),
        "expression",
        "terms",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, with at most three copies of each."""
    doc_sizes = mixing.measure(read_table(spark, data_dir, "documents"))
    allocations = mixing.allocate_copies(doc_sizes, source_mix_plan(doc_sizes))
    allocated_words = (F.col("row.size") * F.col("copies")).alias("taken")
    return allocations.select(
        "doc_id",
        "row.size",
        "source_size",
        "target",
        allocated_words,
        "source",
        "copies",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document, and count the runs and lines removed."""
    docs = dedupe_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        runs_column="runs",
    )
    lines_removed = F.aggregate(
        "runs", F.lit(0).cast("long"), lambda acc, run: acc + run["end"] - run["start"]
    )
    return docs.withColumns(
        {"runs_removed": F.size("runs").cast("long"), "lines_removed": lines_removed}
    ).drop("runs")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th embedding, quantized to a precision of 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10, exclude_self=True
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its near-duplicate group (Hamming distance up to 4)."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
