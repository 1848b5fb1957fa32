"""Resample corpus sources to target mixture weights using only built-in Spark functions.

Word counts are aggregated per source and the word budget is allocated by weight. A source's sampling rate is its
target divided by its size. Each document is emitted ``floor(rate)`` times, plus once more if a hash of its ID is
below the fractional part of the rate. Texts are never grouped by source, so skewed source sizes are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.errors import ConfigError
from tallygate.llm.corpus import repartition_if_small, packed
from tallygate.operators.joins import join_on, skew_join
from tallygate.operators.ordered import (
    with_window_columns,
    long_row_number,
    running_sum,
)
from tallygate.sources.folders import materialize, workspace

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def measure(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and word count (``size``). Null text has size 0."""
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    texts = repartition_if_small(docs.select("doc_id", "source", "text"))
    return materialize(texts.select("doc_id", "source", word_count.alias("size")))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    ranked = with_window_columns(
        sources, [], ["unnamed", "source"], place=long_row_number()
    )
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 3,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Materialize a sampling plan with the ``source_size``, ``target``, ``rate`` and hash ``seed`` per ``source``.

    ``sizes`` is the output of :func:`measure`. Targets are proportional to ``weights`` and sum to ``budget`` times
    the total word count. Each is capped at ``max_repeats`` times its source's size, and the excess is redistributed.

    Sampling error can be large for small sources, so each source uses the seed in ``seeds`` that comes closest to
    its target. Pass a single seed if a document's random draw must be independent of the other documents.

    Null is treated as a regular source. Sources with no words or no positive weight get a rate of 0. Multiple
    ``weights`` rows for the same source are summed.
    """
    if budget < 0 or max_repeats < 1 or not seeds:
        raise ConfigError(
            "A mix needs a budget of 0 or more, max_repeats of 1 or more, and a seed."
        )
    with workspace(sizes.sparkSession) as persist_result:
        source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        positive_weights = (
            weights.filter("weight > 0")
            .groupBy("source")
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        sources = materialize(
            join_on(
                source_sizes, positive_weights, ["source"], "left", null_safe=True
            ).fillna(0.0, "weight")
        )

        uncapped_target = F.col("weight") * _words_per_weight(
            sources, budget, max_repeats
        )
        targets = sources.withColumn(
            "target", F.least(uncapped_target, F.col("source_size") * max_repeats)
        ).drop("weight")
        rates = targets.withColumn(
            "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        )
        return persist_result(_with_closest_seed(rates, sizes, seeds))


def _words_per_weight(sources: DataFrame, budget: float, max_repeats: int) -> float:
    """Compute the words allocated per unit of weight, subject to per-source caps (water-filling).

    Sources reach their caps in order of cap / weight, so each cutoff in that order gives a candidate set of capped
    sources. An incorrect cutoff under-allocates to the remaining sources, so the maximum is the solution.
    """
    has_weight = F.col("weight") > 0
    cap = F.col("source_size") * max_repeats
    total_words, total_cap = sources.agg(
        F.sum("source_size"), F.sum(F.when(has_weight, cap))
    ).first()
    if not total_cap:
        return 0.0
    weighted_sources = sources.filter(has_weight).withColumn(
        "tightness", -cap / F.col("weight")
    )
    running_totals = with_window_columns(
        weighted_sources,
        [],
        ["tightness", "source"],
        open_cap=running_sum(cap),
        open_weight=running_sum("weight"),
    )
    remaining_budget = budget * total_words - (total_cap - F.col("open_cap"))
    return running_totals.agg(F.max(remaining_budget / F.col("open_weight"))).first()[0]


def _with_closest_seed(
    rates: DataFrame, sizes: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    def score_seed(seed: Column) -> Column:
        abs_error = F.abs(F.sum(F.col("size") * _copies(seed)) - F.col("target"))
        return F.struct(abs_error.alias("miss"), seed.alias("seed"))

    best_candidate = F.array_min(
        F.array(*(score_seed(F.lit(seed).cast("long")) for seed in seeds))
    )
    sizes_with_rates = skew_join(sizes, rates, ["source"], null_safe=True)
    return sizes_with_rates.groupBy(*rates.columns).agg(
        best_candidate["seed"].alias("seed")
    )


def _copies(seed: Column) -> Column:
    base_copies = F.floor("rate")
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id", seed), 11) / float(1 << 53)
    return (base_copies + (uniform < F.col("rate") - base_copies).cast("int")).cast(
        "int"
    )


def allocate_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each input row as a ``row`` struct with its source's ``plan`` columns and its number of ``copies``.

    Rows are not deduplicated, but rows in a source with the same ID (including null) share the same random draw.
    Rows whose source is missing from the plan are dropped.
    """
    docs_with_plan = skew_join(
        packed(docs, "doc_id", "source"), plan, ["source"], null_safe=True
    )
    return docs_with_plan.withColumn("copies", _copies(F.col("seed")))


def mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus, repeating each row according to :func:`allocate_copies` with a zero-based ``copy_no``.

    Rows with empty or null text are sampled like any other. An existing ``copy_no`` column is overwritten.
    """
    exploded = allocate_copies(docs, plan).select(
        "row", F.posexplode(F.array_repeat(F.lit(0), "copies"))
    )
    return exploded.select(
        F.col("row").withField("copy_no", F.col("pos")).alias("row")
    ).select("row.*")
