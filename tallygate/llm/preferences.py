"""Convert chosen and rejected conversations into a shared prompt and two masked completions."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.errors import ConfigError
from tallygate.llm.batches import make_arrow_udf
from tallygate.llm.chat_template import ChatTemplate
from tallygate.operators.ordered import with_window_columns, running_sum

_SIDES = ("chosen", "rejected")
_RENDERED_SCHEMA = pa.struct(
    {"text": pa.string(), "ids": pa.list_(pa.int32()), "mask": pa.list_(pa.bool_())}
)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate,
    part_turns: int = 1_024,
) -> DataFrame:
    """Build preference tuning rows from two tables of ``conv_id``, ``turn``, ``role`` and ``text``.

    The longest common prefix of turns, compared by role and text, is rendered and tokenized once as ``prompt``. The
    remaining turns become ``chosen`` and ``rejected``. All three have ``_turns`` and ``_ids`` columns, and the
    completions also have a loss mask in ``_mask``. The prompt followed by a completion is that full conversation.

    A row holds at most ``part_turns`` turns per side. Longer conversations are split across rows so that no task has
    to hold one in full; concatenate the columns in ``part`` order to reassemble them.

    Turns are ordered by ``turn`` (nulls first), then role and text. Duplicate rows count as repeated turns. A null
    role or text is treated as empty, and a null ``conv_id`` is a valid key. Identical conversations have empty
    completions. A conversation missing from one table has an empty prompt and an empty completion on that side.
    Other columns are ignored.
    """
    if part_turns < 1:
        raise ConfigError("A part needs room for a turn or more.")
    turns = _turns(chosen, "chosen").unionByName(_turns(rejected, "rejected"))
    conv_ids = turns.select("conv_id")
    running_counts = {
        side: running_sum((F.col("side") == side).cast("int")) for side in _SIDES
    }
    numbered_turns = with_window_columns(
        turns, ["conv_id"], ["turn", "role", "text"], **running_counts
    )
    turn_index = (
        F.when(F.col("side") == "chosen", F.col("chosen")).otherwise(F.col("rejected"))
        - 1
    )
    indexed_turns = numbered_turns.withColumns(
        {"place": turn_index, "part": F.floor(turn_index / part_turns)}
    )

    parts = indexed_turns.groupBy("conv_id", "part").agg(
        *(_collect_sorted_turns(side).alias(side) for side in _SIDES)
    )
    turn_matches = F.zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    parts = parts.withColumn(
        "common",
        F.array_position(F.array_append(turn_matches, False), False).cast("int") - 1,
    )
    parts = parts.withColumn(
        "forks", (F.col("chosen") != F.col("rejected")).cast("int")
    )
    parts = with_window_columns(
        parts, ["conv_id"], ["part"], probe=conv_ids, forks_so_far=running_sum("forks")
    )
    prefix_len = F.when(
        F.col("forks_so_far") == F.col("forks"), F.col("common")
    ).otherwise(0)

    segments = {"prompt": F.slice("chosen", 1, prefix_len)} | {
        side: F.slice(side, prefix_len + 1, part_turns) for side in _SIDES
    }
    # Render all three segments in one UDF call so that each task loads the vocabulary only once.
    render_udf = make_arrow_udf(
        lambda *turn_lists: tuple(map(template.render, turn_lists)),
        pa.struct(dict.fromkeys(segments, _RENDERED_SCHEMA)),
    )
    turn_counts = {
        f"{name}_turns": F.size(segment) for name, segment in segments.items()
    }
    return parts.withColumns(
        {**turn_counts, "rendered": render_udf(*segments.values())}
    ).select(
        "conv_id",
        "part",
        *turn_counts,
        *(F.col(f"rendered.{name}.text").alias(name) for name in segments),
        *(F.col(f"rendered.{name}.ids").alias(f"{name}_ids") for name in segments),
        *(F.col(f"rendered.{side}.mask").alias(f"{side}_mask") for side in _SIDES),
    )


def _turns(conversations: DataFrame, side: str) -> DataFrame:
    text_cols = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    return conversations.select(
        "conv_id", "turn", *text_cols, F.lit(side).alias("side")
    )


def _collect_sorted_turns(side: str) -> Column:
    return F.sort_array(
        F.collect_list(F.when(F.col("side") == side, F.struct("place", "role", "text")))
    )
