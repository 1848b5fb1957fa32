"""Hamming distance self-join for 64-bit fingerprints, using per-segment bit counts.

Each fingerprint is embedded as a point whose coordinates are the bit counts of its segments. Flipping a bit changes
one coordinate by 1, so Manhattan distance is a lower bound on Hamming distance and a range join on the points has
no false negatives.

Bit counts cluster around their mean, so a grid with cells as wide as the search radius would be heavily skewed.
The join uses several grids of unit cells instead. Points within distance d differ on at most d axes, so the axes
are assigned round-robin to groups and each grid omits a different combination of d groups. Any two points in range
then share a cell in at least one grid, where they are filtered by the Manhattan bound and verified bitwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.errors import ConfigError
from tallygate.operators.joins import skew_join
from tallygate.sources.folders import materialize

CELL_SIZE = 4_096

# Expected number of sampled rows for a cell at the size limit, when sampling to detect oversized cells.
_SAMPLES_PER_CELL = 64


def build_hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return (``node``, ``link``) memberships with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and have distinct values in its ``fingerprint`` column. Each cell labels
    its components with a representative member instead of emitting pairs, so output size scales with the points.
    Cells larger than roughly ``cell_size`` points are split across tasks, which does not affect the components.
    """
    if not 0 <= max_distance < 64 or segment_bits not in (2, 4, 8, 16):
        raise ConfigError(
            "The distance must lie between 0 and 63, and a segment have 2, 4, 8 or 16 bits."
        )
    points = fingerprints.select(
        "fingerprint", embedding(F.col("fingerprint"), segment_bits).alias("point")
    )
    grids = grid_masks(fingerprints.count(), max_distance, segment_bits, cell_size)

    fraction = min(1.0, _SAMPLES_PER_CELL / cell_size)
    sampled_cells = _assign_cells(points.sample(fraction, seed=0), grids).groupBy(
        "cell"
    )
    oversized_cells = materialize(
        sampled_cells.agg(
            F.ceil(F.count("*") / fraction / cell_size).alias("blocks")
        ).filter("blocks > 1")
    )
    cells = skew_join(_assign_cells(points, grids), oversized_cells, ["cell"], "left")

    tiles = cells.select(
        F.explode(_assign_tiles()).alias("tile"), "point", "fingerprint"
    )
    link_partition = partial(_link_tiles, max_distance=max_distance)
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInPandas(link_partition, "node bigint, link bigint")
    )


def embedding(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment of the fingerprint with the unary encoding of its bit count.

    The Manhattan distance between two points equals the Hamming distance between their encodings.
    """
    one = F.lit(1).cast("long")

    def encode_segment(shift: int) -> Column:
        bit_count = F.bit_count(
            F.shiftrightunsigned(fingerprint, shift).bitwiseAND((1 << segment_bits) - 1)
        )
        return F.shiftleft(F.call_function("shiftleft", one, bit_count) - one, shift)

    return reduce(
        lambda acc, segment: acc.bitwiseOR(segment),
        map(encode_segment, range(0, 64, segment_bits)),
    )


def grid_masks(
    point_count: int, max_distance: int, segment_bits: int, cell_size: int
) -> list[int]:
    """Return one bitmask per grid, selecting the bits of a point that determine its cell.

    More axis groups give more, finer grids. Uses just enough for an expected cell size of at most ``cell_size / 8``.
    """
    num_axes = 64 // segment_bits
    axis_match_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    num_groups = max_distance + 2
    while (
        num_groups < num_axes
        and point_count
        * axis_match_prob ** (num_axes * (1 - max_distance / num_groups))
        > cell_size / 8
    ):
        num_groups += 1
    segment_masks = [
        ((1 << segment_bits) - 1) << shift for shift in range(0, 64, segment_bits)
    ]
    group_masks = [sum(segment_masks[group::num_groups]) for group in range(num_groups)]
    masks = {
        sum(subset) for subset in combinations(group_masks, num_groups - max_distance)
    }
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def _assign_cells(points: DataFrame, grids: list[int]) -> DataFrame:
    grid_points = points.withColumn(
        "grid", F.explode(F.lit(grids).cast("array<bigint>"))
    )
    return grid_points.withColumn(
        "cell", F.xxhash64("grid", F.col("point").bitwiseAND(F.col("grid")))
    )


def _assign_tiles() -> Column:
    """Return a row's tile keys: one per cell, or one per block pair for oversized cells hashed into blocks."""
    own_block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other_blocks = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own_block)
    pair_tiles = F.transform(
        other_blocks,
        lambda block: F.xxhash64(
            "cell", F.least(own_block, block), F.greatest(own_block, block)
        ),
    )
    return F.when(F.isnull("blocks"), F.array("cell")).otherwise(pair_tiles)


def _link_tiles(
    batches: Iterable[pd.DataFrame], max_distance: int
) -> Iterator[pd.DataFrame]:
    """Yield links for a partition sorted by tile, buffering each batch's last tile until it is complete."""
    buffered_rows = None
    for batch in batches:
        rows = pd.concat([buffered_rows, batch])
        is_last_tile = rows["tile"].to_numpy() == rows["tile"].iloc[-1]
        yield _link_within_tiles(rows[~is_last_tile], max_distance)
        buffered_rows = rows[is_last_tile]
    if buffered_rows is not None:
        yield _link_within_tiles(buffered_rows, max_distance)


def _link_within_tiles(rows: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    """Link matching rows within each tile, comparing one row offset at a time to keep memory usage linear."""
    tile, point, fingerprint = (
        rows[name].to_numpy().view(np.uint64)
        for name in ("tile", "point", "fingerprint")
    )
    root = np.arange(len(rows))
    left = np.flatnonzero(tile[:-1] == tile[1:])
    offset = 1
    while left.size:
        candidates = left[
            np.bitwise_count(point[left] ^ point[left + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(fingerprint[candidates] ^ fingerprint[candidates + offset])
            <= max_distance
        ]
        _union_components(root, matches, matches + offset)
        offset += 1
        left = left[left < len(rows) - offset]
        left = left[tile[left] == tile[left + offset]]
    members = np.flatnonzero(np.bincount(root)[root] > 1)
    nodes = fingerprint.view(np.int64)
    return pd.DataFrame({"node": nodes[members], "link": nodes[root[members]]})


def _union_components(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root[:] = root[root]
