"""Near-duplicate document detection with SimHash (Charikar, 2002).

Identical fingerprints are deduplicated before any join, so a group of duplicates can make up any share of the corpus.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.errors import ConfigError
from tallygate.llm.batches import make_arrow_udf, to_utf8_bytes
from tallygate.llm.corpus import doc_key, repartition_if_small, packed
from tallygate.llm.hamming_join import build_hamming_links
from tallygate.operators.components import connected_components, find_shared_links
from tallygate.operators.joins import skew_join
from tallygate.sources.folders import materialize, workspace

_SEED = 42
_HASH_BATCH_SIZE = (1 << 16) - 1


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a bigint fingerprint from the bits that are set in more than half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle counts. A text
    shorter than ``shingle_words`` words is a single shingle. Null text or text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ConfigError("A shingle needs a word or more.")
    return make_arrow_udf(
        partial(_fingerprint, shingle_words=shingle_words), pa.int64()
    )(to_utf8_bytes(text))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)),
        ">u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is a group.
    Texts with no words share fingerprint 0 and are therefore grouped together. Duplicate rows are preserved. Rows
    with a null id are included, but ``component_id`` is null only if every id in the group is null. Other columns
    are ignored.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.select(
        "doc.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by :func:`find_near_duplicate_groups`.

    If several rows share that id, a hash of the full row breaks the tie.
    """
    duplicate_keys = (
        _assign_groups(docs, shingle_words, max_distance)
        .filter("doc != leader")
        .select("doc")
    )
    # Cast the key to its stored type so the window and the join share one shuffle. Duplicate rows are pruned before it.
    join_key = doc_key().cast(duplicate_keys.schema["doc"].dataType).alias("doc")
    keyed_docs = packed(docs, join_key).withColumn(
        "tie", F.xxhash64(F.col("row").cast("string"))
    )
    keyed_docs = keyed_docs.withColumn(
        "place", F.row_number().over(Window.partitionBy("doc").orderBy("tie"))
    ).filter("place = 1")
    return keyed_docs.join(duplicate_keys, "doc", "left_anti").select("row.*")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``doc`` and ``fingerprint``, with the smallest document key in its group as ``leader``."""
    texts = repartition_if_small(docs.select("doc_id", "text"))
    fingerprints = materialize(
        texts.select(doc_key(), simhash("text", shingle_words).alias("fingerprint"))
    )
    with workspace(docs.sparkSession) as persist_result:
        by_fingerprint = fingerprints.groupBy("fingerprint")
        unique_fingerprints = materialize(
            by_fingerprint.agg(F.min("doc").alias("doc"), F.count("*").alias("rows"))
        )
        # Deduplicate because multiple grids can produce the same link.
        memberships = materialize(
            build_hamming_links(unique_fingerprints, max_distance).distinct()
        )
        components = connected_components(
            memberships, materialize(find_shared_links(memberships))
        )
        with_components = unique_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        group_members = with_components.filter("rows > 1 OR component IS NOT NULL")
        group_members = materialize(
            group_members.withColumn(
                "component", F.coalesce("component", "fingerprint")
            )
        )
        component_leaders = group_members.groupBy("component").agg(
            F.min("doc").alias("leader")
        )
        leaders = persist_result(
            skew_join(
                group_members, materialize(component_leaders), ["component"]
            ).select("fingerprint", "leader")
        )
    return skew_join(fingerprints, leaders, ["fingerprint"], "left").withColumn(
        "leader", F.coalesce("leader", "doc")
    )
