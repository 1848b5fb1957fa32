"""Represent texts as bags of hashed words and character n-grams (Bojanowski, Grave, Joulin and Mikolov, 2017).

A word is represented by the mean of its own hash bucket and its n-gram buckets, and a text by the mean of its words.
An out-of-vocabulary word still shares most buckets with its spelling variants.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OUTER_PUNCTUATION_PATTERN = r"^[^\pL\pN]+|[^\pL\pN\pM]+$"


class AveragingMatrix(NamedTuple):
    """A sparse averaging matrix in coordinate format: ``owners`` are row indices and ``members`` are column indices."""

    owners: np.ndarray
    members: np.ndarray
    sizes: np.ndarray

    def of(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of the member values for each owner."""
        return (
            np.bincount(self.owners, values[self.members], len(self.sizes)) / self.sizes
        )

    def share_out(self, owner_values: np.ndarray, member_count: int) -> np.ndarray:
        """Multiply by the transpose: split each owner's value evenly and sum the contributions per member."""
        return np.bincount(
            self.members, (owner_values / self.sizes)[self.owners], member_count
        )


class Bags(NamedTuple):
    """A batch of texts: ``texts`` maps them to distinct words, and ``words`` maps those to indices into ``buckets``."""

    texts: AveragingMatrix
    words: AveragingMatrix
    buckets: np.ndarray

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        return self.texts.of(self.words.of(bucket_values))

    def share_out(self, text_values: np.ndarray) -> np.ndarray:
        return self.words.share_out(
            self.texts.share_out(text_values, len(self.words.sizes)), len(self.buckets)
        )

    def sightings(self, text_mask: np.ndarray) -> np.ndarray:
        """Count each bucket's occurrences in the texts selected by ``text_mask``, counting a word once per text."""
        word_count = len(self.words.sizes)
        text_word_keys = (
            self.texts.owners.astype(np.int64) * word_count + self.texts.members
        )
        doc_freqs = np.bincount(
            np.unique(text_word_keys[text_mask[self.texts.owners]]) % word_count,
            minlength=word_count,
        )
        return np.bincount(
            self.words.members, doc_freqs[self.words.owners], len(self.buckets)
        )


@dataclass(frozen=True)
class SubwordTokenizer:
    """Tokenizer that splits texts on whitespace and hashes the words and their character n-grams."""

    shortest: int = 3
    longest: int = 5
    longest_stem: int = 0
    """Extended length limit for prefix n-grams. The start and end boundaries of a word each count as a character."""
    fold: bool = True
    """Whether to lowercase words and strip their leading and trailing punctuation."""
    word_pairs: bool = False
    """Whether to add word bigrams as extra words. All bigrams of two identical words share one hash."""
    bucket_bits: int = 20
    padding: int = 1
    """Number of neutral words added to each text's word count, which smooths the mean for short texts."""

    def bags(self, texts: pa.Array) -> Bags:
        """Convert full texts to bags of subwords, treating null as empty. Each distinct word is tokenized once."""
        token_lists = pc.utf8_split_whitespace(texts.fill_null(""))
        non_empty = pc.not_equal(token_lists.flatten(), "")
        tokens = token_lists.flatten().filter(non_empty).dictionary_encode()
        text_ids = pc.list_parent_indices(token_lists).filter(non_empty).to_numpy()
        word_ids = tokens.indices.to_numpy()
        word_count = len(tokens.dictionary)
        owners, hashes = self._hashes(tokens.dictionary)

        if self.word_pairs:
            bigram_starts = np.flatnonzero(text_ids[:-1] == text_ids[1:])
            left = hashes[word_ids[bigram_starts]]
            right = hashes[word_ids[bigram_starts + 1]]
            bigram_ids = word_count + np.arange(len(bigram_starts))
            word_count += len(bigram_ids)
            text_ids = np.append(text_ids, text_ids[bigram_starts])
            word_ids = np.append(word_ids, bigram_ids)
            owners = np.append(owners, bigram_ids)
            hashes = np.append(
                hashes, _mix_hash(_mix_hash(left) + right) * (left != right)
            )

        bucket_ids = (hashes >> np.uint64(64 - self.bucket_bits)).astype(np.int32)
        is_used = np.zeros(1 << self.bucket_bits, bool)
        is_used[bucket_ids] = True
        dense_indices = np.cumsum(is_used, dtype=np.int32)[bucket_ids] - 1
        return Bags(
            AveragingMatrix(
                _downcast(text_ids),
                _downcast(word_ids),
                np.bincount(text_ids, minlength=len(texts)) + self.padding,
            ),
            AveragingMatrix(
                _downcast(owners),
                _downcast(dense_indices),
                np.bincount(owners, minlength=word_count),
            ),
            _downcast(np.flatnonzero(is_used)),
        )

    def _hashes(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and hashes: first for whole words, then for all n-grams of the space-padded words."""
        if self.fold:
            words = pc.replace_substring_regex(
                pc.utf8_lower(words), _OUTER_PUNCTUATION_PATTERN, ""
            )
        lengths = pc.utf8_length(words).to_numpy() + 2
        code_points = np.frombuffer(
            "".join(map(" {} ".format, words.to_pylist())).encode("utf-32-le"),
            np.uint32,
        )
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        starts = np.cumsum(lengths) - lengths
        offsets = np.arange(len(code_points)) - starts[word_ids]

        owners = [np.arange(len(words), dtype=np.int32)]
        hashes = [
            _mix_hash(
                np.add.reduceat(
                    _mix_hash(
                        _mix_hash(
                            offsets.astype(np.uint64) << np.uint64(32) | code_points
                        )
                    ),
                    starts,
                )
            )
        ]
        remaining_chars = lengths[word_ids] - offsets
        ngram_starts = np.arange(len(code_points))
        rolling_hashes = np.zeros(len(code_points), np.uint64)
        for size in range(1, max(self.longest, self.longest_stem) + 1):
            can_extend = remaining_chars[ngram_starts] >= max(size, self.shortest)
            if size > self.longest:
                can_extend &= offsets[ngram_starts] == 0
            ngram_starts = ngram_starts[can_extend]
            rolling_hashes = _mix_hash(
                rolling_hashes[can_extend] + code_points[ngram_starts + size - 1]
            )
            if size >= self.shortest:
                owners.append(word_ids[ngram_starts])
                hashes.append(rolling_hashes)
        return np.concatenate(owners), np.concatenate(hashes)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    return product ^ product >> np.uint64(32)
