"""Train a subword classifier inside a single task, on a bounded sample prepared by Spark."""

from __future__ import annotations

import io
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygate.llm.batches import batch_slices
from tallygate.llm.subwords import Bags, SubwordTokenizer

# A binary softmax depends only on the logit difference, which is the dot product of the logits with this vector.
CLASS_SIGNS = np.array([-1.0, 1.0])

_BATCH_BYTES = 1 << 18
_MIN_BATCHES = 32
_OUTPUT_LEARNING_RATE = 0.5
# The pseudocount that smooths a bucket's class ratio, and the G statistic at which its log ratio is shrunk by half.
_PRIOR_COUNT = 8
_SHRINKAGE_MIDPOINT = 20
# Buckets that reach this fraction of the highest log ratio use the full learning rate.
_CONTRAST_SATURATION = 2 / 3

Batch = tuple[Bags, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    max_rows: int = 4_000
    """Maximum number of labelled documents sampled per class."""
    max_bytes: int = 8 << 20
    """Maximum bytes of training text per class. Texts are never truncated, so any text over the limit is skipped."""
    dimensions: int = 8
    epochs: int = 5
    learning_rate: float = 3.0
    focus: float = 0.0
    """Higher values concentrate learning on buckets associated with class 1. Use when a few words drive the label."""
    seed: int = 0


class Weights(NamedTuple):
    buckets: np.ndarray
    embeddings: np.ndarray
    """One vector per entry in ``buckets``. All other buckets have zero embeddings."""
    output: np.ndarray
    """Output layer weights, with one column per class."""
    bias: np.ndarray

    @classmethod
    def certain_of(cls, label: int) -> Weights:
        return cls(
            np.zeros(0, int),
            np.zeros((0, 1)),
            np.zeros((1, 2)),
            50.0 * np.eye(2)[label],
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Weights:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()


def binary_softmax(logit_difference: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax from the logit difference, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logit_difference / 2)


def train(
    sample: pa.Table, tokenizer: SubwordTokenizer, config: TrainingConfig
) -> Weights:
    """Fit weights to a table of ``text`` and ``label``. The result is independent of row order."""
    if len(unique_labels := sample["label"].unique()) == 1:
        return Weights.certain_of(unique_labels[0].as_py())
    rng = np.random.default_rng(config.seed)
    order = rng.permutation(
        pc.sort_indices(
            sample, [("label", "ascending"), ("text", "ascending")]
        ).to_numpy()
    )
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy()
    sizes = pc.binary_length(texts).to_numpy()[order] + 1
    batch_indices = (
        order[rows]
        for rows in batch_slices(
            sizes, min(_BATCH_BYTES, sizes.sum() // _MIN_BATCHES + 1)
        )
    )
    return _fit_adagrad(
        [(tokenizer.bags(texts.take(rows)), labels[rows]) for rows in batch_indices],
        config,
        rng,
    )


def _fit_adagrad(
    batches: list[Batch], config: TrainingConfig, rng: np.random.Generator
) -> Weights:
    """Jointly train the embeddings and output layer with AdaGrad, minimizing cross-entropy loss.

    Averaging is linear, so bucket embeddings are projected onto the output layer before they are averaged. This
    gives the same gradients with less computation.
    """
    buckets = np.unique(np.concatenate([bags.buckets for bags, _ in batches]))
    bucket_indices = [
        np.searchsorted(buckets, bags.buckets).astype(np.int32) for bags, _ in batches
    ]
    rates = (
        config.learning_rate
        * _compute_bucket_contrast(batches, bucket_indices, len(buckets))
        ** config.focus
    )
    embeddings = np.zeros((len(buckets), config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2))
    bias = np.zeros(2)

    bucket_sum_sq = np.full(len(buckets), 1e-20)
    output_sum_sq = 1e-12
    bias_sum_sq = 1e-12
    for batch_idx in np.concatenate(
        [rng.permutation(len(batches)) for _ in range(config.epochs)]
    ):
        (bags, labels), idx = batches[batch_idx], bucket_indices[batch_idx]
        vectors = embeddings[idx]
        direction = output @ CLASS_SIGNS
        errors = (
            binary_softmax(bags.average(vectors @ direction) + bias @ CLASS_SIGNS)
            - labels
        ) / len(labels)
        bucket_grad = bags.share_out(errors)
        output_grad = bucket_grad @ vectors
        bias_grad = errors.sum()

        bucket_sum_sq[idx] += bucket_grad**2 * (direction @ direction)
        output_sum_sq += output_grad @ output_grad
        bias_sum_sq += bias_grad**2
        embeddings[idx] = vectors - np.outer(
            rates[idx] * bucket_grad / np.sqrt(bucket_sum_sq[idx]), direction
        )
        output -= np.outer(
            _OUTPUT_LEARNING_RATE * output_grad / np.sqrt(output_sum_sq), CLASS_SIGNS
        )
        bias -= _OUTPUT_LEARNING_RATE * bias_grad / np.sqrt(bias_sum_sq) * CLASS_SIGNS
    nonzero_mask = embeddings.any(axis=1)
    return Weights(buckets[nonzero_mask], embeddings[nonzero_mask], output, bias)


def _compute_bucket_contrast(
    batches: list[Batch], bucket_indices: list[np.ndarray], bucket_count: int
) -> np.ndarray:
    """Score each bucket's association with class 1 from 0 to 1, shrinking its log ratio when significance is low."""
    counts = np.zeros((2, bucket_count), np.float32)
    for (bags, labels), idx in zip(batches, bucket_indices):
        for label in (0, 1):
            counts[label, idx] += bags.sightings(labels == label)
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_ratio = np.maximum(
        np.diff(np.log(counts / class_priors + _PRIOR_COUNT), axis=0)[0], 0
    )
    expected = np.maximum(counts.sum(axis=0) * class_priors, 1e-9)
    g_statistic = np.abs(
        2 * (counts * np.log(np.maximum(counts, 1e-9) / expected)).sum(axis=0)
    )
    contrast = log_ratio * g_statistic / (g_statistic + _SHRINKAGE_MIDPOINT)
    return np.minimum(contrast / (_CONTRAST_SATURATION * contrast.max(initial=1e-9)), 1)
