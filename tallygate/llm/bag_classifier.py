"""A fastText-style binary classifier: mean-pooled subword embeddings and a linear softmax (Joulin et al., 2017).

A single task jointly trains the embeddings and output layer in NumPy on a bounded sample. Scoring then runs on
the full text of every document without a shuffle.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygate.llm.bag_training import (
    CLASS_SIGNS,
    TrainingConfig,
    Weights,
    binary_softmax,
    train,
)
from tallygate.llm.batches import batch_slices
from tallygate.llm.corpus import repartition_if_small
from tallygate.llm.subwords import SubwordTokenizer

_MAX_BATCH_BYTES = 1 << 20


@dataclass(frozen=True, eq=False)
class BagClassifier:
    subwords: SubwordTokenizer
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        tokenizer: SubwordTokenizer,
        config: TrainingConfig,
    ) -> BagClassifier:
        """Train deterministically on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

        Other labels, nulls and unknown ids are ignored. Null texts are treated as empty, and texts are deduplicated
        per class. Every text scores 0 if there are no positive examples, and 1 if there are only positive examples.
        """

        def train_on_executor(sample: pa.Table) -> pa.Table:
            return pa.table({"weights": [train(sample, tokenizer, config).to_bytes()]})

        rows = (
            _sample_training_rows(docs, labels, config)
            .groupBy()
            .applyInArrow(train_on_executor, "weights binary")
            .collect()
        )
        return cls(
            tokenizer,
            Weights.from_bytes(rows[0].weights) if rows else Weights.certain_of(0),
        )

    def probability(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the class 1 probability of the full text. Null and empty texts are scored using only the bias."""
        tokenizer, (buckets, embeddings, output, bias) = self.subwords, self.weights
        # The broadcast holds one float per bucket regardless of corpus size: 4 MB at 20 bits.
        bucket_logits = np.zeros(1 << tokenizer.bucket_bits, np.float32)
        bucket_logits[buckets] = embeddings @ (output @ CLASS_SIGNS).astype(np.float32)
        broadcast_logits = spark.sparkContext.broadcast(bucket_logits)

        def score(texts: pa.Array) -> pa.Array:
            mean_logits = np.empty(len(texts))
            for batch_slice in batch_slices(
                pc.binary_length(texts).to_numpy(), _MAX_BATCH_BYTES
            ):
                bags = tokenizer.bags(texts[batch_slice])
                mean_logits[batch_slice] = bags.average(
                    broadcast_logits.value[bags.buckets]
                )
            return pa.array(binary_softmax(mean_logits + bias @ CLASS_SIGNS))

        return F.arrow_udf(score, "double")(_sanitize_text(text))

    def classify(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) for each row."""
        texts_df = repartition_if_small(docs.select("doc_id", "text"))
        scored_df = texts_df.select(
            "doc_id", self.probability(docs.sparkSession, "text").alias("score")
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory on any file system that Spark can access."""
        model_table = pa.table(
            {
                "subwords": [json.dumps(asdict(self.subwords))],
                "weights": [self.weights.to_bytes()],
            }
        )
        spark.createDataFrame(model_table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BagClassifier:
        row = spark.read.parquet(path).first()
        return cls(
            SubwordTokenizer(**json.loads(row.subwords)),
            Weights.from_bytes(row.weights),
        )


def _sanitize_text(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample ``text`` and ``label`` rows for training. Ids are sampled first, so only their texts are shuffled."""
    labelled_df = labels.select("doc_id", F.col("label").cast("double")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    permuted_df = labelled_df.distinct().orderBy(
        F.xxhash64("doc_id", F.lit(config.seed))
    )
    negative_df, positive_df = (
        permuted_df.filter(F.col("label") == label).limit(config.max_rows)
        for label in (0, 1)
    )
    sampled_df = docs.select("doc_id", "text").join(
        F.broadcast(negative_df.union(positive_df)), "doc_id"
    )

    text_bytes = F.octet_length("text")
    texts_df = sampled_df.select(
        _sanitize_text("text").alias("text"), F.col("label").cast("int")
    ).distinct()
    label_window = Window.partitionBy("label").orderBy(F.xxhash64("text"))
    running_bytes = F.sum(F.when(text_bytes <= config.max_bytes, text_bytes)).over(
        label_window
    )
    capped_df = texts_df.withColumn(
        "needed", F.greatest(running_bytes, text_bytes)
    ).filter(F.col("needed") <= config.max_bytes)
    return capped_df.drop("needed")
