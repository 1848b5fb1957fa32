"""Tests for the toxicity and quality classifiers. All insults and low-quality text are synthetic test data."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tallygate.llm import quality, queries, toxicity
from tallygate.llm.bag_classifier import BagClassifier
from tallygate.llm.subwords import SubwordTokenizer
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows


def labels(spark, rows):
    return spark.createDataFrame(
        [(doc_id, y, y) for doc_id, y in rows], "doc_id long, toxic int, quality int"
    )


def examples():
    rng = random.Random(8)
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    insults = ["blockhead", "nincompoop"]
    return [
        (doc_id, f"{generate_text(rng, 60, 300)} {rng.choice(insults) * y}")
        for doc_id, y in label_rows
    ], label_rows


@pytest.fixture(scope="module")
def model(spark):
    docs, label_rows = examples()
    return toxicity.train_toxicity(documents(spark, docs), labels(spark, label_rows))


@pytest.mark.parametrize("subwords", [toxicity.SUBWORDS, quality.SUBWORDS])
def test_bag_average_is_independent_of_batching(subwords):
    texts = ["a", "", None, " Two  words\n", "!!!", "so so so 😀 größer", "x" * 5_000]
    values = np.random.default_rng(0).normal(size=1 << subwords.bucket_bits)

    def compute_averages(batch):
        bags = subwords.bags(pa.array(batch, pa.string()))
        return bags.average(values[bags.buckets]).tolist()

    assert compute_averages(texts) == [compute_averages([text])[0] for text in texts]


def test_tokenizer_assigns_one_bucket_per_word_and_ngram():
    bags = SubwordTokenizer(shortest=3, longest=4).bags(pa.array(["Where, where"]))
    assert bags.words.sizes.tolist() == [1 + 5 + 4] * 2
    assert len(bags.buckets) == 10


def test_backward_pass_is_transpose_of_average():
    rng = np.random.default_rng(1)
    bags = quality.SUBWORDS.bags(pa.array(["a b a", "", "bb cc cc a"]))
    values = rng.normal(size=len(bags.buckets))
    errors = rng.normal(size=3)
    assert bags.average(values) @ errors == pytest.approx(
        values @ bags.share_out(errors)
    )


def test_detects_unseen_misspellings_at_any_position(spark, model):
    clean = generate_text(random.Random(9), 40, 300)
    docs = [
        (1, f"{clean} BLOCKHED!"),
        (2, f"nincomp00p {clean}"),
        (3, f"{clean} sunflower"),
        (4, clean),
    ]
    assert_rows(
        toxicity.score_toxicity(documents(spark, docs), model).drop("score"),
        [(1, 1), (2, 1), (3, 0), (4, 0)],
    )


def test_scores_edge_case_rows(spark, model):
    toxic = [(None, "blockhead"), (4, "w1 " * 1_000_000 + "blockhead " * 50_000)]
    clean = [(1, None), (2, ""), (3, "w1"), (3, "w1")]
    docs_df = with_conflicting_columns(documents(spark, clean + toxic))
    assert_rows(
        toxicity.drop_toxic(docs_df, model),
        [(*row, *CONFLICTING_COLUMNS) for row in clean],
    )
    for score_fn in (toxicity.score_toxicity, quality.score_quality):
        actual = score_fn(docs_df, model).collect()
        assert len(actual) == 6 and all(0 <= row.score <= 1 for row in actual)
        assert len({row.score for row in actual if row.doc_id in (1, 2)}) == 1
        assert score_fn(documents(spark, []), model).isEmpty()


def test_training_ignores_partitioning_duplicates_and_invalid_labels(spark, model):
    docs, label_rows = examples()
    docs_df = documents(
        spark, [*docs, *docs[:50], (None, "blockhead"), (500, "w1"), (501, "w2")]
    ).repartition(3)
    labels_df = labels(
        spark,
        [*label_rows, *label_rows[:9], (None, 1), (500, None), (501, 7), (999, 1)],
    )
    retrained = toxicity.train_toxicity(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels_df)
    )
    assert all(map(np.array_equal, retrained.weights, model.weights))


@pytest.mark.parametrize("bound", [{"max_rows": 1}, {"max_bytes": 4}])
def test_training_sample_respects_size_limits(spark, bound):
    docs_df = documents(spark, enumerate(["aaa", "bbb", "ccc", "ddd"]))
    labels_df = labels(spark, enumerate([0, 0, 1, 1]))
    fitted = quality.train_quality(
        docs_df, labels_df, replace(quality.TRAINING_CONFIG, **bound)
    )
    buckets_per_doc = (
        fitted.subwords.bags(pa.array([row.text])).buckets for row in docs_df.collect()
    )
    is_sampled = [
        np.isin(buckets, fitted.weights.buckets).any() for buckets in buckets_per_doc
    ]
    assert sum(is_sampled[:2]) == sum(is_sampled[2:]) == 1


@pytest.mark.parametrize(
    ("flags", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, flags, score):
    docs_df = documents(spark, [(1, None)])
    assert (
        quality.score_quality(
            docs_df, quality.train_quality(docs_df, labels(spark, flags))
        )
        .first()
        .score
        == score
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs_df = documents(spark, examples()[0][:8])
    model.save(spark, str(tmp_path / "model"))
    assert_rows(
        BagClassifier.load(spark, str(tmp_path / "model")).classify(docs_df, 0.3),
        model.classify(docs_df, 0.3),
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_recall(spark, large_dir, query, label):
    y_true = dict(read_table_rows(large_dir, "labels", "doc_id", label))
    held_out = [
        row
        for row in query(spark, large_dir).collect()
        if row.held_out and row.doc_id in y_true
    ]
    recall = [
        np.mean([row.predicted == y for row in held_out if y_true[row.doc_id] == y])
        for y in (0, 1)
    ]
    assert recall[0] >= 0.98 and recall[1] >= 0.92, recall
