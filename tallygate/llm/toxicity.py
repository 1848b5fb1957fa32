"""Score document toxicity with a bag-of-subwords model, which also catches unseen spellings of slurs.

A few words can make a long text toxic and no other word cancels them out, but averaging dilutes their signal. Training
therefore focuses on n-grams that are more frequent in toxic texts, leaving the vectors of all other words near zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallygate.llm.bag_classifier import BagClassifier
from tallygate.llm.bag_training import TrainingConfig
from tallygate.llm.corpus import repartition_if_small
from tallygate.llm.subwords import SubwordTokenizer

THRESHOLD = 0.3
SUBWORDS = SubwordTokenizer(
    shortest=4, longest=6, longest_stem=9, fold=True, padding=50
)
TRAINING_CONFIG = TrainingConfig(learning_rate=300.0, focus=4.0)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TRAINING_CONFIG
) -> BagClassifier:
    """Train on the ``toxic`` flags in ``labels``. See :meth:`BagClassifier.fit` for edge cases and sampling."""
    return BagClassifier.fit(
        docs, labels.selectExpr("doc_id", "toxic AS label"), SUBWORDS, config
    )


def score_toxicity(
    docs: DataFrame, model: BagClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` flag, based only on its full text.

    Null text is scored as empty. Rows with a null or duplicate id each get their own result. Other columns are
    ignored.
    """
    return model.classify(docs, threshold)


def drop_toxic(
    docs: DataFrame, model: BagClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` does not flag, unchanged and including duplicates."""
    return repartition_if_small(docs).filter(
        model.probability(docs.sparkSession, "text") < threshold
    )
