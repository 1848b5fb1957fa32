"""Score document quality with supervised embeddings of words, word bigrams and character n-grams.

Case and punctuation are preserved because all-caps text and runs of symbols often indicate low quality. Word bigrams
capture repeated words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallygate.llm.bag_classifier import BagClassifier
from tallygate.llm.bag_training import TrainingConfig
from tallygate.llm.subwords import SubwordTokenizer

THRESHOLD = 0.5
SUBWORDS = SubwordTokenizer(
    shortest=2, longest=4, fold=False, word_pairs=True, padding=5
)
TRAINING_CONFIG = TrainingConfig(max_bytes=4 << 20, learning_rate=3.0)


def train_quality(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TRAINING_CONFIG
) -> BagClassifier:
    """Train on the ``quality`` flags in ``labels``. See :meth:`BagClassifier.fit` for edge cases and sampling."""
    return BagClassifier.fit(
        docs, labels.selectExpr("doc_id", "quality AS label"), SUBWORDS, config
    )


def score_quality(
    docs: DataFrame, model: BagClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` flag, based only on its full text.

    Null text is scored as empty. Rows with a null or duplicate id each get their own result. Other columns are
    ignored.
    """
    return model.classify(docs, threshold)
