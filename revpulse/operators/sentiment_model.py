"""A sentiment model learned from labelled reviews: naive Bayes over hashed words.

Training is counting: how many texts of each label hold each word. Counts add up, so
they are kept for each fold of the texts. The model for a fold is the sum of the
others, and all of them come from one pass over the reviews.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.sources.storage import write_and_reload

LABELS = ("negative", "neutral", "positive")
BUCKETS = 1 << 15  # words are hashed into this many; it bounds the model and what training sends to the driver
FOLDS = 5
WORD = re.compile(r"[^\W\d_]+")


def plain_text(text: str) -> str:
    """The text in lower case with single spaces: what makes two reviews the same text."""
    return " ".join(text.lower().split())


def fold_of(text: str) -> int:
    return zlib.crc32(plain_text(text).encode()) % FOLDS


def word_buckets(text: str) -> np.ndarray:
    return np.unique([zlib.crc32(w.encode()) % BUCKETS for w in set(WORD.findall(plain_text(text)))]).astype(np.int64)


class CountedSentiment:
    """Probabilities of ``labels`` from how many texts of each label hold each word.

    ``words`` has a row per label and a column per bucket, ``texts`` a number per label.
    A model that has seen no text gives each label the same probability.
    """

    labels = LABELS

    def __init__(self, words: np.ndarray, texts: np.ndarray):
        known = max(1, int((words.sum(axis=0) > 0).sum()))
        self.weights = np.log(words + 1.0) - np.log(words.sum(axis=1, keepdims=True) + known)
        self.prior = np.log(texts + 1.0)

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        sums = np.array([self.prior + self.weights[:, word_buckets(t)].sum(axis=1) for t in texts]).reshape(-1, len(LABELS))
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def count_words(reviews: DataFrame) -> DataFrame:
    """``fold, label, bucket, texts``: how many of the reviews ``text, label`` hold a word of each bucket.

    ``label`` is a place in ``LABELS``. Bucket -1 counts all texts. Each task adds up its own first.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS, len(LABELS), BUCKETS + 1), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                own = sums[fold_of(text), label]
                own[word_buckets(text)] += 1
                own[-1] += 1
        fold, label, bucket = np.nonzero(sums)
        yield pd.DataFrame({"fold": fold, "label": label, "bucket": np.where(bucket == BUCKETS, -1, bucket),
                            "texts": sums[fold, label, bucket]})

    return reviews.mapInPandas(count, "fold int, label int, bucket int, texts long").groupBy("fold", "label", "bucket").agg(
        F.sum("texts").alias("texts"))


def _counts(table: DataFrame) -> np.ndarray:
    """The counts as an array: a row per fold and label, a column per bucket, all texts last. Bounded by ``BUCKETS``."""
    sums = np.zeros((FOLDS, len(LABELS), BUCKETS + 1))
    found = table.toPandas()
    sums[found["fold"], found["label"], found["bucket"]] = found["texts"]
    return sums


def _model(sums: np.ndarray) -> CountedSentiment:
    return CountedSentiment(sums[:, :-1], sums[:, -1])


def stored_sentiment(spark: SparkSession, path: str) -> Callable[[], CountedSentiment]:
    """A model factory for feed scoring, from the counts that training stored at ``path``."""
    sums = _counts(spark.read.parquet(path)).sum(axis=0)
    return lambda: _model(sums)


def train_sentiment(reviews: DataFrame, path: str) -> DataFrame:
    """Store a model trained on all ``reviews`` at ``path``, and judge each by models that haven't seen its text.

    ``reviews`` has ``review_id``, ``text``, neither null, and ``label``, one of
    Positive, Neutral and Negative. Returns ``review_id, label, predicted, confidence``.
    """
    place = F.array_position(F.lit(list(LABELS)), F.lower("label")).cast("int") - 1
    sums = _counts(write_and_reload(count_words(reviews.select("text", place.alias("label"))), path))

    @F.pandas_udf("predicted string, confidence double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        unseen = [_model(sums.sum(axis=0) - own) for own in sums]
        for texts in batches:
            folds = texts.map(fold_of).to_numpy(int)
            odds = np.zeros((len(texts), len(LABELS)))
            for fold in np.unique(folds):
                odds[folds == fold] = unseen[fold](texts[folds == fold].tolist())
            yield pd.DataFrame({"predicted": [LABELS[i].capitalize() for i in odds.argmax(axis=1)], "confidence": odds.max(axis=1)})

    return reviews.withColumn("judged", judge("text")).select("review_id", "label", "judged.*")
