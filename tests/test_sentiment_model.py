"""The learned sentiment model on made-up reviews and on labelled ones."""

import os
import random
from revpulse.operators.sentiment_model import stored_sentiment, train_sentiment
from revpulse.plans.model_jobs import sentiment_model_training

TELLING = {"Positive": "splendid joyful", "Neutral": "plain usual", "Negative": "awful torn"}


def test_no_reviews_give_an_even_model(spark, tmp_path):
    empty = spark.createDataFrame([], "review_id long, text string, label string")
    assert train_sentiment(empty, str(tmp_path / "m")).count() == 0
    assert stored_sentiment(spark, str(tmp_path / "m"))()(["good"]).round(6).tolist() == [[0.333333] * 3]


def test_the_model_beats_the_word_list(spark, data_root, tmp_path):
    judged = sentiment_model_training(spark, os.path.join(data_root, "sf0.1"), str(tmp_path))
    assert judged.columns == ["review_id", "label", "predicted", "confidence"]
    record = spark.read.parquet(str(tmp_path / "accuracy")).first()
    most = max(r["count"] for r in judged.groupBy("label").count().collect()) / record.reviews
    assert record.model > max(record.word_list, most + 0.1)
