"""Jobs that train the models other jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.functions.text import has_text
from revpulse.operators import models
from revpulse.operators.sentiment_model import train_sentiment
from revpulse.sources.storage import run_dir, write_and_reload
from revpulse.sources.tables import Tables


def sentiment_model_training(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train a sentiment model on labelled market reviews and judge each review by models that haven't seen its text.

    ``model_dir`` then holds the model (``model``, for ``stored_sentiment``), these
    judgements (``unseen``) and how often they are right, beside the word list's
    (``accuracy``).
    """
    model_dir = model_dir or run_dir(spark, "sentiment_model")
    reviews = Tables(spark, data_dir).market_reviews.where(
        F.col("sentiment").isin("Positive", "Neutral", "Negative") & has_text(F.col("user_review"))).select(
        "review_id", F.col("user_review").alias("text"), F.col("sentiment").alias("label"))
    judged = write_and_reload(train_sentiment(reviews, f"{model_dir}/model"), f"{model_dir}/unseen")
    listed = reviews.select((F.initcap(models.sentiment(F.col("text"))["label"]) == F.col("label")).alias("right"))
    judged.agg(F.count(F.lit(1)).alias("reviews"), F.avg((F.col("predicted") == F.col("label")).cast("int")).alias("model")).join(
        listed.agg(F.avg(F.col("right").cast("int")).alias("word_list"))).write.mode("overwrite").parquet(f"{model_dir}/accuracy")
    return judged
