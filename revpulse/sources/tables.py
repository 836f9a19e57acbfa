"""Declared schemas of the raw inputs and a reader that enforces them.

Reading with a declared schema avoids inference, keeps column types stable
across landings and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, B, TS, D = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


VECTOR_METADATA = _schema(("source", S), ("product", S), ("category", S), ("sentiment", S), ("subreddit", S))

ALERT = _schema(("date", T.DateType()), ("category", S), ("type", S), ("change", D))

SCHEMAS: dict[str, T.StructType] = {
    # One store's review export: title in `review`, body in `summary`.
    "shop_reviews": _schema(("review_id", L), ("product_name", S), ("review", S), ("summary", S), ("rate", S)),
    # A second marketplace export with its own labels and free-text dates.
    "market_reviews": _schema(("review_id", L), ("product_name", S), ("user_review", S), ("star_rating", S),
                              ("date_of_review", S), ("category", S), ("sentiment", S)),
    # Marketplace API review file.
    "api_reviews": _schema(("row_id", L), ("source", S), ("label", S), ("review_text", S), ("rating", S),
                           ("review_date", S)),
    # One row per landed HTTP response of the collectors.
    "feed_responses": _schema(("response_id", L), ("feed", S), ("query", S), ("asin", S), ("status", I),
                              ("body", S), ("collected_at", TS)),
    "news_articles": _schema(("source", S), ("author", S), ("title", S), ("description", S), ("content", S),
                             ("url", S), ("image_url", S), ("published_at", S), ("category", S),
                             ("query_used", S), ("collected_at", TS), ("sentiment_label", S)),
    "social_posts": _schema(("post_id", S), ("source", S), ("category_label", S), ("search_query", S),
                            ("title", S), ("selftext", S), ("subreddit", S), ("score", L), ("num_comments", L),
                            ("created_date", TS), ("sentiment_label", S), ("sentiment_score", D)),
    "listing_reviews": _schema(("source", S), ("category", S), ("keyword_used", S), ("asin", S),
                               ("product_title", S), ("brand", S), ("price", S), ("rating", S),
                               ("review_title", S), ("review_text", S), ("review_date", S), ("reviewer", S),
                               ("verified_purchase", B), ("collected_at", TS), ("sentiment_label", S)),
    "vector_docs": _schema(("doc_id", L), ("kind", S), ("text", S), ("vector", T.ArrayType(T.FloatType())),
                           ("metadata", VECTOR_METADATA)),
    "questions": _schema(("question_id", L), ("asked_at", TS), ("question", S),
                         ("vector", T.ArrayType(T.FloatType()))),
    # One notification message per feed run.
    "outbox_messages": _schema(("message_id", L), ("run_at", TS), ("feed", S), ("status", S), ("alert_count", L),
                               ("alerts", T.ArrayType(ALERT))),
    # Search terms per feed; a small dimension that does not grow with the data.
    "taxonomy": _schema(("feed", S), ("category", S), ("query", S), ("position", I)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table under ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the input tables of one data folder: ``Tables(spark, d).market_reviews``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
