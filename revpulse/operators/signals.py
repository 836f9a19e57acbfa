"""Per-source scored rows that feed the weekly sentiment series.

Each function returns ``(day date, category string, score int)`` rows with the
source's own drop rules applied, projecting only the columns it needs so the
Parquet scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.functions.dates import parse_instant, review_day, utc_date
from revpulse.functions.sentiment import label_score, normalized_label


def _present(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def market_review_signal(market_reviews: DataFrame) -> DataFrame:
    """Market reviews with a readable date, a category and a sentiment label.

    Labels score exactly (Positive 1, Neutral 0, Negative -1); other labels
    stay in the row counts without a score.
    """
    return (
        market_reviews.select(review_day(F.col("date_of_review")).alias("day"), "category", "sentiment")
        .filter(F.col("day").isNotNull() & _present("category") & _present("sentiment"))
        .select("day", "category", label_score(F.col("sentiment")).alias("score"))
    )


def news_time_checked(news_articles: DataFrame) -> DataFrame:
    """News rows with their publish instant parsed (null when unreadable)."""
    return news_articles.withColumn("published_ts", parse_instant(F.col("published_at")))


def news_signal(news_articles: DataFrame, *also: str) -> DataFrame:
    """News history rows with a readable publish time and a category; every repeat counts. Columns ``also`` are kept."""
    return (
        news_time_checked(news_articles.select("published_at", "category", "sentiment_label", *also))
        .filter(F.col("published_ts").isNotNull() & _present("category"))
        .select(utc_date(F.col("published_ts")).alias("day"), "category",
                label_score(F.col("sentiment_label")).alias("score"), *also)
    )


def unreadable_publish_times(news_articles: DataFrame) -> DataFrame:
    """One-row report: history rows whose publish time does not read."""
    return news_time_checked(news_articles.select("published_at")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("published_ts").isNull()).alias("unreadable_published_at"),
    )


def listing_signal(listing_reviews: DataFrame, *also: str) -> DataFrame:
    """Listing review history rows with a readable review date and a category. Columns ``also`` are kept."""
    return (
        listing_reviews.select(review_day(F.col("review_date")).alias("day"), "category", "sentiment_label", *also)
        .filter(F.col("day").isNotNull() & _present("category"))
        .select("day", "category", label_score(F.col("sentiment_label")).alias("score"), *also)
    )


def social_signal(social_posts: DataFrame, *also: str) -> DataFrame:
    """Social posts with a creation time, a label and a category; labels normalized first. Columns ``also`` are kept."""
    return (
        social_posts.select("created_date", "category_label", "sentiment_label", *also)
        .filter(F.col("created_date").isNotNull() & F.col("sentiment_label").isNotNull()
                & _present("category_label"))
        .select(utc_date(F.col("created_date")).alias("day"), F.col("category_label").alias("category"),
                label_score(F.col("sentiment_label"), normalize=True).alias("score"), *also)
    )
