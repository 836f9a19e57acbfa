"""Dashboard aggregates over reviews, social posts and news.

Every metric is one hash aggregate with a partial (map-side) step before the
shuffle, so a key holding a large share of the rows only adds to one
partial counter per task. Null keys are left out, as a selection widget would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.functions.dates import month_end, review_day, week_end


def review_kpis(df: DataFrame) -> DataFrame:
    """Total rows and the percentage of Positive, Negative and Neutral labels of all rows."""
    total = F.count(F.lit(1))

    def pct(label: str):
        hits = (F.count_if(F.col("sentiment_label") == label) * F.lit(100)).cast("decimal(20,0)")
        return F.round(F.try_divide(hits, total.cast("decimal(20,0)")), 1).cast("double")

    return df.agg(total.alias("total_reviews"), pct("Positive").alias("positive_pct"),
                  pct("Negative").alias("negative_pct"), pct("Neutral").alias("neutral_pct"))


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per observed combination of non-null keys."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def ranked_count(df: DataFrame, key: str, name: str = "count", alias: str | None = None) -> DataFrame:
    """Rows per non-null key value, largest first, ties by value."""
    out = count_by(df, [key], name)
    if alias:
        out = out.withColumnRenamed(key, alias)
        key = alias
    return out.orderBy(F.desc(name), F.asc(key))


def sentiment_distribution(df: DataFrame) -> DataFrame:
    return ranked_count(df, "sentiment_label")


def category_sentiment(df: DataFrame) -> DataFrame:
    return count_by(df, ["category", "sentiment_label"])


def weekly_sentiment_counts(df: DataFrame) -> DataFrame:
    """Rows per (Sunday week end, label) of reviews with a readable date and a label."""
    rows = df.select(week_end(review_day(F.col("review_date"))).alias("week_end"), "sentiment_label")
    return count_by(rows, ["week_end", "sentiment_label"])


def monthly_category_demand(df: DataFrame) -> DataFrame:
    """Rows per (month end, category) of reviews with a readable date and a category."""
    rows = df.select(month_end(review_day(F.col("review_date"))).alias("month_end"), "category")
    return count_by(rows, ["month_end", "category"])


def filter_options(df: DataFrame) -> DataFrame:
    """Distinct non-null sources and categories, as (kind, value) rows."""
    kinds = df.select(F.explode(F.array(
        F.struct(F.lit("source").alias("kind"), F.col("source").alias("value")),
        F.struct(F.lit("category").alias("kind"), F.col("category").alias("value")),
    )).alias("o")).select("o.kind", "o.value")
    return kinds.filter(F.col("value").isNotNull()).distinct()


def cross_source_mentions(reviews: DataFrame, social: DataFrame, news: DataFrame) -> DataFrame:
    """Mentions per category in each source, zero where a source is silent.

    The three sources are tagged and stacked, then counted in a single
    aggregate: one shuffle instead of two full outer joins.
    """
    tagged = (reviews.select(F.col("category"), F.lit(0).alias("src"))
              .unionByName(social.select(F.col("category_label").alias("category"), F.lit(1).alias("src")))
              .unionByName(news.select(F.col("category"), F.lit(2).alias("src"))))
    return tagged.filter(F.col("category").isNotNull()).groupBy("category").agg(
        F.count_if(F.col("src") == 0).alias("review_mentions"),
        F.count_if(F.col("src") == 1).alias("reddit_mentions"),
        F.count_if(F.col("src") == 2).alias("news_mentions"),
    )
