"""Feed jobs: parse landed responses, quarantine failures, refresh the news,
marketplace and social histories, and raise alerts with one outbox message
per run.

Refresh runs write under a run folder: ``quarantine/``, the feed's appended
history batches, ``outbox/`` and ``reports/``. Give a feed's runs the same
``state_dir`` to let each go on from the one before. A run is identified by a batch
id; running it again with the same id replaces its earlier output, and a new
run adds only what the history lacks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.functions.text import all_blank, has_text, is_blank, joined_text
from revpulse.operators import dedup, feeds, models, signals, trends
from revpulse.operators.trends import MARKETPLACE_PRESET, NEWS_PRESET, SOCIAL_PRESET
from revpulse.plans.trend_jobs import new_batch_id, outbox_message
from revpulse.sources import responses as rsp
from revpulse.sources.history import AppendHistory
from revpulse.sources.storage import run_dir
from revpulse.sources.tables import SCHEMAS, Tables


# ------------------------------------------------------------------ parsing


def parse_news_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per article of the good landed news responses."""
    return rsp.parse_news(Tables(spark, data_dir).feed_responses)


def parse_product_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product hit of the good landed product searches."""
    return rsp.parse_product_hits(Tables(spark, data_dir).feed_responses)


def parse_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review of the good landed product review fetches."""
    return rsp.parse_product_reviews(Tables(spark, data_dir).feed_responses)


def parse_social_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post of the good landed social searches."""
    return rsp.parse_social(Tables(spark, data_dir).feed_responses)


def quarantine(responses: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Write a run's failed responses to the quarantine table and return them as stored."""
    target = f"{path}/batch={batch_id}"
    failed = rsp.failed_responses(responses)
    failed.write.mode("overwrite").parquet(target)
    return responses.sparkSession.read.schema(failed.schema).parquet(target)


def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed landed responses with their reason, written to a quarantine table."""
    return quarantine(Tables(spark, data_dir).feed_responses, run_dir(spark, "failed_responses") + "/quarantine",
                      new_batch_id())


def tag_feed_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed response with the categories of the search term that fetched it."""
    t = Tables(spark, data_dir)
    return feeds.tag_category(t.feed_responses, t.taxonomy)


def top_product_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five hits of each product search that carry a product id."""
    return feeds.top_products(parse_product_hits(spark, data_dir))


def pairs(tables: Tables) -> DataFrame:
    r = tables.feed_responses
    return feeds.product_review_pairs(feeds.top_products(rsp.parse_product_hits(r)), rsp.parse_product_reviews(r),
                                      tables.taxonomy)


def product_review_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept search hits paired with the same-day landed reviews of their product."""
    return pairs(Tables(spark, data_dir)).drop("tax_position")


# ------------------------------------------------------------------ refresh runs


def _message(feed: str, series: DataFrame, preset, path: str, batch_id: str, empty_batch: bool = False) -> None:
    msg = outbox_message(feed, series, preset)
    if empty_batch:
        none = F.filter("alerts", lambda a: F.lit(False))
        msg = msg.withColumns({"status": F.lit("empty_batch"), "alert_count": F.lit(0).cast("long"), "alerts": none})
    msg.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def news_history(spark: SparkSession, tables: Tables, out_dir: str) -> AppendHistory:
    return AppendHistory(spark, SCHEMAS["news_articles"], f"{out_dir}/news_history", base=[tables.news_articles])


def refresh_news(spark: SparkSession, tables: Tables, out_dir: str, batch_id: str | None = None,
                 factory: Callable[[], object] = models.lexicon_sentiment,
                 responses: DataFrame | None = None) -> DataFrame:
    """One news run: quarantine failures, append new scored articles, alert over the updated history.

    Returns the articles this run appended.
    """
    batch_id = batch_id or new_batch_id()
    responses = tables.feed_responses if responses is None else responses
    quarantine(responses, f"{out_dir}/quarantine", batch_id)
    history = news_history(spark, tables, out_dir)
    fresh = feeds.score_news(feeds.new_articles(responses, tables.taxonomy, history.read(before=batch_id)), factory)
    history.write_batch(fresh, batch_id)
    full = history.read()
    series = trends.sentiment_series(signals.news_signal(full), "day", "category", "score")
    _message("news", series, NEWS_PRESET, f"{out_dir}/outbox", batch_id)
    signals.unreadable_publish_times(full).write.mode("overwrite").parquet(f"{out_dir}/reports/batch={batch_id}")
    appended = spark.read.schema(SCHEMAS["news_articles"]).parquet(f"{history.delta_path}/batch={batch_id}")
    return appended.select(*feeds.NEWS_COLUMNS)


def news_feed_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """New categorized, scored articles from the landed news responses, appended to the history."""
    return refresh_news(spark, Tables(spark, data_dir), state_dir or run_dir(spark, "news_feed_refresh"))


def news_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The news history after merging in the newly landed articles (only urls it lacked)."""
    tables = Tables(spark, data_dir)
    out = run_dir(spark, "news_history_merge")
    refresh_news(spark, tables, out)
    return news_history(spark, tables, out).read().select(*feeds.HISTORY_NEWS_COLUMNS)


def refresh_marketplace(spark: SparkSession, tables: Tables, out_dir: str, batch_id: str | None = None,
                        factory: Callable[[], object] = models.lexicon_sentiment) -> DataFrame:
    """One marketplace run: pair hits with reviews, dedup within the run, score, append, alert."""
    batch_id = batch_id or new_batch_id()
    quarantine(tables.feed_responses, f"{out_dir}/quarantine", batch_id)
    history = AppendHistory(spark, SCHEMAS["listing_reviews"], f"{out_dir}/listing_history",
                            base=[tables.listing_reviews])
    history.write_batch(feeds.marketplace_batch(pairs(tables), factory), batch_id)
    appended = spark.read.schema(SCHEMAS["listing_reviews"]).parquet(f"{history.delta_path}/batch={batch_id}")
    series = trends.sentiment_series(signals.listing_signal(history.read()), "day", "category", "score")
    empty = appended.limit(1).count() == 0
    _message("marketplace", series, MARKETPLACE_PRESET, f"{out_dir}/outbox", batch_id, empty_batch=empty)
    return appended.select(*feeds.LISTING_COLUMNS)


def marketplace_feed_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Top search hits paired with landed reviews, deduplicated within the run, scored and appended."""
    return refresh_marketplace(spark, Tables(spark, data_dir), state_dir or run_dir(spark, "marketplace_feed_refresh"))


def refresh_social(spark: SparkSession, tables: Tables, out_dir: str, batch_id: str | None = None,
                   factory: Callable[[], object] = models.lexicon_sentiment) -> DataFrame:
    """One social run: parse and score posts, replace the snapshot, alert over it."""
    batch_id = batch_id or new_batch_id()
    quarantine(tables.feed_responses, f"{out_dir}/quarantine", batch_id)
    path = f"{out_dir}/social_snapshot"
    batch = feeds.social_batch(tables.feed_responses, tables.taxonomy, factory)
    batch.write.mode("overwrite").parquet(path)
    snapshot = spark.read.schema(batch.schema).parquet(path)
    series = trends.sentiment_series(signals.social_signal(snapshot), "day", "category", "score")
    _message("social", series, SOCIAL_PRESET, f"{out_dir}/outbox", batch_id)
    return snapshot


def social_feed_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Categorized, scored posts of the landed social searches, replacing the snapshot."""
    return refresh_social(spark, Tables(spark, data_dir), state_dir or run_dir(spark, "social_feed_refresh"))


# ------------------------------------------------------------------ history cleaning and scoring


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """News history without rows that repeat another row in every column."""
    return dedup.drop_exact_duplicates(Tables(spark, data_dir).news_articles)


def drop_blank_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social posts whose body is null or holds some non-white-space text."""
    p = Tables(spark, data_dir).social_posts
    return p.filter(F.col("selftext").isNull() | has_text(F.col("selftext"))).select(
        "post_id", "category_label", "title", "selftext", "created_date", "sentiment_label")


def model_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text a sentiment model reads for each news article, and whether it is blank."""
    n = Tables(spark, data_dir).news_articles
    fields = [F.col("title"), F.col("description"), F.col("content")]
    return n.select("url", "collected_at", joined_text(fields, ". ").alias("model_text"),
                    all_blank(fields).alias("is_blank"))


def dedup_news_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """First history row of each news url, so an article found twice keeps its earlier category."""
    t = Tables(spark, data_dir)
    hist = t.news_articles.filter(F.col("url").isNotNull())
    first = dedup.keep_first_by_collection(hist, ["url"], t.taxonomy, "news", "query_used")
    return first.select("url", "source", "title", "published_at", "category", "query_used", "collected_at",
                        "sentiment_label")


def dedup_listing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """First listing history row per (product, review text)."""
    t = Tables(spark, data_dir)
    first = dedup.keep_first_by_collection(t.listing_reviews, ["asin", "review_text"], t.taxonomy,
                                           "product_search", "keyword_used")
    return first.select("asin", "review_text", "category", "keyword_used", "rating", "review_date",
                        "collected_at", "sentiment_label")


def score_news_sentiment(spark: SparkSession, data_dir: str,
                         factory: Callable[[], object] = models.lexicon_sentiment) -> DataFrame:
    """Three-class sentiment of every news history article, by the injected model."""
    n = Tables(spark, data_dir).news_articles.select("url", "collected_at", "title", "description", "content")
    return feeds.score_news(n, factory).select("url", "collected_at", "sentiment_label")


def score_social_sentiment(spark: SparkSession, data_dir: str,
                           factory: Callable[[], object] = models.lexicon_sentiment) -> DataFrame:
    """Lower-case label, top probability and -1/0/1 score of every social post's whole text, by the injected model.

    A post without text is neutral, with probability 0.
    """
    p = Tables(spark, data_dir).social_posts
    text = joined_text([F.col("title"), F.col("selftext")], " ")
    s = p.select("post_id", "category_label", text.alias("combined_text")).withColumn(
        "_s", models.sentiment(F.col("combined_text"), factory))
    blank = is_blank(F.col("combined_text"))
    label = F.when(blank, "neutral").otherwise(F.lower(F.col("_s.label")))
    return s.select("post_id", "category_label", label.alias("sentiment_label"),
                    F.when(blank, 0.0).otherwise(F.col("_s.confidence")).alias("sentiment_confidence"),
                    F.when(label == "positive", 1).when(label == "negative", -1).otherwise(0).alias(
                        "sentiment_numeric"))
