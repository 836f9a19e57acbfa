"""Trend and alert jobs over the input tables.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; nothing is collected on the driver.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revpulse.functions.dates import month_end, parse_event_time, utc_date, week_end, week_start
from revpulse.functions.sentiment import label_score as score_of, normalized_label
from revpulse.operators import signals, trends
from revpulse.operators.trends import (
    MARKETPLACE_PRESET, NEWS_PRESET, REVIEW_PRESET, SOCIAL_PRESET, SPIKES_ALL_WEEKS, AlertPreset,
)
from revpulse.sources.history import AppendHistory
from revpulse.sources.storage import run_dir, write_table
from revpulse.sources.tables import ALERT, Tables


def _series(signal: DataFrame) -> DataFrame:
    return trends.sentiment_series(signal, "day", "category", "score")


def weekly_category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment per category and Monday week of the market reviews."""
    sig = signals.market_review_signal(Tables(spark, data_dir).market_reviews)
    return trends.weekly_sentiment(sig, "day", "category", "score").select(
        "category", "week", "weekly_sentiment", "n_rows", "n_scored")


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-week rolling mean of weekly market review sentiment over observed weeks."""
    return trends.rolling_sentiment(weekly_category_sentiment(spark, data_dir))


def sentiment_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change of the rolling market review sentiment."""
    return trends.sentiment_deltas(rolling_sentiment(spark, data_dir))


def spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spikes and reversals of weekly market review sentiment over all weeks (threshold 0.2)."""
    return trends.alerts_from_series(sentiment_deltas(spark, data_dir), SPIKES_ALL_WEEKS)


def review_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review alerts at threshold 0.3, for the latest two week buckets only."""
    return trends.alerts_from_series(sentiment_deltas(spark, data_dir), REVIEW_PRESET)


def recent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly series restricted to the last two week buckets of the whole series."""
    return trends.recent_weeks(sentiment_deltas(spark, data_dir))


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market review alerts of the last two weeks that had any alert."""
    return trends.recent_alerts(spike_alerts(spark, data_dir))


def news_series(tables: Tables) -> DataFrame:
    return _series(signals.news_signal(tables.news_articles))


def listing_series(tables: Tables) -> DataFrame:
    return _series(signals.listing_signal(tables.listing_reviews))


def social_series(tables: Tables) -> DataFrame:
    return _series(signals.social_signal(tables.social_posts))


def news_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spikes and reversals of weekly news sentiment over the whole history.

    How many articles have an unreadable publish time, and so don't count, is written to a report.
    """
    tables = Tables(spark, data_dir)
    write_table(signals.unreadable_publish_times(tables.news_articles), run_dir(spark, "news_alerts") + "/report")
    return trends.alerts_from_series(news_series(tables), NEWS_PRESET)


def category_sentiment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and week, how much happier customers are than the news: review minus news sentiment."""
    def side(weekly: DataFrame, name: str, count: str) -> DataFrame:
        return weekly.select("category", "week", F.col("weekly_sentiment").alias(name), F.col("n_scored").alias(count))

    news = trends.weekly_sentiment(signals.news_signal(Tables(spark, data_dir).news_articles), "day", "category", "score")
    both = side(weekly_category_sentiment(spark, data_dir), "review_sentiment", "n_reviews").join(
        side(news, "news_sentiment", "n_articles"), ["category", "week"], "full")
    return both.select("category", "week", "review_sentiment", "news_sentiment",
                       (F.col("review_sentiment") - F.col("news_sentiment")).alias("gap"),
                       *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_reviews", "n_articles")))


def marketplace_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spikes and reversals of weekly listing review sentiment over all weeks."""
    return trends.alerts_from_series(listing_series(Tables(spark, data_dir)), MARKETPLACE_PRESET)


def social_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social sentiment alerts, keeping the last two weeks that had any."""
    return trends.alerts_from_series(social_series(Tables(spark, data_dir)), SOCIAL_PRESET)


def outbox_message(feed: str, series: DataFrame, preset: AlertPreset) -> DataFrame:
    """One notification row for a feed run.

    ``alerts`` holds the run's alerts sorted by date, category and type;
    ``status`` is ``alerts``, ``no_spikes`` when the feed had usable rows but no
    alert, or ``empty_batch`` when it had no usable rows. The alert list is
    bounded by the weekly series (categories x weeks), not by the input rows.
    """
    alerts = trends.alerts_from_series(series, preset).withColumnRenamed(preset.type_col, "type")
    alert = F.struct(F.col("date"), F.col("category"), F.col("type"), F.col("change"))
    tagged = series.select(F.lit(None).cast(alerts.select(alert).schema[0].dataType).alias("alert"),
                           F.lit(1).alias("week_row")).unionByName(
        alerts.select(alert.alias("alert"), F.lit(0).alias("week_row")))
    msg = tagged.agg(
        F.count_if(F.col("week_row") == 1).alias("weeks"),
        F.count("alert").alias("alert_count"),
        F.sort_array(F.collect_list("alert")).alias("alerts"),
    )
    return msg.select(
        F.lit(feed).alias("feed"),
        F.when(F.col("alert_count") > 0, "alerts").when(F.col("weeks") > 0, "no_spikes")
        .otherwise("empty_batch").alias("status"),
        "alert_count", "alerts",
    )


def outbox_messages(tables: Tables) -> DataFrame:
    return (
        outbox_message("news", news_series(tables), NEWS_PRESET)
        .unionByName(outbox_message("marketplace", listing_series(tables), MARKETPLACE_PRESET))
        .unionByName(outbox_message("social", social_series(tables), SOCIAL_PRESET))
    )


MESSAGE = T.StructType().add("feed", "string").add("status", "string").add("alert_count", "long").add(
    "alerts", T.ArrayType(ALERT))


def new_batch_id() -> str:
    """A batch id that sorts after every earlier one."""
    return f"{time.time_ns():020d}"


def outbox(spark: SparkSession, outbox_dir: str) -> AppendHistory:
    """The messages of all runs that were given this folder, a batch for each run."""
    return AppendHistory(spark, MESSAGE, outbox_dir)


def alert_outbox(spark: SparkSession, data_dir: str, outbox_dir: str | None = None) -> DataFrame:
    """Notification messages of the news, marketplace and social feeds, appended to an outbox.

    Give each run the same ``outbox_dir`` to keep all messages together. The result holds those of this run.
    """
    messages, run = outbox(spark, outbox_dir or run_dir(spark, "alert_outbox") + "/outbox"), new_batch_id()
    messages.write_batch(outbox_messages(Tables(spark, data_dir)), run)
    return messages.batches(since=run)


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert that a stored message holds or that today's histories give: when it was first sent, and whether it still holds.

    Alerts are told apart by feed, week, category and type. ``change`` is that of the
    first message, or today's if none was sent.
    """
    tables, key = Tables(spark, data_dir), ["feed", "week", "category", "type"]

    def listed(messages: DataFrame, *columns: str) -> DataFrame:
        return messages.select("feed", *columns, F.explode("alerts").alias("alert")).select(
            "feed", F.col("alert.date").alias("week"), "alert.category", "alert.type", *columns, "alert.change").dropna(subset=key)

    # A message may list an alert twice, so it is first reduced to one row for each message.
    sent = listed(tables.outbox_messages, "run_at", "message_id").groupBy(*key, "run_at", "message_id").agg(
        F.min("change").alias("change")).groupBy(*key).agg(
        F.min(F.struct("run_at", "message_id", "change")).alias("first"), F.count(F.lit(1)).alias("n_messages"))
    today = listed(outbox_messages(tables)).withColumnRenamed("change", "today").withColumn("still_raised", F.lit(True))
    return sent.join(today, key, "full").select(
        *key, F.col("first.run_at").alias("first_run_at"), F.col("first.message_id").alias("first_message_id"),
        F.coalesce("n_messages", F.lit(0)).cast("long").alias("n_messages"),
        F.coalesce("still_raised", F.lit(False)).alias("still_raised"),
        F.when(F.col("first").isNull(), F.col("today")).otherwise(F.col("first.change")).alias("change"))


def label_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric sentiment of each social post from its normalized model label."""
    posts = Tables(spark, data_dir).social_posts
    return posts.select("post_id", "category_label", normalized_label(F.col("sentiment_label")).alias("label_norm"),
                        score_of(F.col("sentiment_label"), normalize=True).alias("score"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market reviews with a date, a sentiment label and a category (white space counts as present)."""
    df = Tables(spark, data_dir).market_reviews
    cond = F.lit(True)
    for c in ("date_of_review", "sentiment", "category"):
        cond = cond & F.col(c).isNotNull() & (F.col(c) != "")
    return df.filter(cond)


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """News publish times read as timestamps, null when unreadable."""
    df = Tables(spark, data_dir).news_articles
    return df.select("url", "published_at", parse_event_time(F.col("published_at")).alias("published_ts"))


def week_month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday week start, Sunday week end and month end of each social posting day."""
    days = (Tables(spark, data_dir).social_posts.filter(F.col("created_date").isNotNull())
            .select(utc_date(F.col("created_date")).alias("day")).distinct())
    return days.select("day", week_start(F.col("day")).alias("week_start"), week_end(F.col("day")).alias("week_end"),
                       month_end(F.col("day")).alias("month_end"))
