"""Daily news runs: every landed day becomes one run, logged in a ledger once all its work is stored.

Days that aren't in the ledger yet are done together, as the articles, counts and
alerts of each can be told apart by its date. The ledger is written last. After a
stop, the same days are still missing from it, and the next call does them again
under the same batch id, which replaces whatever the stopped call had stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revpulse.functions.dates import utc_date, week_start
from revpulse.operators import feeds, models, signals, trends
from revpulse.operators.trends import NEWS_PRESET
from revpulse.plans.feed_jobs import news_history, quarantine
from revpulse.plans.trend_jobs import MESSAGE
from revpulse.sources import responses as rsp
from revpulse.sources.history import AppendHistory
from revpulse.sources.storage import run_dir, write_and_reload
from revpulse.sources.tables import Tables

RUN = T.StructType().add("run_date", "date")
for _name in ("responses", "failed", "articles", "new_articles", "history_rows"):
    RUN = RUN.add(_name, "long")


def run_ledger(spark: SparkSession, state_dir: str) -> AppendHistory:
    """One row for each finished run."""
    return AppendHistory(spark, RUN, f"{state_dir}/ledger")


def run_messages(spark: SparkSession, state_dir: str) -> AppendHistory:
    """One notification message for each run, with its date."""
    return AppendHistory(spark, T.StructType([*RUN.fields[:1], *MESSAGE.fields]), f"{state_dir}/outbox")


def _week_sums(articles: DataFrame, *also: str) -> DataFrame:
    return signals.news_signal(articles, *also).groupBy("category", week_start(F.col("day")).alias("week"), *also).agg(
        F.sum("score").alias("score_sum"), F.count("score").alias("n_scored"))


def messages_by_run(runs: DataFrame, before: DataFrame, added: DataFrame) -> DataFrame:
    """What each of ``runs`` has to report: the alerts over the history up to and including it.

    ``before`` is the history from before the first run, ``added`` what the runs added,
    with its ``run_date``. Only weekly sums are repeated for later runs, not articles.
    """
    dates = F.lit(runs.select(F.sort_array(F.collect_list("run_date"))).first()[0])
    sums = _week_sums(before).withColumn("run_date", dates[0]).unionByName(_week_sums(added, "run_date"))
    later = F.explode(F.filter(dates, lambda date: date >= F.col("run_date")))
    weekly = sums.withColumn("run_date", later).groupBy(F.struct("run_date", "category").alias("category"), "week").agg(
        F.try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("weekly_sentiment"))
    series = trends.sentiment_deltas(trends.rolling_sentiment(weekly))
    alerts = trends.classify_alerts(series, NEWS_PRESET.spike, NEWS_PRESET.shift).groupBy("category.run_date").agg(
        F.sort_array(F.collect_list(F.struct("date", "category.category", "type", "change"))).alias("alerts"))
    usable = series.select("category.run_date", F.lit(True).alias("usable")).distinct()
    status = F.when(F.col("alerts").isNotNull(), "alerts").when(F.col("usable"), "no_spikes").otherwise("empty_batch")
    alerts = runs.select("run_date").join(usable, "run_date", "left").join(alerts, "run_date", "left")
    return alerts.select("run_date", F.lit("news").alias("feed"), status.alias("status"),
                         F.coalesce(F.size("alerts"), F.lit(0)).cast("long").alias("alert_count"),
                         F.coalesce("alerts", F.array().cast(MESSAGE["alerts"].dataType)).alias("alerts"))


def run_missing_days(spark: SparkSession, tables: Tables, state_dir: str,
                     factory: Callable[[], object] = models.lexicon_sentiment) -> None:
    """One run for each UTC day with landed news responses that the ledger lacks.

    A day's responses must all have landed: a finished day isn't looked at again.
    """
    ledger, messages, history = run_ledger(spark, state_dir), run_messages(spark, state_dir), news_history(spark, tables, state_dir)
    day = utc_date(F.col("collected_at"))
    landed = tables.feed_responses.where("feed = 'news'").withColumn("run_date", day).join(
        ledger.batches().select("run_date"), "run_date", "left_anti")
    runs = landed.groupBy("run_date").agg(F.count(F.lit(1)).alias("responses"))
    if runs.isEmpty():
        return
    batch_id = f"{len(ledger.batch_ids()):08d}"
    failed = quarantine(landed, f"{state_dir}/quarantine", batch_id)
    before = history.read(before=batch_id)
    history.write_batch(feeds.score_news(feeds.new_articles(landed, tables.taxonomy, before), factory), batch_id)
    added = history.batches(since=batch_id).withColumn("run_date", day)

    counted = runs
    for rows, name in ((failed, "failed"), (rsp.parse_news(landed), "articles"), (added, "new_articles")):
        counted = counted.join(rows.groupBy(day.alias("run_date")).agg(F.count(F.lit(1)).alias(name)), "run_date", "left")
    counted = counted.fillna(0).withColumn("history_rows", F.lit(before.count()) + F.sum("new_articles").over(
        Window.orderBy("run_date")))  # a row a day
    counted = write_and_reload(counted, run_dir(spark, "daily_runs"))
    messages.write_batch(messages_by_run(counted, before, added), batch_id)
    ledger.write_batch(counted, batch_id)


def daily_news_runs(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """What each daily run fetched, rejected and added to the news history.

    With the same ``state_dir``, the next call runs only the days that have come since.
    """
    state_dir = state_dir or run_dir(spark, "daily_news_runs")
    run_missing_days(spark, Tables(spark, data_dir), state_dir)
    return run_ledger(spark, state_dir).batches()
