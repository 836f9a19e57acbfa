"""Structured Streaming jobs: weekly sentiment state, streaming alerts and feed ingestion.

All three read a landing location of Parquet files as a file stream and keep
their progress in a checkpoint folder, so a restart with the same state folder
resumes where the last committed micro-batch ended. Output goes through
``foreachBatch`` into batches keyed by micro-batch id: a micro-batch replayed
after a failure replaces its own earlier output instead of adding to it.

Weekly buckets hold sums, which add up over micro-batches. So each micro-batch
stores the sums of its own rows, and the state never has to fit in memory. With
them it stores a report of its rows and its latest event time. The watermark lies
14 days behind the latest event time. Rows before it come too late and are dropped,
so a week that it has passed can't change any more: it is closed, and its sums are
stored once and for all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revpulse.functions.dates import parse_instant, utc_date, week_start
from revpulse.functions.sentiment import label_score
from revpulse.operators import models, trends
from revpulse.operators.trends import SOCIAL_PRESET
from revpulse.sources.history import AppendHistory
from revpulse.sources.storage import run_dir, write_table
from revpulse.sources.tables import SCHEMAS, Tables

LATE_DAYS = 14
WEEKS = T.StructType().add("category", "string").add("week", "date").add("n_rows", "long").add("n_scored", "long").add(
    "score_sum", "long")
REPORT = T.StructType().add("rows", "long").add("unusable", "long").add("late", "long").add("latest", "timestamp")
REBUILT = "-rebuilt"


def _file_stream(spark: SparkSession, landing: str, schema: T.StructType, pattern: str = "*.parquet") -> DataFrame:
    """Files of ``landing`` matching ``pattern`` as a stream.

    All that arrived since the last run is one micro-batch. So a run takes as many
    Spark jobs for a thousand files as for one, and rows that arrived together are
    never late because of each other.
    """
    return spark.readStream.schema(schema).option("pathGlobFilter", pattern).parquet(landing)


def _table_files(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """The folder to stream a stored table from, and the pattern of its files.

    A table is one file among others in ``data_dir``, or a folder of part files.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{table}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (str(path), "*.parquet") if files.getFileStatus(path).isDirectory() else (data_dir, f"{table}.parquet")


def _stored(spark: SparkSession, state_dir: str) -> tuple[AppendHistory, AppendHistory, AppendHistory]:
    """The week sums, the reports and the newly closed weeks of all micro-batches of a stream."""
    return (AppendHistory(spark, WEEKS, f"{state_dir}/weeks"), AppendHistory(spark, REPORT, f"{state_dir}/reports"),
            AppendHistory(spark, WEEKS, f"{state_dir}/closed_weeks"))


def _watermark(reports: AppendHistory, before: str | None = None) -> Column | None:
    """The time before which rows are too late, after the micro-batches whose ids sort before ``before``."""
    latest = reports.batches(before=before).agg(F.date_format(F.max("latest"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    return None if latest is None else F.lit(latest).cast("timestamp") - F.expr(f"INTERVAL {LATE_DAYS * 24} HOURS")


def _ended(watermark: Column | None) -> Column:
    """Whether the watermark has passed the end of ``week``, midnight UTC."""
    return F.lit(False) if watermark is None else F.date_add("week", 7) <= utc_date(watermark)


def _week_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("category", week_start(utc_date(F.col("ts"))).alias("week")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("score").alias("n_scored"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("long").alias("score_sum"))


def stored_weeks(spark: SparkSession, state_dir: str) -> DataFrame:
    """The weekly buckets of a stream: ``category, week, n_rows, n_scored, score_sum, weekly_sentiment``.

    They are the sums over all micro-batches since the last rebuild.
    """
    return _since_rebuilt(_stored(spark, state_dir)[0])


def closed_weeks(spark: SparkSession, state_dir: str) -> DataFrame:
    """Those of a stream's weekly buckets that are closed. Only a rebuild changes them."""
    return _since_rebuilt(_stored(spark, state_dir)[2])


def _since_rebuilt(weeks: AppendHistory) -> DataFrame:
    rebuilt = max((i for i in weeks.batch_ids() if i.endswith(REBUILT)), default="")
    return weeks.batches(since=rebuilt).groupBy("category", "week").agg(
        *(F.sum(c).alias(c) for c in ("n_rows", "n_scored", "score_sum"))).withColumn(
        "weekly_sentiment", F.try_divide(F.col("score_sum").cast("double"), F.col("n_scored")))


def stream_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row over all micro-batches: how many rows arrived, were unusable, or came too late, and the latest event time."""
    return _stored(spark, state_dir)[1].batches().agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "unusable", "late")), F.max("latest").alias("latest"))


def keep_weeks(src: DataFrame, ts: Column, category: Column, score: Column, usable: Column, state_dir: str) -> None:
    """Add what has newly arrived in a stream to its stored weekly buckets.

    Rows without a time or category, or that are not ``usable``, don't count. Nor
    do rows more than 14 days behind the latest event time of earlier
    micro-batches. Both are counted in the stream's report.
    """
    spark = src.sparkSession
    weeks, reports, closed = _stored(spark, state_dir)
    signal = src.select(ts.alias("ts"), category.alias("category"), score.alias("score"), usable.alias("usable"))

    def store(batch: DataFrame, number: int) -> None:
        batch_id = f"{number:012d}"
        watermark = _watermark(reports, before=batch_id)
        late = F.lit(False) if watermark is None else F.col("ts") < watermark
        good = F.coalesce(F.col("usable") & F.col("ts").isNotNull() & (F.col("category") != ""), F.lit(False))
        rows = batch.withColumn("good", good).withColumn("late", F.col("good") & late)
        weeks.write_batch(_week_sums(rows.where("good and not late")), batch_id)
        reports.write_batch(rows.agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("good")).alias("unusable"),
            F.count_if("late").alias("late"), F.max(F.when(F.col("good"), F.col("ts"))).alias("latest")), batch_id)
        closed.write_batch(stored_weeks(spark, state_dir).where(_ended(_watermark(reports)) & ~_ended(watermark)), batch_id)

    _finish(signal.writeStream.foreachBatch(store), state_dir)


def _finish(writer, state_dir: str) -> None:
    """Run a stream over all that has arrived."""
    writer.option("checkpointLocation", f"{state_dir}/_checkpoint").trigger(availableNow=True).start().awaitTermination()


def news_weekly_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Weekly news sentiment per category, maintained by a stream over the news history.

    With the same ``state_dir``, the next call reads only what has arrived since.
    """
    state_dir = state_dir or run_dir(spark, "news_weekly_stream")
    landing, pattern = _table_files(spark, data_dir, "news_articles")
    keep_weeks(_file_stream(spark, landing, SCHEMAS["news_articles"], pattern), parse_instant(F.col("published_at")),
               F.col("category"), label_score(F.col("sentiment_label")), F.lit(True), state_dir)
    return stored_weeks(spark, state_dir).select("category", "week", "weekly_sentiment", "n_rows", "n_scored")


def _social_columns() -> tuple[Column, Column, Column, Column]:
    """Event time, category, score and usability of a social post."""
    return (F.col("created_date"), F.col("category_label"), label_score(F.col("sentiment_label"), normalize=True),
            F.col("sentiment_label").isNotNull())


def _social_alerts(weeks: DataFrame) -> DataFrame:
    series = trends.sentiment_deltas(trends.rolling_sentiment(weeks))
    return trends.classify_alerts(series, SOCIAL_PRESET.spike, SOCIAL_PRESET.shift)


def social_alert_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Weekly social sentiment alerts maintained as posts arrive; posts that come too late are dropped and counted.

    With the same ``state_dir``, the next call reads only what has arrived since.
    Alerts over closed weeks are final and stored in ``alerts``. The result also has
    those that the weeks still open give as they stand now.
    """
    state_dir = state_dir or run_dir(spark, "social_alert_stream")
    landing, pattern = _table_files(spark, data_dir, "social_posts")
    keep_weeks(_file_stream(spark, landing, SCHEMAS["social_posts"], pattern), *_social_columns(), state_dir)
    write_table(_social_alerts(closed_weeks(spark, state_dir)), f"{state_dir}/alerts")
    return _social_alerts(stored_weeks(spark, state_dir))


def social_weeks_backfill(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Rebuild the weekly buckets of the social stream from all posts, late and corrected ones included.

    The rebuilt weeks replace the stored ones as a whole once they are complete,
    and a later run of the stream adds to them. So run the stream first if posts
    have arrived that it hasn't read: it would add those again.
    """
    state_dir = state_dir or run_dir(spark, "social_weeks_backfill")
    ts, category, score, usable = _social_columns()
    posts = Tables(spark, data_dir).social_posts.where(usable & ts.isNotNull() & (category != "")).select(
        ts.alias("ts"), category.alias("category"), score.alias("score"))
    weeks, reports, closed = _stored(spark, state_dir)
    rebuilt = max(weeks.batch_ids(), default="").removesuffix(REBUILT) + REBUILT
    weeks.write_batch(_week_sums(posts), rebuilt)
    closed.write_batch(stored_weeks(spark, state_dir).where(_ended(_watermark(reports))), rebuilt)
    write_table(_social_alerts(closed_weeks(spark, state_dir)), f"{state_dir}/alerts")
    return stored_weeks(spark, state_dir)


def ingest_news_stream(spark: SparkSession, tables: Tables, landing: str, out_dir: str, pattern: str = "*.parquet",
                       factory: Callable[[], object] = models.lexicon_sentiment) -> DataFrame:
    """Ingest newly landed news responses: each micro-batch runs one news refresh.

    The micro-batch id is the refresh's batch id, so a replayed micro-batch
    replaces its own appended articles, quarantine rows and outbox message.
    """
    from revpulse.plans.feed_jobs import news_history, refresh_news

    src = _file_stream(spark, landing, SCHEMAS["feed_responses"], pattern)

    def process(batch: DataFrame, batch_id: int) -> None:
        refresh_news(spark, tables, out_dir, f"{batch_id:012d}", factory, responses=batch)

    _finish(src.writeStream.foreachBatch(process), out_dir)
    return news_history(spark, tables, out_dir).batches()


def feed_ingest_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """News articles appended by incrementally ingesting the landed responses.

    With the same ``state_dir``, the next call reads only what has arrived since.
    """
    from revpulse.operators.feeds import NEWS_COLUMNS

    tables = Tables(spark, data_dir)
    landing, pattern = _table_files(spark, data_dir, "feed_responses")
    state_dir = state_dir or run_dir(spark, "feed_ingest_stream")
    return ingest_news_stream(spark, tables, landing, state_dir, pattern).select(*NEWS_COLUMNS)

