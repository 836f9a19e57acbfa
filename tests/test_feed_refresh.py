"""Feed refresh runs: append-only histories that a rerun or a second run never double."""

import os
from collections import Counter

from pyspark.sql import functions as F

from revpulse.plans import feed_jobs
from revpulse.sources.storage import run_dir
from revpulse.sources.tables import Tables


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_news_refresh_rerun_replaces_and_next_run_adds_nothing(spark, data_root):
    tables = Tables(spark, os.path.join(data_root, "odd"))
    out = run_dir(spark, "test_news_refresh")
    first = _rows(feed_jobs.refresh_news(spark, tables, out, batch_id="00000000000000000001"))
    again = _rows(feed_jobs.refresh_news(spark, tables, out, batch_id="00000000000000000001"))
    assert first == again
    later = feed_jobs.refresh_news(spark, tables, out, batch_id="00000000000000000002")
    assert later.count() == 0
    history = feed_jobs.news_history(spark, tables, out).read()
    base = tables.news_articles.count()
    assert history.count() == base + sum(first.values())
    urls = [r["url"] for r in history.filter(F.col("url").isNotNull()).collect()]
    known = {r["url"] for r in tables.news_articles.filter(F.col("url").isNotNull()).collect()}
    appended = [u for u in urls if u not in known]
    assert len(appended) == len(set(appended)) == sum(first.values())


def test_news_refresh_keeps_one_row_per_new_url(spark, data_root):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    fresh = feed_jobs.refresh_news(spark, tables, run_dir(spark, "test_news_urls"))
    urls = [r["url"] for r in fresh.collect()]
    assert None not in urls and len(urls) == len(set(urls))
    assert set(r["sentiment_label"] for r in fresh.collect()) <= {"Positive", "Negative", "Neutral"}


def test_marketplace_refresh_rerun_replaces_its_batch(spark, data_root):
    tables = Tables(spark, os.path.join(data_root, "odd"))
    out = run_dir(spark, "test_marketplace_refresh")
    first = _rows(feed_jobs.refresh_marketplace(spark, tables, out, batch_id="00000000000000000001"))
    again = _rows(feed_jobs.refresh_marketplace(spark, tables, out, batch_id="00000000000000000001"))
    assert first == again
    keys = Counter((r["asin"], r["review_text"]) for r in spark.read.parquet(f"{out}/listing_history").collect())
    assert all(v == 1 for v in keys.values())
    assert spark.read.parquet(f"{out}/outbox").count() == 1


def test_social_refresh_replaces_the_snapshot(spark, data_root):
    tables = Tables(spark, os.path.join(data_root, "odd"))
    out = run_dir(spark, "test_social_refresh")
    first = _rows(feed_jobs.refresh_social(spark, tables, out, batch_id="00000000000000000001"))
    second = _rows(feed_jobs.refresh_social(spark, tables, out, batch_id="00000000000000000002"))
    assert first == second
    assert spark.read.parquet(f"{out}/outbox").count() == 2
