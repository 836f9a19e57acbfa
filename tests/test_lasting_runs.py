"""Runs that add to what earlier runs stored: the outbox, the document index and the daily news runs."""

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from revpulse.plans import daily_runs, feed_jobs, trend_jobs
from revpulse.sources.history import AppendHistory
from revpulse.sources.tables import SCHEMAS, Tables


def test_two_runs_leave_two_sets_of_messages(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    first, second = (trend_jobs.alert_outbox(spark, data, str(tmp_path)).collect() for _ in range(2))
    assert {r.feed for r in first} == {"news", "marketplace", "social"} and len(first) == len(second) == 3
    assert trend_jobs.outbox(spark, str(tmp_path)).read().count() == 6


def _landed(spark, folder):
    """Made-up news over three days: repeated urls, a failed response and articles that the history has."""
    def body(*articles):
        return '{"articles": [%s]}' % ", ".join(
            '{"url": "%s", "title": "%s thing", "publishedAt": "2024-03-%02dT08:00:00Z"}' % a for a in articles)

    bodies = [(1, body(("u1", "good", 4), ("u2", "bad", 4), ("old", "good", 4))), (1, "<html>"),
              (2, body(("u1", "bad", 4), ("u3", "bad", 12), ("u4", "awful", 12))), (4, body(("u5", "bad", 13), ("u3", "good", 5))), (4, "")]
    rows = [(i, "news", "phone", None, 200, text, datetime(2024, 3, day, 11)) for i, (day, text) in enumerate(bodies)]
    spark.createDataFrame(rows, SCHEMAS["feed_responses"]).write.parquet(f"{folder}/feed_responses.parquet")
    spark.createDataFrame([("news", "phones", "phone", 1)], SCHEMAS["taxonomy"]).write.parquet(f"{folder}/taxonomy.parquet")
    old = {"url": "old", "category": "phones", "published_at": "2024-03-01T08:00:00Z", "sentiment_label": "Positive"}
    schema = SCHEMAS["news_articles"]
    spark.createDataFrame([[old.get(c) for c in schema.names]], schema).write.parquet(f"{folder}/news_articles.parquet")


def test_daily_runs_match_runs_day_by_day_and_resume(spark, tmp_path, monkeypatch):
    data = str(tmp_path / "data")
    _landed(spark, data)
    tables = Tables(spark, data)
    want, messages = [], {}
    for day in (1, 2, 4):  # one run after the other
        landed = tables.feed_responses.where(F.dayofmonth("collected_at") == day)
        new = feed_jobs.refresh_news(spark, tables, str(tmp_path / "one"), f"{day}", responses=landed).count()
        want.append((day, new))
        sent = spark.read.parquet(str(tmp_path / "one" / "outbox" / f"batch={day}")).first()
        messages[day] = (sent.status, sent.alert_count, sent.alerts)

    def results(state):
        runs = {r.run_date.day: r for r in daily_runs.run_ledger(spark, state).batches().collect()}
        sent = {r.run_date.day: (r.status, r.alert_count, r.alerts) for r in daily_runs.run_messages(spark, state).batches().collect()}
        urls = Counter(r.url for r in feed_jobs.news_history(spark, tables, state).read().collect())
        return [tuple(runs[d])[1:] for d in sorted(runs)], sent, urls

    whole = None
    store = AppendHistory.write_batch
    for stop_after in (None, 0, 1, 2):  # stopped before the history, the messages and the ledger are stored
        state, calls = str(tmp_path / f"stop-{stop_after}"), []

        def write(self, df, batch_id):
            if len(calls) == stop_after:
                raise RuntimeError("stopped")
            calls.append(batch_id)
            store(self, df, batch_id)

        if stop_after is not None:
            monkeypatch.setattr(AppendHistory, "write_batch", write)
            with pytest.raises(RuntimeError, match="stopped"):
                daily_runs.daily_news_runs(spark, data, state)
            monkeypatch.setattr(AppendHistory, "write_batch", store)
        daily_runs.daily_news_runs(spark, data, state)
        daily_runs.daily_news_runs(spark, data, state)
        whole = whole or results(state)
        assert results(state) == whole
    runs, sent, urls = whole
    assert [(d, r[3]) for d, r in zip((1, 2, 4), runs)] == want and sent == messages
    assert runs == [(2, 1, 3, 2, 3), (1, 0, 3, 2, 5), (2, 1, 2, 1, 6)] and set(urls.values()) == {1}
