"""Weekly sentiment kept by streams: restarts, late rows, rebuilt weeks and half-written batches."""

from datetime import date, datetime

from pyspark.sql import types as T

from revpulse.plans import feed_jobs
from revpulse.sources.history import AppendHistory
from revpulse.sources.tables import SCHEMAS
from revpulse.streaming import jobs


def _land(spark, folder, *posts):
    """Add one file of made-up posts ``(day, label)``."""
    schema = SCHEMAS["social_posts"]
    rows = [{"created_date": datetime(2024, month, day, 12), "sentiment_label": label, "category_label": "phones"}
            for month, day, label in posts]
    spark.createDataFrame([[r.get(f) for f in schema.names] for r in rows], schema).coalesce(1).write.mode(
        "append").parquet(f"{folder}/social_posts.parquet")


def _weeks(df):
    return {r.week: (r.n_rows, r.score_sum) for r in df.collect()}


def test_a_stream_resumes_drops_late_rows_and_continues_from_rebuilt_weeks(spark, tmp_path):
    data, state = str(tmp_path / "data"), str(tmp_path / "state")
    _land(spark, data, (3, 4, "positive"), (3, 25, "negative"), (3, 26, None))
    jobs.social_alert_stream(spark, data, state)
    jobs.social_alert_stream(spark, data, state)
    assert _weeks(jobs.stored_weeks(spark, state)) == {date(2024, 3, 4): (1, 1), date(2024, 3, 25): (1, -1)}

    # The 11th is exactly 14 days behind the latest post, the 10th is too late.
    _land(spark, data, (3, 10, "positive"), (3, 11, "positive"), (3, 25, "positive"))
    jobs.social_alert_stream(spark, data, state)
    assert _weeks(jobs.stored_weeks(spark, state)) == {
        date(2024, 3, 4): (1, 1), date(2024, 3, 11): (1, 1), date(2024, 3, 25): (2, 0)}
    report = jobs.stream_report(spark, state).first()
    assert (report.rows, report.unusable, report.late) == (6, 1, 1)

    assert _weeks(jobs.social_weeks_backfill(spark, data, state))[date(2024, 3, 4)] == (2, 2)
    _land(spark, data, (4, 1, "positive"))
    jobs.social_alert_stream(spark, data, state)
    assert _weeks(jobs.stored_weeks(spark, state)) == {
        date(2024, 3, 4): (2, 2), date(2024, 3, 11): (1, 1), date(2024, 3, 25): (2, 0), date(2024, 4, 1): (1, 1)}


def test_files_that_arrive_together_are_read_together(spark, tmp_path):
    data, state = str(tmp_path / "data"), str(tmp_path / "state")
    for month in (5, 4, 3):
        _land(spark, data, (month, 6, "positive"))
    jobs.social_alert_stream(spark, data, state)
    assert set(_weeks(jobs.stored_weeks(spark, state))) == {date(2024, 5, 6), date(2024, 4, 1), date(2024, 3, 4)}
    assert jobs.stream_report(spark, state).first().late == 0


def test_landed_responses_take_one_refresh_however_many_files_they_are(spark, data_root, tmp_path):
    source, data, state = f"{data_root}/sf0.001", tmp_path / "data", tmp_path / "state"
    for table in ("news_articles", "taxonomy", "feed_responses"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{data}/{table}.parquet")
    got = jobs.feed_ingest_stream(spark, str(data), str(state))
    want = feed_jobs.news_feed_refresh(spark, source).select(*got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert len(list((state / "news_history").glob("batch=*"))) == 1


def test_weeks_close_once_and_never_change(spark, tmp_path):
    data, state = str(tmp_path / "data"), str(tmp_path / "state")

    def arrive(*posts):
        _land(spark, data, *posts)
        jobs.social_alert_stream(spark, data, state)
        return _weeks(jobs.closed_weeks(spark, state)), {
            (r.date, r.type) for r in spark.read.parquet(f"{state}/alerts").collect()}

    assert arrive((3, 4, "positive"), (3, 24, "negative")) == ({}, set())  # the 10th, a Sunday, is 14 days back
    closed, alerts = arrive((3, 12, "negative"), (3, 25, "positive"))
    assert closed == {date(2024, 3, 4): (1, 1)} and not alerts
    closed, alerts = arrive((3, 5, "negative"), (3, 12, "negative"), (4, 10, "positive"))  # the 5th is too late
    assert closed == {date(2024, 3, 4): (1, 1), date(2024, 3, 11): (2, -2), date(2024, 3, 18): (1, -1)}
    assert alerts == {(date(2024, 3, 11), "NEGATIVE SPIKE"), (date(2024, 3, 18), "NEGATIVE SPIKE")}
    assert jobs.stream_report(spark, state).first().late == 1
    # All rows in several files read one by one give what the batch job gives, as long as none is late.
    jobs.social_alert_stream(spark, data, state)
    assert _weeks(jobs.closed_weeks(spark, state)) == closed


def test_a_history_hides_batches_without_their_completion_mark(spark, tmp_path):
    history = AppendHistory(spark, T.StructType().add("url", "string"), str(tmp_path))
    assert history.read().count() == 0
    for i in ("1", "2"):
        history.write_batch(spark.createDataFrame([(i,)], "url string"), i)
    (tmp_path / "batch=2" / "_SUCCESS").unlink()
    assert [r.url for r in history.read().collect()] == ["1"]


def test_an_empty_marketplace_run_sends_no_old_alerts(spark, tmp_path):
    series = spark.createDataFrame(
        [("phones", date(2024, 3, 11), 1.0, 1.0, -1.0, 2.0, None)],
        "category string, week date, weekly_sentiment double, rolling_avg double, prev_rolling_avg double, "
        "delta double, prev_delta double")
    for empty in (False, True):
        feed_jobs._message("marketplace", series, feed_jobs.MARKETPLACE_PRESET, str(tmp_path), str(empty), empty)
    sent = {r.status: (r.alert_count, len(r.alerts)) for r in spark.read.parquet(str(tmp_path)).collect()}
    assert sent == {"alerts": (1, 1), "empty_batch": (0, 0)}
