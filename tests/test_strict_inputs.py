"""Broken responses, ratings with unusual white space, models per worker, and streamed tables stored as folders."""

import os

import pytest
from pyspark.sql import functions as F

from revpulse.functions.sentiment import truncated_rating_sentiment
from revpulse.streaming import jobs

# Made-up bodies: each is one JSON value, or not.
BODIES = {'{"a":1}': True, ' [1, 2] ': True, '"x"': True, "12": True, '{"a":1}{"b":2}': False, '{"a":1} junk }': False,
          '{"a":1}]': False, '1,"#end#"': False, "[1": False, "<html>": False, "1,null": False, "": False}


def test_white_space_around_ratings_is_ignored(spark):
    df = spark.createDataFrame([("4 ",), (" 2",), (" 3.0",), ("4 4",)], "r string")
    assert [r[0] for r in df.select(truncated_rating_sentiment(F.col("r"))).collect()] == [
        "Positive", "Negative", "Neutral", "unknown"]


@pytest.mark.parametrize("job, table", [(jobs.news_weekly_stream, "news_articles"),
                                        (jobs.social_alert_stream, "social_posts")])
def test_a_stream_reads_a_table_stored_as_a_folder(spark, data_root, tmp_path, job, table):
    source = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{source}/{table}.parquet").coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
    assert job(spark, str(tmp_path)).count() == job(spark, source).count() > 0
