"""Jobs that explain and compare: what is behind an alert, how brands fare, and what each search term is worth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revpulse.functions.dates import month_end, review_day, week_start
from revpulse.functions.sentiment import label_score
from revpulse.functions.text import product_key, strip_ws, topic_tokens
from revpulse.operators import signals, trends
from revpulse.operators.reviews import with_labels_and_dates
from revpulse.operators.trends import MARKETPLACE_PRESET, NEWS_PRESET, SOCIAL_PRESET
from revpulse.plans.review_jobs import merged_reviews, monthly_category_demand
from revpulse.plans.trend_jobs import listing_series, news_series, social_series
from revpulse.sources import responses as rsp
from revpulse.sources.tables import Tables


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The articles, reviews and posts that push each current alert its way: good ones for a rise, bad ones for a fall."""
    t = Tables(spark, data_dir)

    def evidence(feed: str, series: DataFrame, preset, signal, table: DataFrame, item: str, title: str, text: str) -> DataFrame:
        alerts = trends.alerts_from_series(series, preset)
        rows = signal(table, item, title, text).withColumn("date", week_start(F.col("day")))
        pushing = rows.join(alerts, ["category", "date"]).where("score * sign(change) = 1")
        return pushing.groupBy("date", "category", "type", F.col(item).alias("item"), F.col(title).alias("title"),
                               F.col(text).alias("text")).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(feed).alias("feed"), "*")

    return reduce(DataFrame.unionByName, (
        evidence("news", news_series(t), NEWS_PRESET, signals.news_signal, t.news_articles, "url", "title", "description"),
        evidence("marketplace", listing_series(t), MARKETPLACE_PRESET, signals.listing_signal, t.listing_reviews,
                 "asin", "review_title", "review_text"),
        evidence("social", social_series(t), SOCIAL_PRESET, signals.social_signal, t.social_posts, "post_id", "title", "selftext")))


def brand_sentiment_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sentiment of each brand, its change since the brand's last month with reviews, and its share of all reviews.

    A review that was appended to the history again counts once.
    """
    brand = strip_ws(F.lower("brand"))
    reviews = Tables(spark, data_dir).listing_reviews.select(
        brand.alias("brand"), "asin", F.sha2("review_text", 256).alias("text_key"), "review_date", "sentiment_label").where(
        "brand <> ''").distinct().withColumn("day", review_day(F.col("review_date"))).where("day is not null")
    monthly = reviews.groupBy("brand", month_end(F.col("day")).alias("month_end")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg(label_score(F.col("sentiment_label"))).alias("sentiment"))
    before = F.lag("sentiment").over(Window.partitionBy("brand").orderBy("month_end"))
    months = monthly.groupBy("month_end").agg(F.sum("n_reviews").alias("all_reviews"))
    return monthly.withColumn("change", F.col("sentiment") - before).join(months, "month_end").select(
        "brand", "month_end", "n_reviews", "sentiment", "change", (F.col("n_reviews") / F.col("all_reviews")).alias("review_share"))


def search_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each search term of the collectors found, alone or before any other term; terms never fetched count 0."""
    t, feeds = Tables(spark, data_dir), ["news", "product_search", "social"]
    responses = t.feed_responses.where(F.col("feed").isin(feeds))
    items = reduce(DataFrame.unionByName, (
        parsed.select(F.lit(feed).alias("feed"), "response_id", F.col(item).alias("item")) for feed, parsed, item in (
            ("news", rsp.parse_news(responses), "url"), ("product_search", rsp.parse_product_hits(responses), "asin"),
            ("social", rsp.parse_social(responses), "post_id")))).where("item <> ''")
    at = F.min(F.struct("collected_at", "response_id", "query")).alias("at")
    found = items.join(responses.select("response_id", "query", "collected_at"), "response_id").groupBy("feed", "query", "item").agg(at)
    per_item = found.groupBy("feed", "item").agg(F.count(F.lit(1)).alias("terms"), F.min("at").alias("first"))
    worth = found.join(per_item, ["feed", "item"]).groupBy("feed", "query").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_if(F.col("terms") == 1).alias("n_only"),
        F.count_if(F.col("first.query") == F.col("query")).alias("n_first"))
    fetched = responses.groupBy("feed", "query").agg(
        F.count(F.lit(1)).alias("n_responses"), F.count(rsp.failure_reason(F.col("status"), F.col("body"))).alias("n_failed"))
    terms = t.taxonomy.where(F.col("feed").isin(feeds)).select("feed", "query").union(fetched.select("feed", "query")).distinct()
    return terms.join(fetched, ["feed", "query"], "left").join(worth, ["feed", "query"], "left").fillna(0).select(
        "feed", "query", "n_responses", "n_failed", "n_items", "n_only", "n_first")


def product_complaints(spark: SparkSession, data_dir: str, min_reviews: int = 5) -> DataFrame:
    """The words that negative reviews of a product use more often than its other reviews.

    Products whose names differ only in digits are one product. A word counts once in
    a review; words in fewer than ``min_reviews`` negative reviews are left out.
    """
    negative = F.col("sentiment_label") == "Negative"
    rows = with_labels_and_dates(merged_reviews(Tables(spark, data_dir))).select(
        product_key(F.col("product")).alias("product_key"), "sentiment_label", "cleaned_text").where(
        (F.col("product_key") != "") & F.col("cleaned_text").isNotNull() & F.col("sentiment_label").isin("Positive", "Neutral", "Negative"))
    counts = [F.count_if(negative).alias("n_negative"), F.count_if(~negative).alias("n_other")]
    words = rows.withColumn("term", F.explode(F.array_distinct(topic_tokens(F.col("cleaned_text"))))).groupBy(
        "product_key", "term").agg(*counts).where(F.col("n_negative") >= min_reviews)
    products = rows.groupBy("product_key").agg(*(c.alias(f"all_{n}") for c, n in zip(counts, ("negative", "other"))))
    return words.join(products, "product_key").select(
        "product_key", "term", "n_negative", (F.col("n_negative") / F.col("all_negative")).alias("negative_share"),
        F.coalesce(F.try_divide("n_other", "all_other"), F.lit(0.0)).alias("other_share")).where("negative_share > other_share")


def sentiment_lead_lag(spark: SparkSession, data_dir: str, max_lag: int = 8, min_weeks: int = 3) -> DataFrame:
    """How closely weekly news and social sentiment follow review sentiment ``lag`` weeks later, per category.

    A high correlation at a positive lag means that the source moves first. It is null
    where one side never changes. Lags with under ``min_weeks`` pairs of weeks are left out.
    """
    t = Tables(spark, data_dir)

    def weekly(signal: DataFrame, name: str) -> DataFrame:
        means = trends.weekly_sentiment(signal, "day", "category", "score").where("weekly_sentiment is not null")
        return means.select("category", "week", F.col("weekly_sentiment").alias(name))

    sources = weekly(signals.news_signal(t.news_articles), "own").withColumn("source", F.lit("news")).unionByName(
        weekly(signals.social_signal(t.social_posts), "own").withColumn("source", F.lit("social")))
    later = sources.withColumn("lag", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag)))).withColumn(
        "week", F.date_add("week", F.col("lag") * 7))
    varies = (F.min("own") < F.max("own")) & (F.min("reviews") < F.max("reviews"))
    # corr() stops with an error where one side never changes.
    correlation = F.try_divide(F.covar_pop("own", "reviews"), F.stddev_pop("own") * F.stddev_pop("reviews"))
    return later.join(weekly(signals.market_review_signal(t.market_reviews), "reviews"), ["category", "week"]).groupBy(
        "category", "source", "lag").agg(
        F.count(F.lit(1)).alias("n_weeks"), F.when(varies, F.round(correlation, 6)).alias("correlation")).where(
        F.col("n_weeks") >= min_weeks)


def demand_forecast(spark: SparkSession, data_dir: str, history: int = 12, ahead: int = 3) -> DataFrame:
    """Reviews expected per category in each of the next ``ahead`` months, as seen from every month with enough history.

    The forecast is the mean of the last ``history`` months, months without reviews
    included. ``actual`` is what came, null where that month is still to come.
    """
    demand = monthly_category_demand(spark, data_dir)
    # One row per category, so the window over all of them stays small.
    spans = demand.groupBy("category").agg(F.min("month_end").alias("first"), F.max("month_end").alias("last")).withColumn(
        "last", F.max("last").over(Window.partitionBy()))
    months = F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))
    series = spans.select("category", F.explode(months).alias("month")).withColumn("month_end", F.last_day("month")).join(
        demand, ["category", "month_end"], "left").fillna(0, ["count"])
    by_month = Window.partitionBy("category").orderBy("month_end")
    return series.select(
        "category", F.col("month_end").alias("origin"), F.row_number().over(by_month).alias("months"),
        F.avg("count").over(by_month.rowsBetween(1 - history, 0)).alias("forecast"),
        F.array(*(F.lead("count", k).over(by_month) for k in range(1, ahead + 1))).alias("actuals")).where(
        F.col("months") >= history).select("category", "origin", "forecast", F.posexplode("actuals").alias("k", "actual")).select(
        "category", "origin", F.last_day(F.add_months("origin", F.col("k") + 1)).alias("month_end"), "forecast", "actual")
