"""Every job with an exact answer returns the same rows as its reference SQL.

The SQL runs in DuckDB over the same Parquet tables. Both the smallest scale
and the odd folder (nulls, repeated rows, repeated keys) are checked.
"""

import os

import pytest

from oracle import diff, duck
from revpulse.plans import (daily_runs, feed_jobs, feed_sql, insight_jobs, insight_sql, retrieval_jobs, retrieval_sql, review_jobs, review_sql,
                            topic_jobs, trend_jobs, trend_sql)
from revpulse.streaming import jobs as streaming_jobs

CASES = [
    ("weekly_category_sentiment", trend_jobs.weekly_category_sentiment, trend_sql.WEEKLY_CATEGORY_SENTIMENT),
    ("rolling_sentiment", trend_jobs.rolling_sentiment, trend_sql.ROLLING_SENTIMENT),
    ("sentiment_deltas", trend_jobs.sentiment_deltas, trend_sql.SENTIMENT_DELTAS),
    ("spike_alerts", trend_jobs.spike_alerts, trend_sql.SPIKE_ALERTS),
    ("review_alerts", trend_jobs.review_alerts, trend_sql.REVIEW_ALERTS),
    ("news_alerts", trend_jobs.news_alerts, trend_sql.NEWS_ALERTS),
    ("marketplace_alerts", trend_jobs.marketplace_alerts, trend_sql.MARKETPLACE_ALERTS),
    ("social_alerts", trend_jobs.social_alerts, trend_sql.SOCIAL_ALERTS),
    ("recent_weeks", trend_jobs.recent_weeks, trend_sql.RECENT_WEEKS),
    ("recent_alerts", trend_jobs.recent_alerts, trend_sql.RECENT_ALERTS),
    ("alert_history", trend_jobs.alert_history, trend_sql.ALERT_HISTORY),
    ("daily_news_runs", daily_runs.daily_news_runs, feed_sql.DAILY_NEWS_RUNS),
    ("alert_evidence", insight_jobs.alert_evidence, insight_sql.ALERT_EVIDENCE),
    ("brand_sentiment_tracking", insight_jobs.brand_sentiment_tracking, insight_sql.BRAND_SENTIMENT_TRACKING),
    ("product_complaints", insight_jobs.product_complaints, insight_sql.PRODUCT_COMPLAINTS),
    ("search_term_yield", insight_jobs.search_term_yield, insight_sql.SEARCH_TERM_YIELD),
    ("sentiment_lead_lag", insight_jobs.sentiment_lead_lag, insight_sql.SENTIMENT_LEAD_LAG),
    ("demand_forecast", insight_jobs.demand_forecast, insight_sql.DEMAND_FORECAST),
    ("label_score", trend_jobs.label_score, trend_sql.LABEL_SCORE),
    ("drop_incomplete", trend_jobs.drop_incomplete, trend_sql.DROP_INCOMPLETE),
    ("week_month_bounds", trend_jobs.week_month_bounds, trend_sql.WEEK_MONTH_BOUNDS),
    ("conform_flipkart", review_jobs.conform_flipkart, review_sql.CONFORM_FLIPKART),
    ("conform_amazon", review_jobs.conform_amazon, review_sql.CONFORM_AMAZON),
    ("union_sources", review_jobs.union_sources, review_sql.UNION_SOURCES),
    ("review_merge", review_jobs.review_merge, review_sql.REVIEW_MERGE),
    ("review_generic_clean", review_jobs.review_generic_clean, review_sql.REVIEW_GENERIC_CLEAN),
    ("review_feed_unify", review_jobs.review_feed_unify, review_sql.REVIEW_FEED_UNIFY),
    ("ascii_scrub", review_jobs.ascii_scrub, review_sql.ASCII_SCRUB),
    ("clean_review_text", review_jobs.clean_review_text, review_sql.CLEAN_REVIEW_TEXT),
    ("product_key", review_jobs.product_key, review_sql.PRODUCT_KEY),
    ("topic_text", review_jobs.topic_text, review_sql.TOPIC_TEXT),
    ("display_category", review_jobs.display_category, review_sql.DISPLAY_CATEGORY),
    ("keyword_category", review_jobs.keyword_category, review_sql.KEYWORD_CATEGORY),
    ("flipkart_sentiment", review_jobs.flipkart_sentiment, review_sql.FLIPKART_SENTIMENT),
    ("rating_sentiment", review_jobs.rating_sentiment, review_sql.RATING_SENTIMENT),
    ("normalize_review_date", review_jobs.normalize_review_date, review_sql.NORMALIZE_REVIEW_DATE),
    ("impute_review_date", review_jobs.impute_review_date, review_sql.IMPUTE_REVIEW_DATE),
    ("split_by_source", review_jobs.split_by_source, review_sql.SPLIT_BY_SOURCE),
    ("attach_categories", review_jobs.attach_categories, review_sql.ATTACH_CATEGORIES),
    ("review_labelling", review_jobs.review_labelling, review_sql.REVIEW_LABELLING),
    ("stage_counts", review_jobs.stage_counts, review_sql.STAGE_COUNTS),
    ("filter_reviews", review_jobs.filter_reviews, review_sql.FILTER_REVIEWS),
    ("review_kpis", review_jobs.review_kpis, review_sql.REVIEW_KPIS),
    ("sentiment_distribution", review_jobs.sentiment_distribution, review_sql.SENTIMENT_DISTRIBUTION),
    ("category_sentiment", review_jobs.category_sentiment, review_sql.CATEGORY_SENTIMENT),
    ("weekly_sentiment_counts", review_jobs.weekly_sentiment_counts, review_sql.WEEKLY_SENTIMENT_COUNTS),
    ("monthly_category_demand", review_jobs.monthly_category_demand, review_sql.MONTHLY_CATEGORY_DEMAND),
    ("social_popularity", review_jobs.social_popularity, review_sql.SOCIAL_POPULARITY),
    ("news_sentiment_counts", review_jobs.news_sentiment_counts, review_sql.NEWS_SENTIMENT_COUNTS),
    ("news_coverage", review_jobs.news_coverage, review_sql.NEWS_COVERAGE),
    ("filter_options", review_jobs.filter_options, review_sql.FILTER_OPTIONS),
    ("cross_source_mentions", review_jobs.cross_source_mentions, review_sql.CROSS_SOURCE_MENTIONS),
    ("eligible_topic_categories", review_jobs.eligible_topic_categories, review_sql.ELIGIBLE_TOPIC_CATEGORIES),
    ("parse_news_responses", feed_jobs.parse_news_responses, feed_sql.PARSE_NEWS_RESPONSES),
    ("parse_product_hits", feed_jobs.parse_product_hits, feed_sql.PARSE_PRODUCT_HITS),
    ("parse_product_reviews", feed_jobs.parse_product_reviews, feed_sql.PARSE_PRODUCT_REVIEWS),
    ("parse_social_posts", feed_jobs.parse_social_posts, feed_sql.PARSE_SOCIAL_POSTS),
    ("failed_responses", feed_jobs.failed_responses, feed_sql.FAILED_RESPONSES),
    ("tag_feed_category", feed_jobs.tag_feed_category, feed_sql.TAG_FEED_CATEGORY),
    ("top_product_hits", feed_jobs.top_product_hits, feed_sql.TOP_PRODUCT_HITS),
    ("product_review_pairs", feed_jobs.product_review_pairs, feed_sql.PRODUCT_REVIEW_PAIRS),
    ("drop_exact_duplicates", feed_jobs.drop_exact_duplicates, feed_sql.DROP_EXACT_DUPLICATES),
    ("drop_blank_posts", feed_jobs.drop_blank_posts, feed_sql.DROP_BLANK_POSTS),
    ("model_text", feed_jobs.model_text, feed_sql.MODEL_TEXT),
    ("dedup_news_by_url", feed_jobs.dedup_news_by_url, feed_sql.DEDUP_NEWS_BY_URL),
    ("dedup_listing_reviews", feed_jobs.dedup_listing_reviews, feed_sql.DEDUP_LISTING_REVIEWS),
    ("parse_event_times", trend_jobs.parse_event_times, feed_sql.PARSE_EVENT_TIMES),
    ("render_vector_documents", retrieval_jobs.render_vector_documents, retrieval_sql.RENDER_VECTOR_DOCUMENTS),
    ("vector_store_write", retrieval_jobs.vector_store_write, retrieval_sql.VECTOR_STORE_WRITE),
    ("similarity_search", retrieval_jobs.similarity_search, retrieval_sql.SIMILARITY_SEARCH),
    ("build_prompts", retrieval_jobs.build_prompts, retrieval_sql.BUILD_PROMPTS),
    ("term_counts", topic_jobs.term_counts, review_sql.TERM_COUNTS),
]

STREAM_CASES = [
    ("news_weekly_stream", streaming_jobs.news_weekly_stream, trend_sql.NEWS_WEEKLY_STREAM),
    ("social_weeks_backfill", streaming_jobs.social_weeks_backfill, trend_sql.SOCIAL_WEEKS_BACKFILL),
    ("category_sentiment_gap", trend_jobs.category_sentiment_gap, trend_sql.CATEGORY_SENTIMENT_GAP),
    ("social_alert_stream", streaming_jobs.social_alert_stream, trend_sql.SOCIAL_ALERT_STREAM),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duck(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, connections, folder, name, job, sql):
    problem = diff(job(spark, os.path.join(data_root, folder)), connections[folder], sql)
    assert not problem, f"{name} on {folder}: {problem}"


@pytest.mark.parametrize("name,job,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_matches_batch_sql(spark, data_root, connections, name, job, sql):
    problem = diff(job(spark, os.path.join(data_root, "odd")), connections["odd"], sql)
    assert not problem, f"{name}: {problem}"
