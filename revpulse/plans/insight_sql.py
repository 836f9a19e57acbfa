"""Reference SQL (DuckDB) of the jobs that explain and compare, over the input tables as views."""

from __future__ import annotations

from revpulse.plans import feed_sql, review_sql, trend_sql
from revpulse.plans import sql_fragments as q


def _evidence(feed: str, alerts: str, day: str, score: str, table: str, category: str, item: str, title: str, text: str, usable: str) -> str:
    return f"""
  SELECT '{feed}' AS feed, a.date, a.category, a.type, {item} AS item, r.{title} AS title, {text} AS text, count(*) AS n_rows
  FROM ({alerts}) a JOIN {table} r ON r.{category} = a.category AND {q.week_start(day)} = a.date
  WHERE {usable} AND ({score} = 1 AND a.change > 0 OR {score} = -1 AND a.change < 0) GROUP BY ALL"""


_PUBLISHED = q.utc_date(q.parse_instant("published_at"))
ALERT_EVIDENCE = " UNION ALL ".join([
    _evidence("news", trend_sql.NEWS_ALERTS, _PUBLISHED, q.label_score("sentiment_label"), "news_articles", "category",
              "url", "title", "description", "true"),
    _evidence("marketplace", trend_sql.MARKETPLACE_ALERTS, q.review_day("review_date"), q.label_score("sentiment_label"),
              "listing_reviews", "category", "asin", "review_title", "review_text", "true"),
    _evidence("social", trend_sql.SOCIAL_ALERTS, q.utc_date("created_date"), q.normalized_label_score("sentiment_label"),
              "social_posts", "category_label", "post_id", "title", "selftext", "sentiment_label IS NOT NULL")])

BRAND_SENTIMENT_TRACKING = f"""
WITH reviews AS (
  SELECT DISTINCT {q.strip('lower(brand)')} AS brand, asin, review_text, review_date, sentiment_label FROM listing_reviews),
monthly AS (
  SELECT brand, last_day({q.review_day('review_date')}) AS month_end, count(*) AS n_reviews,
         avg({q.label_score('sentiment_label')}) AS sentiment
  FROM reviews WHERE brand <> '' AND {q.review_day('review_date')} IS NOT NULL GROUP BY 1, 2)
SELECT *, sentiment - lag(sentiment) OVER (PARTITION BY brand ORDER BY month_end) AS change,
       n_reviews / sum(n_reviews) OVER (PARTITION BY month_end) AS review_share
FROM monthly"""

SEARCH_TERM_YIELD = f"""
WITH items AS (
  SELECT 'news' AS feed, response_id, url AS item FROM ({feed_sql.PARSE_NEWS_RESPONSES})
  UNION SELECT 'product_search', response_id, asin FROM ({feed_sql.PARSE_PRODUCT_HITS})
  UNION SELECT 'social', response_id, post_id FROM ({feed_sql.PARSE_SOCIAL_POSTS})),
found AS (
  SELECT i.feed, i.item, r.query, row_number() OVER (PARTITION BY i.feed, i.item ORDER BY r.collected_at, r.response_id) AS place
  FROM items i JOIN feed_responses r USING (response_id) WHERE i.item <> ''),
alone AS (SELECT feed, item FROM found GROUP BY ALL HAVING count(DISTINCT query) = 1),
terms AS (
  SELECT feed, query FROM taxonomy UNION SELECT feed, query FROM feed_responses)
SELECT feed, query,
       (SELECT count(*) FROM feed_responses r WHERE r.feed = t.feed AND r.query = t.query) AS n_responses,
       (SELECT count(*) FROM ({feed_sql.FAILED_RESPONSES}) f WHERE f.feed = t.feed AND f.query = t.query) AS n_failed,
       (SELECT count(DISTINCT item) FROM found f WHERE f.feed = t.feed AND f.query = t.query) AS n_items,
       (SELECT count(DISTINCT item) FROM found f SEMI JOIN alone a ON a.feed = f.feed AND a.item = f.item
        WHERE f.feed = t.feed AND f.query = t.query) AS n_only,
       (SELECT count(*) FROM found f WHERE f.feed = t.feed AND f.query = t.query AND place = 1) AS n_first
FROM terms t WHERE feed IN ('news', 'product_search', 'social')"""

PRODUCT_COMPLAINTS = f"""
WITH {review_sql.MERGED},
labelled AS (
  SELECT product, cleaned_text, CASE WHEN source = 'flipkart' THEN {q.truncated_rating_sentiment('rating')}
                                     ELSE sentiment_label END AS sentiment_label
  FROM merged),
reviews AS (
  SELECT {q.product_key('product')} AS product_key, sentiment_label = 'Negative' AS negative,
         list_distinct(string_split({q.topic_text('cleaned_text')}, ' ')) AS terms
  FROM labelled
  WHERE cleaned_text IS NOT NULL AND sentiment_label IN ('Positive', 'Neutral', 'Negative')),
products AS (
  SELECT product_key, count(*) FILTER (negative) AS negatives, count(*) FILTER (NOT negative) AS others FROM reviews GROUP BY 1),
words AS (
  SELECT product_key, term, count(*) FILTER (negative) AS n_negative, count(*) FILTER (NOT negative) AS n_other
  FROM (SELECT product_key, negative, unnest(terms) AS term FROM reviews) WHERE term <> '' GROUP BY 1, 2)
SELECT product_key, term, n_negative, n_negative / negatives AS negative_share,
       CASE WHEN others = 0 THEN 0 ELSE n_other / others END AS other_share
FROM words JOIN products USING (product_key)
WHERE product_key <> '' AND n_negative >= 5 AND n_negative / negatives > CASE WHEN others = 0 THEN 0 ELSE n_other / others END"""

SENTIMENT_LEAD_LAG = f"""
WITH r AS (WITH {q.series(trend_sql.MARKET_SIGNAL)} SELECT category, week, weekly_sentiment AS x FROM weekly),
n AS (WITH {q.series(trend_sql.NEWS_SIGNAL)} SELECT 'news' AS source, category, week, weekly_sentiment AS y FROM weekly),
s AS (WITH {q.series(trend_sql.SOCIAL_SIGNAL)} SELECT 'social' AS source, category, week, weekly_sentiment AS y FROM weekly),
pairs AS (
  SELECT o.category, source, CAST(date_diff('day', o.week, r.week) / 7 AS INTEGER) AS lag, x, y
  FROM (FROM n UNION ALL FROM s) o JOIN r ON r.category = o.category AND abs(date_diff('day', o.week, r.week)) <= 56
  WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT category, source, lag, count(*) AS n_weeks,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN round(corr(x, y), 6) END AS correlation
FROM pairs GROUP BY ALL HAVING count(*) >= 3"""

DEMAND_FORECAST = f"""
WITH demand AS ({review_sql.MONTHLY_CATEGORY_DEMAND}),
months AS (
  SELECT category, unnest(generate_series(date_trunc('month', min(month_end)), (SELECT max(month_end) FROM demand),
                                          INTERVAL 1 MONTH)) AS month
  FROM demand GROUP BY 1),
series AS (
  SELECT m.category, last_day(month) AS month_end, coalesce(d.count, 0) AS reviews,
         row_number() OVER (PARTITION BY m.category ORDER BY month) AS place
  FROM months m LEFT JOIN demand d ON d.category = m.category AND d.month_end = last_day(month)),
origins AS (
  SELECT o.category, o.month_end AS origin, o.place, avg(p.reviews) AS forecast
  FROM series o JOIN series p ON p.category = o.category AND p.place BETWEEN o.place - 11 AND o.place
  WHERE o.place >= 12 GROUP BY ALL)
SELECT o.category, origin, last_day(CAST(date_trunc('month', origin) + to_months(CAST(k AS INTEGER)) AS DATE)) AS month_end,
       forecast, a.reviews AS actual
FROM (SELECT *, unnest([1, 2, 3]) AS k FROM origins) o LEFT JOIN series a ON a.category = o.category AND a.place = o.place + k"""
