"""Reference SQL (DuckDB) of the trend and alert jobs, over the input tables as views."""

from __future__ import annotations

from revpulse.plans import sql_fragments as q

MARKET_SIGNAL = f"""
  SELECT day, category, {q.label_score('sentiment')} AS score FROM (
    SELECT {q.review_day('date_of_review')} AS day, category, sentiment FROM market_reviews
    WHERE category IS NOT NULL AND category <> '' AND sentiment IS NOT NULL AND sentiment <> '') t
  WHERE day IS NOT NULL"""

NEWS_SIGNAL = f"""
  SELECT {q.utc_date('ts')} AS day, category, {q.label_score('sentiment_label')} AS score FROM (
    SELECT {q.parse_instant('published_at')} AS ts, category, sentiment_label FROM news_articles
    WHERE category IS NOT NULL AND category <> '') t
  WHERE ts IS NOT NULL"""

LISTING_SIGNAL = f"""
  SELECT day, category, {q.label_score('sentiment_label')} AS score FROM (
    SELECT {q.review_day('review_date')} AS day, category, sentiment_label FROM listing_reviews
    WHERE category IS NOT NULL AND category <> '') t
  WHERE day IS NOT NULL"""

SOCIAL_SIGNAL = f"""
  SELECT {q.utc_date('created_date')} AS day, category_label AS category,
         {q.normalized_label_score('sentiment_label')} AS score
  FROM social_posts
  WHERE created_date IS NOT NULL AND sentiment_label IS NOT NULL AND category_label IS NOT NULL
    AND category_label <> ''"""

WEEKLY_CATEGORY_SENTIMENT = f"""WITH {q.series(MARKET_SIGNAL)}
SELECT category, week, weekly_sentiment, n_rows, n_scored FROM weekly"""

ROLLING_SENTIMENT = f"""WITH {q.series(MARKET_SIGNAL)}
SELECT category, week, weekly_sentiment, rolling_avg FROM rolling"""

SENTIMENT_DELTAS = f"""WITH {q.series(MARKET_SIGNAL)}
SELECT * FROM series"""

SPIKE_ALERTS = f"""WITH {q.series(MARKET_SIGNAL)}
{q.alerts('series', 0.2, 0.2)}"""

RECENT_WEEKS = f"""WITH {q.series(MARKET_SIGNAL)}
SELECT * FROM series WHERE week >= (SELECT max(week) FROM series) - INTERVAL 7 DAY"""

REVIEW_ALERTS = f"""WITH {q.series(MARKET_SIGNAL)},
recent AS (SELECT * FROM series WHERE week >= (SELECT max(week) FROM series) - INTERVAL 7 DAY)
{q.alerts('recent', 0.3, 0.3, 'alert_type')}"""

RECENT_ALERTS = f"""WITH {q.series(MARKET_SIGNAL)},
a AS ({q.alerts('series', 0.2, 0.2)})
SELECT * FROM a WHERE date >= (SELECT max(date) FROM a) - INTERVAL 7 DAY"""

NEWS_ALERTS = f"""WITH {q.series(NEWS_SIGNAL)}
{q.alerts('series', 0.2, 0.2)}"""

MARKETPLACE_ALERTS = f"""WITH {q.series(LISTING_SIGNAL)}
{q.alerts('series', 0.2, 0.2)}"""

SOCIAL_ALERTS = f"""WITH {q.series(SOCIAL_SIGNAL)},
a AS ({q.alerts('series', 0.3, 0.3)})
SELECT * FROM a WHERE date >= (SELECT max(date) FROM a) - INTERVAL 7 DAY"""

LABEL_SCORE = f"""
SELECT post_id, category_label, lower({q.strip('sentiment_label')}) AS label_norm,
       CAST({q.normalized_label_score('sentiment_label')} AS INTEGER) AS score
FROM social_posts"""

DROP_INCOMPLETE = """
SELECT * FROM market_reviews
WHERE date_of_review IS NOT NULL AND date_of_review <> '' AND sentiment IS NOT NULL AND sentiment <> ''
  AND category IS NOT NULL AND category <> ''"""

WEEK_MONTH_BOUNDS = f"""
SELECT day, {q.week_start('day')} AS week_start, CAST({q.week_start('day')} + INTERVAL 6 DAY AS DATE) AS week_end,
       last_day(day) AS month_end
FROM (SELECT DISTINCT {q.utc_date('created_date')} AS day FROM social_posts WHERE created_date IS NOT NULL) t"""

NEWS_WEEKLY_STREAM = f"""WITH {q.series(NEWS_SIGNAL)}
SELECT category, week, weekly_sentiment, n_rows, n_scored FROM weekly"""

SOCIAL_WEEKS_BACKFILL = f"""WITH {q.series(SOCIAL_SIGNAL)}
SELECT category, week, n_rows, n_scored, CAST(coalesce(round(weekly_sentiment * n_scored), 0) AS BIGINT) AS score_sum,
       weekly_sentiment
FROM weekly"""

CATEGORY_SENTIMENT_GAP = f"""
WITH r AS (WITH {q.series(MARKET_SIGNAL)} SELECT * FROM weekly),
n AS (WITH {q.series(NEWS_SIGNAL)} SELECT * FROM weekly)
SELECT category, week, r.weekly_sentiment AS review_sentiment, n.weekly_sentiment AS news_sentiment,
       r.weekly_sentiment - n.weekly_sentiment AS gap, coalesce(r.n_scored, 0) AS n_reviews,
       coalesce(n.n_scored, 0) AS n_articles
FROM r FULL JOIN n USING (category, week)"""

SOCIAL_ALERT_STREAM = f"""WITH {q.series(SOCIAL_SIGNAL)}
{q.alerts('series', 0.3, 0.3)}"""

_ALERT = "feed, week, category, type"
ALERT_HISTORY = f"""
WITH listed AS (SELECT feed, run_at, message_id, unnest(alerts) AS a FROM outbox_messages),
sent AS (
  SELECT feed, a.date AS week, a.category AS category, a.type AS type, a.change AS change, message_id, run_at,
         dense_rank() OVER (PARTITION BY feed, a.date, a.category, a.type ORDER BY run_at, message_id) AS place
  FROM listed WHERE a.date IS NOT NULL AND a.category IS NOT NULL AND a.type IS NOT NULL),
firsts AS (
  SELECT {_ALERT}, min(run_at) AS first_run_at, min(message_id) FILTER (place = 1) AS first_message_id,
         count(DISTINCT message_id) AS n_messages, min(change) FILTER (place = 1) AS change
  FROM sent GROUP BY ALL),
today AS (
  SELECT 'news' AS feed, date AS week, category, type, change FROM ({NEWS_ALERTS})
  UNION ALL SELECT 'marketplace', date, category, type, change FROM ({MARKETPLACE_ALERTS})
  UNION ALL SELECT 'social', date, category, type, change FROM ({SOCIAL_ALERTS}))
SELECT {_ALERT}, first_run_at, first_message_id, coalesce(n_messages, 0) AS n_messages, t.feed IS NOT NULL AS still_raised,
       CASE WHEN n_messages IS NULL THEN t.change ELSE f.change END AS change
FROM firsts f FULL JOIN today t USING ({_ALERT})"""
