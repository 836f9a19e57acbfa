"""Reference SQL (DuckDB) of the review and dashboard metric jobs, over the input tables as views."""

from __future__ import annotations

from revpulse.plans import sql_fragments as q


def _scrubbed(c: str) -> str:
    return f"nullif({q.ascii_scrub(c)}, '')"


MERGED = f"""merged AS (
  SELECT review_id, 'flipkart' AS source, {q.clean_text(_scrubbed('product_name'))} AS product,
         {_scrubbed('review')} AS review_title, {_scrubbed('summary')} AS review_text,
         {_scrubbed('rate')} AS rating, CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS review_date,
         CAST(NULL AS VARCHAR) AS sentiment_label, {q.clean_text(_scrubbed('summary'))} AS cleaned_text
  FROM shop_reviews
  UNION ALL
  SELECT review_id, 'amazon', {q.clean_text('product_name')}, CAST(NULL AS VARCHAR), user_review, star_rating,
         category, date_of_review, sentiment, {q.clean_text('user_review')}
  FROM market_reviews)"""

_IMPUTED = ("strftime(DATE '2021-01-01' + CAST((CAST(('0x' || substr(md5('42:' || source || '/' || "
            "CAST(review_id AS VARCHAR)), 1, 15)) AS BIGINT) % 1461) AS INTEGER), '%m/%d/%Y')")

LABELLED = f"""labelled AS (
  SELECT review_id, source, product, rating, category,
         CASE WHEN review_date IS NULL OR review_date = '' THEN {_IMPUTED} ELSE review_date END AS review_date,
         (review_date IS NULL OR review_date = '') AS is_imputed,
         CASE WHEN lower(source) = 'flipkart' THEN {q.truncated_rating_sentiment('rating')}
              ELSE sentiment_label END AS sentiment_label
  FROM merged)"""

CONFORM_FLIPKART = """
SELECT review_id, 'flipkart' AS source, product_name AS product, review AS review_title, summary AS review_text,
       rate AS rating, CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS review_date,
       CAST(NULL AS VARCHAR) AS sentiment_label
FROM shop_reviews"""

CONFORM_AMAZON = """
SELECT review_id, 'amazon' AS source, product_name AS product, CAST(NULL AS VARCHAR) AS review_title,
       user_review AS review_text, star_rating AS rating, category, date_of_review AS review_date,
       sentiment AS sentiment_label
FROM market_reviews"""

UNION_SOURCES = CONFORM_FLIPKART + "\nUNION ALL\n" + CONFORM_AMAZON

REVIEW_MERGE = f"WITH {MERGED}\nSELECT * FROM merged"

REVIEW_GENERIC_CLEAN = f"""
SELECT min(review_id) AS review_id, {q.clean_text('product_name')} AS product_name, {q.clean_text('review')} AS review,
       {q.clean_text('summary')} AS summary, {q.clean_text('rate')} AS rate
FROM shop_reviews GROUP BY product_name, review, summary, rate"""

REVIEW_FEED_UNIFY = f"""
SELECT review_id, 'amazon' AS source, category, user_review AS review_text, sentiment,
       {q.normalize_date('date_of_review')} AS review_date
FROM market_reviews
UNION ALL
SELECT row_id, source, label, review_text, {q.exact_rating_sentiment('rating')}, {q.normalize_date('review_date')}
FROM api_reviews"""

ASCII_SCRUB = f"""
SELECT review_id, {q.ascii_scrub('product_name')} AS product_name, {q.ascii_scrub('review')} AS review,
       {q.ascii_scrub('summary')} AS summary, {q.ascii_scrub('rate')} AS rate
FROM shop_reviews"""

CLEAN_REVIEW_TEXT = f"SELECT review_id, {q.clean_text('user_review')} AS cleaned_text FROM market_reviews"

PRODUCT_KEY = f"""
SELECT product_name, {q.product_key('product_name')} AS product_key
FROM (SELECT DISTINCT product_name FROM shop_reviews WHERE product_name IS NOT NULL) t"""

TOPIC_TEXT = f"SELECT review_id, {q.topic_text('user_review')} AS lda_text FROM market_reviews WHERE user_review IS NOT NULL"

DISPLAY_CATEGORY = f"""
SELECT category, {q.strip("replace(category, '_', ' ')")} AS display
FROM (SELECT DISTINCT category FROM market_reviews WHERE category IS NOT NULL) t"""

KEYWORD_CATEGORY = f"""
SELECT product_key, {q.keyword_category('product_key')} AS category
FROM (SELECT DISTINCT {q.product_key('product_name')} AS product_key FROM shop_reviews
      WHERE product_name IS NOT NULL) t"""

FLIPKART_SENTIMENT = f"SELECT review_id, rate, {q.truncated_rating_sentiment('rate')} AS sentiment_label FROM shop_reviews"

RATING_SENTIMENT = f"SELECT row_id, rating, {q.exact_rating_sentiment('rating')} AS sentiment FROM api_reviews"

NORMALIZE_REVIEW_DATE = f"SELECT row_id, review_date, {q.normalize_date('review_date')} AS review_date_norm FROM api_reviews"

IMPUTE_REVIEW_DATE = """
SELECT review_id,
       CASE WHEN date_of_review IS NULL OR date_of_review = '' THEN
         strftime(DATE '2021-01-01' + CAST((CAST(('0x' || substr(md5('42:' || CAST(review_id AS VARCHAR)), 1, 15))
                  AS BIGINT) % 1461) AS INTEGER), '%m/%d/%Y')
       ELSE date_of_review END AS review_date,
       (date_of_review IS NULL OR date_of_review = '') AS is_imputed
FROM market_reviews"""

SPLIT_BY_SOURCE = f"""WITH {MERGED}
SELECT review_id, source, CASE WHEN lower(source) = 'flipkart' THEN 'shop' ELSE 'other' END AS side FROM merged"""

ATTACH_CATEGORIES = f"""WITH {MERGED}
SELECT review_id, source, product,
       CASE WHEN lower(source) = 'flipkart' THEN {q.product_key('product')} END AS cleaned_product,
       CASE WHEN lower(source) = 'flipkart' THEN {q.keyword_category(q.product_key('product'))}
            ELSE category END AS category,
       CASE WHEN lower(source) = 'flipkart' AND {q.keyword_category(q.product_key('product'))} IS NOT NULL
            THEN 1.0 END AS confidence
FROM merged"""

REVIEW_LABELLING = f"WITH {MERGED},\n{LABELLED}\nSELECT * FROM labelled"

STAGE_COUNTS = f"""WITH {MERGED},
groups AS (SELECT count(*) AS n FROM merged WHERE product IS NOT NULL AND rating IS NOT NULL GROUP BY product, rating)
SELECT 'merged' AS stage, count(*) AS rows FROM merged
UNION ALL SELECT 'sampled', CAST(sum(greatest(1, floor(n * 0.3))) AS BIGINT) FROM groups
UNION ALL SELECT 'distinct_products', count(DISTINCT {q.product_key('product')}) FROM merged
  WHERE lower(source) = 'flipkart'
UNION ALL SELECT 'topic_input', count(*) FROM merged
  WHERE category IS NOT NULL AND regexp_matches(cleaned_text, '[^ ]')"""

FILTER_REVIEWS = f"""WITH {MERGED}
SELECT review_id, source, product, category, review_date, sentiment_label FROM merged WHERE source IN ('amazon')"""

REVIEW_KPIS = f"""WITH {MERGED},
{LABELLED}
SELECT count(*) AS total_reviews,
       CAST(round(CAST(count(*) FILTER (WHERE sentiment_label = 'Positive') * 100 AS DECIMAL(20,0))
                  / nullif(count(*), 0), 1) AS DOUBLE) AS positive_pct,
       CAST(round(CAST(count(*) FILTER (WHERE sentiment_label = 'Negative') * 100 AS DECIMAL(20,0))
                  / nullif(count(*), 0), 1) AS DOUBLE) AS negative_pct,
       CAST(round(CAST(count(*) FILTER (WHERE sentiment_label = 'Neutral') * 100 AS DECIMAL(20,0))
                  / nullif(count(*), 0), 1) AS DOUBLE) AS neutral_pct
FROM labelled"""

SENTIMENT_DISTRIBUTION = f"""WITH {MERGED},
{LABELLED}
SELECT sentiment_label, count(*) AS count FROM labelled WHERE sentiment_label IS NOT NULL GROUP BY 1"""

CATEGORY_SENTIMENT = f"""WITH {MERGED},
{LABELLED}
SELECT category, sentiment_label, count(*) AS count FROM labelled
WHERE category IS NOT NULL AND sentiment_label IS NOT NULL GROUP BY 1, 2"""

WEEKLY_SENTIMENT_COUNTS = f"""
SELECT CAST({q.week_start('day')} + INTERVAL 6 DAY AS DATE) AS week_end, sentiment AS sentiment_label, count(*) AS count
FROM (SELECT {q.review_day('date_of_review')} AS day, sentiment FROM market_reviews) t
WHERE day IS NOT NULL AND sentiment IS NOT NULL GROUP BY 1, 2"""

MONTHLY_CATEGORY_DEMAND = f"""
SELECT last_day(day) AS month_end, category, count(*) AS count
FROM (SELECT {q.review_day('date_of_review')} AS day, category FROM market_reviews) t
WHERE day IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2"""

SOCIAL_POPULARITY = """
SELECT category_label AS category, count(*) AS mentions FROM social_posts WHERE category_label IS NOT NULL GROUP BY 1"""

NEWS_SENTIMENT_COUNTS = """
SELECT sentiment_label, count(*) AS count FROM news_articles WHERE sentiment_label IS NOT NULL GROUP BY 1"""

NEWS_COVERAGE = """
SELECT category, count(*) AS article_count FROM news_articles WHERE category IS NOT NULL GROUP BY 1"""

FILTER_OPTIONS = f"""WITH {MERGED}
SELECT DISTINCT 'source' AS kind, source AS value FROM merged WHERE source IS NOT NULL
UNION SELECT DISTINCT 'category', category FROM merged WHERE category IS NOT NULL"""

CROSS_SOURCE_MENTIONS = f"""WITH {MERGED},
tagged AS (
  SELECT category, 0 AS src FROM merged
  UNION ALL SELECT category_label, 1 FROM social_posts
  UNION ALL SELECT category, 2 FROM news_articles)
SELECT category, count(*) FILTER (WHERE src = 0) AS review_mentions, count(*) FILTER (WHERE src = 1) AS reddit_mentions,
       count(*) FILTER (WHERE src = 2) AS news_mentions
FROM tagged WHERE category IS NOT NULL GROUP BY 1"""

ELIGIBLE_TOPIC_CATEGORIES = f"""WITH {MERGED}
SELECT category, count(*) AS n_docs FROM merged
WHERE category IS NOT NULL AND regexp_matches(cleaned_text, '[^ ]')
GROUP BY 1 HAVING count(*) >= 20"""

TERM_COUNTS = f"""WITH {MERGED},
topic AS (SELECT category, cleaned_text FROM merged WHERE category IS NOT NULL AND regexp_matches(cleaned_text, '[^ ]')),
elig AS (SELECT category, count(*) AS n FROM topic GROUP BY 1 HAVING count(*) >= 20),
docs AS (
  SELECT row_number() OVER () AS doc, t.category, e.n,
         list_filter(string_split({q.topic_text('cleaned_text')}, ' '),
                     lambda x: x <> '' AND NOT list_contains({q.str_list(q.ENGLISH_STOP_WORDS)}, x)) AS toks
  FROM topic t JOIN elig e USING (category)),
terms AS (
  SELECT doc, category, n, list_concat(toks, list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]))
         AS terms
  FROM docs),
occ AS (SELECT doc, category, n, unnest(terms) AS term FROM terms),
counts AS (SELECT category, term, count(DISTINCT doc) AS doc_freq, count(*) AS term_count, any_value(n) AS n
           FROM occ GROUP BY 1, 2),
kept AS (SELECT * FROM counts WHERE doc_freq >= 5 AND doc_freq <= n * 0.8),
sizes AS (SELECT category FROM kept GROUP BY 1 HAVING count(*) >= 5)
SELECT category, term, doc_freq, term_count FROM kept JOIN sizes USING (category)"""
