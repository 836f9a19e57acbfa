"""Reference SQL (DuckDB) of the landed-feed jobs and history cleaning, over the input tables as views."""

from __future__ import annotations

from revpulse.plans import sql_fragments as q

_GOOD = "status = 200 AND json_valid(body)"


def _elements(feed: str, path: str, cols: str) -> str:
    return f"""
  SELECT {cols}, unnest(json_extract(body, '{path}[*]')) AS e,
         CAST(generate_subscripts(json_extract(body, '{path}[*]'), 1) - 1 AS INTEGER) AS position
  FROM feed_responses WHERE feed = '{feed}' AND {_GOOD}"""


def _s(path: str, e: str = "e") -> str:
    return f"json_extract_string({e}, '{path}')"


PARSE_NEWS_RESPONSES = f"""
SELECT response_id, position, query, {_s('$.source.name')} AS source, {_s('$.author')} AS author,
       {_s('$.title')} AS title, {_s('$.description')} AS description, {_s('$.content')} AS content,
       {_s('$.url')} AS url, {_s('$.urlToImage')} AS image_url, {_s('$.publishedAt')} AS published_at, collected_at
FROM ({_elements('news', '$.articles', 'response_id, query, collected_at')}) t"""

PARSE_PRODUCT_HITS = f"""
SELECT response_id, position, query, {_s('$.asin')} AS asin, {_s('$.title')} AS title, {_s('$.brand')} AS brand,
       {_s('$.price')} AS price, collected_at
FROM ({_elements('product_search', '$.data.products', 'response_id, query, collected_at')}) t"""

PARSE_PRODUCT_REVIEWS = f"""
SELECT response_id, position, 'Amazon_RapidAPI' AS source, asin, {_s('$.rating')} AS rating,
       {q.strip(_s('$.review_title'))} AS review_title, {q.strip(_s('$.review_text'))} AS review_text,
       {_s('$.review_date')} AS review_date, {_s('$.reviewer_name')} AS reviewer,
       CAST(json_extract(e, '$.verified_purchase') AS BOOLEAN) AS verified_purchase, collected_at
FROM ({_elements('product_reviews', '$.data.reviews', 'response_id, asin, collected_at')}) t"""


def _dflt(path: str, cast: str | None, default: str) -> str:
    val = _s(path, "d") if cast is None else f"CAST(json_extract(d, '{path}') AS {cast})"
    return f"CASE WHEN json_exists(d, '{path}') THEN {val} ELSE {default} END"


PARSE_SOCIAL_POSTS = f"""
SELECT response_id, position, {_s('$.id', 'd')} AS post_id, 'Reddit' AS source, query AS search_query,
       {_dflt('$.title', None, "''")} AS title, {_dflt('$.selftext', None, "''")} AS selftext,
       {_dflt('$.subreddit', None, "''")} AS subreddit, {_dflt('$.score', 'BIGINT', '0')} AS score,
       {_dflt('$.num_comments', 'BIGINT', '0')} AS num_comments,
       to_timestamp({_dflt('$.created_utc', 'DOUBLE', '0')}) AS created_date
FROM (SELECT *, json_extract(e, '$.data') AS d FROM ({_elements('social', '$.data.children', 'response_id, query')}) t) u"""

FAILED_RESPONSES = f"""
SELECT response_id, feed, query, asin, status,
       CASE WHEN status IS NULL OR status <> 200 THEN 'status' WHEN {q.is_blank('body')} THEN 'empty_body'
            WHEN NOT json_valid(body) THEN 'bad_json' END AS reason, collected_at
FROM feed_responses
WHERE status IS NULL OR status <> 200 OR {q.is_blank('body')} OR NOT json_valid(body)"""

TAG_FEED_CATEGORY = """
SELECT r.response_id, r.feed, r.query, t.category, t.position AS tax_position
FROM feed_responses r LEFT JOIN taxonomy t
  ON t.feed = CASE WHEN r.feed = 'product_reviews' THEN 'product_search' ELSE r.feed END AND t.query = r.query"""

TOP_PRODUCT_HITS = f"SELECT * FROM ({PARSE_PRODUCT_HITS}) h WHERE position < 5 AND asin IS NOT NULL AND asin <> ''"

PRODUCT_REVIEW_PAIRS = f"""
SELECT h.response_id AS search_response_id, h.position AS hit_position, r.response_id AS review_response_id,
       r.position AS review_position, t.category, h.query AS keyword_used, h.asin, h.title AS product_title, h.brand,
       h.price, r.rating, r.review_title, r.review_text, r.review_date, r.reviewer, r.verified_purchase, r.collected_at
FROM ({TOP_PRODUCT_HITS}) h
JOIN ({PARSE_PRODUCT_REVIEWS}) r ON r.asin = h.asin AND {q.utc_date('r.collected_at')} = {q.utc_date('h.collected_at')}
LEFT JOIN (SELECT * FROM taxonomy WHERE feed = 'product_search') t ON t.query = h.query"""

DROP_EXACT_DUPLICATES = "SELECT DISTINCT * FROM news_articles"

DROP_BLANK_POSTS = f"""
SELECT post_id, category_label, title, selftext, created_date, sentiment_label FROM social_posts
WHERE selftext IS NULL OR NOT {q.is_blank('selftext')}"""

MODEL_TEXT = f"""
SELECT url, collected_at,
       coalesce(title, '') || '. ' || coalesce(description, '') || '. ' || coalesce(content, '') AS model_text,
       ({q.is_blank('title')} AND {q.is_blank('description')} AND {q.is_blank('content')}) AS is_blank
FROM news_articles"""

PARSE_EVENT_TIMES = f"""
SELECT url, published_at, coalesce(
  {q.parse_instant('published_at')},
  CASE WHEN regexp_matches({q.strip('published_at')}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$')
       THEN try_strptime({q.strip('published_at')}, '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_matches({q.strip('published_at')}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}:\\d{{2}} (AM|PM)$')
       THEN try_strptime({q.strip('published_at')}, '%m/%d/%Y %I:%M:%S %p') END) AS published_ts
FROM news_articles"""


def _first_by_collection(table: str, keys: list[str], feed: str, query_col: str, rest: list[str]) -> str:
    order = ", ".join(["collected_at", "coalesce(p.pos, 2147483647)"] +
                      [f"CAST(h.{c} AS VARCHAR) NULLS FIRST" for c in rest])
    part = ", ".join(f"h.{k}" for k in keys)
    return f"""
SELECT * EXCLUDE (rn, pos, q) FROM (
  SELECT h.*, p.*, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS rn
  FROM {table} h LEFT JOIN (SELECT query AS q, min(position) AS pos FROM taxonomy WHERE feed = '{feed}' GROUP BY 1) p
    ON h.{query_col} = p.q) t
WHERE rn = 1"""


_NEWS_REST = ["source", "author", "title", "description", "content", "image_url", "published_at", "category",
              "query_used", "sentiment_label"]
_LISTING_REST = ["source", "category", "keyword_used", "product_title", "brand", "price", "rating", "review_title",
                 "review_date", "reviewer", "verified_purchase", "sentiment_label"]

DEDUP_NEWS_BY_URL = f"""
SELECT url, source, title, published_at, category, query_used, collected_at, sentiment_label FROM (
{_first_by_collection('(SELECT * FROM news_articles WHERE url IS NOT NULL)', ['url'], 'news', 'query_used', _NEWS_REST)}
) x"""

DEDUP_LISTING_REVIEWS = f"""
SELECT asin, review_text, category, keyword_used, rating, review_date, collected_at, sentiment_label FROM (
{_first_by_collection('listing_reviews', ['asin', 'review_text'], 'product_search', 'keyword_used', _LISTING_REST)}
) x"""

DAILY_NEWS_RUNS = f"""
WITH articles AS (SELECT {q.utc_date('collected_at')} AS run_date, url FROM ({PARSE_NEWS_RESPONSES})),
firsts AS (
  SELECT url, min(run_date) AS run_date FROM articles
  WHERE url IS NOT NULL AND url NOT IN (SELECT url FROM news_articles WHERE url IS NOT NULL) GROUP BY url),
runs AS (
  SELECT {q.utc_date('collected_at')} AS run_date, count(*) AS responses,
         count(*) FILTER (response_id IN (SELECT response_id FROM ({FAILED_RESPONSES}))) AS failed
  FROM feed_responses WHERE feed = 'news' GROUP BY 1),
counted AS (
  SELECT *, (SELECT count(*) FROM articles a WHERE a.run_date = r.run_date) AS articles,
         (SELECT count(*) FROM firsts f WHERE f.run_date = r.run_date) AS new_articles
  FROM runs r)
SELECT *, (SELECT count(*) FROM news_articles) + CAST(sum(new_articles) OVER (ORDER BY run_date) AS BIGINT) AS history_rows
FROM counted"""
