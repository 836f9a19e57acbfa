"""Reference SQL (DuckDB) of the retrieval jobs, over the input tables as views."""

from __future__ import annotations

from revpulse.operators.retrieval import PROMPT_TEMPLATE
from revpulse.plans import sql_fragments as q


def _line(label: str, col: str) -> str:
    return f"'{label}: ' || coalesce({col}, '')"


_META = "struct_pack(source := {s}, product := {p}, category := {c}, sentiment := {m}, subreddit := {r})"
_NULL = "CAST(NULL AS VARCHAR)"

RENDER_VECTOR_DOCUMENTS = f"""
SELECT 'review' AS kind,
       {_line('Product', 'product_name')} || chr(10) || {_line('Review', 'user_review')} || chr(10) ||
       {_line('Sentiment', 'sentiment')} || chr(10) || {_line('Category', 'category')} AS text,
       {_META.format(s="'amazon'", p='product_name', c='category', m='sentiment', r=_NULL)} AS metadata
FROM market_reviews
UNION ALL
SELECT 'news',
       {_line('News Title', 'title')} || chr(10) || {_line('Description', 'description')} || chr(10) ||
       {_line('Content', 'content')} || chr(10) || {_line('Category', 'category')} || chr(10) ||
       {_line('Sentiment', 'sentiment_label')},
       {_META.format(s="'news'", p=_NULL, c='category', m='sentiment_label', r=_NULL)}
FROM news_articles
UNION ALL
SELECT 'social',
       {_line('Post', 'title')} || chr(10) || {_line('Discussion', 'selftext')} || chr(10) ||
       {_line('Category', 'category_label')},
       {_META.format(s="'reddit'", p=_NULL, c='category_label', m=_NULL, r='subreddit')}
FROM social_posts"""

VECTOR_STORE_WRITE = "SELECT doc_id, kind, text, vector, metadata FROM vector_docs"

_DISTANCE = ("sqrt(list_sum(list_transform(range(1, len(q.vector) + 1), lambda i: "
             "(CAST(d.vector[i] AS DOUBLE) - CAST(q.vector[i] AS DOUBLE)) * "
             "(CAST(d.vector[i] AS DOUBLE) - CAST(q.vector[i] AS DOUBLE)))))")

SIMILARITY_SEARCH = f"""
SELECT question_id, CAST(rank AS INTEGER) AS rank, doc_id, distance FROM (
  SELECT question_id, doc_id, distance,
         row_number() OVER (PARTITION BY question_id ORDER BY distance, doc_id) AS rank
  FROM (SELECT q.question_id, d.doc_id, {_DISTANCE} AS distance
        FROM questions q JOIN vector_docs d ON len(q.vector) = len(d.vector)
        WHERE q.vector IS NOT NULL AND d.vector IS NOT NULL) p) r
WHERE rank <= 10"""

BUILD_PROMPTS = f"""
WITH hits AS ({SIMILARITY_SEARCH}),
ctx AS (
  SELECT h.question_id, list(h.doc_id ORDER BY h.rank) AS doc_ids,
         string_agg(d.text, chr(10) || chr(10) ORDER BY h.rank) AS context
  FROM hits h JOIN vector_docs d ON d.doc_id = h.doc_id GROUP BY h.question_id)
SELECT c.question_id, c.doc_ids, c.context, printf({q.quote(PROMPT_TEMPLATE)}, c.context, qs.question) AS prompt
FROM ctx c JOIN questions qs ON qs.question_id = c.question_id"""
