"""DuckDB SQL expressions equal to the Column functions, for reference queries.

The reference SQL of a job states what the job returns, independently of the
Spark plan, over the same input tables registered as views. These helpers
return SQL expression text for the shared rules (trimming, dates, labels,
text cleaning) so each reference query can be written compactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from revpulse.functions.dates import MONTH_NAME_DATE, MONTH_NUMBERS, NUMERIC_DATE_FORMATS
from revpulse.functions.sentiment import NUMBER
from revpulse.functions.text import ENGLISH_STOP_WORDS, TOPIC_DOMAIN_WORDS, WS

_STRFTIME = {"M/d/yyyy": "%m/%d/%Y", "M-d-yyyy": "%m-%d-%Y", "yyyy-M-d": "%Y-%m-%d", "d-M-yyyy": "%d-%m-%Y",
             "d/M/yyyy": "%d/%m/%Y"}
NOT_WS = r"[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]"


def quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def str_list(words: Sequence[str]) -> str:
    return "[" + ", ".join(quote(w) for w in words) + "]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def is_blank(x: str) -> str:
    return f"({x} IS NULL OR NOT regexp_matches({x}, '{NOT_WS}'))"


def label_score(x: str) -> str:
    return f"(CASE {x} WHEN 'Positive' THEN 1 WHEN 'Neutral' THEN 0 WHEN 'Negative' THEN -1 END)"


def normalized_label_score(x: str) -> str:
    return f"(CASE lower({strip(x)}) WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'negative' THEN -1 END)"


def read_number(x: str) -> str:
    return f"(CASE WHEN regexp_matches({strip(x)}, '{NUMBER}') THEN TRY_CAST({strip(x)} AS DOUBLE) END)"


def review_day(x: str) -> str:
    pat = quote(MONTH_NAME_DATE)
    name = f"regexp_extract({x}, {pat}, 1)"
    month = "CASE lower(substr(" + name + ", 1, 3)) " + " ".join(
        f"WHEN '{k}' THEN '{v}'" for k, v in MONTH_NUMBERS.items()) + " END"
    named = (f"CAST(try_strptime(regexp_extract({x}, {pat}, 3) || '-' || ({month}) || '-' || "
             f"regexp_extract({x}, {pat}, 2), '%Y-%m-%d') AS DATE)")
    s = strip(x)
    numeric = "coalesce(" + ", ".join(
        f"CASE WHEN regexp_matches({s}, {quote(shape)}) THEN CAST(try_strptime({s}, '{_STRFTIME[f]}') AS DATE) END"
        for f, shape in NUMERIC_DATE_FORMATS) + ")"
    return f"(CASE WHEN {name} <> '' THEN coalesce({named}, {numeric}) ELSE {numeric} END)"


def normalize_date(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE coalesce(strftime({review_day(x)}, '%d-%m-%Y'), {strip(x)}) END)"


def utc_date(ts: str) -> str:
    return f"CAST(({ts} AT TIME ZONE 'UTC') AS DATE)"


def parse_instant(x: str) -> str:
    s = strip(x)
    return (f"(CASE WHEN regexp_matches({s}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z$') "
            f"THEN try_strptime({s}, '%Y-%m-%dT%H:%M:%SZ') END)")


def week_start(d: str) -> str:
    return f"CAST(date_trunc('week', {d}) AS DATE)"


def ascii_scrub(x: str) -> str:
    return strip(f"regexp_replace(regexp_replace({x}, '[^\\x{{00}}-\\x{{7F}}]', ' ', 'g'), '{WS}+', ' ', 'g')")


def clean_text(x: str, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> str:
    kept = f"regexp_replace(lower({x}), '[^\\p{{L}}\\p{{N}}_\\t\\n\\x{{0B}}\\f\\r \\x{{1C}}-\\x{{1F}}\\x{{85}}\\p{{Z}}]', '', 'g')"
    toks = f"list_filter(string_split_regex({kept}, '{WS}+'), lambda t: t <> '' AND NOT list_contains({str_list(stop_words)}, t))"
    return f"nullif(array_to_string({toks}, ' '), '')"


def product_key(x: str) -> str:
    letters = f"regexp_replace(lower({x}), '[^a-z\\t\\n\\x{{0B}}\\f\\r \\x{{1C}}-\\x{{1F}}\\x{{85}}\\p{{Z}}]', '', 'g')"
    return strip(f"regexp_replace({letters}, '{WS}+', ' ', 'g')")


def topic_text(x: str, words: Sequence[str] = TOPIC_DOMAIN_WORDS) -> str:
    toks = f"list_filter(regexp_extract_all(lower({x}), '[a-z]+'), lambda t: length(t) >= 3 AND NOT list_contains({str_list(words)}, t))"
    return f"array_to_string({toks}, ' ')"


def keyword_category(x: str) -> str:
    from revpulse.functions.text import CATEGORY_KEYWORD_RULES

    whens = " ".join(
        "WHEN " + " OR ".join(f"contains({x}, '{w}')" for w in words) + f" THEN '{cat}'"
        for cat, words in CATEGORY_KEYWORD_RULES)
    return f"(CASE {whens} END)"


def truncated_rating_sentiment(x: str) -> str:
    n = read_number(x)
    return (f"(CASE WHEN {n} >= 1 AND {n} < 3 THEN 'Negative' WHEN {n} >= 3 AND {n} < 4 THEN 'Neutral' "
            f"WHEN {n} >= 4 AND {n} < 6 THEN 'Positive' ELSE 'unknown' END)")


def exact_rating_sentiment(x: str) -> str:
    n = read_number(x)
    return (f"(CASE WHEN {n} IN (1, 2) THEN 'Negative' WHEN {n} = 3 THEN 'Neutral' "
            f"WHEN {n} IN (4, 5) THEN 'Positive' END)")


def series(signal_sql: str) -> str:
    """CTEs ``weekly`` and ``series`` over a ``(day, category, score)`` query."""
    return f"""sig AS ({signal_sql}),
weekly AS (
  SELECT category, {week_start('day')} AS week, avg(score) AS weekly_sentiment,
         count(*) AS n_rows, count(score) AS n_scored
  FROM sig GROUP BY 1, 2),
rolling AS (
  SELECT *, avg(weekly_sentiment) OVER (PARTITION BY category ORDER BY week
                                        ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS rolling_avg
  FROM weekly),
lagged AS (
  SELECT *, lag(rolling_avg) OVER (PARTITION BY category ORDER BY week) AS prev_rolling_avg FROM rolling),
deltas AS (SELECT *, rolling_avg - prev_rolling_avg AS delta FROM lagged),
series AS (
  SELECT category, week, weekly_sentiment, rolling_avg, prev_rolling_avg, delta,
         lag(delta) OVER (PARTITION BY category ORDER BY week) AS prev_delta
  FROM deltas)"""


def alerts(series_name: str, spike: float, shift: float, type_col: str = "type") -> str:
    """Alert rows of a series CTE (one row per rule that fires)."""
    s = f"(SELECT *, CAST(delta AS DECIMAL(20,9)) AS d FROM {series_name} WHERE delta IS NOT NULL)"
    cols = "week AS date, category, {t} AS " + type_col + ", CAST(round(d, 3) AS DOUBLE) AS change"
    return " UNION ALL ".join([
        f"SELECT {cols.format(t=quote('NEGATIVE SPIKE'))} FROM {s} WHERE d <= -{spike}",
        f"SELECT {cols.format(t=quote('POSITIVE SPIKE'))} FROM {s} WHERE d >= {spike}",
        f"SELECT {cols.format(t=quote('TREND SHIFT'))} FROM {s} "
        f"WHERE prev_delta IS NOT NULL AND CAST(d AS DOUBLE) * prev_delta < 0 AND abs(d) >= {shift}",
    ])
