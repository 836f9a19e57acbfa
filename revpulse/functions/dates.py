"""Column functions for free-text dates, event times and week or month buckets.

All parsing uses ``try_`` functions, so unreadable input gives null instead of
failing the job under ANSI mode. Results do not depend on the session time
zone: instants are read and bucketed in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revpulse.functions.text import strip_ws

# English month names, full or three-letter, inside text such as
# "Reviewed in the United States on May 12, 2023".
MONTH_NAME_DATE = (
    r"(?i)\b(january|february|march|april|may|june|july|august|september|october|november|december"
    r"|jan|feb|mar|apr|jun|jul|aug|sep|oct|nov|dec)\s+(\d{1,2}),\s*(\d{4})\b"
)

# Month number by the first three letters of the month name.
MONTH_NUMBERS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}

# Numeric formats tried in order after the month-name form: month first, then
# year first, then day first. Each applies only to text of its exact shape
# (one or two digits for day and month, four for the year).
NUMERIC_DATE_FORMATS = (
    ("M/d/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("M-d-yyyy", r"^\d{1,2}-\d{1,2}-\d{4}$"),
    ("yyyy-M-d", r"^\d{4}-\d{1,2}-\d{1,2}$"),
    ("d-M-yyyy", r"^\d{1,2}-\d{1,2}-\d{4}$"),
    ("d/M/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$"),
)


def _month_map() -> Column:
    return F.create_map(*[x for k, v in MONTH_NUMBERS.items() for x in (F.lit(k), F.lit(v))])


def review_day(c: Column) -> Column:
    """The calendar day a free-text review date names, or null.

    A ``Month d, yyyy`` phrase anywhere in the text wins; otherwise the trimmed
    text is read month-first, then year-first, then day-first.
    """
    name = F.regexp_extract(c, MONTH_NAME_DATE, 1)
    month = F.try_element_at(_month_map(), F.lower(F.substring(name, 1, 3)))
    named = F.try_to_date(
        F.concat_ws("-", F.regexp_extract(c, MONTH_NAME_DATE, 3), month.cast("string"),
                    F.regexp_extract(c, MONTH_NAME_DATE, 2)),
        "yyyy-M-d",
    )
    s = strip_ws(c)
    numeric = F.coalesce(*[F.when(s.rlike(shape), F.try_to_date(s, f)) for f, shape in NUMERIC_DATE_FORMATS])
    return F.when(name != "", F.coalesce(named, numeric)).otherwise(numeric)


def normalize_date(c: Column) -> Column:
    """Free-text review date rewritten as ``dd-MM-yyyy``.

    Unreadable text passes through trimmed; null stays null.
    """
    day = review_day(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.date_format(day, "dd-MM-yyyy"), strip_ws(c))
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def parse_instant(c: Column) -> Column:
    """Read an ISO-8601 UTC instant (``yyyy-MM-ddTHH:mm:ssZ``); null if unreadable."""
    s = strip_ws(c)
    return F.when(s.rlike(ISO_INSTANT), F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


EVENT_TIME_FORMATS = (
    (ISO_INSTANT, "yyyy-MM-dd'T'HH:mm:ssX", ""),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss X", " Z"),
    (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} (AM|PM)$", "M/d/yyyy h:mm:ss a X", " Z"),
)


def parse_event_time(c: Column) -> Column:
    """Read an event time given as ISO-8601 UTC, ``yyyy-MM-dd HH:mm:ss`` or
    ``M/d/yyyy h:mm:ss a`` (the last two taken as UTC); null if unreadable."""
    s = strip_ws(c)
    return F.coalesce(*[
        F.when(s.rlike(shape), F.try_to_timestamp(F.concat(s, F.lit(zone)), F.lit(fmt)))
        for shape, fmt, zone in EVENT_TIME_FORMATS
    ])


def week_start(day: Column) -> Column:
    """Monday on or before the day (weeks run Monday to Sunday)."""
    return F.trunc(day, "week")


def week_end(day: Column) -> Column:
    """Sunday on or after the day."""
    return F.date_add(F.trunc(day, "week"), 6)


def month_end(day: Column) -> Column:
    """Last day of the day's month."""
    return F.last_day(day)


def seeded_offset(seed: int | str, key: Column, modulus: int) -> Column:
    """Repeatable pseudo-random integer in [0, modulus) from a seed and a key.

    The first 15 hex digits of ``md5('<seed>:<key>')`` read as an integer.
    """
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string"))), 1, 15), 16, 10)
    return F.pmod(h.cast("bigint"), F.lit(modulus))


def impute_date(value: Column, key: Column, seed: int = 42, start: str = "2021-01-01",
                end: str = "2025-01-01") -> tuple[Column, Column]:
    """Fill a null or empty date with a repeatable day in [start, end) written ``MM/dd/yyyy``.

    Returns ``(date_text, is_imputed)``. White space only counts as present.
    """
    from datetime import date

    days = (date.fromisoformat(end) - date.fromisoformat(start)).days
    missing = value.isNull() | (value == "")
    filled = F.date_format(F.date_add(F.lit(start).cast("date"), seeded_offset(seed, key, days).cast("int")),
                           "MM/dd/yyyy")
    return F.when(missing, filled).otherwise(value), missing
