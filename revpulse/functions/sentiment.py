"""Column functions that turn ratings and model labels into sentiment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revpulse.functions.text import strip_ws

# A decimal number: signs, decimals and exponents, without white space.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Numeric score of the three sentiment labels.
LABEL_SCORES = {"Positive": 1, "Neutral": 0, "Negative": -1}


def read_number(c: Column) -> Column:
    """The text read as a double, white space around it ignored, or null when it is not a plain decimal number."""
    return F.when(strip_ws(c).rlike(NUMBER), strip_ws(c).try_cast("double"))


def truncated_rating_sentiment(rating: Column) -> Column:
    """Label from a star rating truncated toward zero: 1-2 Negative, 3 Neutral, 4-5 Positive.

    Anything else, null or unreadable gives ``'unknown'``.
    """
    x = read_number(rating)
    stars = F.floor(x)
    ok = (x >= 1) & (x < 6)
    return (
        F.when(ok & (stars <= 2), F.lit("Negative"))
        .when(ok & (stars == 3), F.lit("Neutral"))
        .when(ok, F.lit("Positive"))
        .otherwise(F.lit("unknown"))
    )


def exact_rating_sentiment(rating: Column) -> Column:
    """Label from an exact star rating: 1 or 2 Negative, 3 Neutral, 4 or 5 Positive, else null."""
    x = read_number(rating)
    return (
        F.when(x.isin(1.0, 2.0), F.lit("Negative"))
        .when(x == 3.0, F.lit("Neutral"))
        .when(x.isin(4.0, 5.0), F.lit("Positive"))
    )


def normalized_label(label: Column) -> Column:
    """Model label trimmed of white space and lower-cased (null stays null)."""
    return F.lower(strip_ws(label))


def label_score(label: Column, normalize: bool = False) -> Column:
    """Positive 1, Neutral 0, Negative -1; any other label or null gives null.

    With ``normalize`` the label is trimmed and lower-cased first, and the
    lower-case names are matched.
    """
    if normalize:
        mapping = {k.lower(): v for k, v in LABEL_SCORES.items()}
        key = normalized_label(label)
    else:
        mapping = LABEL_SCORES
        key = label
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, key).cast("int")
