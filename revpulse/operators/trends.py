"""Weekly sentiment series and the spike and trend-reversal alerts built on them.

The plan is: score each row, aggregate to one row per (category, Monday
week) with partial aggregation before the shuffle, then run the rolling mean
and the lags over that small series with a window partitioned by category.
Only the weekly series (categories x weeks rows) reaches the windows, so a
category holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revpulse.functions.dates import week_start

NEGATIVE_SPIKE = "NEGATIVE SPIKE"
POSITIVE_SPIKE = "POSITIVE SPIKE"
TREND_SHIFT = "TREND SHIFT"

SERIES_COLUMNS = ["category", "week", "weekly_sentiment", "rolling_avg", "prev_rolling_avg", "delta", "prev_delta"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _by_category() -> Window:
    return Window.partitionBy("category").orderBy("week")


def weekly_sentiment(df: DataFrame, day: Column | str, category: Column | str, score: Column | str) -> DataFrame:
    """Mean score per (category, Monday week) over the rows given.

    ``n_rows`` counts every row, ``n_scored`` the rows with a score; the mean is
    null when no row of the week has a score. Weeks with no rows do not appear.
    """
    rows = df.select(_col(category).alias("category"), week_start(_col(day)).alias("week"),
                     _col(score).cast("double").alias("score"))
    return rows.groupBy("category", "week").agg(
        F.avg("score").alias("weekly_sentiment"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("score").alias("n_scored"),
    )


def rolling_sentiment(weekly: DataFrame, n: int = 2) -> DataFrame:
    """Mean of the non-null weekly means of this and the previous ``n - 1`` observed weeks."""
    w = _by_category().rowsBetween(1 - n, 0)
    return weekly.select("category", "week", "weekly_sentiment",
                         F.avg("weekly_sentiment").over(w).alias("rolling_avg"))


def sentiment_deltas(rolling: DataFrame) -> DataFrame:
    """Previous rolling mean, week-over-week change and the previous change, per category."""
    w = _by_category()
    prev = rolling.withColumn("prev_rolling_avg", F.lag("rolling_avg").over(w)).withColumn(
        "delta", F.col("rolling_avg") - F.col("prev_rolling_avg"))
    return prev.withColumn("prev_delta", F.lag("delta").over(w)).select(*SERIES_COLUMNS)


def sentiment_series(df: DataFrame, day, category, score) -> DataFrame:
    """Weekly means, rolling means and deltas in one plan."""
    return sentiment_deltas(rolling_sentiment(weekly_sentiment(df, day, category, score)))


def classify_alerts(series: DataFrame, spike: float, shift: float, type_col: str = "type") -> DataFrame:
    """One row per rule that fires on a week of the series.

    The change is rounded to 9 decimals before the thresholds are compared, so
    0.7 - 0.4 counts as 0.3. NEGATIVE SPIKE: change <= -spike; POSITIVE SPIKE:
    change >= spike; TREND SHIFT: the change reverses the sign of the previous
    change and is at least ``shift`` in size. ``change`` is rounded half away
    from zero to 3 decimals.
    """
    d = F.col("delta").cast("decimal(20,9)")
    spike_d = F.lit(str(spike)).cast("decimal(20,9)")
    shift_d = F.lit(str(shift)).cast("decimal(20,9)")
    reversal = F.col("prev_delta").isNotNull() & (d.cast("double") * F.col("prev_delta") < 0) & (F.abs(d) >= shift_d)
    fired = F.array_compact(F.array(
        F.when(d <= -spike_d, F.lit(NEGATIVE_SPIKE)),
        F.when(d >= spike_d, F.lit(POSITIVE_SPIKE)),
        F.when(reversal, F.lit(TREND_SHIFT)),
    ))
    return (
        series.filter(F.col("delta").isNotNull())
        .select(F.col("week").alias("date"), "category", F.explode(fired).alias(type_col),
                F.round(d, 3).cast("double").alias("change"))
    )


def recent_weeks(series: DataFrame, days: int = 7) -> DataFrame:
    """Rows whose week is on or after the latest week of the whole series minus ``days``."""
    latest = series.select(F.max("week")).scalar()
    return series.filter(F.col("week") >= F.date_sub(latest, days))


def recent_alerts(alerts: DataFrame, days: int = 7) -> DataFrame:
    """Alerts dated on or after the latest alert date minus ``days``, however old that is."""
    latest = alerts.select(F.max("date")).scalar()
    return alerts.filter(F.col("date") >= F.date_sub(latest, days))


def order_alerts(alerts: DataFrame, type_col: str = "type") -> DataFrame:
    """Report order: date, category, type."""
    return alerts.orderBy("date", "category", type_col)


@dataclass(frozen=True)
class AlertPreset:
    """Thresholds and recency rule of one alert feed.

    ``recency`` is ``None`` (all weeks), ``'weeks'`` (rules applied only to the
    last two week buckets of the series) or ``'alerts'`` (keep the alerts of
    the last two weeks that had any).
    """

    spike: float
    shift: float
    recency: str | None = None
    type_col: str = "type"


SPIKES_ALL_WEEKS = AlertPreset(0.2, 0.2)
REVIEW_PRESET = AlertPreset(0.3, 0.3, recency="weeks", type_col="alert_type")
NEWS_PRESET = AlertPreset(0.2, 0.2)
MARKETPLACE_PRESET = AlertPreset(0.2, 0.2)
SOCIAL_PRESET = AlertPreset(0.3, 0.3, recency="alerts")


def alerts_from_series(series: DataFrame, preset: AlertPreset) -> DataFrame:
    """Apply a preset's rules and recency filter to a weekly series."""
    if preset.recency == "weeks":
        series = recent_weeks(series)
    alerts = classify_alerts(series, preset.spike, preset.shift, preset.type_col)
    if preset.recency == "alerts":
        alerts = recent_alerts(alerts)
    return alerts
