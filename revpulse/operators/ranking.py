"""Exact top-n per group without sorting a hot group in one task.

A window ``row_number() over (partition by group order by ...)`` sends every
row of a group to one task. Here rows are first ranked within
``(group, salt)`` buckets, where the salt is a hash of the row spread over
``buckets`` values, and only each bucket's first ``n`` rows survive. The
global first ``n`` of a group are always among them: a row beaten by fewer
than ``n`` rows overall is beaten by fewer than ``n`` in its own bucket. The
final window then sorts at most ``n x buckets`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank", buckets: int = 64, salt: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows of every group by ``order``, with their 1-based rank in ``rank_col``.

    ``order`` should be a total order within a group (add a unique column to
    break ties) so the ranks are repeatable. ``salt`` names the columns hashed
    into buckets (default: every column).
    """
    group = list(group)
    salt_cols = [F.col(c) for c in (salt or df.columns)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)))
    local = F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))
    survivors = salted.withColumn("_local", local).filter(F.col("_local") <= n).drop("_local", "_salt")
    ranked = survivors.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.filter(F.col(rank_col) <= n)
