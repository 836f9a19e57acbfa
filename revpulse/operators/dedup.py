"""Deduplication: exact repeats and first-row-per-key.

``keep_first`` is an aggregate, not a window: each task keeps only its
smallest row per key before the shuffle, so a key repeated across a third of
all rows (one article found by every query, one popular product) costs one
row per task rather than one huge sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_POSITION = 2**31 - 1


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns, nulls equal to nulls."""
    return df.dropDuplicates()


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of every key by ``order`` (ascending, nulls first; ties by all other columns as text).

    Null keys form their own group. Columns come back unchanged.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    tie = [F.col(c).cast("string") for c in payload]
    ordered = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[t.alias(f"_t{i}") for i, t in enumerate(tie)],
        F.struct(*[F.col(c) for c in payload]).alias("_row"),
    )
    first = df.groupBy(*keys).agg(F.min(ordered).alias("_first"))
    return first.select(*keys, *[F.col(f"_first._row.{c}").alias(c) for c in payload]).select(*df.columns)


def first_taxonomy_position(taxonomy: DataFrame, feed: str) -> DataFrame:
    """Lowest taxonomy position and its category for each query of one feed."""
    first = taxonomy.filter(F.col("feed") == feed).groupBy("query").agg(
        F.min(F.struct("position", "category")).alias("_f"))
    return first.select("query", F.col("_f.position").alias("tax_position"), F.col("_f.category").alias("tax_category"))


def keep_first_by_collection(history: DataFrame, keys: Sequence[str], taxonomy: DataFrame, feed: str,
                             query_col: str) -> DataFrame:
    """First history row per key by collection time, then the taxonomy position
    of its query (no match last), then the remaining columns compared as text."""
    pos = first_taxonomy_position(taxonomy, feed).select(
        F.col("query").alias("_q"), F.col("tax_position").alias("_pos"))
    tagged = history.join(pos, history[query_col] == F.col("_q"), "left").drop("_q")
    rest = [c for c in history.columns if c not in list(keys) + ["collected_at"]]
    order = [F.col("collected_at"), F.coalesce(F.col("_pos"), F.lit(NO_POSITION))] + \
        [F.col(c).cast("string") for c in rest]
    return keep_first(tagged, keys, order).select(*history.columns)
