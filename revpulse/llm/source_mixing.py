"""Mixing sources to target weights by entropy balancing.

Each document gets a rate between 0 and ``max_copies``: how often the mix takes
it. Among all rates whose words add up to the sources' targets, entropy
balancing takes those closest to the documents' prior rates. They have the form

    rate = max_copies * odds / (1 + odds),  odds = prior odds * exp(tilt of the source)

and the tilts solve a smooth convex dual problem, by Newton steps that sum
words per source in parallel. Rates are then rounded to whole copies so that
each source meets its target to within one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revpulse.llm.common import read_documents, rows_kept, stored, with_row, words

MIX_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MAX_COPIES = 2
BUCKET_DOCS = 2000
TOLERANCE = 1e-9
ENDLESS = 700.0  # a tilt that stands for infinity


def source_targets(sizes: DataFrame, weights=MIX_WEIGHTS, share: float = MIX_SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """``key, source_size, target``: word targets of sources from their total sizes.

    ``sizes`` has one row per source: ``key, source_size``. In order of ``key``
    sources weigh ``weights``, repeating. Together they get ``share`` of all
    words. No target is above ``max_copies`` times its source's size; the excess
    goes to the others by weight. The windows run over the list of sources, one
    small row each.
    """
    rank = F.row_number().over(Window.orderBy("key")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    all_sources = Window.partitionBy()
    fuller = Window.orderBy("room", "key").rowsBetween(Window.unboundedPreceding, -1)
    # Sources fill up in order of room. The first one that the shared level doesn't fill sets the level for the rest.
    left = share * F.sum("source_size").over(all_sources) - F.coalesce(F.sum("cap").over(fuller), F.lit(0))
    weights_left = F.sum("weight").over(all_sources) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    levels = (sizes.withColumn("weight", weight).withColumn("cap", max_copies * F.col("source_size"))
              .withColumn("room", F.col("cap") / F.col("weight")).withColumn("level", left / weights_left))
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "key", "level"))).over(all_sources)["level"]
    return levels.withColumn("shared", level).select(
        "key", "source_size",
        F.least(F.col("cap").cast("double"), F.col("weight") * F.col("shared")).alias("target"))


def balanced_rate(prior: Column, tilt: Column, max_copies: int) -> Column:
    """How often the mix takes a document of this prior rate, under its source's tilt."""
    odds = prior / (max_copies - prior) * F.exp(tilt)
    return (F.when(tilt >= ENDLESS, F.lit(float(max_copies))).when(tilt <= -ENDLESS, F.lit(0.0))
            .otherwise(max_copies * odds / (1 + odds)))


def entropy_tilts(cells: DataFrame, max_copies: int = MAX_COPIES, max_steps: int = 100) -> DataFrame:
    """``key, tilt``: the tilt of each source that makes its expected words meet its target.

    ``cells`` has rows ``key, target, prior, size``: the words of a source's
    documents that share a prior rate. Each Newton step sums the gradient and
    curvature of the dual per source in one parallel pass. Steps are at most 1
    long, which keeps them from overshooting. A target that takes every copy has
    an infinite tilt, and a target of nothing one of minus infinity.
    """
    room = cells.groupBy("key", "target").agg(F.sum("size").alias("size"))
    tilts = stored(room.select("key", F.when(F.col("target") >= max_copies * F.col("size"), ENDLESS)
                               .when(F.col("target") <= 0, -ENDLESS).otherwise(0.0).alias("tilt")), "mix_tilts")
    for _ in range(max_steps):
        rate = balanced_rate(F.col("prior"), F.col("tilt"), max_copies)
        sums = cells.join(tilts, "key").groupBy("key", "target", "tilt").agg(
            F.sum(F.col("size") * rate).alias("got"),
            F.sum(F.col("size") * rate * (1 - rate / max_copies)).alias("curve"))
        gap = F.col("target") - F.col("got")
        settled = (F.abs("tilt") >= ENDLESS) | (F.abs(gap) <= TOLERANCE * F.col("target"))
        step = F.when(settled, 0.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), gap / F.col("curve"))))
        tilts = stored(sums.select("key", (F.col("tilt") + step).alias("tilt"), step.alias("step")), "mix_tilts")
        if tilts.where("step != 0").isEmpty():
            break
    return tilts.select("key", "tilt")


def mix_sources(docs: DataFrame, prior: str | None = None, weights=MIX_WEIGHTS, share: float = MIX_SHARE,
                max_copies: int = MAX_COPIES) -> DataFrame:
    """How many copies of each document does a mix with these source weights take?

    Returns one row per input row: ``row`` (its position key in ``docs``),
    ``doc_id``, ``size`` (words), ``source_size`` and ``target`` of its source, and
    ``copies`` (0 to ``max_copies``). ``prior`` names a column of prior rates,
    above 0 and below ``max_copies``; without it all documents have the prior 1.

    Rates become copies without chance: a document gets the whole part of its
    rate, and the rest goes round the source's documents in an order set by a
    hash of the id, until the source's target is met to within half a document.
    So reruns agree, and repeated rows may get different copies.

    A null text has no words and gets no extra copy. A null source is a source
    of its own, after all others. An empty table gives an empty result. Other
    columns aren't read, so their names don't matter.
    """
    key = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source")))
    rows = stored(with_row(docs).select(
        "row", "doc_id", key.alias("key"), F.size(words(F.col("text"))).cast("long").alias("size"),
        (F.col(prior).cast("double") if prior else F.lit(1.0)).alias("prior")), "mix_sizes")
    cells = stored(rows.groupBy("key", "prior").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")),
                   "mix_cells")
    targets = stored(source_targets(cells.groupBy("key").agg(F.sum("size").alias("source_size")), weights, share,
                                    max_copies), "mix_targets")
    tilts = entropy_tilts(cells.join(targets, "key"), max_copies)
    buckets = F.ceil(F.sum("docs") / BUCKET_DOCS)
    plan = stored(targets.join(tilts, "key").join(cells.groupBy("key").agg(buckets.alias("buckets")), "key"),
                  "mix_plan")

    rate = balanced_rate(F.col("prior"), F.col("tilt"), max_copies)
    chance = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) + 1) / float(1 << 40)
    turn = chance / F.col("part")
    rated = stored(
        rows.join(plan, "key").withColumn("whole", F.floor(rate)).withColumn("part", rate - F.col("whole"))
        .withColumn("turn", F.when((F.col("part") > 0) & (F.col("size") > 0), turn / (1 + turn)))
        .select("row", "doc_id", "key", "size", "source_size", "target", "whole", "turn",
                F.floor(F.col("turn") * F.col("buckets")).alias("bucket")), "mix_rates")
    sums = rated.groupBy("key", "bucket").agg(
        F.sum(F.when(F.col("turn").isNotNull(), F.col("size"))).alias("extra"),
        F.sum(F.col("size") * F.col("whole")).alias("sure"), F.max("target").alias("target"))
    before = Window.partitionBy("key").orderBy(F.col("bucket").asc_nulls_first())
    open_words = F.max("target").over(Window.partitionBy("key")) - F.sum("sure").over(Window.partitionBy("key"))
    starts = stored(sums.withColumn("left", open_words - F.coalesce(
        F.sum("extra").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .where("bucket is not null").select("key", "bucket", "extra", "left"), "mix_buckets")
    # A bucket is taken whole, or not at all, or it is the one in which its source's target is met.
    cut = rated.join(starts.where("left > 0 and left < extra"), ["key", "bucket"])
    upto = F.sum("size").over(Window.partitionBy("key", "bucket").orderBy("turn", "row"))
    extra_rows = (rated.join(starts.where("left >= extra"), ["key", "bucket"]).select("row").unionByName(
        cut.withColumn("upto", upto).where("upto - size / 2 <= left").select("row"))).withColumn("extra", F.lit(1))
    return rated.join(stored(extra_rows, "mix_extra"), "row", "left").select(
        "row", "doc_id", "size", "source_size", "target",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"))


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it."""
    copies = mix_sources(docs, **options).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows_kept(docs, copies)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its source's word target and the words the mix takes of it, repeats counted."""
    return mix_sources(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
