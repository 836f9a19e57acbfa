"""A Merkle tree over documents, so that anyone can check one document against a single published digest.

Each language has a tree of its own. Its leaves are digests of whole documents in
order of ``doc_id``; every eight neighbours make a node, until one is left. The
languages' last nodes are the leaves of a tree above them.

A node is labelled with the interval of leaf places it covers. The labels alone
give the proofs: within a parent's interval, what a child doesn't cover is covered
by its siblings. Joins go down level by level, each node to the one parent in whose
interval it lies, so no join key has more than eight rows.

Texts are read once and never moved; only digests are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revpulse.llm.common import quoted, stored

RUN = 8  # neighbours in one node
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PATH = "array<struct<before:string,after:string>>"


def record_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields as text, each after its length in bytes and a colon, a null as a hyphen."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def with_place(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, each leaf's number in its ``tree`` from 0 in the given order, and ``size``, the tree's leaves.

    Rows are sorted over all tasks; only a count for each task and tree is added up in one place.
    """
    task = F.shiftright("at", 33)
    rows = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "at", F.monotonically_increasing_id()), "sorted_leaves").withColumn("task", task)
    parts = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return rows.join(parts, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def proved(leaves: DataFrame) -> DataFrame:
    """Each leaf with its tree's ``root`` and its ``path``: the digests before and after its own in each run, lowest first.

    ``leaves`` has ``tree, place, size, digest``; what else it has is kept.
    """
    kept = [c for c in leaves.columns if c not in ("tree", "place", "size", "digest")]
    child = F.struct(F.col("place").alias("low"), F.col("high"), "digest", *kept)
    level = leaves.withColumn("high", F.col("place") + 1)
    alone = level.where("size = 1").select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"), "digest", *kept)
    level, levels, width = level.where("size > 1"), [], 1
    most = level.agg(F.max("size")).first()[0] or 1
    while most > width:
        width *= RUN
        # A tree of fewer leaves than the level below covers has its root already.
        level = stored(level.where(F.col("size") > width // RUN).groupBy(
            "tree", "size", F.floor(F.col("place") / width).alias("run")).agg(
            F.sort_array(F.collect_list(child)).alias("children")).select(
            "tree", "size", F.col("children.low")[0].alias("place"), F.array_max("children.high").alias("high"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children"), "manifest_level")
        levels.append((width, level))
        child = F.struct(F.col("place").alias("low"), "high", "digest")

    def beside(side: Column) -> Column:
        return F.array_join(F.transform(F.filter("children", lambda c: side(c)), lambda c: c["digest"]), "")

    above = None
    for width, level in reversed(levels):
        top = level.where(F.col("size") <= width).select("*", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
        if above is not None:
            top = top.unionByName(level.join(above, ["tree", "place"]))
        own = top.select("tree", "root", "path", "children", F.explode("children").alias("own"))
        path = F.concat(F.array(F.struct(
            beside(lambda c: c["high"] <= F.col("own.low")).alias("before"),
            beside(lambda c: c["low"] >= F.col("own.high")).alias("after"))), "path")
        above = own.select("tree", "root", path.alias("path"), "own.*")
        if width > RUN:
            above = above.select("tree", F.col("low").alias("place"), "root", "path")
    return alone if above is None else alone.unionByName(above.select(*alone.columns))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda digest, run: F.sha2(F.concat(run["before"], digest, run["after"]), 256))


def prove_documents(docs: DataFrame, received: str = "text") -> DataFrame:
    """The manifest of ``docs``, and whether each text as ``received`` agrees with it.

    ``received`` names the column with the text as someone else holds it. Returns
    one row per input row: ``doc_id``, ``leaf``, ``subroot`` (of its language),
    ``root``, ``path`` (siblings before and after, from the leaf up to the root),
    ``folded_root`` (from the received text and the path) and ``verified``.

    A null differs from an empty text and is a language of its own. Rows that
    repeat a ``doc_id`` are leaves each, in order of their digests; a null
    ``doc_id`` comes first. An empty table gives an empty result. Other columns
    aren't read.
    """
    fields = [F.col(c) for c in FIELDS]
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", record_digest(fields).alias("digest"),
                         record_digest([*fields[:-1], quoted(received)]).alias("held"))
    proofs = stored(proved(with_place(leaves, ["doc_id", "digest"])), "language_proofs")
    subroots = proofs.select("tree", F.col("root").alias("digest")).distinct()
    above = proved(with_place(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest"), ["language"]))
    proofs = proofs.withColumnRenamed("root", "subroot").join(stored(above.select(
        F.col("language").alias("tree"), "root", F.col("path").alias("rest")), "manifest_root"), "tree")
    return proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "rest").alias("path"), "held").select(
        "doc_id", "leaf", "subroot", "root", "path", folded(F.col("held"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def proof_digests(proofs: DataFrame) -> DataFrame:
    """``prove_documents``'s result with ``proof_sha256``, the digest of all siblings in order, in place of ``path``."""
    siblings = F.array_join(F.transform("path", lambda run: F.concat(run["before"], run["after"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")
