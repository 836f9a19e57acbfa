"""Near-duplicates by one-permutation MinHash.

One hash function deals a document's shingles into bins, and the smallest value
of each bin is its signature. Empty bins borrow from others in an order of their
own (optimal densification), so short texts compare as well as long ones. Bins
are joined to bands, and documents that agree in a band meet in a bucket.

A bucket of n documents gives fewer than 2 n candidates, not all pairs: a star
around its most central member, the one that meets most others over all bands,
and a star around a random member, another one in each bucket.
Candidates are confirmed on the full shingle sets. Documents with equal sets are
one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.llm.common import read_documents, rows_kept, stored, with_row
from revpulse.llm.components import connected_components
from revpulse.llm.shingles import mix, shingle_sets
from revpulse.worker_cache import once_per_worker

BANDS, ROWS = 32, 5
SHINGLE_WORDS = 5
PERCENT = 80


def _detours(bins: int) -> np.ndarray:
    """For each bin, the order in which it looks at others when it is empty."""
    return np.argsort(np.random.default_rng(5).random((bins, bins)), axis=1)


def band_keys(shingles: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """The bucket of a sorted, non-empty shingle set in each band.

    Two sets agree in one bin with a probability of their similarity s, and so in
    some band with 1 - (1 - s**rows)**bands.
    """
    bins = bands * rows
    own = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    filled, first = np.unique(own, return_index=True)
    signature = np.zeros(bins, np.uint64)
    signature[filled] = shingles[first]
    if len(filled) < bins:
        there = np.zeros(bins, bool)
        there[filled] = True
        empty = np.flatnonzero(~there)
        ways = once_per_worker(("detours", bins), lambda: _detours(bins))[empty]
        signature[empty] = signature[ways[np.arange(len(empty)), there[ways].argmax(axis=1)]]
    keys = np.arange(bands, dtype=np.uint64)
    for column in signature.reshape(bands, rows).T:
        keys = mix(keys + mix(column))
    return keys


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """``row, doc_id, n_shingles, set_id, bands`` of every whole text."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(2).to_pylist(), words)
            keys = [band_keys(s).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(map(len, sets), pa.int64()),
                pa.array((blake2b(s.tobytes(), digest_size=16).digest() for s in sets), pa.binary()),
                pa.array(keys, pa.list_(pa.int64()))], ["row", "doc_id", "n_shingles", "set_id", "bands"])

    return docs.mapInArrow(sign, "row long, doc_id long, n_shingles long, set_id binary, bands array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``node, shingles``: the full shingle sets of these documents."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1).to_pylist(), words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                (s.view(np.int64) for s in sets), pa.list_(pa.int64()))], ["node", "shingles"])

    return docs.mapInArrow(collect, "node long, shingles array<long>")


def candidate_stars(members: DataFrame) -> DataFrame:
    """``a, b, met``: candidate links of nodes that share a bucket, and in how many buckets a star has them.

    ``members`` has a row ``bucket, node`` for each node in each bucket.
    """
    sizes = stored(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "bucket_sizes")
    shared = stored(members.join(sizes, "bucket"), "shared_buckets")
    central = stored(shared.groupBy("node").agg(F.sum("size").alias("meets")), "node_centrality")
    ranked = stored(shared.join(central, "node").select("bucket", "node", "meets"), "ranked_members")
    stars = stored(ranked.groupBy("bucket").agg(F.array_distinct(F.array(
        F.min(F.struct((-F.col("meets")).alias("rank"), "node"))["node"],
        F.min(F.struct(F.xxhash64("node", "bucket").alias("rank"), "node"))["node"])).alias("centers")), "bucket_centers")
    return ranked.join(stars, "bucket").select(F.col("node").alias("a"), F.explode("centers").alias("b")).where(
        "a != b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("met"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    left = pairs.select("a", "b").join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
    both = left.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    common = F.size(F.array_intersect("left", "right"))
    return both.select("a", "b", common.alias("common"), (F.size("left") + F.size("right")).alias("sum")).where(
        100 * F.col("common") >= percent * (F.col("sum") - F.col("common"))).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Which documents are near-duplicates, directly or through others?

    Two documents are linked if their sets of ``words``-word shingles have at
    least ``percent`` per cent in common. A-Z count as a-z. Returns one row per
    input row: ``row`` (its position key in ``docs``), ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` it is connected with) and ``kept``
    (true for one row of each component, with that id).

    Links are never wrong, but one can be missed: a text that is similar enough to
    only one of thousands of near-copies may stay apart from them.

    A text of fewer words is one shingle. Null and empty texts have no shingle
    and no link. Null ids come after all others. Repeated rows are linked like
    other copies. An empty table gives an empty result. Other columns aren't read.
    """
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    rows = with_row(docs).select("row", F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    signed = stored(_signatures(rows, words), "signatures")
    groups = stored(signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("row").alias("node")), "equal_sets")
    nodes = stored(signed.select("row", "set_id", "bands").join(
        groups.withColumnRenamed("node", "row"), ["set_id", "row"], "left_semi").select(
        F.col("row").alias("node"), "bands"), "similarity_nodes")
    pairs = stored(candidate_stars(nodes.select("node", F.explode("bands").alias("bucket"))), "candidate_links")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "candidate_nodes")
    sets = stored(_sets(rows.join(wanted, "row", "left_semi").select("row", "text"), words), "shingle_sets")

    # First each node's best candidate, then all that still join two components.
    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("met", "b")).alias("b"))
    links = stored(_confirmed(best, sets, percent), "near_links")
    roots = stored(connected_components(links), "near_roots")
    for end in ("a", "b"):
        pairs = pairs.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end, "left")
    apart = F.coalesce("a_root", "a") != F.coalesce("b_root", "b")
    links = stored(links.unionByName(_confirmed(pairs.where(apart), sets, percent)), "near_links")
    roots = stored(connected_components(links), "near_roots")

    placed = stored(signed.select("row", "doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").join(
        roots, "node", "left").select("row", "doc_id", "n_shingles", F.when(
            F.col("n_shingles") > 0, F.coalesce("root", "node")).otherwise(-1 - F.col("row")).alias("component")),
        "near_groups")
    firsts = stored(placed.groupBy("component").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first")), "near_firsts")
    return placed.join(firsts, "component").select(
        "row", "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest ``doc_id``."""
    return rows_kept(docs, near_duplicates(docs, **options).where("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the near-duplicates it is grouped with, by two-word shingles."""
    return near_duplicates(read_documents(spark, data_dir), words=2).drop("row")
