"""Hard negatives: rows that look almost as close to an anchor as its positives, but carry another label.

Vectors are stored column by column in blocks. A search reads an anchor's dimensions
in descending magnitude. After each few, every candidate's final score lies between
what it has so far plus the least, or plus the most, that the unread dimensions can
still add in this block. Candidates that can no longer reach a wanted score are struck
from the bitmap; what remains at the end has its exact score.

The first pass finds each anchor's positives, the second the negatives in the score
window below each positive. Anchors come in blocks too, and every pair of blocks is a
task of its own, so no task holds more than one of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revpulse.llm.common import stored
from revpulse.operators.ranking import top_n_per_group

ROWS, ANCHORS = 16384, 2048  # vectors in a block
STEPS = (16, 16, 32)  # dimensions read between two looks at the bounds; the last step is repeated
FOUND = "anchor_id long, target int, vec_id long, score double"


def remaining_bounds(anchor: np.ndarray, lowest: np.ndarray, highest: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and most that the dimensions from each place of ``order`` on can add to a score."""
    ends = np.sort(np.stack([anchor * lowest, anchor * highest]), axis=0)[:, order]
    return tuple(np.append(np.cumsum(side[::-1])[::-1], 0.0) for side in ends)


def scan(anchor: np.ndarray, columns: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], alive: np.ndarray,
         wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The candidates that stay wanted to the end, and their exact scores.

    ``columns`` holds a row for each dimension, ``alive`` the candidates' places in
    it. ``wanted(least, most)`` tells whose scores, between these bounds, still count.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    least, most = remaining_bounds(anchor, *bounds, order)
    scores, read, steps = np.zeros(len(alive)), 0, iter(STEPS)
    while read < len(order) and len(alive):
        now = order[read : read + next(steps, STEPS[-1])]
        whole = len(alive) == columns.shape[1]
        scores = scores + anchor[now] @ (columns[now] if whole else columns[now][:, alive])
        read += len(now)
        keep = wanted(scores + least[read], scores + most[read])
        if not keep.all():
            alive, scores = alive[keep], scores[keep]
    return alive, scores


def first(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the first ``n`` by descending score, then ascending id."""
    if len(scores) > n:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
        return some[np.lexsort([ids[some], -scores[some]])][:n]
    return np.lexsort([ids, -scores])


def nearest_alike(anchor_id: int, label: int, anchor: np.ndarray, block: dict, n: int) -> Iterator[tuple]:
    """The first ``n`` other rows of the anchor's label in a block."""
    low, high = np.searchsorted(block["labels"], [label, label + 1])
    alive = low + np.flatnonzero(block["ids"][low:high] != anchor_id)

    def wanted(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        return most >= np.partition(least, len(least) - n)[len(least) - n] if len(least) > n else np.ones(len(least), bool)

    alive, scores = scan(anchor, block["columns"], block["bounds"], alive, wanted)
    yield 0, alive, scores


def near_misses(anchor_id: int, label: int, anchor: np.ndarray, block: dict, tops: list[float], percent: int) -> Iterator[tuple]:
    """For each positive's score in ``tops``, the rows of other labels with ``percent`` to 100 percent of it."""
    low, high = np.searchsorted(block["labels"], [label, label + 1])
    alive = np.concatenate([np.arange(low), np.arange(high, len(block["ids"]))])
    tops = np.array(tops)
    floors = percent * tops

    def wanted(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(least), bool)
        for floor, top in zip(floors, tops):
            keep |= (100 * most >= floor) & (least <= top)
        return keep

    alive, scores = scan(anchor, block["columns"], block["bounds"], alive, wanted)
    for target, (floor, top) in enumerate(zip(floors, tops)):
        inside = (100 * scores >= floor) & (scores <= top)
        yield target, alive[inside], scores[inside]


def packed(rows: DataFrame, blocks: int, *extra: str) -> DataFrame:
    """``block, ids, labels, matrix`` and the ``extra`` columns as lists: vectors in blocks, in order of label and id.

    ``matrix`` holds the vectors column by column: all first components, then all second ones, and so on.
    """
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("label", "ascending"), ("vec_id", "ascending")])
        vectors = [np.asarray(v, float) for v in table["vector"].to_pylist()]
        matrix = np.zeros((max(map(len, vectors)), len(vectors)))
        for i, vector in enumerate(vectors):
            matrix[: len(vector), i] = vector
        lists = {c: pa.array([table[c].to_pylist()], kinds[c]) for c in extra}
        return pa.table({"block": table["block"][:1], "ids": [table["vec_id"].to_pylist()], "labels": [table["label"].to_pylist()],
                         "matrix": pa.array([matrix.tobytes()], pa.binary()), **lists})

    kinds = {c: pa.list_(pa.list_(pa.float64())) for c in extra}
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    return rows.select(block, "vec_id", "label", "vector", *extra).groupBy("block").applyInArrow(
        pack, "block int, ids array<long>, labels array<long>, matrix binary" + "".join(f", {c} array<array<double>>" for c in extra))


def searched(blocks: DataFrame, anchors: DataFrame, n_blocks: int, n_anchors: int, n: int, percent: int | None = None) -> DataFrame:
    """What each block of vectors holds for each block of anchors: the first ``n`` rows per anchor and ``target``.

    Without ``percent``, the anchors' nearest rows of the same label; with it, the
    near misses below each score in the anchors' ``tops``.
    """
    def unpack(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = np.array(row[f"{side}ids"], np.int64)
        return ids, np.array(row[f"{side}labels"], np.int64), np.frombuffer(row[f"{side}matrix"], float).reshape(-1, len(ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, labels, columns = unpack(row, "")
                anchor_ids, anchor_labels, matrix = unpack(row, "anchor_")
                dims = max(len(columns), len(matrix))
                columns, matrix = (np.pad(m, ((0, dims - len(m)), (0, 0))) for m in (columns, matrix))
                block = {"ids": ids, "labels": labels, "columns": columns, "bounds": (columns.min(axis=1), columns.max(axis=1))}
                found = []
                for k, (anchor_id, label) in enumerate(zip(anchor_ids.tolist(), anchor_labels.tolist())):
                    anchor = np.ascontiguousarray(matrix[:, k])
                    hits = (nearest_alike(anchor_id, label, anchor, block, n) if percent is None else
                            near_misses(anchor_id, label, anchor, block, row["anchor_tops"][k], percent))
                    for target, places, scores in hits:
                        best = first(ids[places], scores, n)
                        found.append((np.full(len(best), anchor_id), np.full(len(best), target, np.int32), ids[places[best]], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["anchor_id", "target", "vec_id", "score"])

    # Each pair of blocks gets a key of its own, so that pairs spread over all tasks.
    pairs = n_blocks * n_anchors
    pair = (F.col("block") * n_anchors + F.col("anchor_block")).alias("pair")
    left = blocks.withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(n_anchors - 1)))).select(
        pair, "ids", "labels", "matrix").repartition(pairs, "pair")
    right = anchors.select(*(F.col(c).alias(f"anchor_{c}") for c in anchors.columns)).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).select(
        pair, *(f"anchor_{c}" for c in anchors.columns if c != "block")).repartition(pairs, "pair")
    return left.join(right.hint("shuffle_hash"), "pair").drop("pair").mapInArrow(search, FOUND)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                        scale: float = 256.0) -> DataFrame:
    """Up to ``negatives`` rows of other labels for each anchor and each of its ``positives`` nearest rows of its own label.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``. Each component x counts as
    ``floor(scale * x)``, so scores, the inner products with the anchor, are whole
    numbers (exact up to 2**53) and don't depend on the order of adding. Higher scores
    come first, ties by smaller ``vec_id``. Negatives score from ``percent`` percent of
    the positive's score up to that score. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    Rows without an id, label or vector, or with a null or non-finite component, take
    no part. Shorter vectors count as if filled up with zeros. Repeated rows each take
    a place, but never one beside an anchor of the same id. An anchor without positives
    or near misses gives no row, nor does an empty table. Other columns aren't read.
    """
    numbers = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = stored(vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        numbers.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "usable_vectors")
    anchors = rows.where("is_anchor").drop("is_anchor")
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    n_blocks, n_anchors = max(1, -(-n_rows // ROWS)), max(1, -(-n_anchors // ANCHORS))
    blocks = stored(packed(rows, n_blocks), "vector_blocks")

    near = searched(blocks, packed(anchors, n_anchors), n_blocks, n_anchors, positives)
    best = [F.col("score").desc(), F.col("vec_id")]
    near = stored(top_n_per_group(near, ["anchor_id"], best, positives, salt=["vec_id"]).select(
        "anchor_id", (F.col("rank") - 1).alias("target"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        "positives")
    tops = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("target", "positive_score"))).alias("tops")).select(
        F.col("anchor_id").alias("vec_id"), F.col("tops.positive_score").alias("tops"))
    aimed = packed(anchors.join(tops, "vec_id"), n_anchors, "tops")
    found = searched(blocks, aimed, n_blocks, n_anchors, negatives, percent)
    return top_n_per_group(found, ["anchor_id", "target"], best, negatives, salt=["vec_id"]).join(
        near, ["anchor_id", "target"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"))
