"""Retrieval: labelled-line documents, exact nearest-neighbour search and prompts.

Exact search compares every document with every question, but never
materializes the pairs: questions are shipped to the tasks in blocks whose
size is computed and capped (``max_block_bytes``), each task scans its
documents once per block with numpy, keeping the ``k`` best per question as it
goes, and a window merges the tasks' lists. What crosses the shuffle is bounded
by ``k x questions x tasks``, not documents x questions. Blocks are searched and
stored one after the other.

Nearly all pairs are ruled out by one matrix product in single precision: with its
rounding error taken off, it shows that the document is farther away than the
``k`` best so far. Only the distances of the other pairs are worked out in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revpulse.sources.storage import run_dir, write_and_reload
from revpulse.sources.tables import VECTOR_METADATA


def _lines(*pairs: tuple[str, Column]) -> Column:
    return F.concat_ws("\n", *[F.concat(F.lit(label + ": "), F.coalesce(c, F.lit(""))) for label, c in pairs])


def _metadata(source=None, product=None, category=None, sentiment=None, subreddit=None) -> Column:
    null = F.lit(None).cast("string")
    vals = dict(source=source, product=product, category=category, sentiment=sentiment, subreddit=subreddit)
    return F.struct(*[(v if v is not None else null).cast("string").alias(k) for k, v in vals.items()]).cast(
        VECTOR_METADATA)


def render_reviews(reviews: DataFrame) -> DataFrame:
    """Conformed reviews as documents: product, review, sentiment and category lines."""
    text = _lines(("Product", F.col("product")), ("Review", F.col("review_text")),
                  ("Sentiment", F.col("sentiment_label")), ("Category", F.col("category")))
    meta = _metadata(F.col("source"), F.col("product"), F.col("category"), F.col("sentiment_label"))
    return reviews.select(F.lit("review").alias("kind"), text.alias("text"), meta.alias("metadata"))


def render_news(news: DataFrame) -> DataFrame:
    """News articles as documents: title, description, content, category and sentiment lines."""
    text = _lines(("News Title", F.col("title")), ("Description", F.col("description")),
                  ("Content", F.col("content")), ("Category", F.col("category")),
                  ("Sentiment", F.col("sentiment_label")))
    meta = _metadata(F.lit("news"), category=F.col("category"), sentiment=F.col("sentiment_label"))
    return news.select(F.lit("news").alias("kind"), text.alias("text"), meta.alias("metadata"))


def render_social(posts: DataFrame) -> DataFrame:
    """Social posts as documents: post, discussion and category lines."""
    text = _lines(("Post", F.col("title")), ("Discussion", F.col("selftext")), ("Category", F.col("category_label")))
    meta = _metadata(F.lit("reddit"), category=F.col("category_label"), subreddit=F.col("subreddit"))
    return posts.select(F.lit("social").alias("kind"), text.alias("text"), meta.alias("metadata"))


def render_documents(reviews: DataFrame, news: DataFrame, posts: DataFrame) -> DataFrame:
    return render_reviews(reviews).unionByName(render_news(news)).unionByName(render_social(posts))


def document_id(kind: Column, text: Column, metadata: Column) -> Column:
    """Content id of a document (identical documents share it)."""
    return F.xxhash64(kind, text, F.to_json(metadata))


# ------------------------------------------------------------------ exact search

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("question_id", T.LongType()), T.StructField("doc_id", T.LongType()),
    T.StructField("distance", T.DoubleType()),
])


def _nearest(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Of candidates ``question, doc_id, distance``, the first ``k`` of each question by distance, then id."""
    question, doc, distance = found
    order = np.lexsort((doc, distance, question))
    place = np.arange(len(order))
    first = np.flatnonzero(np.diff(question[order], prepend=-1))
    rank = place - np.repeat(first, np.diff(first, append=len(order)))
    return [c[order[rank < k]] for c in found]


class _Nearest:
    """The ``k`` documents nearest to each of some questions, among those added so far."""

    def __init__(self, questions: np.ndarray, k: int, tile_cells: int):
        self.questions, self.k, self.tile_cells = questions, k, tile_cells
        usual = questions[np.abs(questions).max(axis=1, initial=0) < 1e15]
        self.center = usual.mean(axis=0) if len(usual) else np.zeros(questions.shape[1])
        self.shifted, self.norms = self._shift(questions)
        self.best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        self.found, self.seen = [], 0
        # Distance of the k-th best document. While it isn't a number, every document counts.
        self.bound = np.full(len(questions), np.nan)

    def _shift(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors seen from the center, and their squared lengths; not numbers where single precision could overflow."""
        shifted = vectors - self.center
        norms = np.einsum("ij,ij->i", shifted, shifted)
        unusual = ~(norms < 1e30)
        shifted[unusual], norms[unusual] = np.nan, np.nan
        return shifted, norms

    def add(self, ids: np.ndarray, docs: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            # Bounds are far too wide at first, so the first steps are short.
            end = start + max(4 * self.k, self.seen)
            self._add(ids[start:end], docs[start:end])
            self.seen += len(ids[start:end])
            start = end

    def _add(self, ids: np.ndarray, docs: np.ndarray) -> None:
        shifted, norms = self._shift(docs)
        left = np.column_stack([shifted, norms / -2]).astype(np.float32)
        longest = np.sqrt(np.max(norms, initial=0, where=~np.isnan(norms)))
        error = (docs.shape[1] + 8) * np.finfo(np.float32).eps * (
            (np.sqrt(self.norms) + longest) ** 2 + self.bound ** 2)
        least = ((self.norms - self.bound ** 2) / 2 - error).astype(np.float32)
        right = np.column_stack([self.shifted, np.ones(len(self.shifted))]).astype(np.float32).T
        width = max(1, self.tile_cells // len(ids))
        for q in range(0, len(least), width):
            near = ~(left @ right[:, q:q + width] < least[q:q + width])
            row, question = np.divmod(np.flatnonzero(near), near.shape[1])
            question += q
            total = np.zeros(len(row))
            for i in range(docs.shape[1]):
                total += (docs[row, i] - self.questions[question, i]) ** 2
            distance = np.sqrt(total)
            kept = ~(distance > self.bound[question]) & ~(np.isnan(distance) & (self.bound[question] >= 0))
            self.found.append([question[kept], ids[row[kept]], distance[kept]])
        if 2 * sum(len(f[0]) for f in self.found) >= len(self.best[0]):
            self.merge()

    def merge(self) -> list[np.ndarray]:
        """Question's place, document and distance of the nearest documents."""
        self.best = _nearest([np.concatenate(c) for c in zip(self.best, *self.found)], self.k)
        self.found = []
        question, _, distance = self.best
        last = np.flatnonzero(np.diff(question, append=-1))
        full = last[np.bincount(question, minlength=1)[question[last]] == self.k]
        self.bound[question[full]] = distance[full]
        return self.best


def _block_topk(questions: pd.DataFrame, k: int, tile_cells: int = 1 << 21):
    """A mapInPandas function: the ``k`` documents of a task that are nearest to each question.

    Euclidean distances are summed in index order. A distance that is not a
    number counts as the largest. ``tile_cells`` pairs are looked at together.
    """
    by_dim = {}
    for dim, grp in questions.groupby(questions["vector"].map(len)):
        by_dim[int(dim)] = (grp["question_id"].to_numpy(np.int64),
                            np.vstack(grp["vector"].map(lambda v: np.asarray(v, dtype=np.float64)).to_list()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with np.errstate(all="ignore"):
            nearest = {dim: _Nearest(vectors, k, tile_cells) for dim, (_, vectors) in by_dim.items()}
            for pdf in batches:
                pdf = pdf[pdf["vector"].notna()]
                lens = pdf["vector"].map(len).to_numpy()
                for dim, found in nearest.items():
                    sel = pdf[lens == dim]
                    if len(sel):
                        found.add(sel["doc_id"].to_numpy(np.int64),
                                  np.vstack(sel["vector"].map(lambda v: np.asarray(v, dtype=np.float64)).to_list()))
            for dim, found in nearest.items():
                question, doc, distance = found.merge()
                yield pd.DataFrame({"question_id": by_dim[dim][0][question], "doc_id": doc, "distance": distance})

    return run


def similarity_search(docs: DataFrame, questions: DataFrame, k: int = 10,
                      max_block_bytes: int = 64 << 20) -> DataFrame:
    """The ``k`` nearest documents of every question by exact Euclidean distance.

    Questions with a null vector give no rows; documents with a null vector or
    a length other than the question's are skipped. Ranks run 1..k, ties by
    ``doc_id``. Question blocks are sized from the measured question count and
    vector length so each block shipped to the tasks stays under
    ``max_block_bytes``.
    """
    spark = docs.sparkSession
    q = questions.filter(F.col("vector").isNotNull()).select("question_id", "vector")
    stats = q.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("dim")).first()
    if not stats["n"]:
        return spark.createDataFrame([], T.StructType(
            [T.StructField("question_id", T.LongType()), T.StructField("rank", T.IntegerType()),
             T.StructField("doc_id", T.LongType()), T.StructField("distance", T.DoubleType())]))
    per_question = 8 * max(int(stats["dim"] or 1), 1) + 64
    blocks = max(1, -(-stats["n"] * per_question // max_block_bytes))
    # The work is documents x questions, so documents are dealt out evenly, however they are stored.
    d = docs.select("doc_id", "vector").repartition(spark.sparkContext.defaultParallelism, "doc_id")
    order = Window.partitionBy("question_id").orderBy("distance", "doc_id")
    top = None
    for b in range(blocks):
        block = q.filter(F.pmod(F.xxhash64("question_id"), F.lit(blocks)) == b) if blocks > 1 else q
        candidates = d.mapInPandas(_block_topk(block.toArrow().to_pandas(), k), CANDIDATE_SCHEMA)
        part = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if blocks > 1:
            part = write_and_reload(part, run_dir(spark, "similarity_search"))
        top = part if top is None else top.unionByName(part)
    return top.select("question_id", F.col("rank").cast("int").alias("rank"), "doc_id", "distance")


PROMPT_TEMPLATE = (
    "Answer the question using only the context below. If the context does not contain the answer, "
    "say that the context does not say.\n\nContext:\n%s\n\nQuestion: %s\nAnswer:"
)


def build_prompts(hits: DataFrame, docs: DataFrame, questions: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """One prompt per question with hits: its retrieved texts in rank order as the context.

    The hits per question are bounded by the search depth, so gathering them
    into one row per question stays small.
    """
    texts = hits.join(docs.select("doc_id", "text"), "doc_id")
    grouped = texts.groupBy("question_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "doc_id", "text"))).alias("_hits"))
    q = questions.select("question_id", "question")
    ctx = F.array_join(F.transform(F.col("_hits"), lambda h: h["text"]), "\n\n")
    return grouped.join(q, "question_id").select(
        "question_id", F.transform(F.col("_hits"), lambda h: h["doc_id"]).alias("doc_ids"), ctx.alias("context"),
        F.format_string(template, ctx, F.col("question")).alias("prompt"),
    )
