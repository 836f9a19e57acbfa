"""A quality classifier on document statistics.

Random Fourier features turn a few statistics of a text into a space in which a
linear model acts like one with a Gaussian kernel. The ridge weights solve the
normal equations, which are sums over documents: each task adds up its own, and
the sums are reduced row by row. Isotonic regression turns scores into
probabilities that never fall as the score rises.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.llm.common import read_documents, stored

FEATURES = 128  # of the kernel map
WIDTH = 3.0  # of the kernel, in standard deviations of a statistic
RIDGE = 1e-3  # per training document
BINS = 1000  # of scores, for calibration
PRIOR = 2.0  # made-up documents of average quality that each calibrated bin starts with
SYMBOLS = b"#*$%&|<>"


def text_profile(text: bytes) -> list[float]:
    """Statistics of one whole text, all finite; of an empty text too."""
    words = text.split()
    n, size = len(words), max(1, len(text))
    distinct = len(set(words))
    triples = len(set(zip(words, words[1:], words[2:])))
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    share = [counts[65:91].sum(), counts[48:58].sum(), counts[128:].sum(), counts[list(b".,;:!?")].sum(),
             counts[list(SYMBOLS)].sum()]
    return [
        np.log1p(n), np.log1p(sum(map(len, words)) / max(1, n)), distinct / max(1, n) ** 0.9, triples / max(1, n - 2),
        (len(lines) - len(set(lines))) / max(1, len(lines)), np.log1p(n / max(1, len(lines))),
        *(float(np.sqrt(x / size)) for x in share), float(n < 50),
    ]


N_STATISTICS = len(text_profile(b""))


def kernel_map(x: np.ndarray, center: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    rng = np.random.default_rng(11)
    directions = rng.normal(size=(N_STATISTICS, FEATURES)) / WIDTH
    shifts = rng.uniform(0, 2 * np.pi, FEATURES)
    z = np.sqrt(2 / FEATURES) * np.cos(np.clip((x - center) / scale, -8, 8) @ directions + shifts)
    return np.hstack([z, np.ones((len(x), 1))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def profiles(docs: DataFrame) -> DataFrame:
    """``doc_id, x``: the statistics of every whole text; null counts as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [text_profile(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x, pa.list_(pa.float64()))], ["doc_id", "x"])

    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).mapInArrow(
        measure, "doc_id long, x array<double>")


def ridge_weights(labelled: DataFrame, center: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """The ridge solution for rows ``x, y``. Only sums of a fixed size leave the tasks."""
    size = FEATURES + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            if batch.num_rows:
                z = kernel_map(_matrix(batch.column(0)), center, scale)
                total += z.T @ np.column_stack([z, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], ["i", "sums"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": rows["i"].iloc[:1], "sums": [np.sum(np.stack(rows["sums"]), axis=0)]})

    schema = "i int, sums array<double>"
    rows = labelled.select("x", F.col("y").cast("double")).mapInArrow(partial, schema).groupBy("i").applyInPandas(
        add, schema).collect()
    sums = np.array([r["sums"] for r in sorted(rows)])
    normal = sums[:, :-1] + RIDGE * max(1.0, sums[-1, -2]) * np.eye(size) / size
    return np.linalg.solve(normal, sums[:, -1])


def isotonic(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing values nearest to ``labels``, in order of ``scores`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for label, count in zip(labels[np.argsort(scores)], counts[np.argsort(scores)]):
        blocks.append([label, count, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.concatenate([np.full(int(n), value) for value, _, n in blocks])


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """How likely is each document a good one, as ``labels`` mark it?

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad). Only labels of documents
    for which ``learn``, an expression on ``doc_id``, is true are learned from.
    Returns ``doc_id, score`` for each input row.

    Scores depend on the text alone. A null or empty text gets the score of an
    empty text. Labels that are null or of no document are ignored, and repeated
    ones averaged. Without labels to learn from, all scores are 0.5. An empty
    table gives an empty result. Other columns aren't read.
    """
    x = stored(profiles(docs), "text_profiles")
    marks = labels.where(learn & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.avg("quality").alias("y"))
    train = stored(x.join(marks, "doc_id").select("x", "y"), "labelled_profiles")
    each = [F.get("x", F.lit(i)) for i in range(N_STATISTICS)]
    stats = train.agg(F.avg("y"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if stats[0] is None:
        return x.select("doc_id", F.lit(0.5).alias("score"))
    center, scale = np.array(stats[1 : N_STATISTICS + 1]), np.maximum(stats[N_STATISTICS + 1 :], 0.02)
    weights = ridge_weights(train, center, scale)

    def raw(batch_x: pa.Array) -> np.ndarray:
        return kernel_map(_matrix(batch_x), center, scale) @ weights

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.clip(np.round(raw(batch.column(0)) * BINS / 2 + BINS / 4), 0, BINS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(place), batch.column(1)], ["place", "y"])

    bins = train.mapInArrow(binned, "place int, y double").groupBy("place").agg(
        F.sum("y").alias("good"), F.count(F.lit(1)).alias("n")).orderBy("place").toPandas()  # at most BINS + 1 rows
    places = (bins["place"].to_numpy() - BINS / 4) * 2 / BINS
    n = bins["n"].to_numpy() + PRIOR
    levels = isotonic(places, (bins["good"].to_numpy() + PRIOR * stats[0]) / n, n)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.interp(raw(batch.column(1)), places, levels))], ["doc_id", "score"])

    return x.mapInArrow(score, "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document. A third of the documents, by a checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    return score_quality(read_documents(spark, data_dir), labels, ~held_out).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
