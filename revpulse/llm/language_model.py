"""Scoring texts with a smoothed word-pair language model.

The model is a weighted backoff automaton. Its states are words seen in training,
its arcs the word pairs seen, and each state has a failure arc to the root, which
knows single words. A text is read once from left to right; the state is the last
word, and each step adds the log-probability of its arc, or of the failure arc and
the root's.

The whole automaton never has to fit one machine. Documents are dealt into blocks
of neighbouring rows. A block asks for the counts of its own distinct words and
pairs only. Requests are split by hash, so a frequent pair comes once from each
block, and the answers come back in the order of the requests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.llm.common import read_documents, stored, unused, with_row
from revpulse.llm.shingles import chunks, mix, word_hashes

BLOCK_DOCS = 4096
PRIOR_WORDS = 30.0  # how many words of root counts each state starts with
END = np.uint64(0x656E64)  # the token that closes every text


def token_stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text closed by an end, and where each text stops."""
    tokens, stops = [], []
    for first, last in chunks(texts):
        hashes, ends = word_hashes(texts[first:last])
        tokens.append(np.insert(hashes, ends, END))
        stops.append(np.diff(ends, prepend=0) + 1)
    return np.concatenate(tokens), np.cumsum(np.concatenate(stops))


def _grams(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the single tokens and of the pairs with the token before; each text starts after an end."""
    before = np.concatenate([[END], tokens[:-1]])
    return tokens, mix(before + np.uint64(1)) ^ tokens


def _requests(docs: DataFrame, shards: int) -> DataFrame:
    """``block, size, shard, keys, counts``: each block's distinct tokens and pairs, with their training counts."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, texts, learn = None, [], []

        def asked() -> Iterator[pa.RecordBatch]:
            tokens, stops = token_stream(texts)
            known = np.repeat(learn, np.diff(stops, prepend=0))
            for size, grams in enumerate(_grams(tokens), 1):
                keys, which = np.unique(grams, return_inverse=True)
                counts = np.bincount(which, weights=known, minlength=len(keys)).astype("<u4")
                owner = keys % np.uint64(shards)
                for shard in np.unique(owner):
                    own = owner == shard
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([block], pa.int64()), "size": pa.array([size], pa.int32()),
                        "shard": pa.array([int(shard)], pa.int32()), "keys": [keys[own].tobytes()],
                        "counts": [counts[own].tobytes()]})

        for batch in batches:
            for own, text, use in zip(*(c.to_pylist() for c in batch.columns)):
                if own != block and texts:
                    yield from asked()
                    texts, learn = [], []
                block = own
                texts.append(text)
                learn.append(use)
        if texts:
            yield from asked()

    return docs.select("block", "text", "learn").mapInArrow(
        ask, "block long, size int, shard int, keys binary, counts binary")


def _answers(requests: DataFrame) -> DataFrame:
    """The whole corpus's ``counts`` of the keys each block asked for, in their order, and one row of totals per shard, of block -1.

    A block that Spark read in several splits has asked once for each; it gets one answer.
    """
    def count(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k, "<u8") for k in table["keys"].to_pylist()]
        own = np.concatenate([np.frombuffer(c, "<u4") for c in table["counts"].to_pylist()])
        keys, which = np.unique(np.concatenate(parts), return_inverse=True)
        sums = np.bincount(which, weights=own)
        blocks, of = np.unique(table["block"].to_numpy(), return_inverse=True)
        asked = np.unique(np.repeat(of, [len(p) for p in parts]) * len(keys) + which)
        found = np.split(sums[asked % len(keys)].astype("<u4"), np.searchsorted(asked, np.arange(1, len(blocks)) * len(keys)))
        totals = [int(x.sum()) for x in (sums, sums > 0, sums == 1, sums == 2)]
        size, shard = table["size"][0].as_py(), table["shard"][0].as_py()
        return pa.table({
            "block": pa.array([*blocks.tolist(), -1], pa.int64()),
            "size": pa.array([size] * (len(blocks) + 1), pa.int32()),
            "shard": pa.array([shard] * (len(blocks) + 1), pa.int32()),
            "counts": pa.array([*(f.tobytes() for f in found), None], pa.binary()),
            "totals": pa.array([*(None for _ in found), totals], pa.list_(pa.int64()))})

    return requests.groupBy("size", "shard").applyInArrow(
        count, "block long, size int, shard int, counts binary, totals array<long>")


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """The log10 probability of each whole text.

    Counts come from the rows for which ``learn``, an expression on ``docs``, is
    true. Tokens are words without ASCII white space, A-Z as a-z, and one end per
    text. Returns one row per input row: ``doc_id, n_tokens, n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (under single words with one
    added to each count) and ``score`` (under the model).

    A null or empty text is one end. Repeated rows are scored and counted each. If
    nothing is learned from, every token is unknown with probability 1. An empty
    table gives an empty result. Other columns are read by ``learn`` only.
    """
    row, known = unused(docs, "row"), unused(docs, "learn")
    rows = with_row(docs.withColumn(known, F.coalesce(learn, F.lit(False))), row).select(
        F.floor(F.col(row) / BLOCK_DOCS).alias("block"), F.col("doc_id").cast("long").alias("doc_id"),
        F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8").alias("text"), F.col(known).alias("learn"))
    shards = max(1, -(-docs.count() // BLOCK_DOCS))
    answers = stored(_answers(_requests(rows, shards)), "gram_counts")
    total, distinct, once, twice = (int(x or 0) for x in answers.where("block = -1 and size = 1").agg(
        *(F.sum(F.get("totals", F.lit(i))) for i in range(4))).first())
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        kinds = [pa.int64()] * 4 + [pa.float64()] * 2
        if not texts.num_rows:
            return pa.table([pa.array([], k) for k in kinds], names)
        tokens, stops = token_stream(texts["text"].to_pylist())
        seen = {(s, k): np.frombuffer(c, "<u4") for s, k, c in zip(*(
            counts[n].to_pylist() for n in ("size", "shard", "counts")))}
        found = []
        for size, grams in enumerate(_grams(tokens), 1):
            keys, which = np.unique(grams, return_inverse=True)
            owner, own = keys % np.uint64(shards), np.zeros(len(keys))
            for shard in np.unique(owner):
                own[owner == shard] = seen[size, int(shard)]
            found.append(own[which])
        single, pair = found
        starts = np.concatenate([[0], stops[:-1]])
        ends = single[stops[0] - 1]
        state = np.concatenate([[ends], single[:-1]])  # how often training left the state the walk is in
        base = np.log10((single + 1) / (total + distinct + 1))
        root = np.where(single > 0, single - discount, discount * distinct if total else 1.0) / max(1, total)
        arc = np.log10((pair + PRIOR_WORDS * root) / (state + PRIOR_WORDS))
        failure = np.log10(PRIOR_WORDS / (state + PRIOR_WORDS)) + np.log10(root)
        step = np.where(pair > 0, arc, failure)
        sums = [np.add.reduceat(x, starts) for x in ((single > 0).astype(np.int64), base, step)]
        columns = [texts["doc_id"], stops - starts, sums[0], np.full(len(stops), total), sums[1], sums[2]]
        return pa.table([c if i == 0 else pa.array(c, k) for i, (c, k) in enumerate(zip(columns, kinds))], names)

    return rows.select("block", "doc_id", "text").groupBy("block").cogroup(
        answers.where("block >= 0").groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of every document. A seventh of them, by a checksum of the id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(read_documents(spark, data_dir), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
