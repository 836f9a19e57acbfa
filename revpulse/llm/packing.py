"""Packing documents into fixed-length training sequences.

Documents are tokenized and laid end to end in their order. Where to cut that
stream into sequences is found by dynamic programming: among all ways to cut at
ends of documents and sentences, it takes the one with the least padding and
truncation penalty. The best earlier cut within one sequence's reach comes from
a monotone queue, so the work is linear in the number of possible cuts.

Each task packs the documents it reads, without a shuffle, and leaves at most one
short sequence at its end.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.llm.common import read_documents
from revpulse.llm.tokens import WordEncoder
from revpulse.worker_cache import once_per_worker

LENGTH = 2048
END_ID = 1
STREAM_TOKENS = 1 << 21
SENTENCE_PENALTY = 4
WORD_PENALTY = 16
SPACING = 32
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, sentence_ids: np.ndarray,
                  spacing: int = SPACING) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end, in order, and the penalty of each.

    Ends of documents cost nothing and ends of sentences a little. Stretches
    without either get a costly cut every ``spacing`` tokens, so that a sequence
    can always be filled.
    """
    cost = np.full(len(ids) + 1, -1, np.int32)
    cost[np.flatnonzero(np.isin(ids, sentence_ids)) + 1] = SENTENCE_PENALTY
    cost[doc_ends] = 0
    cost[0] = 0
    places = np.flatnonzero(cost >= 0)
    gaps = np.diff(places)
    if len(wide := np.flatnonzero(gaps > spacing)):
        extra = np.concatenate([np.arange(places[i] + spacing, places[i + 1], spacing) for i in wide])
        cost[extra] = WORD_PENALTY
        places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def best_cuts(places: np.ndarray, penalties: np.ndarray, full: int = LENGTH) -> list[int]:
    """The cuts, from 0 to the last place, with the least padding plus penalties.

    A sequence from cut ``i`` to cut ``j`` pads ``full - (place j - place i)``. So
    the best ``i`` in reach has the least cost plus place, and a queue of rising
    values always has it at its front.
    """
    at, fines, origin = places.tolist(), penalties.tolist(), [0] * len(places)
    values, indexes, front = [0], [0], 0  # the queue: cost + place, and which cut
    for j in range(1, len(at)):
        here = at[j]
        while at[indexes[front]] < here - full:
            front += 1
        origin[j] = indexes[front]
        value = values[front] + full + fines[j]
        while len(values) > front and values[-1] >= value:
            values.pop()
            indexes.pop()
        values.append(value)
        indexes.append(j)
    cuts, j = [at[-1]], len(at) - 1
    while j:
        j = origin[j]
        cuts.append(at[j])
    return cuts[::-1]


def _pieces(docs: list[tuple], sentence_ids: np.ndarray, first: int) -> tuple[list[tuple], int]:
    """Pack one stream of ``(doc_id, ids as bytes)``; its pieces, and the next free sequence number."""
    stream = b"".join(ids for _, ids in docs)
    ends = np.cumsum([len(ids) // 4 for _, ids in docs])
    cuts = best_cuts(*possible_cuts(np.frombuffer(stream, "<u4"), ends, sentence_ids))
    pieces, doc, start = [], 0, 0
    for number, (left, right) in enumerate(zip(cuts, cuts[1:])):
        at = left
        while at < right:
            stop = min(right, int(ends[doc]))
            ids = stream[4 * at : 4 * stop]
            pieces.append((docs[doc][0], at - start, stop - at, zlib.crc32(ids), len(docs[doc][1]) // 4,
                           first + number, at - left, ids))
            at = stop
            if at == ends[doc]:
                doc, start = doc + 1, at
    return pieces, first + len(cuts) - 1


def pack_documents(docs: DataFrame, tokenizer: str, with_ids: bool = True) -> DataFrame:
    """Cut and pack documents into sequences of at most 2048 tokens.

    A document is the tokens of its whole text under the ``tokenizers`` file at
    ``tokenizer``, then token 1. Returns one row per piece: ``doc_id``, ``start``
    (tokens of the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` (its
    place in the sequence) and ``ids`` (those bytes; left out without
    ``with_ids``). Every token is in exactly one piece.

    A null or empty text is a document of one token, and a repeated row a document
    of its own. Documents of any length are packed whole. An empty table gives an
    empty result. Other columns aren't read.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(("word encoder", tokenizer), lambda: WordEncoder(tokenizer))
        sentence_ids = np.frombuffer(b"".join(encoder[end] for end in (b".", b"!", b"?")), "<u4")
        number = TaskContext.get().partitionId() << 33
        closing = np.uint32(END_ID).tobytes()
        waiting, tokens = [], 0

        def packed():
            nonlocal number, waiting, tokens
            rows, number = _pieces(waiting, sentence_ids, number)
            waiting, tokens = [], 0
            columns = list(zip(*rows))[: 8 if with_ids else 7]
            kinds = [pa.int64()] * 7 + [pa.binary()]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names[: len(columns)])

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                waiting.append((doc_id, encoder.encode_text(text) + closing))
                tokens += len(waiting[-1][1]) // 4
                if tokens >= STREAM_TOKENS:
                    yield packed()
        if waiting:
            yield packed()

    schema = SCHEMA if with_ids else SCHEMA.removesuffix(", ids binary")
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The pieces of every document and their places in training sequences."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_documents(spark, data_dir), tokenizer, with_ids=False)
