"""Removing long byte strings that occur earlier in the corpus.

All suffixes of a collection of strings are put in order column by column: each
round extends every suffix by the symbol before it. The symbols before the sorted
suffixes are the collection's Burrows-Wheeler transform, and dealing the suffixes
out by that symbol, in their present order, gives the next round's order. Equal
strings end up side by side.

Texts are first cut so that this works in parallel. Every 100-byte string belongs
to the least hash among its 24-byte strings, and neighbours that share it form one
piece of bounded length. Equal strings have equal hashes and so meet in one task.
A piece that holds its hash once, and whose hash no other has, has no repeat, and only the first of equal
pieces has to be sorted. Different pieces with one hash are sorted in one task. Where
a phrase has more different surroundings than a task can hold, the 100-byte strings
of its pieces are dealt out by hashes of their own and compared one by one.

Texts and hashes move in blocks of neighbouring rows. A block sends each of its
hashes once, in packed lists, and gets back one bit for each: whether another block
has it too. Its texts move as one compressed stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.llm.common import read_documents, stored, with_row
from revpulse.llm.shingles import BASE, mix

LENGTH = 100
SEED = 24
MOST = 128  # starts in one piece
PART = 1 << 22  # starts of a long text that are cut at once
PLACE = np.uint64((1 << 24) - 1)  # the bits that hold a place in a part
SORTED_TOGETHER = 1000  # pieces, on average; few enough for a processor cache

BLOCK_DOCS = 1024
SHARD_BYTES = 1 << 25  # bytes of text whose hashes are counted together, on average
CROWD = 10_000  # different pieces with one hash that are still sorted in one task


def rolling_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` bytes, put together from hashes of runs half as long."""
    single = raw.astype(np.uint64) + np.uint64(1)
    total, size = single, 1
    for bit in f"{length:b}"[1:]:
        total, size = total[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + total[size:], 2 * size
        if bit == "1":
            total, size = total[:-1] * np.uint64(BASE) + single[size:], size + 1
    return mix(total)


def pieces(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each piece: its start, how many 100-byte strings start in it, its hash, and whether it may repeat itself.

    Long texts are cut part by part, so that memory stays bounded.
    """
    found = [_pieces(text[at : at + PART + LENGTH - 1], at) for at in range(0, max(1, len(text) - LENGTH + 1), PART)]
    return tuple(map(np.concatenate, zip(*found)))


def _pieces(text: bytes, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    n = len(text) - LENGTH + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)
    seeds, width = rolling_hashes(np.frombuffer(text, np.uint8), SEED), LENGTH - SEED + 1
    # Least hash of each run of ``width``, the first if equal: the tail of one block and the head of the next.
    # The low bits hold the place, so that it comes out with the hash.
    blocks = np.full(-(-len(seeds) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(seeds)] = (seeds & ~PLACE) | np.arange(len(seeds), dtype=np.uint64)
    blocks = blocks.reshape(-1, width)
    head = np.minimum.accumulate(blocks, axis=1).ravel()
    tail = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(tail[:n], head[width - 1 : width - 1 + n]) & PLACE).astype(np.int64)
    least = seeds[place]
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    sizes = np.diff(starts, append=n)
    if sizes.max() > MOST:
        starts = np.concatenate([np.arange(s, s + size, MOST) for s, size in zip(starts, sizes)])
        sizes = np.diff(starts, append=n)
    # Equal strings have their least hash at the same distance, so in one piece they'd have it at two places.
    return at + starts, sizes, least[starts], place[starts] != place[starts + sizes - 1]


def sorted_suffixes(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The joined strings, each closed by a zero, and the starts of all their suffixes in order."""
    raw = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    ends = np.cumsum([len(s) + 1 for s in strings]) - 1
    first = np.zeros(len(raw), bool)
    first[np.concatenate([[0], ends[:-1] + 1])] = True
    ends = ends.astype(np.int32)
    order = ends
    for _ in range(max(map(len, strings))):
        more = order[~first[order]] - 1
        order = np.concatenate([ends, more[np.argsort(raw[more], kind="stable")]])
    return raw, order


def possible_repeats(group: pd.DataFrame) -> pd.DataFrame:
    """These pieces cut down to the 100-byte strings that share a hash with another."""
    joined = np.frombuffer(b"".join(group["piece"]), np.uint8)
    size = group["piece"].str.len().to_numpy()
    ends = np.cumsum(size)
    piece = np.repeat(np.arange(len(size)), size)[: len(joined) - LENGTH + 1]
    starts = np.flatnonzero(np.arange(len(piece)) + LENGTH <= ends[piece])
    _, which, times = np.unique(rolling_hashes(joined, LENGTH)[starts], return_inverse=True, return_counts=True)
    starts = starts[times[which] > 1]
    edge = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(piece[starts], prepend=-1) != 0))
    first, last = starts[edge], starts[np.append(edge[1:], len(starts)) - 1]
    own, text = piece[first], joined.tobytes()
    return pd.DataFrame({
        "doc_id": group["doc_id"].to_numpy()[own], "row": group["row"].to_numpy()[own],
        "start": group["start"].to_numpy()[own] + first - (ends - size)[own],
        "piece": [text[a : b + LENGTH] for a, b in zip(first.tolist(), last.tolist())]})


def later_repeats(group: pd.DataFrame) -> pd.DataFrame:
    """The 100-byte strings of these pieces that occur earlier among them, as runs ``row, start, size``."""
    group = possible_repeats(group)
    if group.empty:
        return pd.DataFrame({"row": [], "start": [], "size": []}, dtype=np.int64)
    raw, order = sorted_suffixes(group["piece"].tolist())
    ends = np.cumsum(group["piece"].str.len() + 1)
    piece = np.searchsorted(ends, order, side="right")
    whole = ends.to_numpy()[piece] - 1 - order >= LENGTH
    order, piece = order[whole], piece[whole]
    same = np.arange(1, len(order))
    for k in range(LENGTH):  # neighbours with a common prefix of that length
        same = same[raw[order[same] + k] == raw[order[same - 1] + k]]
    fresh = np.ones(len(order), bool)
    fresh[same] = False
    text = np.cumsum(fresh)
    place = order - (ends - group["piece"].str.len() - 1).to_numpy()[piece] + group["start"].to_numpy()[piece]
    row = group["row"].to_numpy()[piece]
    rank = np.lexsort([place, row, group["doc_id"].to_numpy()[piece], text])
    later = rank[1:][text[rank[1:]] == text[rank[:-1]]]
    found = pd.DataFrame({"row": row[later], "start": place[later]}).sort_values(["row", "start"])
    run = ((found["row"].diff() != 0) | (found["start"].diff() != 1)).cumsum()
    return found.groupby(run).agg(row=("row", "first"), start=("start", "first"), size=("start", "size"))


def later_strings(firsts: DataFrame) -> DataFrame:
    """What ``later_repeats`` finds, for any number of pieces: ``row, start, size``, a row for each string.

    Only strings that share a 64-bit hash with another are compared in full.
    """
    at = F.explode(F.sequence(F.lit(0), F.octet_length("piece") - LENGTH)).alias("at")
    strings = firsts.select("doc_id", "row", "start", "piece", at).select(
        "doc_id", "row", (F.col("start") + F.col("at")).alias("start"),
        F.substring(F.col("piece"), F.col("at") + 1, F.lit(LENGTH)).alias("string")).withColumn("hash", F.xxhash64("string"))
    shared = stored(strings.groupBy("hash").count().where("count > 1").select("hash"), "shared_strings")
    again = stored(strings.join(shared, "hash", "left_semi").drop("hash"), "repeated_strings")
    place = F.struct("doc_id", "row", "start")
    earliest = stored(again.groupBy("string").agg(F.min(place).alias("earliest")), "first_strings")
    return again.join(earliest, "string").where(place != F.col("earliest")).select("row", "start", F.lit(1).alias("size"))


def blocks(rows: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of row keys that belong to one block: its number and where they are."""
    number = rows // BLOCK_DOCS
    edges = np.flatnonzero(np.diff(number, prepend=-1))
    for first, last in zip(edges, np.append(edges[1:], len(rows))):
        yield int(number[first]), slice(first, last)


def packed(docs: DataFrame) -> DataFrame:
    """``block, packed``: the rows of ``docs``, whose first column is their key, as compressed streams."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, own in blocks(batch.column(0).to_numpy()):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(batch.slice(own.start, own.stop - own.start))
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block], pa.int64()), "packed": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    return docs.mapInArrow(pack, "block long, packed binary")


def unpacked(block: pa.Table) -> list[list]:
    """The columns of a block's rows."""
    parts = [pa.ipc.open_stream(p).read_all() for p in block["packed"].to_pylist()]
    return [c.to_pylist() for c in pa.concat_tables(parts).columns] if parts else [[], [], []]


def shared_hashes(docs: DataFrame, shards: int) -> DataFrame:
    """``block, shard, shared``: a bit for each different hash of a block's pieces, set if another block has it.

    Hashes are in order within their shard, which is their remainder by ``shards``.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for block, own in blocks(batch.column(0).to_numpy()):
                keys = np.unique(np.concatenate([pieces(t.as_py())[2] for t in texts[own]]))
                shard = (keys % np.uint64(shards)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                asked, first = np.unique(shard[order], return_index=True)
                parts = np.split(keys[order], first[1:]) if len(keys) else []
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block] * len(asked), pa.int64()), "shard": pa.array(asked, pa.int64()),
                    "keys": pa.array([k.tobytes() for k in parts], pa.binary())})

    def answer(asked: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k, np.uint64) for k in asked["keys"].to_pylist()]
        keys, which = np.unique(np.concatenate(parts), return_inverse=True)
        numbers, of = np.unique(asked["block"].to_numpy(), return_inverse=True)
        # A block that was read in several splits has asked once for each; it counts once and gets one answer.
        once = np.unique(np.repeat(of, [len(p) for p in parts]) * len(keys) + which)
        shared = np.bincount(once % len(keys), minlength=len(keys))[once % len(keys)] > 1
        bits = np.split(shared, np.searchsorted(once, np.arange(1, len(numbers)) * len(keys)))
        return pa.table({
            "block": pa.array(numbers, pa.int64()), "shard": pa.array([asked["shard"][0].as_py()] * len(numbers), pa.int64()),
            "shared": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())})

    return docs.select("row", "text").mapInArrow(ask, "block long, shard long, keys binary").groupBy("shard").applyInArrow(
        answer, "block long, shard long, shared binary")


def shared_pieces(docs: DataFrame) -> DataFrame:
    """``seed, row, doc_id, start, size, twice, digest``: pieces whose hash occurs again, with a digest of their bytes."""
    shards = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES

    def find(texts: pa.Table, answers: pa.Table) -> pa.Table:
        rows, doc_ids, texts = unpacked(texts)
        cuts = [pieces(t) for t in texts] or [_pieces(b"", 0)]
        start, size, seed, twice = map(np.concatenate, zip(*cuts))
        keys, which, times = np.unique(seed, return_inverse=True, return_counts=True)
        shard = (keys % np.uint64(shards)).astype(np.int64)
        again, counts = times > 1, np.unique(shard, return_counts=True)[1]
        bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(
            answers.sort_by("shard")["shared"].to_pylist(), counts.tolist(), strict=True)]
        if bits:
            again[np.argsort(shard, kind="stable")] |= np.concatenate(bits).astype(bool)
        own = np.flatnonzero(again[which] | twice)
        text = np.repeat(np.arange(len(cuts)), [len(c[0]) for c in cuts])[own].tolist()
        start, size = start[own], size[own]
        digests = [hashlib.blake2b(texts[t][a:b], digest_size=16).digest() for t, a, b in zip(
            text, start.tolist(), (start + size + LENGTH - 1).tolist())]
        return pa.table({
            "seed": pa.array(seed[own].view(np.int64)), "row": pa.array([rows[t] for t in text], pa.int64()),
            "doc_id": pa.array([doc_ids[t] for t in text], pa.int64()), "start": pa.array(start, pa.int32()),
            "size": pa.array(size, pa.int32()), "twice": pa.array(twice[own]),
            "digest": pa.array(digests, pa.binary())})

    answers = stored(shared_hashes(docs, shards), "shared_hashes")
    return packed(docs.select("row", "doc_id", "text")).groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        find, "seed long, row long, doc_id long, start int, size int, twice boolean, digest binary")


def with_bytes(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``seed, crowded, row, doc_id, start, piece``: the bytes of the pieces ``seed, crowded, row, start, size``, taken from ``docs``."""
    def copy(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        by_row = {row: own for row, *own in zip(*unpacked(texts))}
        seeds, rows, starts, sizes = (wanted[n].to_pylist() for n in ("seed", "row", "start", "size"))
        return pa.table({
            "seed": pa.array(seeds, pa.int64()), "crowded": wanted["crowded"], "row": pa.array(rows, pa.int64()),
            "doc_id": pa.array([by_row[row][0] for row in rows], pa.int64()), "start": pa.array(starts, pa.int32()),
            "piece": pa.array([by_row[row][1][at : at + size + LENGTH - 1] for row, at, size in zip(rows, starts, sizes)],
                              pa.binary())})

    return packed(docs.select("row", "doc_id", "text")).groupBy("block").cogroup(
        found.withColumn("block", F.floor(F.col("row") / BLOCK_DOCS)).groupBy("block")).applyInArrow(
        copy, "seed long, crowded boolean, row long, doc_id long, start int, piece binary")


def repeated_spans(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``row, start, size``: where 100-byte strings start that also start earlier in ``docs``.

    Earlier is a smaller ``doc_id`` (null last), then an earlier row, then an earlier place in
    the same text. Null texts are empty. Strings never cross texts.
    """
    copied = stored(shared_pieces(docs), "shared_pieces")
    # Pieces are told apart by cryptographic digests, so that only one of each has to move with its text.
    firsts = stored(copied.groupBy("seed", "digest").agg(
        F.min(F.struct("doc_id", "row", "start", "size")).alias("first"), F.count(F.lit(1)).alias("n"),
        F.max("twice").alias("twice")), "first_pieces")
    # Equal bytes have equal hashes, so the digest alone is the key.
    copies = copied.join(firsts.where("n > 1").select("digest", "first"), "digest").where(
        "row <> first.row or start <> first.start").select("row", "start", "size")
    # Pieces that equal all others of their hash have no further repeat.
    mixed = stored(firsts.groupBy("seed").agg(F.count(F.lit(1)).alias("kinds"), F.max("twice").alias("twice")).where(
        "kinds > 1 or twice").select("seed", "kinds", (F.col("kinds") > crowd).alias("crowded")), "mixed_seeds")
    few, many = mixed.agg(*(F.coalesce(F.sum(F.when(c, F.col("kinds"))), F.lit(0)) for c in (
        ~F.col("crowded"), F.col("crowded")))).first()
    unsorted = with_bytes(firsts.join(mixed, "seed").select("seed", "crowded", "first.row", "first.start", "first.size"), docs)
    if many:  # Several steps read them, and each would have all texts sent again.
        unsorted = stored(unsorted, "unsorted_pieces")
    groups = max(1, few // SORTED_TOGETHER)
    sorted_out = unsorted.where("not crowded").drop("crowded").withColumn("group", F.pmod("seed", F.lit(groups))).repartition(
        groups // 8 + 1, "group").groupBy("group").applyInPandas(later_repeats, "row long, start int, size int")
    found = copies.unionByName(sorted_out)
    return found.unionByName(later_strings(unsorted.where("crowded"))) if many else found


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Every text without the bytes of 100-byte strings that occur earlier.

    Returns one row per input row: ``row``, ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs), ``kept_sha256`` and ``kept``, the remaining bytes.

    Whether a string is a repeat is judged on the input, not on what is left. A null
    or empty text stays empty. Repeated rows are repeats of the first. An empty table
    gives an empty result. Other columns aren't read.
    """
    def strip(texts: pa.Table, spans: pa.Table) -> pa.Table:
        cut = dict(zip(spans["row"].to_pylist(), spans["spans"].to_pylist()))
        rows = []
        for row, doc_id, text in zip(*unpacked(texts)):
            edges = np.zeros(len(text) + 1, np.int32)
            for s in cut.get(row, ()):
                edges[s["start"]] += 1
                edges[s["start"] + s["size"] + LENGTH - 1] -= 1
            gone = np.cumsum(edges)[:-1] > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append((row, doc_id, len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
        kinds = [pa.int64()] * 5 + [pa.string(), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)], [
            "row", "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    rows = with_row(docs).select(
        "row", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"),
        F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8").alias("text"))
    spans = stored(repeated_spans(rows, crowd).groupBy("row").agg(
        F.collect_list(F.struct("start", "size")).alias("spans")), "repeated_spans")
    return packed(rows).groupBy("block").cogroup(
        spans.withColumn("block", F.floor(F.col("row") / BLOCK_DOCS)).groupBy("block")).applyInArrow(
        strip, "row long, doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").withColumn(
        "doc_id", F.expr("nullif(doc_id, 9223372036854775807)"))


def stripped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs earlier in the corpus, and a digest of the rest."""
    return remove_repeats(read_documents(spark, data_dir)).drop("row", "kept")
