"""Exact duplicates by deterministic block naming.

Texts are cut into fixed-size blocks. Distinct blocks are sorted and numbered,
so equal blocks, and only those, share an integer name. Adjacent names are then
paired and the pairs numbered in the same way, until each document has one
name. Two documents have the same name exactly if their texts are equal.

Block texts cross the network once, after each task has reduced its own to
distinct ones. Names find their way back through a 128-bit fingerprint of the
block. The naming step counts the fingerprints that two different blocks share,
and names again with another salt if there is one, so no two texts are ever
confused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.llm.common import ascii_lower, read_documents, rows_kept, stored, with_row

BLOCK_CHARS = 4096


def salted_fingerprint(block: Column, salt: int) -> list[Column]:
    """Two 64-bit hashes of a block; another salt gives unrelated values."""
    return [F.xxhash64(F.lit(2 * salt), block).alias("f1"), F.xxhash64(F.lit(2 * salt + 1), block).alias("f2")]


def _numbered(distinct: DataFrame, by: list[str]) -> DataFrame:
    """Give each row of a table of distinct rows an integer name, in sorted order within its partition."""
    return distinct.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(rows: DataFrame, block_chars: int, fingerprint) -> DataFrame:
    """``row, doc_id, text_sha256, n, idx, name``: every block of every text with its integer name."""
    # One pass cuts a text, so that time grows with its length only.
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = rows.select(
        "row", "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.when(F.length("text") <= block_chars, F.array("text")).otherwise(cut).alias("blocks")).select(
        "row", "doc_id", "text_sha256", F.size("blocks").alias("n"), F.posexplode("blocks").alias("idx", "block"))
    salt = 0
    while True:
        marked = blocks.select("row", "doc_id", "n", "idx", "block", *fingerprint(F.col("block"), salt),
                               F.when(F.col("idx") == 0, F.col("text_sha256")).alias("text_sha256"))
        names = stored(_numbered(marked.select("f1", "f2", "block").distinct(), ["block"]).select("f1", "f2", "name"),
                       "block_names")
        if names.groupBy("f1", "f2").count().where("count > 1").isEmpty():
            return stored(marked.drop("block"), "block_marks").join(names, ["f1", "f2"]).drop("f1", "f2")
        salt += 1


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS, fingerprint=salted_fingerprint) -> DataFrame:
    """Which documents have equal texts, after lower-casing A-Z only?

    Returns one row per input row: ``row`` (its position key in ``docs``, see
    ``with_row``), ``doc_id``, ``keep_id`` (the largest ``doc_id`` among equal
    texts), ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text).

    A null text counts as empty, and empty texts are equal to each other. A null
    ``doc_id`` is smaller than any other. Of repeated rows with the same id and
    text, one is kept. An empty table gives an empty result. Other columns of
    ``docs`` are not read, so their names don't matter.
    """
    rows = with_row(docs).select("row", "doc_id", ascii_lower(F.col("text")).alias("text"))
    level = stored(_name_blocks(rows, block_chars, fingerprint), "named_blocks")
    shas = level.where("idx = 0").select("row", "doc_id", "text_sha256")
    level = level.select("row", "n", "idx", "name")
    most = level.agg(F.max("n")).first()[0] or 1
    depth, whole = 0, level.where("n = 1").select("row", F.lit(0).alias("depth"), "name")
    while most > 1:
        even = F.col("idx") % 2 == 0
        pairs = stored(level.where("n > 1").groupBy("row", "n", F.floor(F.col("idx") / 2).alias("idx")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right")), "name_pairs")
        names = stored(_numbered(pairs.select("left", "right").distinct(), ["left", "right"]), "pair_names")
        level = stored(pairs.join(names, ["left", "right"]).select(
            "row", F.ceil(F.col("n") / 2).cast("int").alias("n"), "idx", "name"), "named_pairs")
        depth, most = depth + 1, (most + 1) // 2
        whole = whole.unionByName(level.where("n = 1").select("row", F.lit(depth).alias("depth"), "name"))
    named = stored(shas.join(whole, "row"), "named_texts")
    groups = stored(named.groupBy("depth", "name").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep")), "equal_texts")
    return named.join(groups, ["depth", "name"]).select(
        "row", "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts: that with the largest ``doc_id``."""
    return rows_kept(docs, exact_duplicates(docs).where("kept"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of equal texts it is in and whether it is the one to keep."""
    return exact_duplicates(read_documents(spark, data_dir)).drop("row")
