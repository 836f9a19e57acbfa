"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists the stages in order. Each function takes
``(spark, docs, data_dir)`` and returns a DataFrame; its result is stored and
becomes the next stage's ``docs``. All but the last return the columns of
``documents``. ``run`` applies them to the ``documents`` table of a folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revpulse.llm.common import read_documents, stored
from revpulse.llm.exact_dedup import drop_exact_duplicates
from revpulse.llm.near_dedup import drop_near_duplicates
from revpulse.llm.packing import pack_documents
from revpulse.llm.quality_rules import drop_rejected
from revpulse.llm.source_mixing import apply_mix


def reject_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return drop_rejected(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of documents with equal texts."""
    return drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near-duplicates: 80% of their five-word shingles in common."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return apply_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", reject_junk),
    ("exact duplicates", keep_one_copy),
    ("near-duplicates", keep_one_version),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents of a folder into training sequences; one row per piece of a document."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
