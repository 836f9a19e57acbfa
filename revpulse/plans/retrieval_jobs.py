"""Retrieval jobs: render and embed documents, persist the vector store, search and prompt."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revpulse.operators import models, retrieval
from revpulse.operators.reviews import conform_amazon
from revpulse.plans.trend_jobs import new_batch_id
from revpulse.sources.history import AppendHistory
from revpulse.sources.storage import run_dir, write_and_reload
from revpulse.sources.tables import VECTOR_METADATA, Tables


def rendered_documents(tables: Tables) -> DataFrame:
    return retrieval.render_documents(conform_amazon(tables.market_reviews), tables.news_articles,
                                      tables.social_posts)


def render_vector_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market reviews, news and social posts as labelled-line documents with metadata."""
    return rendered_documents(Tables(spark, data_dir))


def embed_documents(spark: SparkSession, data_dir: str,
                    factory: Callable[[], object] = models.hashed_embedding) -> DataFrame:
    """One vector per rendered document and per question, by the injected embedding model."""
    t = Tables(spark, data_dir)
    docs = rendered_documents(t).select("kind", "text")
    qs = t.questions.select(F.lit("question").alias("kind"), F.col("question").alias("text"))
    both = docs.unionByName(qs)
    return both.withColumn("vector", models.embed(F.col("text"), factory))


def build_vector_index(tables: Tables, path: str, factory: Callable[[], object] = models.hashed_embedding) -> DataFrame:
    docs = rendered_documents(tables)
    indexed = docs.select(retrieval.document_id(F.col("kind"), F.col("text"), F.col("metadata")).alias("doc_id"),
                          "kind", "text", "metadata").dropDuplicates(["doc_id"]).select(
        "doc_id", "kind", "text", models.embed(F.col("text"), factory).alias("vector"), "metadata")
    return write_and_reload(indexed, path, partition_by=["kind"])


def vector_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered documents embedded and persisted as a vector table partitioned by kind."""
    return build_vector_index(Tables(spark, data_dir), run_dir(spark, "vector_index_build") + "/vectors")


INDEX = T.StructType().add("kind", "string").add("text_key", "string").add("text", "string").add(
    "vector", T.ArrayType(T.FloatType())).add("metadata", VECTOR_METADATA)


def document_index(spark: SparkSession, index_dir: str) -> AppendHistory:
    """A lasting index of documents told apart by kind and text. Each refresh adds a batch, seen once it is complete."""
    return AppendHistory(spark, INDEX, index_dir)


def refresh_index(docs: DataFrame, index_dir: str, factory: Callable[[], object] = models.hashed_embedding) -> DataFrame:
    """Embed those of ``docs`` that the index at ``index_dir`` lacks and add them all at once. Returns what was added.

    What is stored is compared by digests of the texts, so its texts and vectors aren't
    read. Of equal texts with different metadata, the least metadata is kept.
    """
    index, run = document_index(docs.sparkSession, index_dir), new_batch_id()
    keyed = docs.withColumn("text_key", F.sha2(F.col("text"), 256))
    missing = keyed.join(index.read().select("kind", "text_key"), ["kind", "text_key"], "left_anti").groupBy("kind", "text_key").agg(
        F.min(F.struct(F.to_json("metadata").alias("order"), "text", "metadata")).alias("doc"))
    index.write_batch(missing.select("kind", "text_key", "doc.text", models.embed(F.col("doc.text"), factory).alias("vector"),
                                     "doc.metadata"), run)
    return index.batches(since=run)


def vector_store_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored document vectors written partitioned by kind and reloaded unchanged."""
    docs = Tables(spark, data_dir).vector_docs
    return write_and_reload(docs, run_dir(spark, "vector_store_write") + "/vectors", partition_by=["kind"])


def similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest stored documents of every question by exact Euclidean distance."""
    t = Tables(spark, data_dir)
    return retrieval.similarity_search(t.vector_docs, t.questions, k=10)


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One answer-only-from-context prompt per question, holding its retrieved documents in rank order."""
    t = Tables(spark, data_dir)
    hits = retrieval.similarity_search(t.vector_docs, t.questions, k=10)
    return retrieval.build_prompts(hits, t.vector_docs, t.questions)
