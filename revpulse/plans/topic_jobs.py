"""Topic jobs: per-category vocabulary, LDA fit, topic assignment, keywords and labels.

A fit writes its vocabulary, documents and results under one run folder of the
shared checkpoint directory, so later steps read stored tables rather than
re-running the plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.functions.text import topic_text
from revpulse.operators import reviews, topics
from revpulse.plans.review_jobs import merged_reviews
from revpulse.sources.storage import run_dir, write_and_reload
from revpulse.sources.tables import Tables

K_TOPICS = 5
MAX_ITER = 20
SEED = 42
# Largest topic-term table (estimated bytes) that is broadcast to the corpus.
BROADCAST_LIMIT = 256 << 20
# Document-term rows per E-step task.
ROWS_PER_TASK = 250_000


@dataclass
class TopicFit:
    """Stored results of one per-category topic fit."""

    k: int
    vocab: DataFrame        # (category, term, doc_freq, term_count)
    weights: DataFrame      # (category, topic, term, weight)
    keywords: DataFrame     # (category, topic, keywords)
    documents: DataFrame    # (category, source, review_id, text_hash, lda_topic, lda_topic_confidence)


def topic_corpus(topic_rows: DataFrame, work_dir: str, min_docs: int = 20) -> tuple[DataFrame, DataFrame]:
    """The stored documents and vocabulary of the categories that can be fitted."""
    docs = write_and_reload(topics.topic_documents(topic_rows, min_docs), f"{work_dir}/documents")
    return docs, write_and_reload(topics.term_counts(docs), f"{work_dir}/vocabulary")


def numbered_corpus(docs: DataFrame, vocab: DataFrame, work_dir: str, k: int = K_TOPICS, seed: int = SEED,
                    rows_per_task: int = ROWS_PER_TASK) -> tuple[DataFrame, DataFrame]:
    """The stored vocabulary and documents with numbered terms. They serve all fits of up to ``k`` topics."""
    partitions = topics.corpus_size(vocab).partitions(rows_per_task, docs.sparkSession.sparkContext.defaultParallelism)
    numbered = write_and_reload(topics.numbered_vocabulary(vocab, k, seed), f"{work_dir}/numbered_vocabulary")
    # Ranges are found by reading the rows once more, so terms are looked up before.
    corpus = write_and_reload(topics.numbered_documents(docs, numbered), f"{work_dir}/unordered_documents")
    corpus = corpus.repartitionByRange(partitions, *topics.DOC_KEY).sortWithinPartitions("category")
    return numbered, write_and_reload(corpus, f"{work_dir}/numbered_documents")


def fit_weights(docs: DataFrame, vocab: DataFrame, work_dir: str, k: int = K_TOPICS, max_iter: int = MAX_ITER, seed: int = SEED,
                broadcast_limit: int = BROADCAST_LIMIT, rows_per_task: int = ROWS_PER_TASK,
                prepared: tuple[DataFrame, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored term weights of ``k`` topics per category, and the topic parameters of each document, not yet stored.

    Several fits can share one ``numbered_corpus`` as ``prepared``.
    """
    size = topics.corpus_size(vocab)
    partitions = size.partitions(rows_per_task, docs.sparkSession.sparkContext.defaultParallelism)
    if size.lambda_bytes(k) <= broadcast_limit:
        numbered, corpus = prepared or numbered_corpus(docs, vocab, work_dir, k, seed, rows_per_task)
        model = topics.TopicModel(numbered, k)
        for _ in range(max_iter):
            model.step(corpus)
        lam, gammas = model.table(), model.gammas(corpus)
    else:
        terms = write_and_reload(topics.doc_terms(docs, vocab), f"{work_dir}/doc_terms")
        lam = topics.fit_lda(terms, vocab, work_dir, k, max_iter, seed, partitions=partitions)
        gammas = topics.estep(terms, lam, 1.0 / k, "gamma", k, partitions)
    return write_and_reload(topics.topic_weights(lam), f"{work_dir}/weights"), gammas


def fit_category_topics(topic_rows: DataFrame, work_dir: str, k: int = K_TOPICS, min_docs: int = 20, **options) -> TopicFit:
    """Fit ``k`` topics per eligible category of ``topic_rows`` (rows with category and cleaned_text); options as in ``fit_weights``."""
    docs, vocab = topic_corpus(topic_rows, work_dir, min_docs)
    weights, gammas = fit_weights(docs, vocab, work_dir, k, **options)
    keywords = write_and_reload(topics.topic_keywords(weights), f"{work_dir}/keywords")
    assigned = topics.assign_topics(gammas)
    fitted = vocab.select("category").distinct()
    all_docs = docs.select(*topics.DOC_KEY).join(fitted, "category")
    documents = topics.join_on_document(all_docs, assigned, "left").select(
        *topics.DOC_KEY, F.coalesce("lda_topic", F.lit(0)).alias("lda_topic"),
        F.coalesce("lda_topic_confidence", F.lit(1.0 / k)).alias("lda_topic_confidence"))
    documents = write_and_reload(documents, f"{work_dir}/assignments")
    return TopicFit(k, vocab, weights, keywords, documents)


def tag_rows(topic_rows: DataFrame, fit: TopicFit, labels: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """Each topic row of a fitted category with its topic, confidence, keywords and display label.

    With ``how`` as ``left``, rows that have no topic stay, with nulls.

    ``labels`` may map ``(category, lda_topic)`` to a ``topic_label``; by
    default the label is the topic's three heaviest terms.
    """
    keyed = topic_rows.withColumn("text_hash", F.xxhash64("cleaned_text"))
    kw = fit.keywords.select("category", F.col("topic").alias("lda_topic"),
                             F.col("keywords").alias("lda_topic_keywords"))
    out = topics.join_on_document(keyed, fit.documents, how).join(kw, ["category", "lda_topic"], "left")
    default_label = F.array_join(F.slice(F.split("lda_topic_keywords", ", "), 1, 3), ", ")
    if labels is not None:
        out = out.join(labels.select("category", "lda_topic", "topic_label"), ["category", "lda_topic"], "left")
        out = out.withColumn("topic_label", F.coalesce("topic_label", default_label))
    else:
        out = out.withColumn("topic_label", default_label)
    return out.withColumn("lda_text", F.when(F.col("lda_topic").isNotNull(), topic_text(F.col("cleaned_text")))).drop("text_hash")


def stored_topic_rows(spark: SparkSession, data_dir: str, work_dir: str, *also: str) -> DataFrame:
    """The merged reviews that are topic documents, with their columns ``also``.

    Several steps read them, so texts are cleaned once and stored.
    """
    merged = merged_reviews(Tables(spark, data_dir)).where(F.col("category").isNotNull())
    return reviews.topic_input(write_and_reload(
        merged.select("review_id", "source", "category", "cleaned_text", *also), f"{work_dir}/topic_rows"))


def _fit(spark: SparkSession, data_dir: str, job: str, *also: str) -> tuple[DataFrame, TopicFit]:
    path = run_dir(spark, job)
    rows = stored_topic_rows(spark, data_dir, path, *also)
    return rows, fit_category_topics(rows, path)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the unigram and bigram vocabulary kept for topic fitting."""
    return topics.term_counts(topics.topic_documents(stored_topic_rows(spark, data_dir, run_dir(spark, "term_counts"))))


def fit_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five topics per eligible review category: each topic's term weights."""
    return _fit(spark, data_dir, "fit_topics")[1].weights


def assign_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely topic and its confidence for every topic document of a fitted category."""
    rows, fit = _fit(spark, data_dir, "assign_topics")
    return tag_rows(rows, fit).select("review_id", "source", "category", "lda_topic", "lda_topic_confidence")


def topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten heaviest terms of each fitted topic, joined by comma and space."""
    return _fit(spark, data_dir, "topic_keywords")[1].keywords


def attach_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's topic keywords and display label, looked up by category and topic id."""
    rows, fit = _fit(spark, data_dir, "attach_topics")
    return tag_rows(rows, fit).select("review_id", "source", "category", "lda_topic", "lda_topic_keywords",
                                      "topic_label")


def topic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per topic label pooled over categories, largest first."""
    rows, fit = _fit(spark, data_dir, "topic_distribution")
    tagged = tag_rows(rows, fit)
    return tagged.groupBy("topic_label").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"),
                                                                                        "topic_label")


def category_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged reviews of fitted categories tagged with their topic, confidence and keywords."""
    rows, fit = _fit(spark, data_dir, "category_topics", "product")
    return tag_rows(rows, fit).select("review_id", "source", "product", "category", "cleaned_text", "lda_text",
                                      "lda_topic", "lda_topic_confidence", "lda_topic_keywords", "topic_label")


def topic_coherence(spark: SparkSession, data_dir: str, topic_counts: Sequence[int] = (3, 5, 8)) -> DataFrame:
    """How often each topic's ten keywords occur together in its category's documents, for several numbers of topics."""
    path = run_dir(spark, "topic_coherence")
    docs, vocab = topic_corpus(stored_topic_rows(spark, data_dir, path), path)
    most, found = max(topic_counts), None
    small = topics.corpus_size(vocab).lambda_bytes(most) <= BROADCAST_LIMIT
    prepared = numbered_corpus(docs, vocab, path, most) if small else None
    for k in topic_counts:
        words = topics.topic_keywords(fit_weights(docs, vocab, f"{path}/{k}", k, prepared=prepared)[0]).select(
            "category", F.struct(F.lit(k).alias("n_topics"), "topic").alias("topic_key"), F.split("keywords", ", ").alias("keywords"))
        found = words if found is None else found.unionByName(words)
    return topics.topic_coherence(docs, write_and_reload(found, f"{path}/keywords")).select(
        "category", "topic_key.n_topics", "topic_key.topic", "keywords", "coherence", "n_docs")
