"""Per-category topic models: vocabulary, batch variational LDA, assignments and keywords.

Every category is fitted in the same Spark jobs; no category is gathered
into one task. One iteration of batch variational Bayes (Blei, Ng and Jordan
2003; Hoffman, Blei and Bach 2010) runs the E-step for every document under the
current topic-term parameters ``lambda`` and sums its sufficient statistics per
term, which gives the next ``lambda``. There are two plans for it:

* Where the measured size of ``lambda`` is under a limit, terms are numbered and
  documents stored as lists of these numbers. Each iteration reads them in place,
  gets ``lambda`` as one broadcast array and moves nothing but sums per term.
* Beyond the limit, ``lambda`` is a table. Document-term rows are joined with it on
  the term and regrouped by document. It is written to the shared checkpoint folder
  after every iteration, so the plan never grows with the iteration count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revpulse.functions.text import ENGLISH_STOP_WORDS, topic_tokens
from revpulse.operators.ranking import top_n_per_group
from revpulse.sources.storage import run_dir, write_and_reload

DOC_KEY = ["category", "source", "review_id", "text_hash"]


# ------------------------------------------------------------------ vocabulary


def topic_documents(topic_rows: DataFrame, min_docs: int = 20,
                    stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Documents of eligible categories with their terms (unigrams and adjacent bigrams).

    Repeated rows of one review become one document with a ``weight``; each
    copy still counts as a document everywhere. Rows are grouped by document
    before they meet the stored list of categories, so no task gets a whole
    category.
    """
    eligible = write_and_reload(topic_rows.groupBy("category").agg(F.count(F.lit(1)).alias("n_docs")).filter(
        F.col("n_docs") >= min_docs), run_dir(topic_rows.sparkSession, "eligible_categories"))
    words = list(stop_words)
    tokens = F.filter(topic_tokens(F.col("cleaned_text")), lambda t: ~t.isin(words))
    docs = topic_rows.select("category", "source", "review_id", F.xxhash64("cleaned_text").alias("text_hash"),
                             tokens.alias("tokens"))
    docs = docs.groupBy(*DOC_KEY).agg(F.count(F.lit(1)).alias("weight"), F.first("tokens").alias("tokens")).join(
        eligible, "category")
    nxt = F.slice(F.col("tokens"), 2, F.greatest(F.size("tokens"), F.lit(1)))
    bigrams = F.array_compact(F.zip_with(F.col("tokens"), nxt, lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b))))
    return docs.withColumn("terms", F.concat(F.col("tokens"), bigrams)).drop("tokens")


TERM_SUMS_SCHEMA = "category string, term string, doc_freq long, term_count long, n_docs long"


def _term_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each batch of documents, the documents with a term and its occurrences, per category and term."""
    for batch in batches:
        doc, words = _listed(batch.column("terms"))
        words = words.dictionary_encode()
        n_words, (categories, weight) = max(len(words.dictionary), 1), (batch.column(c) for c in ("category", "weight"))
        categories = categories.dictionary_encode()
        category = categories.indices.to_numpy()
        # A document's entries come first sorted by term, then the documents' terms by category.
        entries, counts = np.unique(doc * n_words + words.indices.to_numpy(), return_counts=True)
        doc, word = np.divmod(entries, n_words)
        keys, first, place = np.unique(category[doc] * np.int64(n_words) + word, return_index=True, return_inverse=True)
        times = weight.to_numpy()[doc]
        doc_freq, term_count = (np.bincount(place, weights=w, minlength=len(keys)).astype(np.int64) for w in (times, times * counts))
        yield pa.RecordBatch.from_arrays(
            [categories.dictionary.take(pa.array(keys // n_words)), words.dictionary.take(pa.array(keys % n_words)),
             pa.array(doc_freq), pa.array(term_count), batch.column("n_docs").take(pa.array(doc[first]))],
            ["category", "term", "doc_freq", "term_count", "n_docs"])


def _listed(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The elements of all lists, and the place of the list that each is in."""
    return np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy()), lists.flatten()


def term_counts(docs: DataFrame, min_df: int = 5, max_df: Decimal | str = Decimal("0.8"),
                min_terms: int = 5) -> DataFrame:
    """Per category, the terms in at least ``min_df`` and at most ``max_df`` of its documents.

    ``doc_freq`` counts documents holding the term, ``term_count`` its
    occurrences. A category keeping fewer than ``min_terms`` terms gives no rows.
    The kept terms are stored before they are counted, so documents are read once.
    """
    counts = docs.select("category", "weight", "n_docs", "terms").mapInArrow(_term_sums, TERM_SUMS_SCHEMA).groupBy(
        "category", "term").agg(F.sum("doc_freq").alias("doc_freq"), F.sum("term_count").alias("term_count"),
                                F.first("n_docs").alias("n_docs"))
    kept = counts.filter((F.col("doc_freq") >= min_df) & (F.col("doc_freq") <= F.col("n_docs") * F.lit(Decimal(str(max_df)))))
    kept = write_and_reload(kept.drop("n_docs"), run_dir(docs.sparkSession, "kept_terms"))
    sizes = kept.groupBy("category").agg(F.count(F.lit(1)).alias("_v")).filter(F.col("_v") >= min_terms)
    return kept.join(sizes, "category").select("category", "term", F.col("doc_freq").cast("bigint"),
                                                F.col("term_count").cast("bigint"))


def doc_terms(docs: DataFrame, vocab: DataFrame, *also: str) -> DataFrame:
    """``(document key, weight, term, count)`` rows restricted to the kept vocabulary, with its columns ``also``."""
    rows = docs.select(*DOC_KEY, "weight", F.explode("terms").alias("term")).groupBy(
        *DOC_KEY, "weight", "term").agg(F.count(F.lit(1)).cast("double").alias("cnt"))
    return rows.join(vocab.select("category", "term", *also), ["category", "term"])


# ------------------------------------------------------------------ numerics


def digamma(x: np.ndarray) -> np.ndarray:
    """Digamma for positive arguments: shift by six with the recurrence, then the asymptotic series."""
    x = np.asarray(x, dtype=np.float64)
    shift = 1.0 / x + 1.0 / (x + 1) + 1.0 / (x + 2) + 1.0 / (x + 3) + 1.0 / (x + 4) + 1.0 / (x + 5)
    y = x + 6.0
    inv2 = 1.0 / (y * y)
    series = inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (1.0 / 240 - inv2 / 132))))
    return np.log(y) - 0.5 / y - series - shift


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)), by the same series as ``digamma`` with its six fractions added up to one."""
    p, y = x * (x + 5.0), x + 6.0
    shift = (2.0 * x + 5.0) * ((3.0 * p + 20.0) * p + 24.0) / (p * (p + 4.0) * (p + 6.0))
    inv = 1.0 / y
    inv2 = inv * inv
    series = inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (1.0 / 240 - inv2 / 132))))
    return y * np.exp(-0.5 * inv - series - shift)


def _block_gamma(cts: np.ndarray, beta: np.ndarray, alpha: float, max_iter: int, tol: float) -> np.ndarray:
    """Gamma (docs x K) of documents stored as rows: ``cts`` is docs x terms, ``beta`` docs x K x terms.

    A document's gamma is taken when its own change gets under ``tol``. Stopped
    documents are cut out of the arrays once they are a quarter of them.
    """
    n, k, _ = beta.shape
    g = np.full((n, k), alpha) + cts.sum(axis=1, keepdims=True) / k
    gamma, docs, active = np.empty((n, k)), np.arange(n), np.ones(n, bool)
    for _ in range(max_iter):
        # The update doesn't depend on the scale of theta, so it isn't normalized.
        theta = _exp_digamma(g)
        phinorm = np.matmul(theta[:, None, :], beta)[:, 0] + 1e-100
        new = alpha + theta * np.matmul(beta, (cts / phinorm)[:, :, None])[:, :, 0]
        stopped = active & (np.abs(new - g).mean(axis=1) < tol)
        g = new
        if stopped.any():
            gamma[docs[stopped]] = g[stopped]
            active &= ~stopped
            keep = np.flatnonzero(active)
            if not len(keep):
                return gamma
            if len(keep) <= 0.75 * len(active):
                docs, active, g, cts, beta = (a[keep] for a in (docs, active, g, cts, beta))
    gamma[docs[active]] = g[active]
    return gamma


def _estep(doc_index: np.ndarray, n_docs: int, cts: np.ndarray, exp_elog_beta: np.ndarray, alpha: float,
           max_iter: int = 100, tol: float = 1e-3, block_cells: int = 1 << 14) -> tuple[np.ndarray, np.ndarray]:
    """Variational E-step for many documents at once.

    ``doc_index`` maps each document-term entry to its document, in ascending order, and
    ``exp_elog_beta`` holds exp(E[log beta]) of the entry's term (entries x K). Each document
    stops on its own once its mean gamma change is under ``tol``. Documents of similar
    length are padded to blocks of about ``block_cells`` entries, which stay in a
    core's own cache. Returns the documents' gamma (docs x K) and each entry's share
    ``cts * exp(E[log theta]) / phinorm`` (entries x K) for the sufficient statistics.
    """
    lengths = np.bincount(doc_index, minlength=n_docs)
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")
    gamma = np.full((n_docs, exp_elog_beta.shape[1]), alpha)
    first = np.searchsorted(lengths[order], 1)
    while first < n_docs:
        window = lengths[order[first:first + block_cells]]
        fit = np.searchsorted(np.arange(1, len(window) + 1) * window, block_cells, side="right")
        docs = order[first:first + max(1, fit)]
        size, place = lengths[docs][:, None], np.arange(lengths[docs[-1]])
        entry = starts[docs][:, None] + np.minimum(place, size - 1)
        beta = np.ascontiguousarray(exp_elog_beta[entry].transpose(0, 2, 1))
        gamma[docs] = _block_gamma(np.where(place < size, cts[entry], 0.0), beta, alpha, max_iter, tol)
        first += len(docs)
    theta = _exp_digamma(gamma)[doc_index]
    phinorm = np.einsum("ek,ek->e", theta, exp_elog_beta) + 1e-100
    return gamma, (cts / phinorm)[:, None] * theta


STATS_SCHEMA = T.StructType([T.StructField("category", T.StringType()), T.StructField("term", T.StringType()),
                             T.StructField("stats", T.ArrayType(T.DoubleType()))])
GAMMA_SCHEMA = T.StructType([T.StructField("category", T.StringType()), T.StructField("source", T.StringType()),
                             T.StructField("review_id", T.LongType()), T.StructField("text_hash", T.LongType()),
                             T.StructField("gamma", T.ArrayType(T.DoubleType()))])


def _doc_starts(pdf: pd.DataFrame) -> np.ndarray:
    """True where a row starts a new document (rows arrive sorted by the document key; nulls compare equal)."""
    starts = np.zeros(len(pdf), dtype=bool)
    if len(pdf):
        starts[0] = True
    for c in DOC_KEY:
        values = pdf[c].to_numpy()
        null = pdf[c].isna().to_numpy()
        differs = (values[1:] != values[:-1]) & ~(null[1:] & null[:-1])
        starts[1:] |= differs | (null[1:] ^ null[:-1])
    return starts


def _complete_docs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup Arrow batches so no document is split across two yielded frames.

    Yields each frame with its rows' document numbers (0-based, in order).
    """
    carry = None
    for pdf in batches:
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        codes = np.cumsum(_doc_starts(pdf)) - 1
        last = codes == codes[-1]
        carry = pdf[last].reset_index(drop=True)
        if not last.all():
            yield pdf[~last].reset_index(drop=True), codes[~last]
    if carry is not None and not carry.empty:
        yield carry, np.zeros(len(carry), dtype=np.int64)


def _estep_partition(alpha: float, emit: str, k: int):
    lam_cols = [f"lam_{i}" for i in range(k)]
    sum_cols = [f"lam_sum_{i}" for i in range(k)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[pd.DataFrame] = []
        for pdf, codes in _complete_docs(batches):
            n_docs = int(codes[-1]) + 1
            lam = pdf[lam_cols].to_numpy(np.float64)
            lam_sum = pdf[sum_cols].to_numpy(np.float64)
            exp_elog_beta = np.exp(digamma(lam) - digamma(lam_sum))
            gamma, share = _estep(codes, n_docs, pdf["cnt"].to_numpy(np.float64), exp_elog_beta, alpha)
            if emit == "gamma":
                first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
                out = pdf.loc[first, DOC_KEY].reset_index(drop=True)
                out["gamma"] = list(gamma)
                yield out
            else:
                stats = pd.DataFrame(share * exp_elog_beta * pdf["weight"].to_numpy(np.float64)[:, None])
                stats["category"] = pdf["category"].to_numpy()
                stats["term"] = pdf["term"].to_numpy()
                parts.append(stats.groupby(["category", "term"], sort=False).sum())
        if emit == "stats" and parts:
            total = pd.concat(parts).groupby(level=[0, 1], sort=False).sum()
            yield pd.DataFrame({"category": total.index.get_level_values(0),
                                "term": total.index.get_level_values(1),
                                "stats": list(total.to_numpy())})

    return run


# ------------------------------------------------------------------ fitting


def _with_sums(lam: DataFrame, k: int) -> DataFrame:
    """Lambda as one column per topic, with each category's per-topic total (needed for E[log beta])."""
    totals = lam.groupBy("category").agg(*[F.sum(F.col("lam")[i]).alias(f"lam_sum_{i}") for i in range(k)])
    return lam.select("category", "term", *[F.col("lam")[i].alias(f"lam_{i}") for i in range(k)]).join(
        totals, "category")


def initial_lambda(vocab: DataFrame, k: int, seed: int) -> DataFrame:
    """Deterministic start: every (category, term, topic) draws from [0.5, 1.5) by a seeded hash."""
    lam = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.lit(0.5) + F.pmod(
        F.xxhash64(F.lit(seed), F.col("category"), F.col("term"), i), F.lit(1_000_003)).cast("double") / 1_000_003)
    return vocab.select("category", "term", lam.alias("lam"))


@dataclass
class CorpusSize:
    """Sizes measured from the stored vocabulary, before the corpus is built."""

    terms: int        # vocabulary rows (one lambda row each)
    chars: int        # characters of the vocabulary's category and term strings
    max_entries: int  # upper bound on document-term rows: the sum of document frequencies

    def lambda_bytes(self, k: int) -> int:
        """Estimated size of the topic-term table: k values and k totals per row, keys, row overhead."""
        return self.terms * (16 * k + 64) + self.chars

    def partitions(self, rows_per_task: int, minimum: int) -> int:
        """E-step tasks: sized by rows, since the per-row work (the inner loop) dominates, not bytes."""
        return max(minimum, -(-self.max_entries // rows_per_task), 1)


def corpus_size(vocab: DataFrame) -> CorpusSize:
    row = vocab.agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("term") + F.length("category")).alias("chars"),
                    F.sum("doc_freq").alias("entries")).first()
    return CorpusSize(int(row["n"] or 0), int(row["chars"] or 0), int(row["entries"] or 0))


def fit_lda(terms: DataFrame, vocab: DataFrame, work_dir: str, k: int = 5, max_iter: int = 20, seed: int = 42,
            alpha: float | None = None, eta: float | None = None, partitions: int | None = None) -> DataFrame:
    """Fit ``k`` topics per category; returns ``(category, term, lam)`` with ``lam`` the topic-term parameters.

    ``terms`` are document-term rows (``doc_terms``). ``partitions`` sets the
    E-step tasks. Priors default to 1/k.
    """
    spark = terms.sparkSession
    alpha = 1.0 / k if alpha is None else alpha
    eta = 1.0 / k if eta is None else eta
    path = f"{work_dir}/lambda_0"
    initial_lambda(vocab, k, seed).write.mode("overwrite").parquet(path)
    lam = spark.read.parquet(path)
    for it in range(1, max_iter + 1):
        stats = estep(terms, lam, alpha, "stats", k, partitions)
        new = stats.groupBy("category", "term").agg(
            *[F.sum(F.col("stats")[i]).alias(f"_t{i}") for i in range(k)])
        new = new.select("category", "term", F.array(*[F.lit(eta) + F.col(f"_t{i}") for i in range(k)]).alias("lam"))
        lam_all = vocab.select("category", "term").join(new, ["category", "term"], "left").select(
            "category", "term", F.coalesce("lam", F.array_repeat(F.lit(eta), k)).alias("lam"))
        path = f"{work_dir}/lambda_{it}"
        lam_all.write.mode("overwrite").parquet(path)
        lam = spark.read.parquet(path)
    return lam


def estep(terms: DataFrame, lam: DataFrame, alpha: float, emit: str, k: int, partitions: int | None = None) -> DataFrame:
    """Run the E-step over document-term rows and emit ``stats`` or per-document ``gamma``.

    Lambda and the corpus are joined on the term, and the result is regrouped by document.
    """
    joined = terms.join(_with_sums(lam, k), ["category", "term"])
    by_doc = joined.repartition(partitions, *DOC_KEY) if partitions else joined.repartition(*DOC_KEY)
    schema = STATS_SCHEMA if emit == "stats" else GAMMA_SCHEMA
    cols = DOC_KEY + ["weight", "term", "cnt"] + [f"lam_{i}" for i in range(k)] + [f"lam_sum_{i}" for i in range(k)]
    return by_doc.sortWithinPartitions(*DOC_KEY).select(*cols).mapInPandas(_estep_partition(alpha, emit, k), schema)


# ------------------------------------------------------------------ fitting in place


def numbered_vocabulary(vocab: DataFrame, k: int, seed: int) -> DataFrame:
    """The vocabulary with its first ``lam``, and terms and categories numbered from 0.

    One task sorts it, so it has to be small enough to broadcast.
    """
    return initial_lambda(vocab, k, seed).withColumns({
        "term_id": F.row_number().over(Window.orderBy("category", "term")) - 1,
        "category_id": F.dense_rank().over(Window.orderBy("category")) - 1})


NUMBERED_SCHEMA = T.StructType([*GAMMA_SCHEMA.fields[:-1], T.StructField("weight", T.DoubleType()),
                                T.StructField("term_ids", T.ArrayType(T.IntegerType())),
                                T.StructField("counts", T.ArrayType(T.DoubleType()))])


def _pairs(categories: pa.Array, words: pa.Array, category: pa.Array, word: pa.Array) -> np.ndarray:
    """One number for each pair of a category and a word, -1 where one of them isn't among those given."""
    c, w = (pc.fill_null(pc.index_in(v, value_set=known), -1).to_numpy().astype(np.int64)
            for v, known in ((category, categories), (word, words)))
    return np.where((c < 0) | (w < 0), -1, c * len(words) + w)


def numbered_documents(docs: DataFrame, numbered: DataFrame) -> DataFrame:
    """One row per document with a term of the vocabulary: its key, ``weight``, ``term_ids`` and their ``counts``.

    The vocabulary is broadcast, so terms are looked up where the documents lie.
    """
    vocab = numbered.select("category", "term", "term_id").toArrow().combine_chunks()
    category, term = (vocab[c].combine_chunks() for c in ("category", "term"))
    categories, words = category.unique(), term.unique()
    pairs = _pairs(categories, words, category, term)
    order = np.argsort(pairs)
    shared = docs.sparkSession.sparkContext.broadcast((categories, words, pairs[order], vocab["term_id"].to_numpy()[order]))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        categories, words, known, ids = shared.value
        for batch in batches:
            doc, terms = _listed(batch.column("terms"))
            found = _pairs(categories, words, batch.column("category").take(pa.array(doc)), terms)
            place = np.minimum(np.searchsorted(known, found), len(known) - 1)
            held = known[place] == found if len(known) else np.zeros(len(found), bool)
            entries, counts = np.unique(doc[held] * len(known) + ids[place[held]], return_counts=True)
            doc, term_ids = np.divmod(entries, max(len(known), 1))
            rows, starts = np.unique(doc, return_index=True)
            ends = pa.array(np.append(starts, len(doc)), pa.int32())
            kept = batch.select([*DOC_KEY, "weight"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.ListArray.from_arrays(ends, pa.array(term_ids, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.float64()))], NUMBERED_SCHEMA.names)

    return docs.select(*DOC_KEY, F.col("weight").cast("double").alias("weight"), "terms").mapInArrow(number, NUMBERED_SCHEMA)


class TopicModel:
    """Topic-term parameters of all categories as one array: a row for each numbered term, a column for each topic."""

    def __init__(self, numbered: DataFrame, k: int, alpha: float | None = None, eta: float | None = None):
        self.spark, self.numbered, self.k = numbered.sparkSession, numbered, k
        self.alpha, self.eta = 1.0 / k if alpha is None else alpha, 1.0 / k if eta is None else eta
        start = numbered.select("term_id", "category_id", F.slice("lam", 1, k).alias("lam")).toArrow().sort_by("term_id")
        self.category = start["category_id"].to_numpy()
        self.lam = start["lam"].combine_chunks().flatten().to_numpy().reshape(-1, k)

    def _shared_beta(self):
        """exp(E[log beta]) of every term, sent to each worker once."""
        totals = np.stack([np.bincount(self.category, weights=column) for column in self.lam.T], axis=1)
        return self.spark.sparkContext.broadcast(np.exp(digamma(self.lam) - digamma(totals)[self.category]))

    def step(self, corpus: DataFrame) -> None:
        """One iteration over the numbered documents.

        Terms are numbered category by category. So where the documents lie in order of
        their categories, a batch's sums cover a short range of terms, and few tasks share a term.
        """
        beta, alpha, names = self._shared_beta(), self.alpha, [f"topic_{i}" for i in range(self.k)]

        def stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(beta.value.shape)
            for batch in batches:
                docs, ids, counts = _flat(batch)
                own = beta.value[ids]
                share = _estep(docs, batch.num_rows, counts, own, alpha)[1]
                share *= own * batch.column("weight").to_numpy()[docs][:, None]
                low = ids.min(initial=len(sums))
                for topic, column in enumerate(share.T):
                    found = np.bincount(ids - low, weights=column)
                    sums[low:low + len(found), topic] += found
            found = np.flatnonzero(sums.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(c) for c in sums[found].T)], ["term_id", *names])

        found = corpus.select("weight", "term_ids", "counts").mapInArrow(
            stats, "term_id long, " + ", ".join(f"{n} double" for n in names)).groupBy("term_id").agg(
            *(F.sum(n).alias(n) for n in names)).toArrow()
        self.lam = np.full(self.lam.shape, self.eta)
        self.lam[found["term_id"].to_numpy()] += np.stack([found[n].to_numpy() for n in names], axis=1)
        beta.destroy()

    def table(self) -> DataFrame:
        """``(category, term, lam)``, as ``fit_lda`` gives it."""
        lam = pa.table({"term_id": pa.array(np.arange(len(self.lam)), pa.int32()), "lam": pa.array(list(self.lam), pa.list_(pa.float64()))})
        return self.numbered.drop("lam").join(self.spark.createDataFrame(lam), "term_id").select("category", "term", "lam")

    def gammas(self, corpus: DataFrame) -> DataFrame:
        """The topic parameters of every numbered document."""
        beta, alpha = self._shared_beta(), self.alpha

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                docs, ids, counts = _flat(batch)
                gamma = _estep(docs, batch.num_rows, counts, beta.value[ids], alpha)[0]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in DOC_KEY), pa.array(list(gamma), pa.list_(pa.float64()))], [*DOC_KEY, "gamma"])

        return corpus.select(*DOC_KEY, "term_ids", "counts").mapInArrow(run, GAMMA_SCHEMA)


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each document-term entry in a batch: its document's place, its term and its count."""
    lengths = pc.list_value_length(batch.column("term_ids")).to_numpy()
    return (np.repeat(np.arange(batch.num_rows), lengths), batch.column("term_ids").flatten().to_numpy(),
            batch.column("counts").flatten().to_numpy())


# ------------------------------------------------------------------ results


def topic_weights(lam: DataFrame) -> DataFrame:
    """``(category, topic, term, weight)``: each topic's term distribution (lambda normalized per topic).

    Totals are an aggregate (partial sums before the shuffle) joined back, so
    a category with a huge vocabulary is never gathered into one task.
    """
    rows = lam.select("category", "term", F.posexplode("lam").alias("topic", "value"))
    totals = rows.groupBy("category", "topic").agg(F.sum("value").alias("_total"))
    return rows.join(totals, ["category", "topic"]).select(
        "category", F.col("topic").cast("int").alias("topic"), "term", (F.col("value") / F.col("_total")).alias("weight"))


def topic_keywords(weights: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` heaviest terms of each topic, heaviest first (ties by term), joined by ', '."""
    top = top_n_per_group(weights, ["category", "topic"], [F.desc("weight"), F.asc("term")], n, "_r",
                          salt=["term"])
    grouped = top.groupBy("category", "topic").agg(F.sort_array(F.collect_list(F.struct("_r", "term"))).alias("_t"))
    return grouped.select("category", "topic", F.array_join(F.transform("_t", lambda x: x["term"]), ", ").alias(
        "keywords"))


def join_on_document(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the document key with nulls matching nulls (a review may lack an id or source).

    Keeps ``left``'s key columns; Catalyst still plans it as an equi-join.
    """
    renamed = right.select(*[F.col(c).alias(f"_doc_{c}") if c in DOC_KEY else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"_doc_{c}"]) for c in DOC_KEY]
    return left.join(renamed, cond, how).drop(*[f"_doc_{c}" for c in DOC_KEY])


def assign_topics(gammas: DataFrame) -> DataFrame:
    """Most likely topic (0-based) and its probability per document."""
    theta = F.transform("gamma", lambda g: g / F.aggregate("gamma", F.lit(0.0), lambda a, b: a + b))
    best = F.array_max(theta)
    return gammas.select(*DOC_KEY, (F.array_position(theta, best) - 1).cast("int").alias("lda_topic"),
                         best.alias("lda_topic_confidence"))


def topic_coherence(docs: DataFrame, keywords: DataFrame) -> DataFrame:
    """``keywords`` with ``coherence``, the share of its category's documents that hold a pair of keywords, mean over all pairs.

    ``keywords`` has ``category``, ``topic_key`` and ``keywords``, a list. A document
    that holds b of a topic's keywords holds b (b - 1) / 2 pairs, so counting b is
    enough, and no term meets another in a join.
    """
    listed = keywords.select("category", "topic_key", F.explode("keywords").alias("term"))
    held = docs.select(*DOC_KEY, "weight", F.explode(F.array_distinct("terms")).alias("term")).join(
        listed, ["category", "term"]).groupBy(*DOC_KEY, "weight", "topic_key").agg(F.count(F.lit(1)).alias("b"))
    pairs = held.groupBy("category", "topic_key").agg(F.sum(F.col("weight") * F.col("b") * (F.col("b") - 1) / 2).alias("pairs"))
    sizes = docs.groupBy("category").agg(F.max("n_docs").alias("n_docs"))
    n = F.size("keywords")
    return keywords.join(sizes, "category").join(pairs, ["category", "topic_key"], "left").withColumn(
        "coherence", F.coalesce("pairs", F.lit(0.0)) / (n * (n - 1) / 2) / F.col("n_docs")).drop("pairs")
