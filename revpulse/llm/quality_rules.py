"""Quality rules: document statistics and robust multivariate outliers.

Five counts describe a text. Two fixed rules reject very short and very
repetitive texts. The others are judged against their own kind: within each
language and source, the minimum covariance determinant finds the centre and
spread of the tightest half of the documents, which junk can't shift, and a
document far from it in Mahalanobis distance is rejected. Where a kind has too few
documents to show its spread, they are held against a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revpulse.llm.common import let, read_documents, rows_kept, stored, with_row, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The statistics that are judged, and how far each may stray on its own: these
# tolerances are added to the estimated spread, as most documents have no symbol
# and no repeated line at all.
TOLERANCES = {"symbols": 0.03, "word_length": 0.1, "repeats": 0.075, "dup_lines": 0.3}
FIXED = 1000  # statistics are whole thousandths, so sums are exact and reruns agree
CUTOFF = 33.4  # chi-square with 4 degrees of freedom: one clean document in a million is farther out
HALF_SPREAD = 2.11  # the covariance of a normal sample over that of its tightest half, in 4 dimensions
MIN_CELL = 100
FEW = 70  # n documents, fewer than MIN_CELL, look tighter than they are: by 1 + (FEW / n)**2 in normal samples


def n_symbols(text: Column) -> Column:
    """How many characters of a text are symbols that prose rarely has."""
    bare = text
    for symbol in SYMBOLS:
        bare = F.replace(bare, F.lit(symbol), F.lit(""))
    return F.length(text) - F.length(bare)


def n_dup_lines(text: Column) -> Column:
    """How many lines with a word repeat an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    return let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own)))


def n_repeat_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that the text has at least twice, the first one included.

    Windows are compared by 64-bit hashes. Texts whose windows all differ are
    told by one pass; only the others sort theirs.
    """
    windows = F.transform(F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0))),
                          lambda word, i: F.xxhash64(word, F.get(tokens, i + 1), F.get(tokens, i + 2)))

    def covered(own: Column) -> Column:
        in_order = F.sort_array(F.transform(own, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(in_order, lambda s: F.filter(s, lambda x, j: (
            (F.get(s, j - 1)["h"] == x["h"]) | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False)))))
        places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        steps = let(places, lambda p: F.transform(p, lambda x, k: F.least(
            F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return F.when(F.size(tokens) < 4, 0).otherwise(
        let(windows, lambda own: F.when(F.size(F.array_distinct(own)) == F.size(own), 0).otherwise(covered(own))))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``row, doc_id, lang, source`` and the five counts of each whole text; null counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (with_row(docs).select("row", "doc_id", "lang", "source", text.alias("text"), words(text).alias("tokens"))
            .select("row", "doc_id", "lang", "source", *(c.cast("long").alias(name) for name, c in {
                "n_words": F.size("tokens"),
                "word_chars": F.length(F.array_join("tokens", "")),
                "n_symbols": n_symbols(F.col("text")),
                "n_dup_lines": n_dup_lines(F.col("text")),
                "n_repeat_words": n_repeat_words(F.col("tokens")),
            }.items())))


def _vector(stats: DataFrame) -> DataFrame:
    """Add the transformed statistics, in thousandths."""
    n = F.greatest("n_words", F.lit(1))
    values = {
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        "word_length": F.log(F.greatest("word_chars", F.lit(1)) / n),
        "repeats": F.col("n_repeat_words") / n,
        "dup_lines": F.log1p("n_dup_lines"),
    }
    return stats.withColumns({k: F.round(v * FIXED).cast("long") for k, v in values.items()})


def _distance(rows: DataFrame) -> DataFrame:
    """Add ``distance``: squared Mahalanobis distance, by the centre ``m_*`` and Cholesky factor ``l_*_*`` of the row."""
    names = list(TOLERANCES)
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"y_{b}")
        rows = rows.withColumn(f"y_{a}", rest / F.col(f"l_{a}_{a}"))
    return rows.withColumn("distance", sum(F.col(f"y_{a}") * F.col(f"y_{a}") for a in names)).drop(
        *(f"y_{a}" for a in names))


def _estimate(sums: DataFrame) -> DataFrame:
    """Per cell, the centre and the Cholesky factor of the covariance, from counts and sums of products of its half."""
    names = list(TOLERANCES)
    few = F.when(F.col("all") < MIN_CELL, 1 + (FEW / F.col("all")) ** 2).otherwise(1.0)
    out = sums.select("cell", "n", (HALF_SPREAD * few).alias("spread"), *(F.col(f"s_{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1]),
                      *((F.col(f"s_{a}") / F.col("n")).alias(f"m_{a}") for a in names))
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            value = F.col("spread") * (F.col(f"s_{a}_{b}") / F.col("n") - F.col(f"m_{a}") * F.col(f"m_{b}"))
            if a == b:
                value = F.greatest(value, F.lit(0.0)) + (TOLERANCES[a] * FIXED) ** 2
            for c in names[:j]:
                value = value - F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}")
            out = out.withColumn(f"l_{a}_{b}", F.sqrt(value) if a == b else value / F.col(f"l_{b}_{b}"))
    return out.select("cell", *(f"m_{a}" for a in names),
                      *(f"l_{a}_{b}" for i, a in enumerate(names) for b in names[: i + 1]))


def tightest_half(vectors: DataFrame, max_steps: int = 20) -> DataFrame:
    """Per ``cell``, centre and spread of the half of its rows with the least covariance determinant.

    Starts from the medians. Each step keeps the half of the rows nearest to the
    last estimate and estimates anew from them, which never raises the
    determinant, until nothing changes. A step reads the vectors once: rows are
    summed by cell and distance, and the half is found among those sums.
    """
    names = list(TOLERANCES)
    last = stored(vectors.groupBy("cell").agg(
        *(F.median(a).alias(f"m_{a}") for a in names),
        *(F.lit(float(TOLERANCES[a] * FIXED) if a == b else 0.0).alias(f"l_{a}_{b}")
          for i, a in enumerate(names) for b in names[: i + 1])), "outlier_centres")
    upto = Window.partitionBy("cell").orderBy("ring")
    products = {f"s_{a}_{b}": F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[: i + 1]}
    for _ in range(max_steps):
        rings = _distance(vectors.join(last, "cell")).withColumn(
            "ring", F.round(F.log1p("distance") * FIXED)).groupBy("cell", "ring").agg(
            F.count(F.lit(1)).alias("n"), *(F.sum(a).alias(f"s_{a}") for a in names),
            *(v.alias(k) for k, v in products.items()))
        inner = (rings.withColumn("before", F.sum("n").over(upto) - F.col("n"))
                 .withColumn("all", F.sum("n").over(Window.partitionBy("cell"))).where("2 * before < all"))
        sums = inner.groupBy("cell").agg(F.sum("n").alias("n"), F.max("all").alias("all"), *(
            F.sum(c).alias(c) for c in [*(f"s_{a}" for a in names), *products]))
        now = stored(_estimate(sums), "outlier_centres")
        if now.exceptAll(last).isEmpty():
            break
        last = now
    return now


def comparison_cells(sizes: DataFrame) -> DataFrame:
    """``lang, source, cell, judged``: the cells in which the documents of each language and source count.

    ``sizes`` has a row ``lang, source, count`` for each. Documents are judged in one
    cell, the first of these with ``MIN_CELL`` documents: their source in their
    language, the small sources of the language, the language, and all documents,
    however few. They also count in the larger cells in which others are judged.
    """
    small = F.col("count") < MIN_CELL
    own = F.to_json(F.struct("lang", F.when(~small, F.col("source")).alias("source"), small.alias("pooled")))
    levels = sizes.withColumns({"own": own, "language": F.to_json(F.struct("lang")), "everything": F.lit("all")})
    for level in ("own", "language"):
        levels = levels.withColumn(f"{level}_size", F.sum("count").over(Window.partitionBy(level)))
    judged_in = F.when(F.col("own_size") >= MIN_CELL, F.col("own")).when(
        F.col("language_size") >= MIN_CELL, F.col("language")).otherwise(F.col("everything"))
    levels = stored(levels.select("lang", "source", judged_in.alias("judged_in"),
                                  F.explode(F.array("own", "language", "everything")).alias("cell")), "outlier_levels")
    used = levels.select(F.col("judged_in").alias("cell")).distinct()
    return levels.join(used, "cell", "left_semi").select(
        "lang", "source", "cell", (F.col("cell") == F.col("judged_in")).alias("judged"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Which documents do the quality rules reject?

    Returns one row per input row: ``row`` (its position key in ``docs``),
    ``doc_id``, the five counts, ``base_failed`` (under 50 words, or over half of
    the words in repeated windows) and ``kept``.

    Languages and sources are judged apart; a null is a value of its own. Sources
    with under 100 documents in a language are judged together. Where those are
    still fewer, they are judged against their whole language, and in a language
    with under 100 documents against all documents. A null or empty text has no words and is rejected. Repeated rows get
    the same verdict. An empty table gives an empty result. Other columns aren't
    read, so their names don't matter.
    """
    stats = text_statistics(docs)
    stats = stored(_vector(stats.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))), "text_statistics")
    sizes = stored(stats.where("not base_failed").groupBy("lang", "source").count(), "outlier_cells")
    cells = stored(comparison_cells(sizes), "outlier_cells")
    same = stats["lang"].eqNullSafe(cells["lang"]) & stats["source"].eqNullSafe(cells["source"])
    vectors = stored(stats.where("not base_failed").join(cells, same).select("row", "cell", "judged", *TOLERANCES),
                     "outlier_vectors")
    far = stored(_distance(vectors.where("judged").join(tightest_half(vectors), "cell")).where(F.col("distance") > CUTOFF)
                 .select("row", F.lit(True).alias("far")), "outliers")
    return stats.join(far, "row", "left").select(
        "row", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("far").isNull()).alias("kept"))


def drop_rejected(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that the quality rules reject."""
    return rows_kept(docs, judge_quality(docs).where("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the statistics the quality rules use and their verdict."""
    return judge_quality(read_documents(spark, data_dir)).drop("row")
