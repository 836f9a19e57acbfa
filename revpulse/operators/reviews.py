"""Review export conforming, merging, cleaning, labelling and sampling.

All operators are ``DataFrame -> DataFrame`` functions meant for
``df.transform``. Text work uses the native Column functions of
``revpulse.functions``; no Python worker is involved.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revpulse.functions.dates import impute_date
from revpulse.functions.sentiment import exact_rating_sentiment, truncated_rating_sentiment
from revpulse.functions.text import ENGLISH_STOP_WORDS, ascii_scrub, clean_text, product_key
from revpulse.sources.storage import run_dir, write_and_reload

REVIEW_COLUMNS = ["review_id", "source", "product", "review_title", "review_text", "rating", "category",
                  "review_date", "sentiment_label"]
MERGED_COLUMNS = REVIEW_COLUMNS + ["cleaned_text"]
SHOP_SOURCE = "flipkart"
MARKET_SOURCE = "amazon"
SHOP_TEXT_COLUMNS = ["product_name", "review", "summary", "rate"]


def _null() -> Column:
    return F.lit(None).cast("string")


def conform_flipkart(shop: DataFrame) -> DataFrame:
    """Shop export columns mapped onto the shared review schema (title in ``review``, body in ``summary``)."""
    return shop.select(
        "review_id", F.lit(SHOP_SOURCE).alias("source"), F.col("product_name").alias("product"),
        F.col("review").alias("review_title"), F.col("summary").alias("review_text"),
        F.col("rate").alias("rating"), _null().alias("category"), _null().alias("review_date"),
        _null().alias("sentiment_label"),
    )


def conform_amazon(market: DataFrame) -> DataFrame:
    """Market export columns mapped onto the shared review schema, keeping its labels."""
    return market.select(
        "review_id", F.lit(MARKET_SOURCE).alias("source"), F.col("product_name").alias("product"),
        _null().alias("review_title"), F.col("user_review").alias("review_text"),
        F.col("star_rating").alias("rating"), "category", F.col("date_of_review").alias("review_date"),
        F.col("sentiment").alias("sentiment_label"),
    )


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates; a missing column is null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def scrub_shop_export(shop: DataFrame, empty_as_null: bool = False) -> DataFrame:
    """Every text cell of the shop export scrubbed to ASCII with single spaces."""
    cols = []
    for c in shop.columns:
        if c in SHOP_TEXT_COLUMNS:
            v = ascii_scrub(F.col(c))
            cols.append((F.nullif(v, F.lit("")) if empty_as_null else v).alias(c))
        else:
            cols.append(F.col(c))
    return shop.select(*cols)


def merge_reviews(shop: DataFrame, market: DataFrame,
                  stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """One cleaned review table over both exports.

    Shop cells are scrubbed to ASCII first (empty becomes null). On every row
    ``product`` is replaced by its cleaned text and ``cleaned_text`` is the
    cleaned review text, for topic work; a cell that cleans to nothing is null.
    """
    merged = union_sources(conform_flipkart(scrub_shop_export(shop, empty_as_null=True)), conform_amazon(market))
    return merged.select(
        *[clean_text(F.col("product"), stop_words).alias("product") if c == "product" else F.col(c)
          for c in REVIEW_COLUMNS],
        clean_text(F.col("review_text"), stop_words).alias("cleaned_text"),
    )


def generic_clean(shop: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Exact duplicates of the shop export removed, then every text column cleaned.

    One row per distinct (product_name, review, summary, rate), nulls equal,
    keeping the smallest review_id. Rows that become equal only after cleaning
    all stay.
    """
    distinct = shop.groupBy(*SHOP_TEXT_COLUMNS).agg(F.min("review_id").alias("review_id"))
    return distinct.select("review_id", *[clean_text(F.col(c), stop_words).alias(c) for c in SHOP_TEXT_COLUMNS])


def split_side(source: Column) -> Column:
    """'shop' when the source is the shop export (any case), else 'other'; null is 'other'."""
    return F.when(F.lower(source).eqNullSafe(SHOP_SOURCE), F.lit("shop")).otherwise(F.lit("other"))


def is_shop(source: Column) -> Column:
    return F.coalesce(F.lower(source) == SHOP_SOURCE, F.lit(False))


def label_reviews(merged: DataFrame, seed: int = 42) -> DataFrame:
    """Shop rows labelled from their star rating; missing dates filled and flagged.

    Other sources keep their label. A null or empty review date becomes a
    repeatable day in [2021-01-01, 2025-01-01) written MM/dd/yyyy, keyed by
    source and review id so reruns agree.
    """
    date_text, imputed = impute_date(F.col("review_date"), F.concat_ws("/", F.col("source"), F.col("review_id")), seed)
    label = F.when(is_shop(F.col("source")), truncated_rating_sentiment(F.col("rating"))).otherwise(
        F.col("sentiment_label"))
    return merged.select("review_id", "source", "product", "rating", "category", date_text.alias("review_date"),
                         imputed.alias("is_imputed"), label.alias("sentiment_label"))


def with_labels_and_dates(df: DataFrame, seed: int = 42) -> DataFrame:
    """``label_reviews`` applied in place: every column kept, ``is_imputed`` added."""
    date_text, imputed = impute_date(F.col("review_date"), F.concat_ws("/", F.col("source"), F.col("review_id")), seed)
    label = F.when(is_shop(F.col("source")), truncated_rating_sentiment(F.col("rating"))).otherwise(
        F.col("sentiment_label"))
    return (df.withColumn("is_imputed", imputed).withColumn("review_date", date_text)
            .withColumn("sentiment_label", label))


def api_review_feed(api_reviews: DataFrame) -> DataFrame:
    """Marketplace API reviews in the review feed shape: category from ``label``,
    sentiment from exact ratings."""
    from revpulse.functions.dates import normalize_date

    return api_reviews.select(
        F.col("row_id").alias("review_id"), "source", F.col("label").alias("category"), "review_text",
        exact_rating_sentiment(F.col("rating")).alias("sentiment"),
        normalize_date(F.col("review_date")).alias("review_date"),
    )


def market_review_feed(market: DataFrame) -> DataFrame:
    from revpulse.functions.dates import normalize_date

    return market.select(
        "review_id", F.lit(MARKET_SOURCE).alias("source"), "category", F.col("user_review").alias("review_text"),
        "sentiment", normalize_date(F.col("date_of_review")).alias("review_date"),
    )


def stratified_sample(df: DataFrame, keys: Sequence[str], ratio: Decimal | str = Decimal("0.3"), seed: int = 42,
                      bucket_rows: int = 1_000_000) -> DataFrame:
    """Exactly ``max(1, floor(ratio * n))`` rows of every group of ``n`` rows.

    Rows with a null key are dropped. Each row gets a seeded 63-bit hash of its
    content; a group keeps its rows with the smallest hashes, so a rerun keeps
    the same rows. To stay exact without sorting a hot group in one task, a
    group is cut into hash-ordered buckets of about ``bucket_rows`` rows:
    buckets that fall wholly below the cut are kept without ranking, buckets
    above it are dropped, and only the one bucket the cut runs through is
    ranked by a window. Group sizes are stored before rows join them, and the
    later steps shuffle on group and bucket, so a hot group is split throughout.
    """
    keys = list(keys)
    ratio = Decimal(str(ratio))
    cols = df.columns
    rows = df.filter(F.lit(True) if not keys else
                     F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    rows = rows.withColumn("_h", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), 1))
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *keys,
        F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(ratio))).cast("bigint").alias("_k"),
        F.ceil(F.col("_n") / F.lit(bucket_rows)).cast("bigint").alias("_s"),
    )
    sizes = write_and_reload(sizes, run_dir(df.sparkSession, "sample_sizes"))
    bucket = F.expr("least(_h div (9223372036854775807L div _s), _s - 1)")
    # As one column, the group is a new key to Spark: it shuffles again instead of keeping a group in one task.
    rows = rows.join(sizes, keys).withColumn("_b", bucket).withColumn("_g", F.struct(*keys))
    buckets = rows.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_c"), F.first("_k").alias("_k"))
    before = F.coalesce(F.sum("_c").over(Window.partitionBy("_g").orderBy("_b")
                                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    buckets = buckets.withColumn("_before", before).filter(F.col("_before") < F.col("_k")).select(
        "_g", "_b", (F.col("_before") + F.col("_c") <= F.col("_k")).alias("_full"),
        (F.col("_k") - F.col("_before")).alias("_need"),
    )
    kept = rows.drop("_k", "_s").join(buckets, ["_g", "_b"])
    full = kept.filter(F.col("_full")).select(*cols)
    rank = F.row_number().over(Window.partitionBy("_g", "_b").orderBy("_h"))
    partial = kept.filter(~F.col("_full")).withColumn("_r", rank).filter(F.col("_r") <= F.col("_need")).select(*cols)
    return full.unionByName(partial)


def attach_predictions(reviews: DataFrame, predictions: DataFrame) -> DataFrame:
    """Shop rows get ``cleaned_product`` and the prediction joined on it, replacing
    ``category``; other rows keep their category with null key and confidence.

    Predictions are stored first, so that Spark can split the join where one
    product has very many reviews.
    """
    shop = reviews.filter(is_shop(F.col("source"))).withColumn("cleaned_product", product_key(F.col("product")))
    other = reviews.filter(~is_shop(F.col("source"))).withColumn("cleaned_product", _null()).withColumn(
        "confidence", F.lit(None).cast("double"))
    preds = predictions.select(F.col("cleaned_product").alias("_key"), F.col("category").alias("_category"),
                               F.col("confidence").cast("double").alias("_confidence"))
    preds = write_and_reload(preds, run_dir(reviews.sparkSession, "product_predictions"))
    joined = shop.join(preds, F.col("cleaned_product") == F.col("_key"), "left").withColumn("category", F.col("_category")).withColumn(
        "confidence", F.col("_confidence")).drop("_key", "_category", "_confidence")
    return joined.unionByName(other.select(*joined.columns))


def distinct_products(reviews: DataFrame) -> DataFrame:
    """Distinct non-null product keys of the shop rows."""
    return (reviews.filter(is_shop(F.col("source")))
            .select(product_key(F.col("product")).alias("cleaned_product"))
            .filter(F.col("cleaned_product").isNotNull()).distinct())


def topic_input(merged: DataFrame) -> DataFrame:
    """Merged rows usable as topic documents: a category and some cleaned text."""
    return merged.filter(F.col("category").isNotNull() & F.col("cleaned_text").rlike(r"[^ ]"))


def filter_reviews(df: DataFrame, sources: Sequence[str] | None = None,
                   categories: Sequence[str] | None = None) -> DataFrame:
    """Rows whose source and category are in the given sets.

    ``None`` keeps everything for that column, nulls included; an empty set
    keeps nothing.
    """
    out = df
    if sources is not None:
        out = out.filter(F.col("source").isin(list(sources))) if sources else out.filter(F.lit(False))
    if categories is not None:
        out = out.filter(F.col("category").isin(list(categories))) if categories else out.filter(F.lit(False))
    return out

