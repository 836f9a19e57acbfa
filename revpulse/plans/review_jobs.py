"""Review jobs: merge the exports, clean, label, sample, categorize, and report.

Each job takes a session and the folder holding the input tables. Jobs that
produce a stage output write it under the shared checkpoint folder and
return the stored table, which also cuts the plan's lineage for later stages.
"""

from __future__ import annotations

from functools import reduce
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.functions import text
from revpulse.functions.dates import impute_date, normalize_date
from revpulse.functions.sentiment import exact_rating_sentiment, truncated_rating_sentiment
from revpulse.operators import categories, metrics, models, reviews
from revpulse.sources.storage import run_dir, write_and_reload
from revpulse.sources.tables import Tables


def merged_reviews(tables: Tables) -> DataFrame:
    return reviews.merge_reviews(tables.shop_reviews, tables.market_reviews)


def labelled_reviews(tables: Tables) -> DataFrame:
    return reviews.label_reviews(merged_reviews(tables))


# ------------------------------------------------------------------ conform and merge


def conform_flipkart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop export rows in the shared review schema."""
    return reviews.conform_flipkart(Tables(spark, data_dir).shop_reviews)


def conform_amazon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market export rows in the shared review schema, labels kept."""
    return reviews.conform_amazon(Tables(spark, data_dir).market_reviews)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both conformed exports stacked by column name, duplicates kept."""
    t = Tables(spark, data_dir)
    return reviews.union_sources(reviews.conform_flipkart(t.shop_reviews), reviews.conform_amazon(t.market_reviews))


def review_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged, cleaned review table, written as a stage output and reloaded."""
    return write_and_reload(merged_reviews(Tables(spark, data_dir)), run_dir(spark, "review_merge") + "/merged")


def review_generic_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop export without exact duplicates and with every text column cleaned, written and reloaded."""
    out = reviews.generic_clean(Tables(spark, data_dir).shop_reviews)
    return write_and_reload(out, run_dir(spark, "review_generic_clean") + "/cleaned")


def review_feed_unify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market and API reviews in one feed with category, sentiment and day-first dates, written and reloaded."""
    t = Tables(spark, data_dir)
    feed = reviews.market_review_feed(t.market_reviews).unionByName(reviews.api_review_feed(t.api_reviews))
    return write_and_reload(feed, run_dir(spark, "review_feed_unify") + "/feed")


# ------------------------------------------------------------------ column rules


def ascii_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop export with every text cell scrubbed to ASCII and single spaces."""
    return reviews.scrub_shop_export(Tables(spark, data_dir).shop_reviews)


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market review text lower-cased, without punctuation and stop words."""
    m = Tables(spark, data_dir).market_reviews
    return m.select("review_id", text.clean_text(F.col("user_review")).alias("cleaned_text"))


def product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters-only key of every distinct shop product name."""
    names = Tables(spark, data_dir).shop_reviews.select("product_name").filter(
        F.col("product_name").isNotNull()).distinct()
    return names.select("product_name", text.product_key(F.col("product_name")).alias("product_key"))


def topic_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market review text reduced to topic terms."""
    m = Tables(spark, data_dir).market_reviews.filter(F.col("user_review").isNotNull())
    return m.select("review_id", text.topic_text(F.col("user_review")).alias("lda_text"))


def display_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable name of every distinct market review category."""
    cats = Tables(spark, data_dir).market_reviews.select("category").filter(F.col("category").isNotNull()).distinct()
    return cats.select("category", text.display_category(F.col("category")).alias("display"))


def keyword_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword-rule category of every distinct shop product key."""
    keys = product_key(spark, data_dir).select("product_key").distinct()
    return keys.select("product_key", text.keyword_category(F.col("product_key")).alias("category"))


def flipkart_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop review labels from truncated star ratings, 'unknown' when unusable."""
    s = Tables(spark, data_dir).shop_reviews
    return s.select("review_id", "rate", truncated_rating_sentiment(F.col("rate")).alias("sentiment_label"))


def rating_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """API review labels from exact star ratings, null otherwise."""
    a = Tables(spark, data_dir).api_reviews
    return a.select("row_id", "rating", exact_rating_sentiment(F.col("rating")).alias("sentiment"))


def impute_review_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market review dates with missing ones filled by a repeatable day and flagged."""
    m = Tables(spark, data_dir).market_reviews
    value, flag = impute_date(F.col("date_of_review"), F.col("review_id"))
    return m.select("review_id", value.alias("review_date"), flag.alias("is_imputed"))


def normalize_review_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """API review dates rewritten as dd-MM-yyyy."""
    a = Tables(spark, data_dir).api_reviews
    return a.select("row_id", "review_date", normalize_date(F.col("review_date")).alias("review_date_norm"))


def split_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged reviews tagged as shop-export rows or others."""
    m = merged_reviews(Tables(spark, data_dir))
    return m.select("review_id", "source", reviews.split_side(F.col("source")).alias("side"))


# ------------------------------------------------------------------ categories and labels


def attach_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword-rule predictions per distinct product key joined back onto every merged review."""
    m = merged_reviews(Tables(spark, data_dir))
    preds = categories.rule_predictions(reviews.distinct_products(m))
    return reviews.attach_predictions(m, preds).select(
        "review_id", "source", "product", "cleaned_product", "category", "confidence")


def zero_shot_category(spark: SparkSession, data_dir: str,
                       factory: Callable[[], object] = models.keyword_zero_shot) -> DataFrame:
    """Best taxonomy label and its score for each distinct shop product key, by the injected model."""
    t = Tables(spark, data_dir)
    labels = categories.taxonomy_labels(t.taxonomy)
    products = reviews.distinct_products(merged_reviews(t))
    p = models.zero_shot(F.col("cleaned_product"), labels, factory)
    return products.select("cleaned_product", p["label"].alias("label"), F.round(p["score"], 3).alias("score"))


def categorized_reviews(tables: Tables, factory: Callable[[], object] = models.keyword_zero_shot) -> DataFrame:
    labels = categories.taxonomy_labels(tables.taxonomy)
    out = categories.categorize_products(merged_reviews(tables), labels, factory)
    return out.select("review_id", "source", "product", "cleaned_product", "category", "confidence",
                      "review_text", "rating", "review_date", "sentiment_label")


def product_categorization(spark: SparkSession, data_dir: str,
                           factory: Callable[[], object] = models.keyword_zero_shot) -> DataFrame:
    """Every merged review with a product category (rules, then the model), written and reloaded."""
    out = categorized_reviews(Tables(spark, data_dir), factory)
    return write_and_reload(out, run_dir(spark, "product_categorization") + "/categorized")


def review_labelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged reviews labelled from ratings with missing dates filled, written and reloaded."""
    return write_and_reload(labelled_reviews(Tables(spark, data_dir)), run_dir(spark, "review_labelling") + "/labelled")


def sample_reviews(merged: DataFrame, seed: int = 42) -> DataFrame:
    return reviews.stratified_sample(merged, ["product", "rating"], "0.3", seed)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed 30% of merged reviews per (product, rating), at least one per group.

    The merged table is written first so the sample reads it once per pass;
    the sample is written next to it with a before/after row report.
    """
    base = run_dir(spark, "review_sample")
    merged = write_and_reload(merged_reviews(Tables(spark, data_dir)), base + "/merged")
    sampled = write_and_reload(sample_reviews(merged), base + "/sampled")
    report = merged.select(F.lit("before").alias("stage")).unionByName(
        sampled.select(F.lit("after").alias("stage"))).groupBy("stage").agg(F.count(F.lit(1)).alias("rows"))
    report.write.mode("overwrite").parquet(base + "/report")
    return sampled


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the review enrichment stages; a stage without rows counts 0."""
    merged = write_and_reload(merged_reviews(Tables(spark, data_dir)), run_dir(spark, "stage_counts"))
    stages = {
        "merged": merged,
        "sampled": sample_reviews(merged),
        "distinct_products": reviews.distinct_products(merged),
        "topic_input": reviews.topic_input(merged),
    }
    counts = [rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")
              for stage, rows in stages.items()]
    return reduce(DataFrame.unionByName, counts)


# ------------------------------------------------------------------ dashboard metrics


def filter_reviews(spark: SparkSession, data_dir: str, sources=("amazon",), categories_=None) -> DataFrame:
    """Merged reviews of a dashboard selection (default: the market export, all categories)."""
    m = merged_reviews(Tables(spark, data_dir))
    sel = reviews.filter_reviews(m, None if sources is None else list(sources),
                                 None if categories_ is None else list(categories_))
    return sel.select("review_id", "source", "product", "category", "review_date", "sentiment_label")


def review_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total labelled reviews and their positive, negative and neutral shares."""
    return metrics.review_kpis(reviews.filter_reviews(labelled_reviews(Tables(spark, data_dir))))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled reviews per sentiment label, largest first."""
    return metrics.sentiment_distribution(labelled_reviews(Tables(spark, data_dir)))


def category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled reviews per category and sentiment label."""
    return metrics.category_sentiment(labelled_reviews(Tables(spark, data_dir)))


def weekly_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market reviews per Sunday week end and label."""
    return metrics.weekly_sentiment_counts(reviews.conform_amazon(Tables(spark, data_dir).market_reviews))


def monthly_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market reviews per month end and category."""
    return metrics.monthly_category_demand(reviews.conform_amazon(Tables(spark, data_dir).market_reviews))


def social_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social posts per category as mentions, largest first."""
    return metrics.ranked_count(Tables(spark, data_dir).social_posts, "category_label", "mentions", alias="category")


def news_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """News history rows per sentiment label."""
    return metrics.count_by(Tables(spark, data_dir).news_articles, ["sentiment_label"])


def news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """News history rows per category, largest first."""
    return metrics.ranked_count(Tables(spark, data_dir).news_articles, "category", "article_count")


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sources and categories of the merged reviews."""
    return metrics.filter_options(merged_reviews(Tables(spark, data_dir)))


def cross_source_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category mentions across merged reviews, social posts and news."""
    t = Tables(spark, data_dir)
    return metrics.cross_source_mentions(merged_reviews(t), t.social_posts, t.news_articles)


def eligible_topic_categories(spark: SparkSession, data_dir: str, min_docs: int = 20) -> DataFrame:
    """Categories with at least ``min_docs`` topic documents."""
    docs = reviews.topic_input(merged_reviews(Tables(spark, data_dir)))
    return docs.groupBy("category").agg(F.count(F.lit(1)).alias("n_docs")).filter(F.col("n_docs") >= min_docs)
