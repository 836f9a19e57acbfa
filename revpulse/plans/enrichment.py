"""The review enrichment chain end to end.

merge -> sample -> categorize -> label and fill dates -> fit and tag topics.
Each stage is written under one run folder and read back by the next, so a
failure resumes from stored stage outputs and no plan carries the whole
chain's lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.operators import categories, models, reviews
from revpulse.plans.review_jobs import merged_reviews, sample_reviews
from revpulse.plans.topic_jobs import fit_category_topics, tag_rows
from revpulse.sources.storage import run_dir, write_and_reload
from revpulse.sources.tables import Tables

ENRICHED_COLUMNS = ["review_id", "source", "product", "cleaned_product", "review_title", "review_text", "rating",
                    "category", "confidence", "review_date", "is_imputed", "sentiment_label", "cleaned_text",
                    "lda_text", "lda_topic", "lda_topic_confidence", "lda_topic_keywords", "topic_label"]


def enrich_reviews(tables: Tables, out_dir: str, factory: Callable[[], object] = models.keyword_zero_shot,
                   sample: bool = True) -> DataFrame:
    """Run the whole chain and return the enriched review table as stored."""
    merged = write_and_reload(merged_reviews(tables), f"{out_dir}/merged")
    base = write_and_reload(sample_reviews(merged), f"{out_dir}/sampled") if sample else merged
    labels = categories.taxonomy_labels(tables.taxonomy)
    categorized = write_and_reload(categories.categorize_products(base, labels, factory), f"{out_dir}/categorized")
    labelled = write_and_reload(reviews.with_labels_and_dates(categorized), f"{out_dir}/labelled")
    fit = fit_category_topics(reviews.topic_input(labelled), f"{out_dir}/topics")
    enriched = tag_rows(labelled, fit, how="left")
    return write_and_reload(enriched.select(*ENRICHED_COLUMNS), f"{out_dir}/enriched")


def review_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged, sampled, categorized, labelled, date-filled and topic-tagged reviews."""
    return enrich_reviews(Tables(spark, data_dir), run_dir(spark, "review_enrichment"))


def enriched_counts(enriched: DataFrame) -> DataFrame:
    """Rows, categorized rows and topic-tagged rows of an enriched table."""
    return enriched.agg(F.count(F.lit(1)).alias("rows"), F.count("category").alias("categorized"),
                        F.count("lda_topic").alias("topic_tagged"))
