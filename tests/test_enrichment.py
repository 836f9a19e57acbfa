"""The review chain end to end, over tables with nulls and repeated rows."""

import os

from pyspark.sql import functions as F

from revpulse.operators import reviews
from revpulse.plans.enrichment import ENRICHED_COLUMNS, enrich_reviews
from revpulse.plans.review_jobs import categorized_reviews
from revpulse.sources.tables import Tables


def test_every_review_is_kept_once_and_tagged_if_its_category_was_fitted(spark, data_root, tmp_path):
    tables = Tables(spark, os.path.join(data_root, "odd"))
    enriched = enrich_reviews(tables, str(tmp_path), sample=False)
    assert enriched.columns == ENRICHED_COLUMNS
    key = ["review_id", "source", "product", "review_text", "category", "rating"]
    categorized = categorized_reviews(tables)
    assert enriched.count() == categorized.count() and enriched.select(key).exceptAll(categorized.select(key)).isEmpty()
    labelled = spark.read.parquet(str(tmp_path / "labelled"))
    fitted = spark.read.parquet(str(tmp_path / "topics" / "vocabulary")).select("category").distinct()
    tagged = enriched.where("lda_topic is not null")
    assert tagged.count() == reviews.topic_input(labelled).join(fitted, "category").count() > 0
    assert tagged.where("lda_topic_keywords is null or topic_label is null or lda_text is null").isEmpty()
    assert enriched.where("lda_topic is null").agg(F.count("lda_text")).first()[0] == 0


def test_any_number_of_categories_can_be_candidates(spark):
    from revpulse.operators.categories import taxonomy_labels

    names = [f"c{i:05}" for i in range(1500)]
    assert taxonomy_labels(spark.createDataFrame([(n,) for n in [*names, None, "c00000"]], "category string")) == names
