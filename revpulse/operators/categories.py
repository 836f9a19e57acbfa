"""Product categorization: keyword rules first, an injected zero-shot model for the rest.

Only distinct shop product keys are classified, and the model only sees the
keys no rule matched. The predictions (one row per distinct key) are joined
back onto every review; Catalyst and AQE pick a broadcast or a shuffle join
from the measured size of the prediction table, and AQE splits a skewed
partition when one product holds a large share of the reviews.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.functions.text import CATEGORY_KEYWORD_RULES, keyword_category
from revpulse.operators import models
from revpulse.operators.reviews import attach_predictions, distinct_products


def rule_predictions(products: DataFrame, rules=CATEGORY_KEYWORD_RULES) -> DataFrame:
    """Keyword-rule category per product key (confidence 1.0 on a hit, nulls on a miss)."""
    cat = keyword_category(F.col("cleaned_product"), rules)
    return products.select("cleaned_product", cat.alias("category"),
                           F.when(cat.isNotNull(), F.lit(1.0)).alias("confidence"))


def classify_products(products: DataFrame, labels: Sequence[str],
                      factory: Callable[[], object] = models.keyword_zero_shot,
                      rules=CATEGORY_KEYWORD_RULES) -> DataFrame:
    """Category and confidence per distinct product key.

    A rule hit wins with confidence 1.0; the other keys go to the zero-shot
    model, whose best label and score (rounded to 3 decimals) are kept.
    """
    ruled = rule_predictions(products, rules)
    hits = ruled.filter(F.col("category").isNotNull())
    misses = ruled.filter(F.col("category").isNull()).select(
        "cleaned_product", models.zero_shot(F.col("cleaned_product"), labels, factory).alias("_p"))
    scored = misses.select("cleaned_product", F.col("_p.label").alias("category"),
                           F.round(F.col("_p.score"), 3).alias("confidence"))
    return hits.unionByName(scored)


def categorize_products(merged: DataFrame, labels: Sequence[str],
                        factory: Callable[[], object] = models.keyword_zero_shot,
                        rules=CATEGORY_KEYWORD_RULES) -> DataFrame:
    """Every merged review with a category: shop products classified once, others unchanged."""
    preds = classify_products(distinct_products(merged), labels, factory, rules)
    return attach_predictions(merged, preds)


def taxonomy_labels(taxonomy: DataFrame) -> list[str]:
    """Candidate labels: the distinct category names of a taxonomy, sorted.

    Names alone are brought to the driver, to ship with the model task. The model
    compares each product with all of them, so their number is the model's affair.
    """
    rows = taxonomy.select("category").filter(F.col("category").isNotNull()).distinct()
    return [r[0] for r in rows.orderBy("category").collect()]
