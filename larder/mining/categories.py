"""Imputation of missing item categories from names, brands and attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, log, log1p

from larder.operators.lookup import Lookup
from larder.session import materialize

# Pseudo-count, in items, that smooths each feature's category distribution towards the prior.
SMOOTHING = 10

# Item features: brand, VAT rate, bucketed weight and price, and product name tokens.
_FEATURES_SQL = r"""
    array_distinct(array_compact(concat(
        array(
            'brand=' || brand_name,
            'vat=' || vat_rate,
            'weight=' || floor(2 * log2(weight_in_grams)),
            'price=' || floor(2 * log2(product_base_price))
        ),
        regexp_extract_all(lower(coalesce(product_name, '')), r'\p{L}+', 0)
    )))"""


def predict_categories(current_items: DataFrame, held_out: Column) -> DataFrame:
    """Predict categories for uncategorised items, and for `held_out` items to evaluate the model.

    Uses naive Bayes over counts per feature and category. The model stays a DataFrame, so it scales
    with the catalogue's vocabulary. An item with only unseen features falls back to the most
    frequent category.
    """
    items = materialize(
        current_items.select(
            "item_key",
            "item_category",
            expr(_FEATURES_SQL).alias("traits"),
            (held_out | isnull("item_category")).alias("asked"),
        )
    )
    training = items.filter("NOT asked").selectExpr(
        "item_category AS category", "traits"
    )
    to_predict = items.filter("asked")
    category_counts = training.groupBy("category").agg(expr("count(*) AS size"))
    summary = category_counts.selectExpr(
        "sum(size)", "min_by(category, (-size, category))"
    )
    num_examples, majority_category = summary.first()

    # Smoothing towards the prior gives unseen feature-category pairs zero weight, so omit them.
    prior = col("size") / (num_examples or 1)
    training_features = training.selectExpr("category", "explode(traits) AS trait")
    feature_counts = Lookup(category_counts, "category").joined_to_derived(
        training_features.groupBy("category", "trait").count()
    )
    model = feature_counts.select(
        "category",
        "trait",
        log(prior).alias("log_prior"),
        log1p(col("count") / (SMOOTHING * prior)).alias("evidence"),
    )
    predictions = (
        Lookup(model, "trait")
        .joined_to(to_predict.selectExpr("item_key", "explode(traits) AS trait"))
        .groupBy("item_key", "category")
        .agg(expr("round(max(log_prior) + sum(evidence), 9) AS score"))
        .groupBy("item_key")
        .agg(expr("min_by(category, (-score, category)) AS likeliest"))
    )
    predicted_category = coalesce("likeliest", lit(majority_category)).alias(
        "predicted_category"
    )
    return to_predict.join(predictions, "item_key", "left").select(
        "item_key", "item_category", predicted_category
    )
