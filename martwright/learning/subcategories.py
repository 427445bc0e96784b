"""Impute missing product subcategories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import trim_and_lower, or_empty
from martwright.operators.dedup import latest_per_key
from martwright.operators.joins import lookup, skew_join
from martwright.plans.staging import latest_products
from martwright.sources.feeds import PRODUCTS
from martwright.sources.scratch import materialize

# Additive smoothing, so an unseen feature does not give a subcategory zero probability.
_SMOOTHING = 0.2


def dataset_split() -> Column:
    """Assign each product to a split: missing (no subcategory), test (a deterministic 3/16 holdout) or training."""
    is_holdout = F.sha2("product_id", 256).substr(1, 1).isin("0", "1", "2")
    return (
        F.when(or_empty("subcategory") == "", "missing")
        .when(is_holdout, "test")
        .otherwise("training")
    )


def _product_features() -> Column:
    """Build a product's feature array from its name tokens, category, brand and price band."""
    tokens = F.regexp_extract_all(
        F.lower(or_empty("product_name")), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    price_band = F.floor(F.log2(F.coalesce("list_price", "cost_price"))).cast("string")
    attributes = {
        "category": trim_and_lower("category"),
        "brand": trim_and_lower("brand"),
        "price": price_band,
    }
    attribute_features = [
        F.concat(F.lit(f"{name}="), value) for name, value in attributes.items()
    ]
    return F.array_union(tokens, F.array_compact(F.array(*attribute_features)))


def predict_subcategories(products: DataFrame) -> DataFrame:
    """Predict subcategories for the missing and test splits with naive Bayes fitted on the training split.

    The model is a DataFrame of counts per feature and subcategory, so both can have high cardinality. Products with
    no known features fall back to the most common subcategory.
    """
    products = materialize(
        products.select(
            "product_id",
            dataset_split().alias("role"),
            "subcategory",
            _product_features().alias("clues"),
        )
    )
    is_training = F.col("role") == "training"
    training = products.where(is_training).withColumnRenamed("subcategory", "predicted")
    feature_counts = materialize(
        training.select("predicted", F.explode("clues").alias("clue"))
        .groupBy("clue", "predicted")
        .count()
    )
    class_stats = training.groupBy("predicted").agg(
        F.count("*").alias("members"), F.sum(F.size("clues")).alias("all_clues")
    )
    vocab_size = feature_counts.select("clue").distinct().count()
    majority_class = class_stats.agg(
        F.max(F.struct("members", "predicted"))["predicted"]
    ).first()[0]

    to_predict = products.where(~is_training)
    features = to_predict.select(
        "product_id", F.size("clues").alias("size"), F.explode("clues").alias("clue")
    )
    feature_scores = (
        skew_join(features, feature_counts, ["clue"])
        .groupBy("product_id", "size", "predicted")
        .agg(F.sum(F.log1p(F.col("count") / _SMOOTHING)).alias("evidence"))
    )
    score = (
        F.log("members")
        + F.col("evidence")
        - F.col("size") * F.log(F.col("all_clues") + _SMOOTHING * vocab_size)
    )
    scored = lookup(feature_scores, class_stats, "predicted").select(
        "product_id", score.alias("score"), "predicted"
    )
    predictions = latest_per_key(scored, ["product_id"], ["score"]).drop("score")
    return lookup(
        to_predict.drop("clues"),
        predictions,
        "product_id",
        {"predicted": majority_class},
    )


def impute_product_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product subcategories, including predictions on a holdout set to measure accuracy."""
    return predict_subcategories(latest_products(PRODUCTS.read(spark, data_dir)))
