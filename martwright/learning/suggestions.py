"""Recommend products that a customer has not purchased yet.

Customers are modelled as a mixture of multinomials: a few latent clusters, each with its own product weights, fitted
by expectation maximisation (EM). Each iteration uses all purchases but computes no product or customer
pairs, so the cost scales linearly with the number of purchases.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.analytics.sales import read_purchases
from martwright.operators.dedup import drop_null_keys
from martwright.operators.joins import skew_join
from martwright.operators.ranking import top_per_group
from martwright.operators.sequences import explode_count, number_rows
from martwright.sources.scratch import materialize

_TASTES, _ROUNDS = range(16), 8
# Cap each customer's total weight at this many products, so heavy buyers such as resellers do not dominate.
_FULL_WEIGHT_PRODUCTS = 50


def _compute_cluster_memberships(
    customers: DataFrame, likelihoods: list[Column]
) -> DataFrame:
    """Return each customer's product count, most likely cluster (`taste`) and membership weight per cluster."""
    scored = customers.select(
        "customer_id",
        "owns",
        F.array(*likelihoods).alias("odds"),
        sum(likelihoods).alias("all_odds"),
    )
    scale = F.least(F.lit(1), _FULL_WEIGHT_PRODUCTS / F.col("owns")) / F.col("all_odds")
    best_cluster = F.array_position("odds", F.array_max("odds")) - 1
    weights = ((F.col("odds")[k] * scale).alias(f"member_{k}") for k in _TASTES)
    return materialize(
        scored.select("customer_id", "owns", best_cluster.alias("taste"), *weights)
    )


def _compute_product_weights(interactions: DataFrame) -> tuple[DataFrame, list[float]]:
    """Return each product's weight per cluster and the total weight of each cluster.

    To avoid zero probabilities, each cluster is smoothed with a popularity prior weighted like an average cluster.
    """
    sums = [F.sum(f"member_{k}").alias(f"liking_{k}") for k in _TASTES]
    products = materialize(
        interactions.groupBy("product_id").agg(F.count("*").alias("buyers"), *sums)
    )
    num_purchases, *totals = (
        total or 0 for total in products.drop("product_id").groupBy().sum().first()
    )
    prior = sum(totals) / len(totals)
    popularity = F.col("buyers") * (prior / max(num_purchases, 1))
    smoothed = {f"liking_{k}": F.col(f"liking_{k}") + popularity for k in _TASTES}
    return products.withColumns(smoothed), [total + prior for total in totals]


def _fit(interactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit customer memberships and product weights with EM, initialising clusters from a hash of the customer ID."""
    initial_cluster = F.pmod(F.xxhash64("customer_id"), F.lit(len(_TASTES)))
    customers = interactions.groupBy("customer_id").agg(F.count("*").alias("owns"))
    memberships = _compute_cluster_memberships(
        customers, [(initial_cluster == k).cast("double") for k in _TASTES]
    )
    for _ in range(_ROUNDS):
        product_weights, totals = _compute_product_weights(
            skew_join(interactions, memberships, ["customer_id"])
        )
        # Exclude each customer's own contribution from the product weights, or they would never change cluster.
        log_likelihoods = [
            f"sum(ln((liking_{k} - member_{k}) / {totals[k]!r}D)) AS fit_{k}"
            for k in _TASTES
        ]
        # Join memberships last, so they are not shuffled per purchase and each customer is aggregated in one task.
        weighted = skew_join(interactions, product_weights, ["product_id"])
        scored = (
            skew_join(weighted, memberships, ["customer_id"])
            .groupBy("customer_id", "owns")
            .agg(*map(F.expr, log_likelihoods))
        )
        scored = scored.withColumn("best", F.greatest(*(f"fit_{k}" for k in _TASTES)))
        memberships = _compute_cluster_memberships(
            scored, [F.expr(f"exp(fit_{k} - best)") for k in _TASTES]
        )
    return memberships, product_weights


def suggestions(purchases: DataFrame, count: int) -> DataFrame:
    """Return the top `count` products in each customer's most likely cluster, excluding those already purchased.

    For a customer with n products, these are always in the cluster's top n + `count`, so only those are joined.
    """
    interactions = materialize(purchases.select("customer_id", "product_id").distinct())
    memberships, product_weights = _fit(interactions)
    scores = F.posexplode(F.array(*(F.round(f"liking_{k}", 9) for k in _TASTES))).alias(
        "taste", "liking"
    )
    ranking = number_rows(
        product_weights.select("product_id", scores),
        ["taste", F.desc("liking"), "product_id"],
        "entry",
    )

    num_products = product_weights.count()
    num_candidates = F.least(F.col("owns") + count, F.lit(num_products))
    ranks = explode_count(
        memberships.select("customer_id", "owns", "taste"), num_candidates, "rank"
    )
    candidate_keys = ranks.select(
        "customer_id", (F.col("taste") * num_products + F.col("rank")).alias("entry")
    )
    candidates = skew_join(candidate_keys, ranking, ["entry"]).join(
        interactions, ["customer_id", "product_id"], "left_anti"
    )
    return top_per_group(candidates, ["customer_id"], [F.asc("entry")], count).select(
        "customer_id", "place", "product_id"
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 1), count: int = 10
) -> DataFrame:
    """Recommend new products to each customer from purchases before a cutoff, holding out later ones for evaluation."""
    purchases = drop_null_keys(read_purchases(spark, data_dir), ["customer_id"])
    return suggestions(purchases.where(F.col("order_date") < F.lit(cutoff)), count)
