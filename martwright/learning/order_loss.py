"""Estimate how likely an order is to be cancelled or returned."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.analytics.sales import is_cancelled_or_returned, read_categorized_sales
from martwright.functions.money import or_zero
from martwright.functions.text import trim_and_lower
from martwright.operators.joins import lookup
from martwright.sources.scratch import materialize

# Pseudo-counts for smoothing category and customer loss rates towards the overall rate.
_CATEGORY_PRIOR_LINES = 200
_CUSTOMER_PRIOR_ORDERS = 20


def _excess_loss_rate(
    loss_count: Column, row_count: Column, overall_rate: float, prior_count: int
) -> Column:
    """Return the smoothed loss rate minus the overall rate, or zero if there are no observations."""
    return or_zero((loss_count - row_count * overall_rate) / (row_count + prior_count))


def _count_losses_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.sum("label").alias("losses"), F.count("label").alias("known")
    )


def _loss_rate(df: DataFrame) -> float:
    return df.agg(or_zero(F.avg("label"))).first()[0]


def _summarize_orders(sales: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate sales to one row per order. `label` is the outcome for orders before the cutoff, otherwise null."""
    lines = materialize(
        sales.select(
            "order_id",
            "customer_id",
            is_cancelled_or_returned().alias("lost"),
            F.when(
                F.col("order_date") < F.lit(cutoff),
                is_cancelled_or_returned().cast("double"),
            ).alias("label"),
            trim_and_lower("category").alias("category"),
            F.col("revenue_net").cast("double").alias("net"),
            F.col("discount_amount").cast("double").alias("discount"),
        )
    )
    category_risk = _excess_loss_rate(
        F.col("losses"), F.col("known"), _loss_rate(lines), _CATEGORY_PRIOR_LINES
    )
    return (
        lookup(lines, _count_losses_by(lines, "category"), "category")
        .groupBy("order_id", "customer_id", "lost", "label")
        .agg(
            F.count("*").alias("lines"),
            F.greatest(F.sum("net"), F.lit(0.0)).alias("net"),
            F.greatest(F.sum("discount"), F.lit(0.0)).alias("discount"),
            F.avg(category_risk).alias("category_risk"),
        )
    )


def predict_loss_probabilities(sales: DataFrame, cutoff: date) -> DataFrame:
    """Score orders dated on or after `cutoff` with a logistic regression trained on all earlier orders.

    The features are order size, value and discount, plus historical category and customer loss rates.
    Outcomes are only read through `label`, which prevents target leakage from the scored orders.
    """
    orders = materialize(_summarize_orders(sales, cutoff))
    overall_rate = _loss_rate(orders)
    label = F.col("label")
    if not 0 < overall_rate < 1:
        return orders.where(label.isNull()).select(
            "order_id", "lost", F.lit(overall_rate).alias("loss_probability")
        )

    # Leave-one-out encoding: exclude each order's outcome from its customer's loss rate to avoid target leakage.
    other_losses = F.col("losses") - or_zero(label)
    other_orders = F.col("known") - label.isNotNull().cast("int")
    features = [
        F.log("lines"),
        F.log1p("net"),
        or_zero(F.try_divide("discount", F.col("net") + F.col("discount"))),
        F.col("category_risk"),
        _excess_loss_rate(
            other_losses, other_orders, overall_rate, _CUSTOMER_PRIOR_ORDERS
        ),
    ]
    enriched = lookup(orders, _count_losses_by(orders, "customer_id"), "customer_id")
    training = enriched.where(label.isNotNull()).select(
        label, array_to_vector(F.array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(training)
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray(), strict=True)
    )
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return enriched.where(label.isNull()).select(
        "order_id", "lost", probability.alias("loss_probability")
    )


def predict_order_loss(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Predict the probability of cancellation or return for recent orders, to assess revenue at risk."""
    return predict_loss_probabilities(read_categorized_sales(spark, data_dir), cutoff)
