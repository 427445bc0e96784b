"""Forecast daily order line counts per category."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.analytics.sales import read_categories, read_purchases
from martwright.functions.money import or_zero
from martwright.operators.dedup import drop_null_keys
from martwright.operators.joins import lookup
from martwright.sources.scratch import materialize

# Half-lives, in days, of the exponential decay weights applied to all history before the cutoff.
GROWTH_HALF_LIFE = 42
LEVEL_HALF_LIFE = 28
BASELINE_DAYS = 28


def _estimate_daily_growth(history: DataFrame) -> float:
    """Estimate the daily growth rate by weighted linear regression on log weekly totals.

    The rate is clipped to one doubling or halving per `LEVEL_HALF_LIFE`, so old days cannot outweigh recent ones.
    """
    weekly = history.groupBy(F.floor(F.col("offset") / 7).alias("week")).agg(
        F.log(F.sum("lines")).alias("size")
    )
    week, log_total = F.col("week"), F.col("size")
    weight = F.pow(2.0, week * 7 / GROWTH_HALF_LIFE)

    def mean(value: Column) -> Column:
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    variance = mean(week * week) - mean(week) ** 2
    slope = F.when(
        variance > 1e-6,
        (mean(week * log_total) - mean(week) * mean(log_total)) / variance,
    )
    max_growth = np.log(2) / LEVEL_HALF_LIFE
    return float(
        np.clip(weekly.agg(or_zero(slope)).first()[0] / 7, -max_growth, max_growth)
    )


def _decayed_line_count() -> Column:
    return F.sum(F.col("lines") * F.pow(2.0, F.col("offset") / LEVEL_HALF_LIFE))


def _daily_factors(history: DataFrame, horizon: int) -> list[float]:
    """Return each forecast day's multiplier for the decayed line count, combining trend and weekly seasonality.

    Both are pooled across categories because estimates for small categories are too noisy.
    """
    growth = _estimate_daily_growth(history)
    by_weekday = history.groupBy(F.pmod("offset", F.lit(7)))
    observed, start_offset = np.zeros(7), -7
    for weekday, line_count, min_offset in by_weekday.agg(
        _decayed_line_count(), F.min("offset")
    ).collect():
        observed[weekday], start_offset = line_count, min(start_offset, min_offset)
    past_days = np.arange(start_offset, 0)
    future_days = np.arange(horizon)
    exposure = np.bincount(
        past_days % 7, np.exp(past_days * (growth + np.log(2) / LEVEL_HALF_LIFE))
    )
    return (
        (observed / exposure)[future_days % 7]
        * np.exp(future_days * growth)
        / (observed.sum() or 1)
    ).tolist()


def forecast_demand(sales: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Return actual, baseline and forecast daily demand over `horizon` days for each category seen before `cutoff`.

    The baseline is the mean of the last four weeks. The forecast uses the full history, weighted towards
    recent days. Neither uses data from on or after the cutoff.
    """
    valid_sales = drop_null_keys(sales, ["category"]).where(
        F.col("order_date") < F.lit(cutoff + timedelta(days=horizon))
    )
    offset = F.datediff("order_date", F.lit(cutoff)).alias("offset")
    demand = materialize(
        valid_sales.groupBy("category", offset).agg(F.count("*").alias("lines"))
    )

    history = demand.where(F.col("offset") < 0)
    factors = F.lit(_daily_factors(history, horizon))
    baseline_total = or_zero(
        F.sum(F.when(F.col("offset") >= -BASELINE_DAYS, F.col("lines")))
    )
    levels = history.groupBy("category").agg(
        baseline_total.alias("month"), _decayed_line_count().alias("recent")
    )
    forecast_days = levels.select("*", F.posexplode(factors).alias("offset", "factor"))
    return forecast_days.join(demand, ["category", "offset"], "left").select(
        "category",
        F.date_add(F.lit(cutoff), "offset").alias("order_date"),
        or_zero(F.col("lines")).alias("actual"),
        (F.col("month") / BASELINE_DAYS).alias("baseline"),
        (F.col("recent") * F.col("factor")).alias("forecast"),
    )


def forecast_category_demand(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 3, 4),
    horizon: int = 14,
) -> DataFrame:
    """Forecast daily order lines per category from a past cutoff date, for backtesting against actuals."""
    sales = lookup(
        read_purchases(spark, data_dir), read_categories(spark, data_dir), "product_id"
    )
    return forecast_demand(sales, cutoff, horizon)
