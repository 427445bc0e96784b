"""Models are evaluated on held-out data, which must not leak into training."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.analytics.sales import read_categorized_sales
from martwright.crosscheck import build_duckdb_sql
from martwright.learning.demand import forecast_demand, forecast_category_demand
from martwright.learning.order_loss import (
    predict_loss_probabilities,
    predict_order_loss,
)
from martwright.learning.segments import MEASURES, segment_customers
from martwright.learning.subcategories import (
    impute_product_subcategory,
    predict_subcategories,
    dataset_split,
)
from martwright.learning.suggestions import recommend_products
from martwright.plans.staging import latest_products
from martwright.queries import TOPICS
from martwright.sources.feeds import PRODUCTS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    line,
    order,
    product,
    collect_rows,
)

MARCH = date(2024, 3, 1)
FORECAST_START = date(2024, 3, 4)


@pytest.fixture(scope="module")
def supplied(data_root):
    return f"{data_root}/sf0.01"


def query_exact_result(data_dir, query_name, statement):
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH result AS ({build_duckdb_sql(query_name)}) {statement}")
        .fetchall()
    )


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(spark, supplied):
    segments_df = segment_customers(spark, supplied)
    expected = query_exact_result(
        supplied,
        "customer_rfm_scores",
        f"SELECT customer_id, {', '.join(MEASURES)} FROM result",
    )
    assert_same_rows(collect_rows(segments_df.drop("segment")), expected)

    rows = np.array(collect_rows(segments_df, "segment", *MEASURES), dtype=float)
    labels, features = rows[:, 0].astype(int), np.log1p(rows[:, 1:].clip(min=0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.37 * (features**2).sum()


def test_loss_scores_meet_holdout_auc_threshold_and_are_calibrated(spark, supplied):
    scores = predict_order_loss(spark, supplied).toPandas()
    is_lost_expr = "(order_status IN ('CANCELLED', 'RETURNED')) IS TRUE"
    expected = query_exact_result(
        supplied,
        "sales_detail",
        f"SELECT DISTINCT order_id, {is_lost_expr} FROM result WHERE order_date >= '{MARCH}'",
    )
    assert_same_rows(list(zip(scores.order_id, scores.lost, strict=True)), expected)
    positives = scores.lost.sum()
    negatives = (~scores.lost).sum()
    rank_sum = scores.loss_probability.rank()[scores.lost].sum()
    auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    assert auc >= 0.65
    assert scores.loss_probability.mean() == pytest.approx(scores.lost.mean(), abs=0.04)


def test_loss_scores_have_no_label_leakage(spark, hostile_dir):
    sales_df = read_categorized_sales(spark, hostile_dir)
    masked_status = F.when(F.col("order_date") >= F.lit(MARCH), "RETURNED").otherwise(
        F.col("order_status")
    )
    scores = collect_rows(predict_loss_probabilities(sales_df, MARCH).drop("lost"))
    assert scores and all(0 <= probability <= 1 for _, probability in scores)
    assert_same_rows(
        collect_rows(
            predict_loss_probabilities(
                sales_df.withColumn("order_status", masked_status), MARCH
            ).drop("lost")
        ),
        scores,
    )


def test_forecast_outperforms_baseline(spark, supplied):
    counts = query_exact_result(
        supplied,
        "sales_detail",
        "SELECT category, order_date, count(*) FROM result GROUP BY ALL",
    )
    demand = {
        (category, (day - FORECAST_START).days): line_count
        for category, day, line_count in counts
        if category is not None
    }
    training_categories = {category for category, offset in demand if offset < 0}
    result = collect_rows(forecast_category_demand(spark, supplied))
    assert_same_rows(
        [
            (category, (day - FORECAST_START).days, actual, baseline)
            for category, day, actual, baseline, _ in result
        ],
        [
            (
                category,
                offset,
                demand.get((category, offset), 0),
                sum(demand.get((category, -n), 0) for n in range(1, 29)) / 28,
            )
            for category in training_categories
            for offset in range(14)
        ],
    )
    errors = np.array(
        [
            (abs(baseline - actual), abs(forecast - actual))
            for *_, actual, baseline, forecast in result
        ]
    )
    assert errors[:, 1].sum() < errors[:, 0].sum()


def test_forecast_has_no_leakage_from_forecast_horizon(spark, hostile_dir):
    sales_df = read_categorized_sales(spark, hostile_dir)
    with_holdout, without_holdout = (
        collect_rows(forecast_demand(df, FORECAST_START, 14).drop("actual"))
        for df in (
            sales_df,
            sales_df.where(F.col("order_date") < F.lit(FORECAST_START)),
        )
    )
    assert with_holdout and all(
        0 <= forecast < float("inf") for *_, forecast in with_holdout
    )
    assert_same_rows(with_holdout, without_holdout)


def test_forecast_trains_on_full_history(spark):
    sales_df = spark.createDataFrame(
        [("old", date(2023, 4, 3)), ("new", MARCH)], "category string, order_date date"
    )
    forecast = dict(
        collect_rows(
            forecast_demand(sales_df, FORECAST_START, 14)
            .groupBy("category")
            .sum("forecast")
        )
    )
    assert 0 < forecast["old"] < forecast["new"]


def get_validated_suggestions(spark, data_dir):
    """Validate the recommendations and return them with training and holdout purchases, each keyed by customer."""
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    statement = "SELECT customer_id, product_id, order_date FROM result WHERE customer_id IS NOT NULL"
    for customer_id, product_id, day in query_exact_result(
        data_dir, "sales_detail", statement
    ):
        (train_purchases if day < MARCH else holdout_purchases)[customer_id].add(
            product_id
        )
    for customer_id, rank, product_id in collect_rows(
        recommend_products(spark, data_dir)
    ):
        recommendations[customer_id].append(product_id)
        assert rank == len(set(recommendations[customer_id]))
    assert recommendations.keys() <= train_purchases.keys()
    catalog = set().union(*train_purchases.values())
    for customer_id, purchased in train_purchases.items():
        assert set(recommendations[customer_id]) <= catalog - purchased
        assert len(recommendations[customer_id]) == min(10, len(catalog - purchased))
    return recommendations, train_purchases, holdout_purchases


def test_recommendations_outperform_popularity_baseline(spark, supplied):
    recommendations, train_purchases, holdout_purchases = get_validated_suggestions(
        spark, supplied
    )
    buyer_counts = Counter(
        product_id for purchased in train_purchases.values() for product_id in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    hits = sum(
        not holdout_purchases[customer_id].isdisjoint(recommendations[customer_id])
        for customer_id in train_purchases
    )
    baseline = {
        customer_id: [item for item in popular_products if item not in purchased][:10]
        for customer_id, purchased in train_purchases.items()
    }
    assert hits > sum(
        not holdout_purchases[customer_id].isdisjoint(baseline[customer_id])
        for customer_id in train_purchases
    )


def test_recommends_all_unpurchased_products_when_fewer_than_ten_remain(
    spark, hostile_dir
):
    recommendations, _, _ = get_validated_suggestions(spark, hostile_dir)
    assert min(map(len, recommendations.values())) < 10


def test_subcategory_imputation_meets_holdout_accuracy_without_label_leakage(
    spark, supplied
):
    result_df = impute_product_subcategory(spark, supplied)
    held_out = collect_rows(
        result_df.where("role = 'test'"), "subcategory", "predicted"
    )
    assert len(held_out) >= 100
    assert np.mean([actual == predicted for actual, predicted in held_out]) >= 0.7
    statement = """
        SELECT product_id, if(subcategory <> '', 'test', 'missing') AS role FROM result
        WHERE role = 'missing' OR sha256(product_id) < '3'
    """
    assert_same_rows(
        collect_rows(result_df.dropna(subset="predicted"), "product_id", "role"),
        query_exact_result(supplied, "latest_products", statement),
    )

    masked_label = F.when(dataset_split() == "test", "hidden").otherwise(
        F.col("subcategory")
    )
    masked_result_df = predict_subcategories(
        latest_products(PRODUCTS.read(spark, supplied)).withColumn(
            "subcategory", masked_label
        )
    )
    assert collect_rows(masked_result_df, "product_id", "predicted") == collect_rows(
        result_df, "product_id", "predicted"
    )


@pytest.mark.parametrize("query", TOPICS["Models"], ids=lambda query: query.__name__)
def test_empty_feeds_give_empty_results(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []


def test_models_handle_minimal_training_data(spark, inputs):
    data_dir = inputs(
        bronze_orders=[
            order("O1", "2024-03-02"),
            order("O2", "2024-03-02", customer_id="C2"),
        ],
        bronze_order_items=[line("L1", "O1", "2024-03-02")],
        bronze_products=[product("P1", "2024-01-01")],
    )
    assert collect_rows(segment_customers(spark, data_dir), "segment") == [(0,), (0,)]
    assert collect_rows(predict_order_loss(spark, data_dir)) == [("O1", False, 0.0)]
    assert collect_rows(impute_product_subcategory(spark, data_dir)) == [
        ("P1", "missing", None, None)
    ]
