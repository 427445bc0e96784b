"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.analytics.orders import (
    SCORING_DATE,
    compute_customer_rfm,
    read_customer_orders,
)
from martwright.session import run_concurrently
from martwright.sources.scratch import materialize

MEASURES = ("recency_days", "order_count", "spend")

# Customers are binned into a grid with this many cells per standard deviation.
_CELLS_PER_STDDEV = 10
# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3, 4)


def _standardize_features(rfm: DataFrame) -> list[Column]:
    """Apply log1p to each measure and scale to zero mean and unit variance. Constant measures become 0."""
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in MEASURES
    ]
    stats = rfm.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    return [
        (col - mean) / std if std else F.lit(0.0)
        for col, (mean, std) in zip(log_cols, stats, strict=True)
    ]


def _fit_centroids(cells: DataFrame, count: int) -> list[list[float]]:
    """Return the centroids of the best weighted k-means fit, or the cell centroids if there are at most `count`."""
    first_cells = cells.take(count + 1)
    if len(first_cells) <= count:
        return sorted(cell.centre for cell in first_cells)
    training = cells.withColumn("features", array_to_vector(F.col("centre")))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=count, seed=seed, weightCol="weight", maxIter=60, tol=0.005
        ).fit(training)

    best_model = min(
        run_concurrently(cells.sparkSession, fit, _SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def assign_segments(rfm: DataFrame, count: int) -> DataFrame:
    """Cluster customers with k-means and add a `segment` column ranging from 0 to `count` - 1.

    The model is trained on weighted grid cell centroids. The number of cells barely grows with the number of
    customers, so the cost per iteration is roughly constant at any scale.
    """
    features = _standardize_features(rfm)
    grid = rfm.groupBy(*(F.floor(feature * _CELLS_PER_STDDEV) for feature in features))
    cells = grid.agg(
        F.array(*map(F.avg, features)).alias("centre"), F.count("*").alias("weight")
    )
    centroids = _fit_centroids(materialize(cells.select("centre", "weight")), count)

    def squared_distance_to(centroid: list[float]) -> Column:
        return sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(features, centroid, strict=True)
        )

    distances = F.array(*map(squared_distance_to, centroids)).cast("array<double>")
    return rfm.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def segment_customers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Segment customers by purchasing behaviour for targeted marketing."""
    rfm = compute_customer_rfm(
        read_customer_orders(spark, data_dir, "total_amount"), SCORING_DATE
    )
    return assign_segments(materialize(rfm), count)
