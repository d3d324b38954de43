"""Behavioural customer segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import days_inclusive
from holdfast.operators.intervals import truncate_intervals
from holdfast.session import materialise, run_concurrently
from holdfast.warehouse import Source, Warehouse

CLUSTER_FEATURES = ("active_days", "period_count", "idle_days")
# Grid cells per standard deviation. Segments span about ten cells, so quantisation error is small.
GRID_RESOLUTION = 8
# k-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3, 4)


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Cluster registered customers by active days, period count and days since last activity.

    Features are log-transformed and standardised so that none dominates the k-means distance.
    """
    warehouse = Warehouse.of(spark, source)
    features = customer_traits(warehouse.periods, warehouse.params.snapshot_date)
    features = materialise(
        warehouse.labelled(features).select("customer_id", *CLUSTER_FEATURES)
    )
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0).cast("long"))
    scaled_cols = _standardise_features(features)
    model = _fit_kmeans(features, scaled_cols, segments)
    feature_vectors = features.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    segment = F.col("prediction").cast("long").alias("segment")
    return model.transform(feature_vectors).select(
        "customer_id", *CLUSTER_FEATURES, segment
    )


def customer_traits(periods: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's active days, period count and days since last activity as of a date."""
    return (
        truncate_intervals(periods, as_of)
        .groupBy("customer_id")
        .agg(
            F.sum(days_inclusive("start", "end")).alias("active_days"),
            F.count("*").alias("period_count"),
            F.datediff(F.lit(as_of), F.max("end")).cast("long").alias("idle_days"),
        )
    )


def _standardise_features(features: DataFrame) -> list[Column]:
    """Return the z-score of ln(1 + feature) across all customers, or 0 for a constant feature."""
    log_cols = [F.log1p(name) for name in CLUSTER_FEATURES]
    moments = features.agg(
        *[F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols]
    ).first()
    return [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, moments)
    ]


def _fit_kmeans(
    features: DataFrame, scaled_cols: list[Column], segments: int
) -> KMeansModel:
    """Fit k-means on the weighted centroids of a fine grid, whose size doesn't grow with the data."""
    grid_keys = [
        F.floor(col * GRID_RESOLUTION).alias(name)
        for name, col in zip(CLUSTER_FEATURES, scaled_cols)
    ]
    centroid = array_to_vector(F.array(*map(F.avg, scaled_cols)))
    cells = features.groupBy(*grid_keys).agg(
        centroid.alias("features"), F.count("*").alias("customers")
    )
    cells = materialise(cells.orderBy(*CLUSTER_FEATURES))

    def fit(seed: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles fewer points than clusters.
        k_means = KMeans(
            k=segments, weightCol="customers", maxIter=50, tol=0.005, solver="row"
        )
        return k_means.setSeed(seed).fit(cells)

    models = run_concurrently(features.sparkSession, fit, SEEDS)
    return min(models, key=lambda model: model.summary.trainingCost)
