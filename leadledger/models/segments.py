"""Cluster placements (sites and apps) by CTR, CPC and bounce rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct, when

from leadledger.functions.aggregates import sums_or_zero
from leadledger.functions.numbers import ratio
from leadledger.sources.scratch import materialize

FEATURE_COLUMNS = ("ctr", "cpc", "bounce_rate")


def build_placement_features(placements: DataFrame, min_clicks: int = 20) -> DataFrame:
    """Compute all-time CTR, net CPC and bounce rate for placements with at least ``min_clicks``."""
    totals = placements.groupBy("placement").agg(
        *sums_or_zero("impressions", "clicks", "cost", "bounces")
    )
    return totals.filter(
        (col("clicks") >= min_clicks) & (col("impressions") > 0)
    ).select(
        "placement",
        ratio("clicks", "impressions").alias("ctr"),
        ratio("cost", "clicks").alias("cpc"),
        ratio("bounces", "clicks").alias("bounce_rate"),
    )


def segment_placements(
    features: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each placement a ``segment`` using k-means on standardized features."""
    materialized = materialize(features, "placement-traits")
    feature_stats = materialized.agg(
        *(_mean_and_stddev(name).alias(name) for name in FEATURE_COLUMNS)
    ).first()
    scaled_columns = [
        (col(name) - stats.mean) / stats.deviation
        for name, stats in feature_stats.asDict().items()
        if stats.deviation
    ]
    if not scaled_columns:
        return materialized.withColumn("segment", lit(0))
    assembled = materialized.withColumn(
        "features", array_to_vector(array(*scaled_columns))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    )
    return kmeans.fit(assembled).transform(assembled).drop("features")


def _mean_and_stddev(column: str) -> Column:
    """Return a struct of mean and stddev. A constant column's stddev is null, not rounding error."""
    stddev = when(F.min(column) < F.max(column), stddev_pop(column))
    return struct(avg(column).alias("mean"), stddev.alias("deviation"))
