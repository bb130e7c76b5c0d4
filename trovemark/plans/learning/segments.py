"""Cluster items by price behaviour, such as stable, rising, declining or volatile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.plans.prices.series import daily_returns
from trovemark.runtime import materialise, run_concurrently
from trovemark.sources.tables import PRICES_HISTORY

_FEATURES = ("daily_growth", "daily_swing")


def behaviour_segments(
    prices_history: DataFrame,
    num_clusters: int = 4,
    min_observations: int = 20,
    num_inits: int = 3,
) -> DataFrame:
    """Cluster items by their standardised trend and volatility.

    K-means only finds a local optimum, so it is run with several seeds and the model with the
    lowest training cost is kept.
    """
    items = materialise(
        daily_returns(prices_history)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("returns"),
            F.exp(F.avg("log_return")).alias("daily_growth"),
            F.avg(F.abs("log_return")).alias("daily_swing"),
        )
        .filter(F.col("returns") >= min_observations)
        .drop("returns")
    )
    stat_exprs = [F.array(F.avg(name), F.stddev_pop(name)) for name in _FEATURES]
    item_count, *feature_stats = items.agg(F.count("*"), *stat_exprs).first()
    if item_count == 0:
        return items.withColumn("cluster_id", F.lit(0))

    standardised = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, feature_stats)
    ]
    features = items.withColumn("features", array_to_vector(F.array(*standardised)))
    estimators = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster_id"
        )
        for seed in range(num_inits)
    ]
    models = run_concurrently(
        items.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")


def price_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each item with enough price history to one of four clusters."""
    return behaviour_segments(PRICES_HISTORY.read(spark, data_dir))
