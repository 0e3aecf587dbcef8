"""Unsupervised clustering of clients by behaviour."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

from logtally.functions.log_fields import is_page_view
from logtally.functions.measures import fraction_where
from logtally.session import run_concurrently
from logtally.sources.access_log import filter_not_null
from logtally.sources.scratch import stage


def behaviour_clusters(
    log: DataFrame, k: int = 5, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Return each client's hits, its shares of 404s, POSTs, page views and requests with a referrer, and its cluster.

    Runs k-means on the logarithm of the hits and the four shares, each standardised.
    A run can converge to a poor local optimum, so the model with the lowest training cost across ``seeds`` is used.
    """
    share_conditions = {
        "not_found_share": col("status") == "404",
        "post_share": col("method") == "POST",
        "page_share": is_page_view(),
        "referrer_share": col("referrer").isNotNull(),
    }
    clients = stage(
        filter_not_null(log, "client_ip")
        .groupBy("client_ip")
        .agg(
            count("*").alias("hits"),
            *(
                fraction_where(condition).alias(name)
                for name, condition in share_conditions.items()
            )
        )
    )
    features = [F.log("hits"), *map(col, share_conditions)]
    stats = clients.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if stddev
    ]
    if not scaled_features:
        return clients.withColumn("cluster_id", lit(0))
    points = clients.withColumn("features", array_to_vector(array(*scaled_features)))
    estimators = [
        KMeans(k=k, seed=seed, maxIter=40, tol=0.01, predictionCol="cluster_id")
        for seed in seeds
    ]
    models = run_concurrently(
        log.sparkSession, lambda estimator: estimator.fit(points), estimators
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )
