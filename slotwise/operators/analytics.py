"""Statistical reports over the daily and per-host usage tables.

`group_usage_correlation` finds queue groups whose daily usage moves
together; `host_usage_profile_clusters` groups hosts by the shape of their
24-hour busy profile.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.operators.queue_reports import group_day_usage
from slotwise.session import shared_dir


def group_usage_correlation(daily: DataFrame, min_days: int = 20, min_abs_r: float = 0.8) -> DataFrame:
    """Pairs of groups whose daily used slots rise and fall together.

    The days of two groups meet in a join on the date.  A pair needs
    `min_days` common days, on which neither group's usage is constant.
    """
    points = group_day_usage(daily)
    one = points.select("date", F.col("queuetotal").alias("group_a"), F.col("y").alias("_a"))
    other = points.select("date", F.col("queuetotal").alias("group_b"), F.col("y").alias("_b"))
    return (
        one.join(other, "date")
        .where(F.col("group_a") < F.col("group_b"))
        .groupBy("group_a", "group_b")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.try_divide(F.covar_pop("_a", "_b"), F.stddev_pop("_a") * F.stddev_pop("_b")).alias("r"),
            ((F.min("_a") < F.max("_a")) & (F.min("_b") < F.max("_b"))).alias("_varies"),
        )
        .where(F.col("_varies") & (F.col("n_days") >= min_days) & (F.abs("r") >= min_abs_r))
        .select("group_a", "group_b", "n_days", F.least(F.lit(1.0), F.greatest(F.lit(-1.0), "r")).alias("r"))
    )


PROFILE_LABELS = ("idle", "day-shift", "always-full")


def host_usage_profile_clusters(profile: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """Cluster hosts by their mean busy share at each UTC hour of day.

    `profile` holds (hostname, hour, busy).  Each host becomes a 24-value
    vector (hours without polls take the host's own mean) and Spark ML's
    k-means groups them.  Clusters are named by their centre: the least busy
    is `idle`, the busiest `always-full`, the rest `day-shift`.

    The vectors are checkpointed to the shared folder, as finding the centres
    and naming each host's cluster both read them.
    """
    shared_dir(profile.sparkSession)
    per_host = profile.groupBy("hostname").agg(
        F.avg("busy").alias("mean_busy"),
        F.map_from_entries(F.collect_list(F.struct("hour", "busy"))).alias("_by_hour"),
    )
    hours = F.sequence(F.lit(0), F.lit(23))
    vector = F.transform(hours, lambda h: F.coalesce(F.element_at("_by_hour", h), F.col("mean_busy")))
    features = per_host.where(F.col("mean_busy").isNotNull()).select(
        "hostname", "mean_busy", array_to_vector(vector).alias("features")
    ).checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    centres = sorted(enumerate(model.clusterCenters()), key=lambda kv: float(np.mean(kv[1])))
    naming = {}
    for rank, (cluster, _) in enumerate(centres):
        if rank == 0:
            naming[cluster] = PROFILE_LABELS[0]
        elif rank == len(centres) - 1:
            naming[cluster] = PROFILE_LABELS[2]
        else:
            naming[cluster] = PROFILE_LABELS[1]
    spark = profile.sparkSession
    names = spark.createDataFrame(list(naming.items()), "cluster int, profile string")
    peak_hour = F.array_position(F.col("_v"), F.array_max(F.col("_v"))) - F.lit(1)
    return (
        model.transform(features)
        .join(F.broadcast(names), "cluster")
        .withColumn("_v", vector_to_array("features"))
        .select(
            "hostname",
            "cluster",
            "profile",
            "mean_busy",
            peak_hour.cast("int").alias("peak_hour"),
        )
    )
