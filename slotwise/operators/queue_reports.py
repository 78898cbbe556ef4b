"""Reports over queue samples and the daily usage table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.time import epoch_to_date, epoch_to_hour
from slotwise.operators.joins import enrich_with_catalog
from slotwise.operators.ordered import previous_row
from slotwise.operators.trend import fold_group_suffix

ENRICHED_COLUMNS = (
    "line_id",
    "src_month",
    "date",
    "queue",
    "cores_util",
    "cores_total",
    "queuetotal",
    "class_util",
)


def _is_main() -> Column:
    return F.col("queue") == F.col("queuetotal")


def enriched_queue_samples(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Samples left-joined to the catalog: one row per matching entry."""
    return enrich_with_catalog(samples, catalog, how="left").select(*ENRICHED_COLUMNS)


def _grouped(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("queuetotal").isNotNull())


def group_daily_usage_poll_sums(enriched: DataFrame) -> DataFrame:
    """Per date and group: used slots summed per poll, then averaged.

    `enriched` must carry `epoch_s`.  Polls whose usage is all NULL are
    skipped; capacity is the mean over the day's main-queue rows.
    """
    polls = (
        _grouped(enriched)
        .groupBy("date", "epoch_s", "queuetotal")
        .agg(
            F.sum("cores_util").alias("poll_used"),
            F.sum(F.when(_is_main(), F.col("cores_total"))).alias("_main_sum"),
            F.count(F.when(_is_main(), F.col("cores_total"))).alias("_main_n"),
        )
    )
    return (
        polls.groupBy("date", "queuetotal")
        .agg(
            F.count("poll_used").alias("polls"),
            F.avg("poll_used").alias("cores_util"),
            F.try_divide(F.sum("_main_sum"), F.sum("_main_n").cast("double")).alias("cores_total"),
        )
        .withColumn("util", F.try_divide("cores_util", "cores_total"))
    )


def group_hourly_usage(enriched: DataFrame) -> DataFrame:
    """Per UTC hour and group: mean used slots and mean main-queue capacity."""
    return (
        _grouped(enriched)
        .withColumn("hour", epoch_to_hour(F.col("epoch_s")))
        .groupBy("hour", "queuetotal")
        .agg(
            F.avg("cores_util").alias("cores_util"),
            F.avg(F.when(_is_main(), F.col("cores_total"))).alias("cores_total"),
        )
        .withColumn("util", F.try_divide("cores_util", "cores_total"))
    )


def group_peak_daily_usage(enriched: DataFrame) -> DataFrame:
    """Per date and group, the poll with the highest summed used slots."""
    polls = (
        _grouped(enriched)
        .groupBy("date", "epoch_s", "queuetotal")
        .agg(F.sum("cores_util").alias("poll_used"))
        .where(F.col("poll_used").isNotNull())
    )
    return polls.groupBy("date", "queuetotal").agg(
        F.max("poll_used").alias("peak_used"),
        F.max_by("epoch_s", F.struct(F.col("poll_used"), -F.col("epoch_s"))).alias("peak_epoch_s"),
        F.count_distinct("epoch_s").alias("polls"),
    )


def main_vs_member_usage(enriched: DataFrame) -> DataFrame:
    """Per date and group: does the main queue's usage cover its members'?"""
    polls = (
        _grouped(enriched)
        .where(F.col("cores_util").isNotNull())
        .groupBy("date", "epoch_s", "queuetotal")
        .agg(
            F.sum(F.when(_is_main(), F.col("cores_util"))).alias("main_used"),
            F.sum(F.when(~F.coalesce(_is_main(), F.lit(False)), F.col("cores_util"))).alias("member_used"),
        )
        .where(F.col("main_used").isNotNull() & F.col("member_used").isNotNull())
    )
    return polls.groupBy("date", "queuetotal").agg(
        F.count(F.lit(1)).alias("polls"),
        F.avg("main_used").alias("mean_main"),
        F.avg("member_used").alias("mean_member"),
        F.avg(F.when(F.col("main_used") >= F.col("member_used"), 1.0).otherwise(0.0)).alias("main_covers"),
    )


def queue_daily_usage_by_queue(samples: DataFrame) -> DataFrame:
    """Per date and single queue: mean and peak use, latest capacity, util."""
    latest = F.when(F.col("cores_total").isNotNull(), F.struct("epoch_s", "line_id"))
    return (
        samples.groupBy("date", "queue")
        .agg(
            F.avg("cores_util").alias("mean_used"),
            F.max("cores_util").alias("max_used"),
            F.max_by("cores_total", latest).alias("last_total"),
            F.count(F.lit(1)).alias("n_samples"),
        )
        .withColumn("util", F.try_divide("mean_used", "last_total"))
        .select("date", "queue", "mean_used", "max_used", "last_total", "util", "n_samples")
    )


def capacity_changes(samples: DataFrame) -> DataFrame:
    """Each poll where a queue's capacity differs from its previous poll.

    The lag runs per queue in (epoch_s, line_id) order, segmented by day so
    that a queue present at every poll is not sorted in one task.
    """
    rows = samples.where(F.col("cores_total").isNotNull()).select("queue", "epoch_s", "line_id", "cores_total")
    lagged = previous_row(
        rows,
        by=["queue"],
        order=["epoch_s", "line_id"],
        fields=["cores_total"],
        out="prev",
        segment=F.floor(F.col("epoch_s") / F.lit(86400)),
    )
    return lagged.where(
        F.col("prev").isNotNull() & (F.col("prev.cores_total") != F.col("cores_total"))
    ).select(
        "queue",
        "epoch_s",
        "line_id",
        F.col("prev.cores_total").alias("old_total"),
        F.col("cores_total").alias("new_total"),
    )


def group_util_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per group: approximate p50, p90 and p99 of main-queue poll utilization."""
    main = enriched.where(
        _is_main() & F.col("cores_util").isNotNull() & (F.col("cores_total") > 0)
    ).withColumn("u", F.col("cores_util") / F.col("cores_total"))
    q = F.percentile_approx("u", [0.5, 0.9, 0.99], accuracy)
    return (
        main.groupBy("queuetotal")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "queuetotal",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def pub_share_daily(daily: DataFrame) -> DataFrame:
    """Per date and base group: own and `-pub` usage and capacity side by side."""
    based = daily.withColumn("base", F.col("queuetotal"))
    based = fold_group_suffix(based, column="base")
    own = F.col("queuetotal") == F.col("base")
    return (
        based.groupBy("date", "base")
        .agg(
            F.sum(F.when(own, F.col("cores_util"))).alias("own_used"),
            F.sum(F.when(own, F.col("cores_total"))).alias("own_total"),
            F.sum(F.when(~own, F.col("cores_util"))).alias("pub_used"),
            F.sum(F.when(~own, F.col("cores_total"))).alias("pub_total"),
            F.count_if(own).alias("_n_own"),
            F.count_if(~own).alias("_n_pub"),
        )
        .where((F.col("_n_own") > 0) & (F.col("_n_pub") > 0))
        .drop("_n_own", "_n_pub")
    )


def group_monthly_utilization(daily: DataFrame) -> DataFrame:
    """Per calendar month and group: mean daily use and capacity, and ratio."""
    return (
        daily.withColumn("month", F.trunc("date", "month"))
        .groupBy("month", "queuetotal")
        .agg(
            F.count_distinct("date").alias("days"),
            F.avg("cores_util").alias("mean_used"),
            F.avg("cores_total").alias("mean_total"),
        )
        .withColumn("util", F.try_divide("mean_used", "mean_total"))
    )


def top_groups_by_month(monthly: DataFrame, k: int = 5) -> DataFrame:
    """The `k` groups with the highest mean use in each month.

    The window runs over the monthly table, one row per month and group.
    """
    w = Window.partitionBy("month").orderBy(F.col("mean_used").desc(), F.col("queuetotal").asc())
    return (
        monthly.where(F.col("mean_used").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month", "rank", "queuetotal", "mean_used", "util")
    )


def _group_day_ratio(daily: DataFrame) -> DataFrame:
    return daily.groupBy("queuetotal", "date").agg(
        F.try_divide(F.sum("cores_util"), F.sum("cores_total")).alias("u")
    )


def busy_streaks(daily: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Per group, the longest run of consecutive dates at or above `threshold`.

    Gaps and islands over the group-by-date table: consecutive busy dates
    share `unix_date(date) - row_number()`.
    """
    busy = _group_day_ratio(daily).where(F.col("u") >= threshold)
    w = Window.partitionBy("queuetotal").orderBy("date")
    runs = (
        busy.withColumn("_island", F.unix_date("date") - F.row_number().over(w))
        .groupBy("queuetotal", "_island")
        .agg(F.min("date").alias("start"), F.count(F.lit(1)).alias("length"))
    )
    return runs.groupBy("queuetotal").agg(
        F.max("length").alias("longest"),
        F.max_by("start", F.struct(F.col("length"), -F.unix_date("start"))).alias("start_date"),
        F.sum("length").alias("days_busy"),
    )


def groups_without_main_queue(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Groups reported without capacity on some days, and whether the catalog lists their main queue."""
    counts = (
        daily.groupBy("queuetotal")
        .agg(
            F.count_if(F.col("cores_total").isNull()).alias("days_without"),
            F.count(F.lit(1)).alias("days_total"),
        )
        .where(F.col("days_without") > 0)
    )
    names = (
        catalog.select(F.col("queuename").alias("_name")).where(F.col("_name").isNotNull()).distinct()
    )
    return (
        counts.join(names, counts["queuetotal"] == names["_name"], "left")
        .select(
            "queuetotal",
            "days_without",
            "days_total",
            F.col("_name").isNotNull().alias("in_catalog_as_main"),
        )
    )


def group_day_usage(daily: DataFrame) -> DataFrame:
    """Per group and date, y = mean of non-NULL used slots over its rows."""
    return (
        daily.groupBy("queuetotal", "date")
        .agg(F.avg("cores_util").alias("y"))
        .where(F.col("y").isNotNull())
    )


def group_usage_forecast(
    daily: DataFrame,
    origin: _dt.date = _dt.date(2024, 11, 1),
    horizon_days: int = 14,
    min_days: int = 7,
) -> DataFrame:
    """Straight-line forecast of each group's daily use for `horizon_days`.

    The least-squares fit is a grouped aggregation (covariance and variance
    are computed with numerically stable streaming formulas), so no group
    is gathered in one task.
    """
    points = group_day_usage(daily).withColumn("x", F.date_diff("date", F.lit(origin)).cast("double"))
    fits = (
        points.groupBy("queuetotal")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.covar_pop("x", "y").alias("_cxy"),
            F.var_pop("x").alias("_vx"),
            F.avg("x").alias("_mx"),
            F.avg("y").alias("_my"),
            F.max("date").alias("_last"),
        )
        .where(F.col("n_days") >= min_days)
        .withColumn("slope", F.col("_cxy") / F.col("_vx"))
        .withColumn("_a", F.col("_my") - F.col("slope") * F.col("_mx"))
    )
    ahead = fits.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
    dated = ahead.withColumn("date", F.date_add("_last", F.col("_k")))
    return dated.select(
        "queuetotal",
        "date",
        (F.col("_a") + F.col("slope") * F.date_diff("date", F.lit(origin))).alias("predicted"),
        "slope",
        "n_days",
    )


def utilization_anomalies(daily: DataFrame, min_days: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Group days whose use lies more than `z_limit` deviations from the group mean."""
    points = group_day_usage(daily)
    stats = (
        points.groupBy("queuetotal")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("y").alias("m"),
            F.stddev_samp("y").alias("sd"),
        )
        .where((F.col("_n") >= min_days) & (F.col("sd") > 0))
        .drop("_n")
    )
    return (
        points.join(stats, "queuetotal")
        .withColumn("z", (F.col("y") - F.col("m")) / F.col("sd"))
        .where(F.abs(F.col("z")) > z_limit)
        .select("queuetotal", "date", "y", "m", "sd", "z")
    )
