"""Daily usage per queue group from queue samples.

A group's *main queue* is the catalog entry whose name equals the group
name.  Daily usage is the mean of used slots over the main and member queues
together; capacity and class come from the first main-queue line of that
day in the file.  Everything is per log file, so a date that spans two
files gives two rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.operators.joins import enrich_with_catalog

DAILY_KEYS = ("src_month", "date", "queuetotal")

DAILY_COLUMNS = ("src_month", "date", "queuetotal", "cores_util", "cores_total", "util", "class_util")


def _is_main() -> Column:
    return F.col("queue") == F.col("queuetotal")


def _first_main_order() -> Column:
    # Lowest line first; among catalog fan-out of one line the smallest
    # class wins, NULL class last.
    return F.struct(
        F.col("line_id"),
        F.col("class_util").isNull(),
        F.col("class_util"),
    )


def with_utilization(df: DataFrame, used: str = "cores_util", total: str = "cores_total") -> DataFrame:
    """Add `util = used / total`, NULL when either is NULL or total is 0."""
    return df.withColumn("util", F.try_divide(F.col(used), F.col(total)))


def daily_mean_usage(enriched: DataFrame) -> DataFrame:
    """Mean used slots per file, date and group (main and members together)."""
    return (
        enriched.where(F.col("queuetotal").isNotNull())
        .groupBy(*DAILY_KEYS)
        .agg(
            F.avg("cores_util").alias("cores_util"),
            F.count(F.lit(1)).alias("n_samples"),
        )
    )


def daily_main_capacity(enriched: DataFrame) -> DataFrame:
    """Capacity and class on the first main-queue line per file, date, group."""
    main = enriched.where(_is_main())
    return (
        main.groupBy(*DAILY_KEYS)
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.min_by(F.struct("cores_total", "class_util"), _first_main_order()).alias("_m"),
        )
        .select(*DAILY_KEYS, "first_line_id", "_m.cores_total", "_m.class_util")
    )


def daily_group_usage(enriched: DataFrame) -> DataFrame:
    """Daily usage from catalog-enriched samples, in one aggregation.

    A stream can keep this up to date, as it holds one aggregation only.
    Stored samples are faster summed up by `queue_daily_usage`.
    """
    first_main = F.min_by(
        F.struct("cores_total", "class_util"),
        F.when(_is_main(), _first_main_order()),
    )
    agg = (
        enriched.where(F.col("queuetotal").isNotNull())
        .groupBy(*DAILY_KEYS)
        .agg(F.avg("cores_util").alias("cores_util"), first_main.alias("_m"))
        .select(*DAILY_KEYS, "cores_util", "_m.cores_total", "_m.class_util")
    )
    return with_utilization(agg).select(*DAILY_COLUMNS)


def queue_daily_usage(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per file, date and group: mean used slots, main capacity, util, class.

    Samples that match no catalog entry, and entries without a group, are
    dropped.  Samples are first summed up per queue, by numbers alone, which
    needs no sorting; only these few rows meet the catalog.
    """
    per_queue = samples.groupBy("src_month", "date", "queue").agg(
        F.sum("cores_util").alias("_used"),
        F.count("cores_util").alias("_n"),
        F.min("line_id").alias("line_id"),
        F.min_by("cores_total", "line_id").alias("cores_total"),
    )
    enriched = enrich_with_catalog(per_queue, catalog, how="inner").where(F.col("queuetotal").isNotNull())
    first_main = F.min_by(F.struct("cores_total", "class_util"), F.when(_is_main(), _first_main_order()))
    daily = (
        enriched.groupBy(*DAILY_KEYS)
        .agg(F.try_divide(F.sum("_used"), F.sum("_n")).alias("cores_util"), first_main.alias("_m"))
        .select(*DAILY_KEYS, "cores_util", "_m.cores_total", "_m.class_util")
    )
    return with_utilization(daily).select(*DAILY_COLUMNS)


def combine_months(*results: DataFrame) -> DataFrame:
    """Results of separate month runs stacked as they are (UNION ALL).

    Rows are neither merged nor deduplicated: a date that spans two files
    keeps one row per file, exactly as one run over both months gives.
    """
    return reduce(lambda a, b: a.unionByName(b), results)
