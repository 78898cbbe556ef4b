"""Checks on the inputs themselves: catalog quality and log damage.

These reports explain why usage can vanish or double in the daily tables:
catalog names that match ambiguously or not at all, polls written twice or
late, and periods when the collector wrote nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.numbers import to_bigint_digits
from slotwise.functions.time import epoch_to_date, epoch_to_timestamp
from slotwise.operators.ordered import line_segment, previous_row, running_max_before
from slotwise.sources.catalog import catalog_columns

# 2000-01-01T00:00:00Z: earlier poll times are bogus.
SANE_EPOCH_S = 946684800

DEFAULT_MIN_GAP_S = 6 * 3600

_DAY = 86400


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """Every catalog row with the flags that make a join on it ambiguous.

    `n_same_name` counts rows sharing the name (NULL names together),
    `is_main` marks a group's main queue, `has_main` tells whether the row's
    group has a main-queue entry anywhere in the catalog.
    """
    cat = catalog_columns(catalog)
    mains = cat.where(F.col("queuename").isNotNull()).select(F.col("queuename").alias("_main")).distinct()
    by_name = Window.partitionBy("queuename")
    with_counts = cat.withColumn("n_same_name", F.count(F.lit(1)).over(by_name))
    joined = with_counts.join(
        (mains), with_counts["queuetotal"] == mains["_main"], "left"
    )
    flags = F.array(
        F.when(F.col("queuename").isNull(), F.lit("null_name")),
        F.when(F.col("class_util").isNull(), F.lit("null_class")),
        F.when(F.col("queuename").rlike(r"^\s|\s\z"), F.lit("padded_name")),
        F.when(F.col("n_same_name") > 1, F.lit("repeated_name")),
    )
    return joined.select(
        "queuename",
        "queuetotal",
        "class_util",
        "n_same_name",
        F.coalesce(F.col("queuename") == F.col("queuetotal"), F.lit(False)).alias("is_main"),
        F.col("_main").isNotNull().alias("has_main"),
        F.filter(flags, lambda x: x.isNotNull()).alias("flags"),
    )


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Queue names listed more than once, with the groups and classes they map to."""
    cat = catalog_columns(catalog)
    entries = F.struct("queuetotal", "class_util")
    return (
        cat.groupBy("queuename")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("queuetotal")).alias("groups"),
            F.array_sort(F.collect_set("class_util")).alias("classes"),
            F.max(F.col("class_util").isNull()).alias("has_null_class"),
            (F.size(F.collect_set(entries)) == 1).alias("exact_copies"),
        )
        .where(F.col("n_rows") >= 2)
    )


def uncataloged_queues(queue_samples: DataFrame, host_samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Queue names seen in the logs that no catalog entry names exactly.

    Their usage silently drops out of every group report.  Source `q` is
    the queue logs, `h` the host logs.
    """
    names = (catalog_columns(catalog).select(F.col("queuename").alias("_name")).distinct())
    seen = queue_samples.select(F.lit("q").alias("source"), "queue", "date").unionByName(
        host_samples.select(
            F.lit("h").alias("source"),
            "queue",
            epoch_to_date(F.col("timestamp").cast("double")).alias("date"),
        )
    )
    missing = seen.join(names, seen["queue"].eqNullSafe(names["_name"]), "left_anti")
    return missing.groupBy("source", "queue").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def duplicate_log_lines(lines: DataFrame) -> DataFrame:
    """Lines written more than once into the same file (collector retries).

    Trailing whitespace, carriage returns included, is ignored; blank lines
    are not counted.  The aggregation combines copies map-side, so one line
    repeated very often does not load a single task.
    """
    return (
        lines.select("file_name", trimmed(F.col("line")).alias("line"), "line_id")
        .where(F.col("line") != "")
        .groupBy("file_name", "line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
        .where(F.col("copies") >= 2)
    )


def late_log_lines(lines: DataFrame, lines_per_segment: int = 1 << 20) -> DataFrame:
    """Per file: timed lines, lines outside the file's month, lines going back in time.

    A line is timed when its first field is all digits.  The running maximum
    of earlier times is carried across line-id segments, so no task sorts a
    whole file.
    """
    first = F.regexp_extract(F.col("line"), r"^\s*(\S+)", 1)
    timed = (
        lines.select("file_name", "line_id", to_bigint_digits(first).alias("t"))
        .where(F.col("t").isNotNull())
        .withColumn("_month", F.date_format(epoch_to_date(F.col("t").cast("double")), "yyyyMM"))
    )
    with_prior = running_max_before(
        timed, ["file_name"], ["line_id"], "t", "_prior_max", line_segment("line_id", lines_per_segment)
    )
    return with_prior.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_timed"),
        F.count_if(~F.coalesce(F.col("_month") == F.concat(F.lit("20"), F.substring("file_name", 1, 4)), F.lit(False))).alias(
            "n_other_month"
        ),
        F.count_if(F.col("t") < F.col("_prior_max")).alias("n_backwards"),
        F.min("t").alias("min_t"),
        F.max("t").alias("max_t"),
    )


def _gaps(times: DataFrame, min_gap_s: int) -> DataFrame:
    # The previous poll time is carried across day segments, so the scan
    # never sorts all polls of a source in one task.
    polls = times.where(F.col("t") >= SANE_EPOCH_S).distinct()
    with_prev = previous_row(polls, ["source"], ["t"], ["t"], "_prev", F.floor(F.col("t") / F.lit(_DAY)))
    gaps = with_prev.where(F.col("_prev").isNotNull()).select(
        "source", F.col("_prev.t").alias("_start"), F.col("t").alias("_end")
    )
    return gaps.where((F.col("_end") - F.col("_start")) > min_gap_s).select(
        "source",
        epoch_to_timestamp(F.col("_start").cast("double")).alias("gap_start"),
        epoch_to_timestamp(F.col("_end").cast("double")).alias("gap_end"),
        (F.col("_end") - F.col("_start")).cast("bigint").alias("gap_s"),
    )


def poll_gaps(queue_samples: DataFrame, host_usage: DataFrame, min_gap_s: int = DEFAULT_MIN_GAP_S) -> DataFrame:
    """Periods longer than `min_gap_s` without a poll, per log kind."""
    times = queue_samples.select(F.lit("q").alias("source"), F.col("epoch_s").alias("t")).unionByName(
        host_usage.select(F.lit("h").alias("source"), F.col("timestamp").cast("double").alias("t"))
    )
    return _gaps(times, min_gap_s)


def trimmed(col: Column) -> Column:
    """Text without trailing whitespace (carriage returns included)."""
    return F.regexp_replace(col, r"\s+\z", "")
