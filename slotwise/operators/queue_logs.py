"""Ingest of queue log lines (`YYMM.q`).

A good line is nine whitespace-separated fields, one queue at one poll:
`epoch queue load used reserved available total flags1 flags2`.  Only
fields 1, 2, 4 and 7 are used.  Lines are rejected, first reason first, when
they are too wide (more than nine fields), have a bad time (missing,
non-numeric or beyond the timestamp range) or fall on 1970-01-01.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.numbers import to_number
from slotwise.functions.text import field, null_if_na, whitespace_split
from slotwise.functions.time import epoch_day, epoch_in_range, epoch_to_date, src_month_of
from slotwise.operators.barriers import computed_once

MAX_FIELDS = 9

REJECT_REASONS = ("too_wide", "bad_time", "epoch_day")

SAMPLE_COLUMNS = ("line_id", "src_month", "epoch_s", "date", "queue", "cores_util", "cores_total")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, exact line text), keeping the lowest line id.

    A poll written twice counts once.  The aggregation combines copies on
    the map side, so a line repeated very often costs no skewed task.
    """
    return lines.groupBy("file_name", "line").agg(F.min("line_id").alias("line_id"))


def parse_queue_lines(lines: DataFrame) -> DataFrame:
    """Every queue log line with its typed fields and reject reason.

    Columns: line_id, file_name, src_month, line, n_fields, epoch_s, date,
    queue, cores_util, cores_total, reason (NULL for kept lines).
    """
    tokens = whitespace_split(F.col("line"))
    parsed = lines.select(
        "line_id",
        "file_name",
        src_month_of(F.col("file_name")).alias("src_month"),
        "line",
        computed_once(tokens).alias("_t"),
    ).select(
        "line_id",
        "file_name",
        "src_month",
        "line",
        F.size("_t").alias("n_fields"),
        computed_once(to_number(null_if_na(field(F.col("_t"), 1)))).alias("epoch_s"),
        null_if_na(field(F.col("_t"), 2)).alias("queue"),
        to_number(null_if_na(field(F.col("_t"), 4))).alias("cores_util"),
        to_number(null_if_na(field(F.col("_t"), 7))).alias("cores_total"),
    )
    date = epoch_to_date(F.col("epoch_s"))
    reason = (
        F.when(F.col("n_fields") == 0, F.lit(None))
        .when(F.col("n_fields") > MAX_FIELDS, F.lit("too_wide"))
        .when(F.col("epoch_s").isNull() | ~epoch_in_range(F.col("epoch_s")), F.lit("bad_time"))
        .when(date == epoch_day(), F.lit("epoch_day"))
    )
    return parsed.withColumn("date", date).withColumn("reason", reason)


def queue_samples(lines: DataFrame) -> DataFrame:
    """Typed queue samples: one row per kept line, repeats kept."""
    parsed = parse_queue_lines(lines)
    return parsed.where((F.col("n_fields") > 0) & F.col("reason").isNull()).select(*SAMPLE_COLUMNS)


def queue_log_quarantine(lines: DataFrame) -> DataFrame:
    """Every rejected line with its file, position, reason and raw text."""
    parsed = parse_queue_lines(lines)
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "src_month", "reason", "line")


def reject_counts(lines: DataFrame) -> DataFrame:
    """Per file (src_month), how many lines each reject reason removed."""
    parsed = parse_queue_lines(lines)
    return parsed.groupBy("src_month").agg(
        F.count_if(F.col("reason") == "too_wide").alias("n_too_wide"),
        F.count_if(F.col("reason") == "bad_time").alias("n_bad_time"),
        F.count_if(F.col("reason") == "epoch_day").alias("n_epoch_day"),
    )
