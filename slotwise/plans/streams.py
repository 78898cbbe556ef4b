"""Streaming jobs run once over a folder of input tables.

Each job streams the lines table through its streaming query with an
`availableNow` trigger (everything present now, then stop), waits for it,
and returns the table the query maintains.  Output and checkpoint folders
are new folders under the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from slotwise.plans import inputs
from slotwise.session import run_dir
from slotwise.sources.tables import VersionedTable
from slotwise.streaming import host_streams as hs
from slotwise.streaming import queue_streams as qs

ONCE = {"availableNow": True}


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_dir(spark, job)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def _queue_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The pattern matches a table's only file as well as a folder of its files.
    return qs.read_lines_stream(spark, os.path.join(tables_dir, "queue_log_lines*.parquet"))


def queue_samples_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "queue-samples-stream")
    qs.start_queue_samples(_queue_stream(spark, tables_dir), out, ckpt, ONCE).awaitTermination()
    return spark.read.parquet(out)


def queue_reject_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "reject-counts-stream")
    qs.start_reject_counts(_queue_stream(spark, tables_dir), out, ckpt, ONCE).awaitTermination()
    return VersionedTable(spark, out).read()


def queue_daily_usage_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "daily-usage-stream")
    qs.start_daily_usage(
        _queue_stream(spark, tables_dir), inputs.catalog(spark, tables_dir), out, ckpt, ONCE
    ).awaitTermination()
    return VersionedTable(spark, out).read()


def group_saturation_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "hourly-usage-stream")
    qs.start_hourly_usage(
        _queue_stream(spark, tables_dir), inputs.catalog(spark, tables_dir), out, ckpt, ONCE
    ).awaitTermination()
    return qs.saturation_alerts(VersionedTable(spark, out).read())


def poll_utilization_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "poll-utilization-stream")
    qs.start_poll_utilization(_queue_stream(spark, tables_dir), out, ckpt, ONCE).awaitTermination()
    return VersionedTable(spark, out).read()


def _host_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.read_lines_stream(spark, os.path.join(tables_dir, "host_log_lines*.parquet"))


def host_usage_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "host-usage-stream")
    hs.start_host_usage(_host_stream(spark, tables_dir), out, ckpt, ONCE).awaitTermination()
    return VersionedTable(spark, out).read().select("src_month", "line_id", "timestamp", "hostname", "ncpu", "total_used")


def host_down_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "host-down-stream")
    hs.start_host_down_alerts(_host_stream(spark, tables_dir), out, ckpt, ONCE).awaitTermination()
    return VersionedTable(spark, out).read()
