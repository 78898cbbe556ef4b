"""Jobs that store their results and read them back.

Every write goes through `publish_table`: rows are written completely to a
staging folder, then moved into place, so a stopped run never leaves a
half-written table and a rerun replaces what an earlier run wrote.  Output
folders default to a new folder under the session's shared folder
(`spark.checkpoint.dir`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import daily as daily_ops
from slotwise.operators import host_logs, host_size, queue_logs
from slotwise.operators.trend import utilization_trend
from slotwise.plans import inputs, jobs
from slotwise.session import run_dir
from slotwise.sources.lines import lines_in_months, months_in_range
from slotwise.sources.tables import publish_table, read_daily_usage_csv, write_daily_usage_csv

REPORT_TABLES = ("queue_daily_usage", "host_size_daily_usage", "queue_reject_counts")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def _file_names(lines: DataFrame) -> list[str]:
    # One name per monthly log file: a handful per year.
    return sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())


def daily_usage_then_trend(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the daily table as CSV with a header, read it back typed, chart it."""
    path = out_path or os.path.join(run_dir(spark, "daily-usage"), "daily_usage.csv")
    write_daily_usage_csv(jobs.queue_daily_usage(spark, tables_dir), path)
    return utilization_trend(read_daily_usage_csv(spark, path))


def daily_usage_reload(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The stored daily table read back with its fixed typed schema."""
    path = out_path or os.path.join(run_dir(spark, "daily-usage"), "daily_usage.csv")
    write_daily_usage_csv(jobs.queue_daily_usage(spark, tables_dir), path)
    return read_daily_usage_csv(spark, path)


def monthly_results_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily usage computed month by month and combined without merging rows."""
    lines = inputs.queue_lines(spark, tables_dir)
    parts = []
    for name in _file_names(lines):
        ym = f"20{name[:2]}-{name[2:4]}"
        parts.append(jobs.queue_daily_usage_month_range(spark, tables_dir, ym, ym))
    if not parts:
        return jobs.queue_daily_usage_month_range(spark, tables_dir, "2000-02", "2000-01")
    return daily_ops.combine_months(*parts)


def monthly_usage_report(
    spark: SparkSession,
    tables_dir: str,
    start_ym: str = jobs.DEFAULT_QUEUE_RANGE[0],
    end_ym: str = jobs.DEFAULT_QUEUE_RANGE[1],
    out_dir: str | None = None,
) -> DataFrame:
    """Build and store the daily group table, host-size table and reject counts.

    Each table replaces earlier output at once.  Returns one row per table
    with the rows written.
    """
    out = out_dir or run_dir(spark, "monthly-report")
    queue_lines = lines_in_months(inputs.queue_lines(spark, tables_dir), start_ym, end_ym, "q")
    host_lines = lines_in_months(inputs.host_lines(spark, tables_dir), start_ym, end_ym, "h")
    catalog = inputs.catalog(spark, tables_dir)
    tables = {
        "queue_daily_usage": daily_ops.queue_daily_usage(queue_logs.queue_samples(queue_lines), catalog),
        "host_size_daily_usage": host_size.host_size_daily_usage(
            host_logs.host_queue_samples(host_lines), catalog
        ),
        "queue_reject_counts": queue_logs.reject_counts(queue_lines),
    }
    written = [(name, publish_table(df, os.path.join(out, name))) for name, df in tables.items()]
    return spark.createDataFrame(written, "name string, rows bigint")


def refresh_daily_usage(spark: SparkSession, tables_dir: str, store: str, months: list[str]) -> DataFrame:
    """Recompute the listed months (`YYYY-MM`) of a stored daily table.

    The store is parquet partitioned by `src_month`; each listed month's
    folder is replaced at once, and other months are left untouched.  A
    rerun, or a run restarted after a stop, writes the same folders again,
    so no month is doubled, lost or half written.  Returns the store.
    """
    lines = inputs.queue_lines(spark, tables_dir)
    catalog = inputs.catalog(spark, tables_dir)
    for ym in sorted(set(months)):
        month_lines = lines_in_months(lines, ym, ym, "q")
        rows = daily_ops.queue_daily_usage(queue_logs.queue_samples(month_lines), catalog)
        publish_table(rows.drop("src_month"), os.path.join(store, f"src_month={ym}"))
    return read_daily_store(spark, store)


def read_daily_store(spark: SparkSession, store: str) -> DataFrame:
    """Read a month-partitioned daily table with the daily table's columns."""
    return spark.read.parquet(store).select(*daily_ops.DAILY_COLUMNS).withColumn(
        "src_month", F.col("src_month").cast("string")
    )


def ingest_new_host_files(spark: SparkSession, lines: DataFrame, store: str) -> list[str]:
    """Append host queue samples of host log files not yet in the store.

    Each file lands in its own folder `file_name=<name>` through an atomic
    move; an existing folder is the durable record that the file is done.
    A run stopped midway leaves whole folders only, and the next run picks
    up the files that are still missing.  Returns the files ingested now.
    """
    done = {name.split("=", 1)[1] for name in _subfolders(spark, store) if name.startswith("file_name=")}
    fresh = [name for name in _file_names(lines) if name not in done]
    for name in fresh:
        samples = host_logs.host_queue_samples(lines.where(F.col("file_name") == name))
        publish_table(samples, os.path.join(store, f"file_name={name}"))
    return fresh


def read_host_sample_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored host queue samples, with the sample columns only."""
    return spark.read.parquet(store).select(*host_logs.HOST_SAMPLE_COLUMNS)


def month_names(start_ym: str, end_ym: str) -> list[str]:
    """`YYYY-MM` texts of an inclusive month range."""
    return [f"20{m[:2]}-{m[2:]}" for m in months_in_range(start_ym, end_ym)]
