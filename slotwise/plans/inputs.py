"""Loading the input tables of a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from slotwise.sources.catalog import read_catalog_table
from slotwise.sources.lines import read_lines_table


def queue_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines_table(spark, os.path.join(tables_dir, "queue_log_lines.parquet"))


def host_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Host lines are ordered per file before any heavy work, and that
    # ordered scan already spreads over (file, segment) groups.
    return read_lines_table(spark, os.path.join(tables_dir, "host_log_lines.parquet"))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_catalog_table(spark, os.path.join(tables_dir, "queue_catalog.parquet"))


def catalog_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog entry's queue, group and owning unit."""
    return spark.read.parquet(os.path.join(tables_dir, "queue_catalog.parquet")).select("queuename", "queuetotal", "owner")
