"""Builders for small inputs used across the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.sources.lines import LINES_SCHEMA


def lines_df(spark: SparkSession, files: dict[str, str], start_id: int = 0, gap: int = 1) -> DataFrame:
    """A lines DataFrame from {file_name: text}; ids follow file order."""
    rows = []
    next_id = start_id
    for name, text in files.items():
        for line in text.split("\n"):
            rows.append((next_id, name, line))
            next_id += gap
    return spark.createDataFrame(rows, LINES_SCHEMA)


def catalog_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, "queuename string, queuetotal string, class_util string")


def as_set(df: DataFrame, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
