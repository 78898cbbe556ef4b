"""The queue catalog: queuename -> group (queuetotal) and class (class_util)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_COLUMNS = ("queuename", "queuetotal", "class_util")


def catalog_columns(catalog: DataFrame) -> DataFrame:
    """The three used catalog columns, bound by name; others are ignored."""
    return catalog.select(*CATALOG_COLUMNS)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a hand-kept catalog CSV with a header.

    No schema is passed, since a CSV schema binds by position; every column
    is read as text and the used ones are picked by name.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return catalog_columns(raw)


def read_catalog_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog stored as parquet and pick the used columns by name."""
    return catalog_columns(spark.read.parquet(path))
