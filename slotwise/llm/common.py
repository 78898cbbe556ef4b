"""Helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.session import run_dir

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once per row however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The text's runs of characters other than ASCII white space, in order; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{WHITE_SPACE}+"), lambda w: w != "")


# Whether Spark removes a query's shuffle files when the query ends.
FREES_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """`df` written once to the cluster's shared folder and read back.

    Later steps then neither repeat the work nor depend on any executor's disk,
    so the shuffle files of the work are removed at once.
    """
    path = run_dir(df.sparkSession, job)
    conf = df.sparkSession.conf
    before = conf.get(FREES_SHUFFLES, "false")
    conf.set(FREES_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        conf.set(FREES_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_copies(docs: DataFrame, groups: DataFrame, stays: str) -> DataFrame:
    """`docs` less the documents for which another one stays.

    `groups` has `doc_id` and, as `stays`, the `doc_id` that stays for it.
    Rows without a `doc_id`, and rows that repeat one that stays, are kept.
    """
    dropped = groups.where(F.col("doc_id") != F.col(stays)).select("doc_id").distinct()
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)
