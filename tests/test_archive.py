"""The log archive on small files, and laws that the poll reports must keep."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from slotwise.operators.host_logs import host_usage
from slotwise.operators.host_reports import heavy_hitter_queues
from slotwise.operators.ordered import carry_last
from slotwise.operators.queue_logs import queue_samples


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", newline="") as handle:
        handle.write("".join(line + "\n" for line in lines))


def test_carry_reads_its_input_once(spark, tables_root):
    lines = spark.read.parquet(os.path.join(tables_root, "sf0.001", "host_log_lines.parquet"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = host_usage(lines)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("reverse", [False, True])
def test_carry_over_empty_segments(spark, reverse):
    rows = [(None if i % 2 else "a", i, i if i % 50 == 3 else None) for i in range(0, 400, 7)]
    df = spark.createDataFrame(rows, "k string, i long, v long")
    found = carry_last(df, ["k"], ["i"], F.col("v"), "near", F.floor(F.col("i") / 10), inclusive=False, reverse=reverse)
    for row in found.collect():
        near = [v for k, i, v in rows if k == row.k and v is not None and (i > row.i if reverse else i < row.i)]
        assert row.near == ((min(near) if reverse else max(near)) if near else None)


@pytest.fixture(scope="module")
def samples(spark, tables_root):
    return queue_samples(spark.read.parquet(os.path.join(tables_root, "sf0.001", "queue_log_lines.parquet")))


def test_heavy_queues(spark):
    rows = spark.createDataFrame([("a",)] * 90 + [("b",)] * 9 + [("c",)], "queue string")
    assert sorted(tuple(r) for r in heavy_hitter_queues(rows, 0.05).collect()) == [("a", 90), ("b", 9)]
