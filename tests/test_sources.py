"""Readers and writers: raw monthly files, catalog CSV, stored tables."""

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from slotwise.functions.time import drop_epoch_day, with_valid_date
from slotwise.sources.catalog import read_catalog_csv
from slotwise.sources.lines import read_log_files


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="") as handle:
        handle.write(text)


def test_read_log_files_by_month(spark):
    # Made-up log files for the test.
    folder = tempfile.mkdtemp(prefix="slotwise-logs-")
    _write(folder, "2412.q", "1733011200 a 0 1 0 1 2 0 0\n")
    _write(folder, "2501.q", "1735689600 a 0 1 0 1 2 0 0\n1735689600 b 0 2 0 1 4 0 0\n")
    _write(folder, "2503.q", "1740787200 a 0 3 0 1 2 0 0\n")
    _write(folder, "2501.h", "1735689600 n1 linux-x64 4 0.0 1G 1G\n")
    lines = read_log_files(spark, folder, "q", "2025-01", "2025-03")
    got = sorted((r["file_name"], r["line"]) for r in lines.collect())
    assert got == [
        ("2501.q", "1735689600 a 0 1 0 1 2 0 0"),
        ("2501.q", "1735689600 b 0 2 0 1 4 0 0"),
        ("2503.q", "1740787200 a 0 3 0 1 2 0 0"),
    ]
    assert read_log_files(spark, folder, "q", "2025-03", "2025-01").count() == 0
    assert read_log_files(spark, folder, "q", "2026-01", "2026-02").count() == 0


def test_read_log_files_keeps_file_order_across_splits(spark):
    # Made-up lines, enough to span many small input splits.
    folder = tempfile.mkdtemp(prefix="slotwise-logs-")
    text = "".join(f"{1735689600 + i} q{i % 7} 0 {i} 0 0 {i + 1} 0 0\n" for i in range(3000))
    _write(folder, "2501.q", text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_log_files(spark, folder, "q")
        assert lines.rdd.getNumPartitions() > 1
        ordered = [(r["line_id"], r["line"]) for r in lines.orderBy("line_id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert ordered == list(enumerate(text.splitlines()))


def test_read_log_files_numbers_lines_per_file(spark):
    # Made-up files: carriage returns, a blank line, and no line feed at the end.
    folder = tempfile.mkdtemp(prefix="slotwise-logs-")
    _write(folder, "2501.h", "a\r\n\nb\rc\n")
    _write(folder, "2502.h", "a\r\nlast")
    _write(folder, "2503.h", "")
    got = sorted(tuple(r) for r in read_log_files(spark, folder, "h").select("file_name", "line_id", "line").collect())
    assert got == [("2501.h", 0, "a\r"), ("2501.h", 1, ""), ("2501.h", 2, "b\rc"), ("2502.h", 0, "a\r"), ("2502.h", 1, "last")]


def test_read_log_files_joins_numbered_parts(spark):
    # Made-up parts of one month beside a month in a single file.
    folder = tempfile.mkdtemp(prefix="slotwise-logs-")
    _write(folder, "2501.h.00001", "c\n")
    _write(folder, "2501.h.00000", "a\nb\n")
    _write(folder, "2502.h", "d\n")
    _write(folder, "2501.h.old", "no part\n")
    expected = [("2501.h", 0, "a"), ("2501.h", 1, "b"), ("2501.h", 2, "c"), ("2502.h", 0, "d")]
    for months in ((), ("2025-01", "2025-02")):
        got = read_log_files(spark, folder, "h", *months).select("file_name", "line_id", "line").collect()
        assert sorted(tuple(r) for r in got) == expected


def test_catalog_csv_binds_by_name(spark):
    # A made-up catalog with its columns in another order and an extra column.
    folder = tempfile.mkdtemp(prefix="slotwise-cat-")
    _write(folder, "catalog.csv", "owner,class_util,queuename,note,queuetotal\nu1,shared,gen,,gen\nu2,,gen-long,x,gen\n")
    cat = read_catalog_csv(spark, os.path.join(folder, "catalog.csv"))
    assert cat.columns == ["queuename", "queuetotal", "class_util"]
    assert sorted(tuple(r) for r in cat.collect()) == [("gen", "gen", "shared"), ("gen-long", "gen", None)]


def test_valid_date_and_epoch_day(spark):
    df = spark.createDataFrame([(1735689600.0,), (300.0,), (-86400.0,), (1e12,), (None,)], "epoch_s double")
    dated = with_valid_date(df)
    assert sorted(r["date"] for r in dated.collect()) == [dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(2025, 1, 1)]
    assert sorted(r["date"] for r in drop_epoch_day(dated).collect()) == [dt.date(1969, 12, 31), dt.date(2025, 1, 1)]
