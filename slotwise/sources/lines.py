"""Log lines as a DataFrame of (line_id, file_name, line).

Every ingest operator takes such a *lines* DataFrame.  `line_id` orders the
lines of one file (gaps allowed); `file_name` is `YYMM.q` or `YYMM.h`.
"""

from __future__ import annotations


import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)


def months_in_range(start_ym: str, end_ym: str) -> list[str]:
    """`YYMM` keys of the inclusive month range; empty when reversed."""
    return list(pd.period_range(start_ym, end_ym, freq="M").strftime("%y%m"))


def file_names_in_range(start_ym: str, end_ym: str, ext: str) -> list[str]:
    """Log file names (`YYMM.<ext>`) of an inclusive month range."""
    return [f"{m}.{ext}" for m in months_in_range(start_ym, end_ym)]


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored lines table (parquet) with its fixed schema."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def lines_in_months(lines: DataFrame, start_ym: str, end_ym: str, ext: str) -> DataFrame:
    """Keep the lines of files whose month lies in the inclusive range.

    The filter is an `IN` list on `file_name`, so on a parquet table it is
    pushed into the scan.  Missing months simply match nothing; a reversed
    range keeps nothing.
    """
    names = file_names_in_range(start_ym, end_ym, ext)
    if not names:
        return lines.where(F.lit(False))
    return lines.where(F.col("file_name").isin(names))


def read_log_files(
    spark: SparkSession,
    directory: str,
    ext: str,
    start_ym: str | None = None,
    end_ym: str | None = None,
) -> DataFrame:
    """Read raw monthly log files (`YYMM.<ext>`) as a lines DataFrame.

    Files are chosen by name before reading (a glob filter), so absent
    months are skipped and a reversed range reads nothing.  Only a line feed
    ends a line; a carriage return stays part of it.  A large month may be
    kept in numbered parts (`YYMM.<ext>.00000`, `YYMM.<ext>.00001`, ...),
    which are read in the order of their names as one file `YYMM.<ext>`.

    `line_id` is the line's number within its file, from 0, so a file's name
    and `line_id` together name one line.  Each input split counts its own
    lines, and a running sum over a file's splits says where each one starts;
    no task reads a whole file.  That takes a second pass over the text: store
    the result (for example as parquet) before running several jobs on it.
    """
    if start_ym is not None and end_ym is not None:
        months = months_in_range(start_ym, end_ym)
    else:
        months = None
    if months == []:
        return spark.createDataFrame([], LINES_SCHEMA)
    digits = "[0-9]"
    month = f"{{{','.join(months)}}}" if months else digits * 4
    glob = f"{month}.{ext}{{,.{digits * 5}}}"
    raw = (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .option("lineSep", "\n")
        .text(directory)
        .select(
            F.substring("_metadata.file_name", 1, len(f"YYMM.{ext}")).alias("file_name"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        )
    )
    splits = raw.groupBy("file_name", "_path", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("_path", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_start"))
    return raw.join(starts, ["_path", "_block"]).select((F.col("_start") + F.col("_row") - F.col("_first")).alias("line_id"), "file_name", "line")
