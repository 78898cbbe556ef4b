"""Streaming jobs over queue log lines.

Each `start_*` function takes a streaming lines DataFrame (see
`read_lines_stream`), an output folder and a checkpoint folder, and returns
the running `StreamingQuery`.  Aggregates run in update mode: every
micro-batch hands over the groups it changed, and `upsert_into` replaces
exactly those rows of the stored `VersionedTable`.  Replaying a batch after a
restart writes the same rows again, so the table ends up the same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwise.functions.time import epoch_to_timestamp
from slotwise.operators import daily as daily_ops
from slotwise.operators import queue_logs, queue_reports
from slotwise.operators.joins import enrich_with_catalog
from slotwise.sources.lines import LINES_SCHEMA
from slotwise.sources.tables import VersionedTable

WINDOW_S = 600
SATURATION = 0.95


def read_lines_stream(
    spark: SparkSession, path: str, name_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Lines tables (parquet files) arriving in folder `path`, as a stream.

    `name_glob` picks the files of one log kind when the folder holds
    other tables too.
    """
    reader = spark.readStream.schema(LINES_SCHEMA)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def upsert_into(table: VersionedTable, keys: list[str], persist: bool = True):
    """A foreachBatch function replacing the stored rows of the batch's keys.

    It reads the batch twice, so it persists it unless the caller has.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.persist() if persist else batch
        merged, old = fresh, table.read()
        if old is not None:
            match = reduce(lambda a, b: a & b, [old[k].eqNullSafe(fresh[k]) for k in keys])
            merged = old.join(fresh, match, "left_anti").unionByName(fresh.select(*old.columns))
        table.replace(merged)
        if persist:
            fresh.unpersist()

    return run


def _start_upsert(rows: DataFrame, store: str, checkpoint: str, keys: list[str], trigger: dict) -> StreamingQuery:
    return (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_into(VersionedTable(rows.sparkSession, store), keys))
        .trigger(**trigger)
        .start()
    )


def start_queue_samples(lines: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append typed queue samples to a parquet table, exactly once."""
    return (
        queue_logs.queue_samples(lines)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def start_reject_counts(lines: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Running reject counts per file."""
    return _start_upsert(queue_logs.reject_counts(lines), out, checkpoint, ["src_month"], trigger)


def start_daily_usage(
    lines: DataFrame, catalog: DataFrame, out: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """The per-file daily group table, kept current as lines arrive.

    The catalog is a fixed table joined to the stream; capacity still comes
    from the main-queue line with the lowest line id, whatever order the
    lines arrive in, because that choice is part of the aggregation state.
    """
    daily = daily_ops.daily_group_usage(enrich_with_catalog(queue_logs.queue_samples(lines), catalog, how="inner"))
    return _start_upsert(daily, out, checkpoint, list(daily_ops.DAILY_KEYS), trigger)


def start_hourly_usage(
    lines: DataFrame, catalog: DataFrame, out: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """Per UTC hour and group usage, kept current as lines arrive."""
    enriched = enrich_with_catalog(queue_logs.queue_samples(lines), catalog, how="left")
    hourly = queue_reports.group_hourly_usage(enriched)
    return _start_upsert(hourly, out, checkpoint, ["hour", "queuetotal"], trigger)


def saturation_alerts(hourly: DataFrame, threshold: float = SATURATION) -> DataFrame:
    """Hours in which a group ran at `threshold` of its capacity or more."""
    return hourly.where(F.col("util") >= threshold).select("hour", "queuetotal", "util")


def poll_windows(lines: DataFrame) -> DataFrame:
    """Cluster-wide used and offered slots per ten-minute window of poll time.

    A line written twice into one file counts once; `polls` is the number
    of distinct poll times in the window.  Works on a static or a streaming
    lines DataFrame.
    """
    parsed = queue_logs.parse_queue_lines(lines)
    kept = parsed.where((F.col("n_fields") > 0) & F.col("reason").isNull()).dropDuplicates(["file_name", "line"])
    start_s = F.floor(F.col("epoch_s") / F.lit(WINDOW_S)) * F.lit(WINDOW_S)
    return (
        kept.groupBy(start_s.alias("_start"))
        .agg(
            F.collect_set("epoch_s").alias("_polls"),
            F.sum("cores_util").alias("used"),
            F.sum("cores_total").alias("offered"),
        )
        .select(
            epoch_to_timestamp(F.col("_start").cast("double")).alias("window_start"),
            F.size("_polls").cast("bigint").alias("polls"),
            "used",
            "offered",
            F.try_divide(F.col("used"), F.col("offered")).alias("util"),
        )
    )


def start_poll_utilization(lines: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Ten-minute poll utilization, kept current as lines arrive.

    Late lines update their window, so no watermark drops them; the
    per-window set of poll times stays small (a few polls per window).
    """
    return _start_upsert(poll_windows(lines), out, checkpoint, ["window_start"], trigger)
