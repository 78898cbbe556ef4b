"""Streaming jobs over host log lines.

Only line order ties a queue line to its host, so a host's block may start
in one micro-batch and end in a later one.  Both jobs keep what must cross
batch boundaries as small tables written per batch id (`state/batch=<id>`):
a replayed batch reads the state of the batch before it and writes the same
rows again, so a restart after a stop neither loses nor repeats anything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwise.operators import host_logs, host_reports
from slotwise.sources.tables import VersionedTable, publish_table
from slotwise.streaming.queue_streams import _exists, upsert_into

_OPEN_HOST_COLUMNS = ("file_name", "line_id", "src_month", "ts_text", "timestamp", "hostname", "ncpu", "total_used")


def _state_path(state_dir: str, batch_id: int) -> str:
    return os.path.join(state_dir, f"batch={batch_id}")


def _previous_state(spark: SparkSession, state_dir: str, batch_id: int, schema: str) -> DataFrame:
    # Batch ids are consecutive, so the state before batch N is batch N-1's.
    path = _state_path(state_dir, batch_id - 1)
    if batch_id > 0 and _exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def _host_usage_batch(table: VersionedTable, state_dir: str):
    schema = (
        "file_name string, line_id bigint, src_month string, ts_text string, timestamp bigint, "
        "hostname string, ncpu bigint, total_used bigint"
    )

    upsert = upsert_into(table, ["line_id"], persist=False)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        open_hosts = _previous_state(spark, state_dir, batch_id, schema)
        classified = host_logs.classify_host_lines(batch, "usage").where(F.col("kind").isNotNull())
        resumed = open_hosts.select(
            "line_id",
            "file_name",
            "src_month",
            F.lit("host").alias("kind"),
            "ts_text",
            "timestamp",
            "hostname",
            "ncpu",
            F.lit(None).cast("string").alias("queue"),
            F.lit(None).cast("bigint").alias("cores_util"),
            F.lit(None).cast("bigint").alias("cores_total"),
            F.col("total_used").alias("base_used"),
        )
        events = classified.withColumn("base_used", F.lit(0).cast("bigint")).unionByName(resumed)
        totals = host_logs.host_usage_of_classified(events, with_host_line=True).where(F.col("line_id").isNotNull())
        # Where host lines share a line id, each total is stored once per such line.
        copies = F.sum("host_lines").over(Window.partitionBy("line_id"))
        usage = totals.withColumn("host_lines", copies).withColumn("host_lines", F.explode(F.sequence(F.lit(1), "host_lines"))).drop("host_lines").persist()
        upsert(usage.drop("file_name", "ts_text"), batch_id)
        # The newest host line of each file stays open; max_by combines
        # map-side, so a file with many host lines loads no single task.
        newest = (
            usage.groupBy("file_name")
            .agg(F.max_by(F.struct(*_OPEN_HOST_COLUMNS), F.col("line_id")).alias("_h"))
            .select("_h.*")
        )
        carried = open_hosts.join(newest.select("file_name"), "file_name", "left_anti")
        publish_table(carried.unionByName(newest.select(*_OPEN_HOST_COLUMNS)), _state_path(state_dir, batch_id))
        usage.unpersist()

    return run


def start_host_usage(lines: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Per host line slot totals, kept current as host log lines arrive.

    Lines must arrive in line-id order within a file.  A host line's row is
    written as soon as the line is seen and updated while its block grows.
    The state is one open host line per file.
    """
    state_dir = os.path.join(checkpoint, "open_hosts")
    return (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_host_usage_batch(VersionedTable(lines.sparkSession, out), state_dir))
        .trigger(**trigger)
        .start()
    )


# How far back, in days, a batch first looks for each host's last up poll.
ANCHOR_LOOKBACK_DAYS = 7


def _down_alerts_batch(table: VersionedTable, polls_dir: str, min_polls: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = (
            host_reports.host_polls(batch)
            .where(F.col("t").isNotNull())
            .groupBy("hostname", "t")
            .agg(F.max(F.col("down").cast("int")).alias("down"))
            .withColumn("day", F.floor(F.col("t") / F.lit(86400)))
        )
        own_polls = os.path.join(polls_dir, f"batch={batch_id}")
        if publish_table(fresh, own_polls, partition_by=["day"]) == 0:
            return
        # From here on the stored polls are read, not the log lines again.
        fresh = spark.read.parquet(own_polls)
        stored = spark.read.parquet(polls_dir).where(F.col("batch") <= batch_id)
        earliest = fresh.groupBy("hostname").agg(F.min("t").alias("_first_new"))
        first_day = fresh.agg(F.min("day")).first()[0]
        low_day = first_day - ANCHOR_LOOKBACK_DAYS

        # Runs that end before the last up poll ahead of the new polls cannot
        # change; only each touched host's tail from that up poll is redone.
        # The up poll is sought in the last days first (the store is laid out
        # by day, so that read is pruned); only hosts without one there are
        # looked up in the older history.
        def anchors_in(polls: DataFrame, hosts: DataFrame) -> DataFrame:
            return (
                polls.join(hosts, "hostname")
                .where((F.col("t") < F.col("_first_new")) & (F.col("down") == 0))
                .groupBy("hostname")
                .agg(F.max("t").alias("_anchor"))
            )

        recent = anchors_in(stored.where(F.col("day") >= low_day), earliest)
        missing = earliest.join(recent, "hostname", "left_anti")
        older = anchors_in(stored.where(F.col("day") < low_day), missing)
        touched = earliest.join(recent.unionByName(older), "hostname", "left").select("hostname", "_anchor")
        anchored = touched.where(F.col("_anchor").isNotNull())
        unanchored = touched.where(F.col("_anchor").isNull())
        tail = (
            stored.where(F.col("day") >= low_day)
            .join(anchored.where(F.col("_anchor") >= low_day * 86400), "hostname")
            .unionByName(stored.join(anchored.where(F.col("_anchor") < low_day * 86400), "hostname"))
            .unionByName(stored.join(unanchored, "hostname"))
            .where(F.col("_anchor").isNull() | (F.col("t") >= F.col("_anchor")))
            .groupBy("hostname", "t")
            .agg(F.max("down").alias("down"))
        )
        runs = host_reports.outage_runs(tail, min_polls)
        merged, old = runs, table.read()
        if old is not None:
            stale = old.join(touched, "hostname").where(
                F.col("_anchor").isNull() | (F.col("start_t") > F.col("_anchor"))
            )
            kept = old.join(stale.select("hostname", "start_t"), ["hostname", "start_t"], "left_anti")
            merged = kept.unionByName(runs)
        table.replace(merged)

    return run


def start_host_down_alerts(
    lines: DataFrame, out: str, checkpoint: str, trigger: dict, min_polls: int = 2
) -> StreamingQuery:
    """Hosts reported down at `min_polls` or more consecutive polls.

    Each batch stores its distinct (host, poll time, down) rows, then
    recomputes the outage runs of the hosts it touched from their last up
    poll before the new polls onward, so runs spanning batches join up and
    late polls split or extend runs correctly.
    """
    polls_dir = os.path.join(checkpoint, "polls")
    return (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_down_alerts_batch(VersionedTable(lines.sparkSession, out), polls_dir, min_polls))
        .trigger(**trigger)
        .start()
    )
