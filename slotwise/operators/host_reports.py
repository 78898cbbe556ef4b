"""Reports over host lines, host queue samples and the host queue inventory.

Host lines here follow the outage rule: the first field is digits and the
third an architecture name beginning ``linux-``; a host is *down* at a poll
when its fifth field (the load) is ``-``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.numbers import memory_gib, to_bigint_digits
from slotwise.functions.text import field, strip_ws, whitespace_split
from slotwise.functions.time import epoch_to_date, src_month_of
from slotwise.operators.barriers import computed_once
from slotwise.operators.host_logs import carry_host, with_line_kind
from slotwise.operators.joins import enrich_with_catalog
from slotwise.operators.ordered import carry_last

# 2000-01-01T00:00:00Z: earlier host times are bogus.
SANE_EPOCH_S = 946684800

_DAY = 86400


def host_polls(lines: DataFrame) -> DataFrame:
    """Host lines by the outage rule, one row per line.

    Columns: line_id, file_name, src_month, t, hostname, arch, ncpu, down.
    """
    tokens = whitespace_split(F.col("line"))
    rows = lines.select("line_id", "file_name", "line", computed_once(tokens).alias("_t"))
    first = field(F.col("_t"), 1)
    arch = field(F.col("_t"), 3)
    is_host = first.rlike(r"^[0-9]+\z") & arch.startswith("linux-")
    return rows.where(is_host).select(
        "line_id",
        "file_name",
        src_month_of(F.col("file_name")).alias("src_month"),
        to_bigint_digits(first).alias("t"),
        field(F.col("_t"), 2).alias("hostname"),
        arch.alias("arch"),
        to_bigint_digits(field(F.col("_t"), 4)).alias("ncpu"),
        F.coalesce(field(F.col("_t"), 5) == "-", F.lit(False)).alias("down"),
    )


def host_outages(lines: DataFrame, min_polls: int = 1) -> DataFrame:
    """Runs of consecutive down polls per host, across all files.

    Each distinct (host, poll time) is down when any of its lines is down.
    Every down poll is tagged with the latest up poll before it and the
    next up poll after it (carried scans segmented by day, so a host with
    many polls is never sorted in one task); the down polls sharing the same
    preceding up poll form one run.
    """
    polls = (
        host_polls(lines)
        .where(F.col("t").isNotNull())
        .groupBy("hostname", "t")
        .agg(F.max(F.col("down").cast("int")).alias("down"))
    )
    return outage_runs(polls, min_polls)


def outage_runs(polls: DataFrame, min_polls: int = 1) -> DataFrame:
    """Runs of consecutive down polls from (hostname, t, down) poll rows.

    `down` is 1 for a down poll and 0 for an up one; each (hostname, t)
    appears once.
    """
    up_t = F.when(F.col("down") == 0, F.col("t"))
    day = F.floor(F.col("t") / F.lit(_DAY))
    with_prev = carry_last(polls, ["hostname"], ["t"], up_t, "_prev_up", day, inclusive=False)
    with_both = carry_last(
        with_prev, ["hostname"], ["t"], up_t, "_next_up", day, inclusive=False, reverse=True
    )
    return (
        with_both.where(F.col("down") == 1)
        .groupBy("hostname", "_prev_up")
        .agg(
            F.min("t").alias("start_t"),
            F.max("t").alias("end_t"),
            F.count(F.lit(1)).alias("polls"),
            F.min("_next_up").alias("next_up_t"),
        )
        .where(F.col("polls") >= min_polls)
        .select("hostname", "start_t", "end_t", "polls", "next_up_t")
    )


def host_capacity_daily(lines: DataFrame) -> DataFrame:
    """Per date: hosts reporting, hosts down at some poll, polls, cores per poll."""
    polls = host_polls(lines).where(F.col("t") >= SANE_EPOCH_S).withColumn(
        "date", epoch_to_date(F.col("t"))
    )
    up_cores = F.when(~F.col("down"), F.col("ncpu"))
    return (
        polls.groupBy("date")
        .agg(
            F.count_distinct("hostname").alias("hosts"),
            F.count_distinct(F.when(F.col("down"), F.col("hostname"))).alias("hosts_down"),
            F.count_distinct("t").alias("polls"),
            F.sum(up_cores).alias("_cores"),
        )
        .select(
            "date",
            "hosts",
            "hosts_down",
            "polls",
            F.try_divide(F.coalesce(F.col("_cores"), F.lit(0)).cast("double"), F.col("polls")).alias(
                "mean_cores"
            ),
        )
    )


def arch_slot_share(lines: DataFrame, lines_per_segment: int = 1 << 20) -> DataFrame:
    """Per date and architecture: hosts, cores offered and slots used.

    Queue lines (the host-size rules, tested first) are attached to the
    latest host line before them by the outage rule; a host line's used
    slots are the sum over its queue lines.
    """
    kinds = with_line_kind(lines.select("line_id", "file_name", "line"), strip_ws(F.col("line")))
    is_queue = F.coalesce(F.col("kind") == "queue", F.lit(False))
    first, arch = field(F.col("_f"), 1), field(F.col("_f"), 3)
    is_host = first.rlike(r"^[0-9]+\z") & arch.startswith("linux-")
    classified = kinds.select(
        "line_id",
        "file_name",
        computed_once(F.when(is_queue, F.lit("queue")).when(is_host, F.lit("host"))).alias("kind"),
        to_bigint_digits(first).alias("t"),
        field(F.col("_f"), 2).alias("hostname"),
        arch.alias("arch"),
        to_bigint_digits(field(F.col("_f"), 4)).alias("ncpu"),
        F.when(is_queue, to_bigint_digits(field(F.col("_slots"), 2))).alias("used"),
    )
    blocks = carry_host(classified, ["t", "hostname", "arch", "ncpu"], lines_per_segment, ["file_name", "kind", "used"])
    per_host = (
        blocks.where(F.col("host").isNotNull())
        .groupBy("file_name", F.col("host").alias("h"))
        .agg(F.coalesce(F.sum(F.when(F.col("kind") == "queue", F.col("used"))), F.lit(0)).alias("used"))
    )
    return (
        per_host.select(
            epoch_to_date(F.col("h.t")).alias("date"),
            F.col("h.arch").alias("arch"),
            F.col("h.hostname").alias("hostname"),
            F.col("h.ncpu").alias("ncpu"),
            "used",
        )
        .groupBy("date", "arch")
        .agg(
            F.count_distinct("hostname").alias("hosts"),
            F.coalesce(F.sum("ncpu"), F.lit(0)).alias("core_polls"),
            F.sum("used").alias("used_polls"),
        )
        .withColumn("busy", F.try_divide(F.col("used_polls").cast("double"), F.col("core_polls")))
    )


def _dated_inventory(inventory: DataFrame) -> DataFrame:
    return inventory.where(F.col("queue").isNotNull() & F.col("time").rlike(r"^[0-9]+\z")).withColumn(
        "date", epoch_to_date(to_bigint_digits(F.col("time")))
    )


def _state(drained: Column) -> Column:
    return F.coalesce(F.regexp_replace(drained, r"\r\z", ""), F.lit(""))


def queue_state_daily(inventory: DataFrame) -> DataFrame:
    """Per date and queue state: instances, slots offered and slots used."""
    return (
        _dated_inventory(inventory)
        .withColumn("state", _state(F.col("drained")))
        .groupBy("date", "state")
        .agg(
            F.count(F.lit(1)).alias("instances"),
            F.sum("total").alias("slots"),
            F.sum("used").alias("used"),
        )
    )


def drained_slot_loss(inventory: DataFrame) -> DataFrame:
    """Per date and queue: slots offered on disabled, unreachable or failed instances."""
    state = _state(F.col("drained"))
    lost = state.rlike("[duE]")
    return (
        _dated_inventory(inventory)
        .groupBy("date", "queue")
        .agg(
            F.coalesce(F.sum(F.when(lost, F.col("total"))), F.lit(0)).alias("lost_slot_polls"),
            F.coalesce(F.sum("total"), F.lit(0)).alias("all_slot_polls"),
        )
        .withColumn(
            "lost_share",
            F.try_divide(F.col("lost_slot_polls").cast("double"), F.col("all_slot_polls")),
        )
    )


def host_queue_membership(inventory: DataFrame) -> DataFrame:
    """Per host and queue: first and last poll, polls, peak use, drained polls."""
    rows = inventory.where(
        F.col("host").isNotNull() & F.col("queue").isNotNull() & F.col("time").rlike(r"^[0-9]+\z")
    ).withColumn("t", to_bigint_digits(F.col("time")))
    drained = F.regexp_replace(F.col("drained"), r"\r\z", "")
    return rows.groupBy("host", "queue").agg(
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.count(F.lit(1)).alias("polls"),
        F.max("used").alias("max_used"),
        F.count_if(drained.isNotNull() & (drained != "")).alias("drained_polls"),
    )


def host_memory_usage(inventory: DataFrame) -> DataFrame:
    """Per host and date: memory size and peak and mean memory in use (GiB).

    A host line counts once, by its time, host and memory fields, however many
    queue rows repeat them and however often the line was written.
    """
    host_rows = (
        inventory.where(F.col("host_line_id").isNotNull())
        .select("time", "host", "MEMTOT", "MEMUSE")
        .distinct()
        .where(F.col("time").rlike(r"^[0-9]+\z"))
    )
    return (
        host_rows.select(
            "host",
            epoch_to_date(to_bigint_digits(F.col("time"))).alias("date"),
            memory_gib(F.col("MEMTOT")).alias("_tot"),
            memory_gib(F.col("MEMUSE")).alias("_use"),
        )
        .groupBy("host", "date")
        .agg(
            F.max("_tot").alias("mem_total_gib"),
            F.max("_use").alias("mem_used_max_gib"),
            F.avg("_use").alias("mem_used_mean_gib"),
            F.count(F.lit(1)).alias("polls"),
        )
    )


def _sane_samples(samples: DataFrame) -> DataFrame:
    return samples.where(F.col("hostname").isNotNull() & (F.col("timestamp") >= SANE_EPOCH_S)).withColumn(
        "date", epoch_to_date(F.col("timestamp"))
    )


def queue_host_spread(samples: DataFrame) -> DataFrame:
    """Per date and queue: hosts carrying it and used slots by host size."""
    used = F.col("cores_util")
    ncpu = F.col("ncpu")
    return (
        _sane_samples(samples)
        .groupBy("date", "queue")
        .agg(
            F.count_distinct("hostname").alias("hosts"),
            F.coalesce(F.sum(F.when(ncpu < 32, used)), F.lit(0)).alias("small_used"),
            F.coalesce(F.sum(F.when((ncpu >= 32) & (ncpu < 64), used)), F.lit(0)).alias("mid_used"),
            F.coalesce(F.sum(F.when(ncpu >= 64, used)), F.lit(0)).alias("large_used"),
            F.coalesce(F.sum(F.when(ncpu.isNull(), used)), F.lit(0)).alias("unknown_used"),
        )
    )


def host_usage_by_group(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per date and group: slots used and offered on hosts, summed per poll, averaged."""
    rows = enrich_with_catalog(
        samples.where(F.col("timestamp") >= SANE_EPOCH_S), catalog, how="inner"
    ).where(F.col("queuetotal").isNotNull())
    per_poll = rows.groupBy("timestamp", "queuetotal").agg(
        F.sum("cores_util").alias("_used"), F.sum("cores_total").alias("_total")
    )
    return (
        per_poll.withColumn("date", epoch_to_date(F.col("timestamp")))
        .groupBy("date", "queuetotal")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.avg("_used").alias("mean_used"),
            F.avg("_total").alias("mean_total"),
        )
        .withColumn("util", F.try_divide("mean_used", "mean_total"))
    )


def approx_distinct_hosts_daily(samples: DataFrame, catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date and group (NULL for uncataloged queues): approximate distinct hosts.

    HyperLogLog++ sketches are merged map-side, so a group on every host
    costs no more than any other.
    """
    rows = enrich_with_catalog(_sane_samples(samples), catalog, how="left")
    return rows.groupBy("date", "queuetotal").agg(
        F.approx_count_distinct("hostname", rsd).alias("hosts")
    )


def heavy_hitter_queues(samples: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Queues making up at least `min_share` of all host queue samples.

    Counts are combined map-side per queue; the total is the sum of these few
    counts, so the log is read once.
    """
    counts = samples.groupBy("queue").agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy())
    return counts.withColumn("_total", total).where(F.col("lines") >= min_share * F.col("_total")).select("queue", "lines")


def oversubscribed_host_queues(samples: DataFrame) -> DataFrame:
    """Host queue samples with more used slots than the queue has on the host."""
    return samples.where(F.col("cores_util") > F.col("cores_total")).select(
        "line_id",
        "src_month",
        "timestamp",
        "hostname",
        "queue",
        "cores_util",
        "cores_total",
        (F.col("cores_util") - F.col("cores_total")).alias("excess"),
    )


def host_daily_utilization(usage: DataFrame) -> DataFrame:
    """Per host and date: polls, mean slots in use, largest ncpu, busy share."""
    return (
        usage.where(F.col("timestamp") >= SANE_EPOCH_S)
        .withColumn("date", epoch_to_date(F.col("timestamp")))
        .groupBy("hostname", "date")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.avg("total_used").alias("mean_used"),
            F.max("ncpu").alias("ncpu"),
        )
        .withColumn("busy", F.try_divide("mean_used", F.col("ncpu").cast("double")))
    )


def idle_hosts(usage: DataFrame, samples: DataFrame, min_polls: int = 2) -> DataFrame:
    """Hosts with no slot in use at any poll of a day while offering queues."""
    daily = usage.where(F.col("timestamp") >= SANE_EPOCH_S).withColumn(
        "date", epoch_to_date(F.col("timestamp"))
    )
    per_day = daily.groupBy("hostname", "date").agg(
        F.count(F.lit(1)).alias("polls"),
        F.max("ncpu").alias("ncpu"),
        F.max(F.coalesce(F.col("total_used"), F.lit(0)) != 0).alias("_busy"),
    )
    offering = (
        samples.where(F.col("hostname").isNotNull() & F.col("timestamp").isNotNull())
        .select("hostname", epoch_to_date(F.col("timestamp")).alias("date"))
        .distinct()
    )
    return (
        per_day.where((F.col("polls") >= min_polls) & ~F.col("_busy"))
        .join(offering, ["hostname", "date"], "left_semi")
        .select("hostname", "date", "polls", "ncpu")
    )


def hourly_busy_profile(usage: DataFrame) -> DataFrame:
    """Per host: mean busy share (used / ncpu) at each UTC hour of day."""
    rows = usage.where(
        (F.col("timestamp") >= SANE_EPOCH_S) & (F.col("ncpu") > 0)
    ).select(
        "hostname",
        F.pmod(F.floor(F.col("timestamp") / F.lit(3600)), F.lit(24)).cast("int").alias("hour"),
        (F.col("total_used") / F.col("ncpu")).alias("busy"),
    )
    return rows.groupBy("hostname", "hour").agg(F.avg("busy").alias("busy"))
