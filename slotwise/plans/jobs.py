"""Jobs over a folder of input tables, one function per report.

Every job takes a `SparkSession` and the folder holding the input tables and
returns a DataFrame; nothing is collected to the driver.  Jobs that share a
stage (samples, enriched samples, the daily table) build it with the same
functions, so Spark sees the same plan and can reuse exchanges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import daily as daily_ops
from slotwise.operators.joins import enrich_with_catalog
from slotwise.operators import (
    analytics,
    cross_checks,
    host_logs,
    host_reports,
    host_size,
    log_quality,
    polls,
    queue_logs,
    queue_reports,
    trend,
)
from slotwise.plans import inputs
from slotwise.sources.lines import lines_in_months

DEFAULT_QUEUE_RANGE = ("2024-11", "2025-02")
DEFAULT_HOST_RANGE = ("2025-01", "2025-03")


# --- queue log ingest -------------------------------------------------------


def queue_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed queue samples, rejected lines left out."""
    return queue_logs.queue_samples(inputs.queue_lines(spark, tables_dir))


def queue_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected queue log line with its reason."""
    return queue_logs.queue_log_quarantine(inputs.queue_lines(spark, tables_dir))


def queue_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per queue log file: lines rejected as too wide, bad time, 1970-01-01."""
    return queue_logs.reject_counts(inputs.queue_lines(spark, tables_dir))


def enriched_queue_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue samples joined to every matching catalog entry."""
    return queue_reports.enriched_queue_samples(
        queue_samples(spark, tables_dir), inputs.catalog(spark, tables_dir)
    )


def _timed_enriched(spark: SparkSession, tables_dir: str, once_per_line: bool) -> DataFrame:
    """Catalog-enriched samples that keep the poll time `epoch_s`.

    With `once_per_line`, a line written twice into one file (a collector
    retry) is parsed once, so per-poll sums do not double it.
    """
    lines = inputs.queue_lines(spark, tables_dir)
    if once_per_line:
        lines = queue_logs.distinct_lines(lines)
    return enrich_with_catalog(queue_logs.queue_samples(lines), inputs.catalog(spark, tables_dir), how="left")


# --- daily usage table ------------------------------------------------------


def queue_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, date and group: mean used slots, main capacity, util, class."""
    return daily_ops.queue_daily_usage(queue_samples(spark, tables_dir), inputs.catalog(spark, tables_dir))


def queue_daily_usage_month_range(
    spark: SparkSession,
    tables_dir: str,
    start_ym: str = DEFAULT_QUEUE_RANGE[0],
    end_ym: str = DEFAULT_QUEUE_RANGE[1],
) -> DataFrame:
    """The daily table over the files of an inclusive month range."""
    lines = lines_in_months(inputs.queue_lines(spark, tables_dir), start_ym, end_ym, "q")
    return daily_ops.queue_daily_usage(queue_logs.queue_samples(lines), inputs.catalog(spark, tables_dir))


def daily_mean_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean used slots per file, date and group, main and members together."""
    return daily_ops.daily_mean_usage(enriched_queue_samples(spark, tables_dir))


def daily_main_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity and class on the first main-queue line per file, date, group."""
    return daily_ops.daily_main_capacity(enriched_queue_samples(spark, tables_dir))


# --- trends -----------------------------------------------------------------


def utilization_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: summed used slots over summed capacity of all groups."""
    return trend.utilization_trend(queue_daily_usage(spark, tables_dir))


def utilization_trend_selection(
    spark: SparkSession,
    tables_dir: str,
    groups: Sequence[str | None] | None = None,
    classes: Sequence[str | None] = ("shared", None),
) -> DataFrame:
    """The trend restricted to chosen (folded) groups and classes.

    Without `groups`, the selection is `gen` plus the group with the most
    rows in the daily table, the busiest group to chart beside it.
    """
    daily = queue_daily_usage(spark, tables_dir)
    if groups is None:
        groups = ["gen", trend.largest_group(daily)]
    return trend.utilization_trend(daily, groups, classes)


def class_daily_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend split by class."""
    return trend.class_daily_utilization(queue_daily_usage(spark, tables_dir))


def trend_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selectable group names (with -pub folded) and classes."""
    return trend.trend_facets(queue_daily_usage(spark, tables_dir))


# --- queue reports ----------------------------------------------------------


def group_daily_usage_poll_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue_reports.group_daily_usage_poll_sums(_timed_enriched(spark, tables_dir, once_per_line=True))


def group_hourly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue_reports.group_hourly_usage(_timed_enriched(spark, tables_dir, once_per_line=False))


def group_peak_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue_reports.group_peak_daily_usage(_timed_enriched(spark, tables_dir, once_per_line=True))


def main_vs_member_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue_reports.main_vs_member_usage(_timed_enriched(spark, tables_dir, once_per_line=True))


def group_util_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue_reports.group_util_quantiles(enriched_queue_samples(spark, tables_dir))


def queue_daily_usage_by_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = queue_logs.distinct_lines(inputs.queue_lines(spark, tables_dir))
    return queue_reports.queue_daily_usage_by_queue(queue_logs.queue_samples(lines))


def capacity_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue_reports.capacity_changes(queue_samples(spark, tables_dir))


def pub_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue_reports.pub_share_daily(queue_daily_usage(spark, tables_dir))


def group_monthly_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue_reports.group_monthly_utilization(queue_daily_usage(spark, tables_dir))


def top_groups_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue_reports.top_groups_by_month(group_monthly_utilization(spark, tables_dir))


def busy_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue_reports.busy_streaks(queue_daily_usage(spark, tables_dir))


def groups_without_main_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue_reports.groups_without_main_queue(
        queue_daily_usage(spark, tables_dir), inputs.catalog(spark, tables_dir)
    )


def group_usage_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue_reports.group_usage_forecast(queue_daily_usage(spark, tables_dir))


def utilization_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue_reports.utilization_anomalies(queue_daily_usage(spark, tables_dir))


def monthly_slot_hour_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and queue: owner, hours covered, and slot-hours used and offered."""
    return polls.monthly_slot_hours(queue_samples(spark, tables_dir), inputs.catalog_owners(spark, tables_dir))


def missing_queue_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and queue: polls that should list the queue, and those that lack it."""
    return polls.missing_samples(queue_samples(spark, tables_dir))


def group_capacity_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals of constant capacity of each group's main queue."""
    return polls.capacity_timeline(queue_samples(spark, tables_dir), inputs.catalog(spark, tables_dir))


def owner_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily used slots and capacity per owning unit."""
    return trend.owner_daily_usage(queue_daily_usage(spark, tables_dir), inputs.catalog_owners(spark, tables_dir))


# --- host log ingest --------------------------------------------------------


def host_queue_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host queue line with its own time and its host's name and cores."""
    return host_logs.host_queue_samples(inputs.host_lines(spark, tables_dir))


def host_block_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_logs.host_block_lines(inputs.host_lines(spark, tables_dir))


def host_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_logs.host_usage(inputs.host_lines(spark, tables_dir))


def host_queue_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_logs.host_queue_inventory(inputs.host_lines(spark, tables_dir))


def host_size_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_size.host_size_daily_usage(
        host_queue_samples(spark, tables_dir), inputs.catalog(spark, tables_dir)
    )


def host_size_daily_usage_month_range(
    spark: SparkSession,
    tables_dir: str,
    start_ym: str = DEFAULT_HOST_RANGE[0],
    end_ym: str = DEFAULT_HOST_RANGE[1],
) -> DataFrame:
    lines = lines_in_months(inputs.host_lines(spark, tables_dir), start_ym, end_ym, "h")
    return host_size.host_size_daily_usage(host_logs.host_queue_samples(lines), inputs.catalog(spark, tables_dir))


# --- host reports -----------------------------------------------------------


def _inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_logs.host_queue_inventory(
        inputs.host_lines(spark, tables_dir), with_total=True, with_host_line=True
    )


def host_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_reports.host_outages(inputs.host_lines(spark, tables_dir))


def host_capacity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_reports.host_capacity_daily(inputs.host_lines(spark, tables_dir))


def arch_slot_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_reports.arch_slot_share(inputs.host_lines(spark, tables_dir))


def queue_state_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_reports.queue_state_daily(_inventory(spark, tables_dir))


def drained_slot_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_reports.drained_slot_loss(_inventory(spark, tables_dir))


def host_queue_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_reports.host_queue_membership(_inventory(spark, tables_dir))


def host_memory_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_reports.host_memory_usage(_inventory(spark, tables_dir))


def queue_host_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_reports.queue_host_spread(host_queue_samples(spark, tables_dir))


def host_usage_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_reports.host_usage_by_group(host_queue_samples(spark, tables_dir), inputs.catalog(spark, tables_dir))


def approx_distinct_hosts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_reports.approx_distinct_hosts_daily(
        host_queue_samples(spark, tables_dir), inputs.catalog(spark, tables_dir)
    )


def heavy_hitter_queues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_reports.heavy_hitter_queues(host_queue_samples(spark, tables_dir))


def oversubscribed_host_queues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_reports.oversubscribed_host_queues(host_queue_samples(spark, tables_dir))


def host_daily_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_reports.host_daily_utilization(host_usage(spark, tables_dir))


def idle_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_reports.idle_hosts(host_usage(spark, tables_dir), host_queue_samples(spark, tables_dir))


# --- input checks -----------------------------------------------------------


def _all_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.queue_lines(spark, tables_dir).unionByName(inputs.host_lines(spark, tables_dir))


def catalog_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_quality.catalog_entries(inputs.catalog(spark, tables_dir))


def catalog_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_quality.catalog_conflicts(inputs.catalog(spark, tables_dir))


def uncataloged_queues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_quality.uncataloged_queues(
        queue_samples(spark, tables_dir), host_queue_samples(spark, tables_dir), inputs.catalog(spark, tables_dir)
    )


def duplicate_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_quality.duplicate_log_lines(_all_lines(spark, tables_dir))


def late_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_quality.late_log_lines(_all_lines(spark, tables_dir))


def poll_gaps(spark: SparkSession, tables_dir: str, min_gap_s: int = log_quality.DEFAULT_MIN_GAP_S) -> DataFrame:
    return log_quality.poll_gaps(queue_samples(spark, tables_dir), host_usage(spark, tables_dir), min_gap_s)


def host_log_line_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_logs.host_log_line_kinds(inputs.host_lines(spark, tables_dir)).drop("line")


def host_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_logs.host_log_quarantine(inputs.host_lines(spark, tables_dir))


# --- queue logs against host logs -------------------------------------------


def queue_vs_host_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_checks.queue_vs_host_usage(
        group_daily_usage_poll_sums(spark, tables_dir), host_usage_by_group(spark, tables_dir)
    )


def queue_vs_host_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_checks.queue_vs_host_capacity(queue_samples(spark, tables_dir), host_queue_samples(spark, tables_dir))


def shared_hardware_pools(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_checks.shared_hardware_pools(host_queue_samples(spark, tables_dir))


# --- statistics ---------------------------------------------------------------


def group_usage_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.group_usage_correlation(queue_daily_usage(spark, tables_dir))


def host_usage_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.host_usage_profile_clusters(host_reports.hourly_busy_profile(host_usage(spark, tables_dir)))
