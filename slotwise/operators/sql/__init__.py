"""SQL statements of what some jobs return, used to check the jobs.

Each `<name>.sql` states one job's result over views named after the input
tables (`queue_log_lines`, `host_log_lines`, `queue_catalog`).  A statement
may embed another one as `{name}`.
"""

from __future__ import annotations

from importlib import resources

NAMES = (
    "queue_samples",
    "queue_reject_counts",
    "queue_daily_usage",
    "utilization_trend",
    "host_queue_samples",
    "host_size_daily_usage",
    "host_usage",
    "queue_log_quarantine",
    "enriched_queue_samples",
    "daily_mean_usage",
    "daily_main_capacity",
    "class_daily_utilization",
    "queue_daily_usage_by_queue",
    "utilization_trend_selection",
    "trend_facets",
    "group_daily_usage_poll_sums",
    "group_hourly_usage",
    "group_peak_daily_usage",
    "main_vs_member_usage",
    "duplicate_log_lines",
    "catalog_conflicts",
    "host_queue_inventory",
    "queue_state_daily",
    "host_capacity_daily",
    "host_daily_utilization",
    "drained_slot_loss",
    "pub_share_daily",
    "group_monthly_utilization",
    "top_groups_by_month",
    "busy_streaks",
    "oversubscribed_host_queues",
    "host_usage_by_group",
    "queue_host_spread",
    "host_queue_membership",
    "host_outages",
    "host_memory_usage",
    "uncataloged_queues",
    "host_log_line_kinds",
    "queue_vs_host_usage",
    "queue_vs_host_capacity",
    "late_log_lines",
    "queue_daily_usage_month_range",
    "host_size_daily_usage_month_range",
    "monthly_results_union",
    "daily_usage_then_trend",
    "daily_usage_reload",
    "catalog_entries",
    "idle_hosts",
    "queue_samples_stream",
    "queue_reject_counts_stream",
    "queue_daily_usage_stream",
    "host_usage_stream",
    "group_saturation_alerts",
    "host_down_alerts",
    "poll_utilization_stream",
    "host_block_lines",
    "host_log_quarantine",
    "monthly_slot_hour_statement",
    "missing_queue_samples",
    "group_capacity_timeline",
    "owner_daily_usage",
)

# Statements embedded by others; they state no job's result on their own.
PARTS = ("host_line_fields", "queue_lines_parsed", "queue_samples_once", "host_inventory_rows", "host_poll_lines")


def statement(name: str) -> str:
    """The SQL text of `name`, with embedded statements filled in."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    for other in NAMES + PARTS:
        marker = "{" + other + "}"
        if marker in text:
            text = text.replace(marker, statement(other))
    return text


def statements() -> dict[str, str]:
    return {name: statement(name) for name in NAMES}
