"""What plans must not repeat: splitting a log line is the dearest step of most reports."""

from slotwise.operators import analytics, daily, host_logs, host_reports, queue_logs
from tests.fixtures import CATALOG, H_2501, Q_2501
from tests.helpers import catalog_df, lines_df


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_arch_slot_share_splits_a_line_once(spark):
    """The carried host reads one exchange twice, so the plan shows the split twice."""
    plan = _plan(host_reports.arch_slot_share(lines_df(spark, {"2501.h": H_2501})))
    assert plan.count("regexp_extract_all(") == 2


def test_host_log_quarantine_splits_a_line_once_per_rule(spark):
    """At white space and at blanks for the kinds, and again where the reason is named."""
    plan = _plan(host_logs.host_log_quarantine(lines_df(spark, {"2501.h": H_2501})))
    assert plan.count("regexp_extract_all(") <= 4


def test_line_kinds_need_no_split(spark):
    lines = lines_df(spark, {"2501.h": H_2501})
    assert "regexp_extract_all(" not in _plan(host_logs.host_log_line_kinds(lines))


def test_daily_usage_sums_up_queues_before_the_catalog(spark):
    samples = queue_logs.queue_samples(lines_df(spark, {"2501.q": Q_2501}))
    plan = _plan(daily.queue_daily_usage(samples, catalog_df(spark, CATALOG)))
    assert "Aggregate" in plan[plan.index("Join") :]


def test_host_usage_shuffles_only_what_it_returns(spark):
    """Queue names and sizes of a line play no part in its host's used slots."""
    plan = _plan(host_logs.host_usage(lines_df(spark, {"2501.h": H_2501})))
    assert "cores_total" not in plan and "AS queue#" not in plan


def test_profile_clusters_read_the_logs_once(spark):
    """Naming the clusters starts from stored vectors, not from the profile."""
    profile = spark.range(32).selectExpr("concat('n', id % 4) AS hostname", "CAST(id DIV 4 AS INT) AS hour", "id % 4 / 4 AS busy")
    assert "Range (" not in _plan(analytics.host_usage_profile_clusters(profile))
