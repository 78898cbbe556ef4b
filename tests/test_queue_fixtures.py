import datetime as dt

from slotwise.operators.daily import queue_daily_usage
from slotwise.operators.queue_logs import queue_samples, reject_counts

from tests.fixtures import CATALOG, Q_2501, Q_2502
from tests.helpers import as_set, catalog_df, lines_df

D = dt.date


def _lines(spark):
    return lines_df(spark, {"2501.q": Q_2501, "2502.q": Q_2502})


def test_reject_counts(spark):
    got = as_set(reject_counts(_lines(spark)))
    assert got == [("2025-01", 1, 1, 1), ("2025-02", 0, 0, 0)]


def test_queue_daily_usage(spark):
    daily = queue_daily_usage(queue_samples(_lines(spark)), catalog_df(spark, CATALOG))
    got = as_set(daily, ["date", "queuetotal", "cores_util", "cores_total", "util", "class_util"])
    expected = sorted(
        [
            (D(2025, 1, 1), "alpha", 40.0, 100.0, 0.4, "shared"),
            (D(2025, 1, 1), "beta", 10.0, 40.0, 0.25, "owned"),
            (D(2025, 1, 1), "beta-pub", 6.0, 40.0, 0.15, "shared"),
            (D(2025, 1, 1), "gamma", 7.0, None, None, None),
            (D(2025, 1, 2), "alpha", 30.0, None, None, "shared"),
            (D(2025, 1, 3), "zero", 5.0, 0.0, None, "shared"),
            (D(2025, 2, 1), "alpha", 10.0, 100.0, 0.1, "shared"),
            (D(2025, 2, 1), "alpha", 30.0, 100.0, 0.3, "shared"),
        ],
        key=repr,
    )
    assert got == expected


def _daily(spark):
    return queue_daily_usage(queue_samples(_lines(spark)), catalog_df(spark, CATALOG))
