import datetime as dt

from slotwise.operators.host_logs import host_queue_inventory, host_queue_samples, host_usage

from tests.fixtures import H_2501
from tests.helpers import as_set, lines_df


def _lines(spark, **kw):
    return lines_df(spark, {"2501.h": H_2501}, **kw)


def test_host_queue_samples(spark):
    got = as_set(
        host_queue_samples(_lines(spark)),
        ["timestamp", "hostname", "ncpu", "queue", "cores_util", "cores_total"],
    )
    expected = sorted(
        [
            (1735689600, None, None, "alpha", 9, 16),
            (1735689600, "n1", 16, "alpha", 4, 16),
            (1735689600, "n1", 16, "alpha-long", 2, 8),
            (1735689600, "n1", 16, "alpha", 1, 16),
            (1735689600, "n4", 8, "beta", 3, 8),
            (1735689900, "n1", 16, "alpha", 12, 16),
            (1735689900, "n1", 16, "nocls", 1, 4),
            (1735690200, "n1", 16, "alpha", 5, 16),
            (1735689900, "n1", 16, "alpha", 2, 16),
        ],
        key=repr,
    )
    assert got == expected


def test_host_usage(spark):
    got = as_set(host_usage(_lines(spark)), ["timestamp", "hostname", "ncpu", "total_used"])
    expected = sorted(
        [
            (1735689600, "n1", 16, 7),
            (1735689600, "n3", 32, 0),
            (1735689600, "n4", 8, 3),
            (1735689900, "n1", 16, 13),
            (1735690200, "beta", 0, 0),
            (1735690200, "n5", 4, 0),
            (1735690200, "n5", 4, 0),
        ],
        key=repr,
    )
    assert got == expected


def test_host_queue_inventory(spark):
    got = as_set(
        host_queue_inventory(_lines(spark)),
        ["time", "host", "cores", "MEMTOT", "MEMUSE", "queue", "used", "drained"],
    )
    expected = sorted(
        [
            (None, None, None, None, None, "alpha", 9, None),
            ("1735689600", "n1", "16", "64.0G", "8.0G", "alpha", 4, None),
            ("1735689600", "n1", "16", "64.0G", "8.0G", "alpha-long", 2, "d"),
            ("1735689600", "n2", "-", "64.0G", "-", "alpha", 1, "au"),
            ("1735689600", "n3", "32", "128.0G", "1.0G", "beta", 3, None),
            ("1735689900", "n1", "16", "64.0G", "9.0G", "alpha", 5, None),
            ("1735689900", "n1", "16", "64.0G", "9.0G", "alpha", 2, None),
            ("1735689900", "n1", "16", "64.0G", "9.0G", "beta", 7, None),
            ("1735690200", "n5", "4", "16.0G", "1.0G", None, None, None),
            ("1735690200", "n5", "4", "16.0G", "1.0G", None, None, None),
        ],
        key=repr,
    )
    assert got == expected


def test_tiny_segments_change_nothing(spark):
    base = as_set(host_queue_samples(_lines(spark, gap=3)))
    tiny = as_set(host_queue_samples(_lines(spark, gap=3), lines_per_segment=2))
    assert base == tiny
    base_u = as_set(host_usage(_lines(spark, gap=3)))
    tiny_u = as_set(host_usage(_lines(spark, gap=3), lines_per_segment=1))
    assert base_u == tiny_u
    base_i = as_set(host_queue_inventory(_lines(spark, gap=3)))
    tiny_i = as_set(host_queue_inventory(_lines(spark, gap=3), lines_per_segment=2))
    assert base_i == tiny_i
