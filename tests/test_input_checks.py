"""Input checks and statistics against brute-force versions in pandas."""

import datetime as dt
import math
import os
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from slotwise.plans import jobs


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, tables_root):
    return os.path.join(tables_root, request.param)


def _table(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pandas()


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return ("", "")
    return ("v", v)


def test_catalog_entries(spark, tables_dir):
    cat = _table(tables_dir, "queue_catalog")[["queuename", "queuetotal", "class_util"]]
    names = [n for n in cat["queuename"] if n is not None]
    expected = []
    for _, r in cat.iterrows():
        same = sum(1 for n in cat["queuename"] if _key(n) == _key(r["queuename"]))
        flags = []
        if r["queuename"] is None:
            flags.append("null_name")
        if r["class_util"] is None:
            flags.append("null_class")
        if r["queuename"] is not None and re.search(r"^\s|\s$", r["queuename"]):
            flags.append("padded_name")
        if same > 1:
            flags.append("repeated_name")
        expected.append(
            (
                r["queuename"],
                r["queuetotal"],
                r["class_util"],
                same,
                r["queuename"] is not None and r["queuename"] == r["queuetotal"],
                r["queuetotal"] is not None and r["queuetotal"] in names,
                tuple(flags),
            )
        )
    got = [
        (r[0], r[1], r[2], r[3], r[4], r[5], tuple(r[6]))
        for r in jobs.catalog_entries(spark, tables_dir).collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_catalog_conflicts(spark, tables_dir):
    cat = _table(tables_dir, "queue_catalog")[["queuename", "queuetotal", "class_util"]]
    cat = cat.astype(object).where(cat.notna(), None)
    groups = {}
    for _, r in cat.iterrows():
        groups.setdefault(_key(r["queuename"]), []).append(r)
    expected = []
    for rows in groups.values():
        if len(rows) < 2:
            continue
        expected.append(
            (
                rows[0]["queuename"],
                len(rows),
                tuple(sorted({r["queuetotal"] for r in rows if r["queuetotal"] is not None})),
                tuple(sorted({r["class_util"] for r in rows if r["class_util"] is not None})),
                any(r["class_util"] is None for r in rows),
                len({(r["queuetotal"], r["class_util"]) for r in rows}) == 1,
            )
        )
    got = [(r[0], r[1], tuple(r[2]), tuple(r[3]), r[4], r[5]) for r in jobs.catalog_conflicts(spark, tables_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_duplicate_log_lines(spark, tables_dir):
    frames = [_table(tables_dir, "queue_log_lines"), _table(tables_dir, "host_log_lines")]
    lines = pd.concat(frames)
    lines["text"] = lines["line"].map(lambda s: re.sub(r"\s+\Z", "", s))
    lines = lines[lines["text"] != ""]
    grouped = lines.groupby(["file_name", "text"]).agg(copies=("line_id", "size"), first=("line_id", "min"))
    expected = sorted((f, t, int(r["copies"]), int(r["first"])) for (f, t), r in grouped.iterrows() if r["copies"] >= 2)
    got = sorted(tuple(r) for r in jobs.duplicate_log_lines(spark, tables_dir).collect())
    assert got == expected


def test_late_log_lines(spark, tables_dir):
    lines = pd.concat([_table(tables_dir, "queue_log_lines"), _table(tables_dir, "host_log_lines")])
    expected = {}
    for name, part in lines.sort_values("line_id").groupby("file_name"):
        timed, other, back, seen = 0, 0, 0, None
        ts = []
        for line in part["line"]:
            m = re.match(r"^\s*(\S+)", line)
            if not m or not m.group(1).isdigit() or int(m.group(1)) > 2**63 - 1:
                continue
            t = int(m.group(1))
            timed += 1
            ts.append(t)
            month = None
            if t <= 9223372036:
                month = (dt.date(1970, 1, 1) + dt.timedelta(days=t // 86400)).strftime("%y%m")
            if month != name[:4]:
                other += 1
            if seen is not None and t < seen:
                back += 1
            seen = t if seen is None else max(seen, t)
        if timed:
            expected[name] = (timed, other, back, min(ts), max(ts))
    got = {r[0]: tuple(r[1:]) for r in jobs.late_log_lines(spark, tables_dir).collect()}
    assert got == expected


def test_poll_gaps(spark, tables_dir):
    q = jobs.queue_samples(spark, tables_dir).select("epoch_s").toPandas()["epoch_s"]
    h = jobs.host_usage(spark, tables_dir).select("timestamp").toPandas()["timestamp"].astype(float)
    expected = []
    for source, times in (("q", q), ("h", h)):
        ts = sorted({t for t in times if t >= 946684800})
        for a, b in zip(ts, ts[1:]):
            if b - a > 21600:
                expected.append((source, int(a), int(b), int(b - a)))
    got = [
        (r["source"], int(r["gap_start"].replace(tzinfo=dt.timezone.utc).timestamp()),
         int(r["gap_end"].replace(tzinfo=dt.timezone.utc).timestamp()), r["gap_s"])
        for r in jobs.poll_gaps(spark, tables_dir).collect()
    ]
    assert sorted(got) == sorted(expected)


def test_shared_hardware_pools(spark, tables_dir):
    samples = jobs.host_queue_samples(spark, tables_dir).toPandas()
    samples = samples[samples["hostname"].notna()]
    adjacency = {}
    for q, h in zip(samples["queue"], samples["hostname"]):
        adjacency.setdefault(("q", q), set()).add(("h", h))
        adjacency.setdefault(("h", h), set()).add(("q", q))
    expected = []
    seen = set()
    for node in adjacency:
        if node in seen or node[0] != "q":
            continue
        stack, comp = [node], set()
        while stack:
            n = stack.pop()
            if n in comp:
                continue
            comp.add(n)
            stack.extend(adjacency[n] - comp)
        seen |= comp
        queues = sorted(n[1] for n in comp if n[0] == "q")
        hosts = [n for n in comp if n[0] == "h"]
        for q in queues:
            expected.append((q, min(queues, key=lambda s: s.encode()), len(queues), len(hosts)))
    got = [tuple(r) for r in jobs.shared_hardware_pools(spark, tables_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_group_usage_correlation(spark, tables_root):
    tables_dir = os.path.join(tables_root, "sf0.01")
    daily = jobs.queue_daily_usage(spark, tables_dir).toPandas()
    y = daily.groupby(["queuetotal", "date"])["cores_util"].mean().dropna().unstack("queuetotal")
    expected = {}
    names = sorted(y.columns)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            both = y[[a, b]].dropna()
            if len(both) < 20 or both[a].var() == 0 or both[b].var() == 0:
                continue
            r = float(np.corrcoef(both[a], both[b])[0, 1])
            if abs(r) >= 0.8:
                expected[(a, b)] = (len(both), r)
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.group_usage_correlation(spark, tables_dir).collect()}
    assert set(got) == set(expected)
    for key, (n, r) in expected.items():
        assert got[key][0] == n
        assert math.isclose(got[key][1], r, rel_tol=1e-6, abs_tol=1e-9)
