"""Streaming jobs fed in several batches, stopped and restarted.

The sample tables are cut into line-id ordered chunk files; a first run sees
half of them, a second run from the same checkpoint sees the rest.  The
final tables must equal the batch jobs over all lines.
"""

import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from slotwise.operators import  queue_logs
from slotwise.plans import inputs, streams
from slotwise.sources.lines import LINES_SCHEMA
from slotwise.streaming import host_streams, queue_streams
from tests.fixtures import CATALOG, H_2501, Q_2501
from tests.helpers import catalog_df, lines_df

CHUNKS = 4


def _chunk_files(source, folder, table, upto):
    rows = pq.read_table(source).sort_by("line_id")
    size = math.ceil(rows.num_rows / CHUNKS)
    for k in range(upto):
        pq.write_table(rows.slice(k * size, size), os.path.join(folder, f"{table}-{k:04d}.parquet"))


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


ONCE = {"availableNow": True}


@pytest.fixture(scope="module")
def tables_dir(tables_root):
    return os.path.join(tables_root, "sf0.001")


def _same(stream_df, batch_df):
    cols = batch_df.columns
    assert _norm(stream_df.select(*cols).collect()) == _norm(batch_df.collect())


STORING = {
    "reject_counts": ("queue_log_lines", lambda s, c, o, k: queue_streams.start_reject_counts(s, o, k, ONCE)),
    "daily_usage": ("queue_log_lines", lambda s, c, o, k: queue_streams.start_daily_usage(s, c, o, k, ONCE)),
    "hourly_usage": ("queue_log_lines", lambda s, c, o, k: queue_streams.start_hourly_usage(s, c, o, k, ONCE)),
    "poll_utilization": ("queue_log_lines", lambda s, c, o, k: queue_streams.start_poll_utilization(s, o, k, ONCE)),
    "host_usage": ("host_log_lines", lambda s, c, o, k: host_streams.start_host_usage(s, o, k, ONCE)),
    "host_down_alerts": ("host_log_lines", lambda s, c, o, k: host_streams.start_host_down_alerts(s, o, k, ONCE)),
}


def test_poll_windows_brute_force(spark, tables_dir):
    lines = pq.read_table(os.path.join(tables_dir, "queue_log_lines.parquet")).to_pandas()
    lines = lines.drop_duplicates(["file_name", "line"])
    samples = queue_logs.queue_samples(spark.createDataFrame(lines, LINES_SCHEMA)).toPandas()
    expected = {}
    for _, row in samples.iterrows():
        start = math.floor(row["epoch_s"] / 600) * 600
        polls, used, offered = expected.get(start, (set(), None, None))
        polls.add(row["epoch_s"])
        if not math.isnan(row["cores_util"]):
            used = (used or 0.0) + row["cores_util"]
        if not math.isnan(row["cores_total"]):
            offered = (offered or 0.0) + row["cores_total"]
        expected[start] = (polls, used, offered)
    got = {
        r["window_start"].timestamp(): (r["polls"], r["used"], r["offered"])
        for r in queue_streams.poll_windows(inputs.queue_lines(spark, tables_dir)).collect()
    }
    assert len(got) == len(expected)
    for start, (polls, used, offered) in expected.items():
        g = got[float(start)]
        assert g[0] == len(polls)
        assert (g[1] is None and used is None) or math.isclose(g[1], used)
        assert (g[2] is None and offered is None) or math.isclose(g[2], offered)


# Made-up lines: one host line written twice, and two hosts that share a line id.
SHARED_IDS = [
    (0, "2501.h", "1735689600 n1 linux-x64 16 3.1 64.0G 8.0G"),
    (0, "2501.h", "1735689600 n1 linux-x64 16 3.1 64.0G 8.0G"),
    (1, "2501.h", "1735689600    alpha BIP 0/4/16"),
    (2, "2501.h", "1735689600 n2 linux-x64 8 3.1 64.0G 8.0G"),
    (2, "2502.h", "1738368000 n3 linux-x64 4 3.1 64.0G 8.0G"),
    (3, "2502.h", "1738368000    alpha BIP 0/2/16"),
    (None, "2502.h", "1738368000 n4 linux-x64 4 3.1 64.0G 8.0G"),
]


def _count_reads(spark, monkeypatch, module, name):
    """Counts the lines that the module's function `name` is given, each time they are read."""
    read, parse = spark.sparkContext.accumulator(0), getattr(module, name)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(module, name, lambda lines, *rules: parse(lines.mapInArrow(counted, LINES_SCHEMA), *rules))
    return read


# Made-up lines: a host that is down at two polls, the first of them written twice, and one that is up in between.
DOWN_TWICE = [
    (0, "2501.h", "1735689600 n1 linux-x64 - - 64.0G -"),
    (0, "2501.h", "1735689600 n1 linux-x64 - - 64.0G -"),
    (1, "2501.h", "1735689900 n1 linux-x64 - - 64.0G -"),
    (2, "2501.h", "1735689600 n2 linux-x64 - - 64.0G -"),
    (3, "2501.h", "1735689900 n2 linux-x64 8 3.1 64.0G 8.0G"),
    (4, "2501.h", "1735690200 n2 linux-x64 - - 64.0G -"),
    (5, "2501.h", ""),
]


# Made-up lines: a full queue, and a host that is down at two polls in a row.
FULL_QUEUE = "\n1735693200 beta 0.9 40 0 0 40 0 0"
DOWN_HOST = "\n1735690500 n2 linux-x64 - - 64.0G -"


@pytest.mark.parametrize(
    "job",
    [
        streams.group_saturation_alerts,
        streams.queue_samples_stream,
        streams.queue_reject_counts_stream,
        streams.poll_utilization_stream,
        streams.queue_daily_usage_stream,
        streams.host_down_alerts,
        streams.host_usage_stream,
    ],
)
def test_tables_stored_as_folders(spark, scratch, job):
    """A table kept as a folder of files gives the same rows as one kept as a single file."""
    tables = {
        "queue_log_lines": lines_df(spark, {"2501.q": Q_2501 + FULL_QUEUE}),
        "host_log_lines": lines_df(spark, {"2501.h": H_2501 + DOWN_HOST}),
        "queue_catalog": catalog_df(spark, CATALOG),
    }
    one_file, folder = os.path.join(scratch, "file"), os.path.join(scratch, "folder")
    os.makedirs(one_file)
    for name, rows in tables.items():
        pq.write_table(rows.toArrow(), os.path.join(one_file, f"{name}.parquet"))
        rows.repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    expected = job(spark, one_file)
    assert expected.count() > 0
    _same(job(spark, folder), expected)
