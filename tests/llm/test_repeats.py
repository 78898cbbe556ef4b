"""Removal of repeated text and words against a search of every window."""

import time

import numpy as np
import pyarrow as pa
import pytest

from slotwise.llm import repeated_text, runs
from slotwise.llm.common import stored
from slotwise.llm.repeated_text import remove_repeated_text
from slotwise.llm.repeated_words import remove_repeated_words
from tests.llm.rows import documents, texts


def by_search(tokens: list, size: int, within: bool) -> list[list[bool]]:
    first, removed = {}, []
    for doc, found in enumerate(tokens):
        gone = [False] * len(found)
        for i in range(len(found) - size + 1):
            place = first.setdefault(tuple(found[i : i + size]), (doc, i))
            if place != (doc, i) and (within or place[0] < doc):
                gone[i : i + size] = [True] * size
        removed.append(gone)
    return removed


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_text(spark, seed):
    made = texts(seed)
    tokens = [(t or "").encode() for t in made]
    found = {r.doc_id: r for r in remove_repeated_text(documents(spark, made).repartition(3)).collect()}
    assert len(found) == len(made)
    for doc, gone in enumerate(by_search(tokens, 50, within=False)):
        assert found[doc].kept == bytes(b for b, g in zip(tokens[doc], gone) if not g)
        assert found[doc].n_bytes == len(tokens[doc])
        assert sum(s.end - s.start for s in found[doc].removed) == sum(gone)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_words(spark, seed):
    made = texts(seed)
    tokens = [(t or "").encode().split() for t in made]
    found = {r.doc_id: r for r in remove_repeated_words(documents(spark, made).repartition(3)).collect()}
    for doc, gone in enumerate(by_search(tokens, 20, within=True)):
        assert found[doc].kept.encode() == b" ".join(w for w, g in zip(tokens[doc], gone) if not g)
        assert found[doc].n_words == len(tokens[doc])


def test_empty_tables_and_missing_ids(spark):
    empty = documents(spark, ["x"]).limit(0)
    assert remove_repeated_text(empty).count() == 0
    assert remove_repeated_words(empty).count() == 0
    rows = spark.createDataFrame([(None, "w " * 60), (1, "w " * 60), (1, "w " * 60)], "doc_id long, text string")
    assert remove_repeated_text(rows).count() == 3
    kept = {r.doc_id: len(r.kept.split()) for r in remove_repeated_words(rows).collect()}
    assert kept[None] == 60 and kept[1] < 60


def test_long_texts_are_settled_in_lots():
    size, letters = 400_000, np.random.default_rng(1).integers(97, 123, (8, 400_000), np.uint8)
    spans = pa.array([[(0, size)]] * 8, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
    batch = pa.RecordBatch.from_arrays([pa.array(range(8)), pa.array([t.tobytes().decode() for t in letters]), spans], ["doc_id", "text", "spans"])
    lots = [lot.num_rows for lot in runs._find_runs(repeated_text.SEARCH, 50)(iter([batch]))]
    assert sum(lots) == 8 * (size - 49)
    assert max(lots) < 2 * runs.LOT


def test_stored_rows_leave_no_shuffle_files(spark):
    def shuffles() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}

    before = shuffles()
    counts = stored(spark.range(1000).groupBy("id").count(), "test-counts")
    # Executors remove the files a moment later.
    until = time.monotonic() + 10
    while shuffles() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffles() - before
    assert counts.count() == 1000
