"""Periodic runs against a search of every period and start."""

import random

import pytest

from slotwise.llm.periodic_runs import find_runs
from tests.llm.rows import documents, texts


def by_search(words: list, least: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> bytes:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return b" ".join(w for i, w in enumerate(words) if i not in gone)


def repeating(seed: int) -> list[str]:
    """Made-up texts of few different words, most with a stretch that repeats."""
    draw, made = random.Random(seed), []
    for _ in range(60):
        kinds, size = draw.choice([1, 2, 3, 60]), draw.randint(0, 180)
        words = [str(draw.randrange(kinds)) for _ in range(size)]
        if size > 20 and draw.random() < 0.7:
            begin = draw.randrange(size // 2)
            period = draw.randint(1, (size - begin) // 2)
            words = [w if i < begin else words[begin + (i - begin) % period] for i, w in enumerate(words)]
        made.append(" ".join(words))
    return made


# Tiles of 32 words cut most of these texts at two scales.
@pytest.mark.parametrize(("seed", "tile"), [(1, 1 << 17), (2, 32)])
def test_runs(spark, seed, tile):
    made = [*texts(seed), *repeating(seed)]
    found = {r.doc_id: r for r in find_runs(documents(spark, made).repartition(3), tile=tile).collect()}
    assert len(found) == len(made)
    for doc, text in enumerate(made):
        words = (text or "").encode().split()
        runs = by_search(words, 12)
        assert [tuple(run) for run in found[doc].runs] == runs
        assert found[doc].n_words == len(words)
        assert found[doc].collapsed.encode() == collapsed(words, runs)


def test_very_long_text(spark):
    words = [str(i % 40_000) for i in range(150_000)]
    row = find_runs(documents(spark, [" ".join(words)])).first()
    assert [tuple(run) for run in row.runs] == [(0, 150_000, 40_000)]
    assert row.collapsed == " ".join(words[:40_000])


def test_missing_and_repeated_rows(spark):
    assert find_runs(documents(spark, ["x"]).limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "w " * 60), (1, "w " * 60), (1, "w " * 60), (1, "w v")], "doc_id long, text string")
    assert sorted(r.collapsed for r in find_runs(rows).collect()) == ["w", "w", "w", "w v"]
