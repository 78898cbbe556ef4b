"""Collocations against counts of every phrase in every text."""

import random
import re
from collections import Counter

import pytest

from slotwise.llm.collocations import collocations
from tests.llm.rows import documents, texts

COLUMNS = "doc_id long, text string, lang string, phrase string, shard long"


def by_counting(rows: list[tuple], most_words: int, least: int, top: int, covered: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        count = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = tuple(w for w in re.split("[ \t]+", piece) if w)
            totals[lang] += len(words)
            count.update(words[i:j] for i in range(len(words)) for j in range(i + 1, min(i + most_words, len(words)) + 1))
    made = []
    for lang, count in counts.items():
        frequent = {phrase: a for phrase, a in count.items() if a >= least and len(phrase) > 1}
        inside = Counter()
        for longer, a in frequent.items():
            for part in {longer[i:j] for i in range(len(longer)) for j in range(i + 1, len(longer) + 1)} - {longer}:
                inside[part] = max(inside[part], a)
        scored = []
        for phrase, a in frequent.items():
            if 100 * inside[phrase] >= covered * a:
                continue
            cuts = [(1000 * a * totals[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            made.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(made)


def chatter(seed: int) -> list[tuple[str, str | None]]:
    """Made-up texts of few different words, with marks, capitals, tabs and several languages."""
    draw = random.Random(seed)
    words = ["one", "Two", "tWO", "three", "é", "ÀB", "x-1", " ", "'", "four"]
    return [("".join(draw.choice(words) + draw.choice([" "] * 9 + [" \t", ". ", ",", "\n", "?! "]) for _ in range(draw.randint(0, 90))), draw.choice(["en", "de", None, ""])) for _ in range(80)]


# Shards of 500 bytes hold a few texts each.
@pytest.mark.parametrize(("gathered", "top", "covered", "known"), [(1 << 25, 2000, 100, 2), (500, 2000, 100, 4), (500, 7, 60, 1)])
def test_collocations(spark, gathered, top, covered, known):
    rows = [*chatter(1), *((text, "en") for text in texts(2)), (None, "fr"), ("only. single; words", "fr"), *chatter(1)[:9], ("to be or not to be " * 3000, "long")]
    docs = spark.createDataFrame([(i, text, lang, "x", 0) for i, (text, lang) in enumerate(rows)], COLUMNS).repartition(3)
    found = collocations(docs, least=4, top=top, covered=covered, known=known, gathered=gathered)
    expected = by_counting(rows, 5, 4, top, covered)
    assert len(expected) > 20
    assert sorted(tuple(row) for row in found.collect()) == expected


def test_large_counts(spark):
    from slotwise.llm.collocations import _scored

    a, n, left, right = 123456789012345, 987654321098765, 200000000000007, 123456789012346
    phrases = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, left), ("en", "y", 1, right)], "lang string, phrase string, n_words int, n long")
    totals = spark.createDataFrame([("en", n)], "lang string, n long")
    assert _scored(phrases, totals, 100).first().score == 1000 * a * n // (left * right)


def test_empty_table(spark):
    assert collocations(documents(spark, ["", None]).limit(0)).count() == 0
    assert collocations(documents(spark, ["", None])).count() == 0
