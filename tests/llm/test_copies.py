"""Exact and near copies, and repeated lines, against comparisons of all pairs."""

import hashlib
import random
from collections import Counter

import numpy as np

from slotwise.llm.exact_dedup import exact_groups
from slotwise.llm.line_dedup import drop_repeated_lines
from slotwise.llm.near_dedup import near_groups, rare_units
from tests.llm.rows import documents, sentence, texts


def test_exact_copies(spark):
    made = texts() + ["a. b" * 3000, "a.  b" * 3000, "a.b" * 3000 + "c"]
    plain = ["".join((t or "").encode().decode("latin-1").translate({c: None for c in (32, *range(9, 14))})) for t in made]
    found = {r.doc_id: r for r in exact_groups(documents(spark, made)).collect()}
    for doc, text in enumerate(plain):
        same = [i for i, other in enumerate(plain) if other == text]
        keep = min(same, key=lambda i: (-len(made[i] or ""), i))
        assert (found[doc].keep_id, found[doc].group_size, found[doc].kept) == (keep, len(same), keep == doc)
        assert found[doc].text_sha256 == hashlib.sha256(text.encode("latin-1")).hexdigest()


def test_exact_copies_of_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string")
    found = exact_groups(rows).collect()
    assert [r.group_size for r in found] == [3, 3, 3] and sum(r.kept for r in found) == 1
    assert exact_groups(rows.limit(0)).count() == 0


def edited(draw: random.Random, text: str, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        words[draw.randrange(len(words))] = "changed" + str(draw.random())
    return " ".join(words)


def weighted_shingles(text: str | None) -> Counter:
    words = (text or "").split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_copies(spark):
    draw = random.Random(3)
    base = [sentence(draw, n) for n in (8, 100, 200, 400)]
    made = texts() + base + [edited(draw, b, k) for b in base[1:] for k in (1, 1, 2, 3, 8)]
    sets = [weighted_shingles(t) for t in made]
    team = list(range(len(made)))
    for a in range(len(made)):
        for b in range(a):
            if sets[a] and sets[b] and (sets[a] & sets[b]).total() >= 0.8 * (sets[a] | sets[b]).total():
                low, high = sorted((team[a], team[b]))
                team = [low if t == high else t for t in team]
    found = {r.doc_id: r for r in near_groups(documents(spark, made)).collect()}
    assert [found[i].group_id for i in range(len(made))] == team
    assert [found[i].kept for i in range(len(made))] == [t == i for i, t in enumerate(team)]


def test_repeated_lines(spark):
    line = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    made = [line + "\nshort line", line.upper() + " 17!\nshort line\nanother line with quite other words in it", None, line.replace("sixteen", "sixty")]
    found = {r.doc_id: r for r in drop_repeated_lines(documents(spark, made)).collect()}
    assert found[0].text == made[0] and found[0].n_removed == 0
    assert found[1].text == "another line with quite other words in it"
    assert (found[2].text, found[2].n_lines) == ("", 1)
    assert found[3].n_removed == 1
    assert drop_repeated_lines(documents(spark, made).limit(0)).count() == 0


def edit_distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_lines_with_changed_words(spark):
    """One changed word, in lines of any length, against the edit distance of all pairs."""
    draw = random.Random(8)
    base = [sentence(draw, n) for n in (3, 5, 8, 12, 12, 12, 20, 30) for _ in range(3)]
    made = []
    for line in base:
        words = line.split()
        words[draw.randrange(len(words))] = sentence(draw, 1)
        made += [line, " ".join(words)]
    team = list(range(len(made)))
    for a in range(len(made)):
        for b in range(a):
            if edit_distance(made[a], made[b]) * 5 <= max(len(made[a]), len(made[b])):
                low, high = sorted((team[a], team[b]))
                team = [low if t == high else t for t in team]
    found = {r.doc_id: r.n_removed for r in drop_repeated_lines(documents(spark, made)).collect()}
    assert [found[i] for i in range(len(made))] == [int(t != i) for i, t in enumerate(team)]
    assert sum(found.values()) > 15


def test_equal_lines_of_any_kind(spark):
    """Short lines, numbers, signs and scripts without blanks go when they repeat; other numbers and blank lines stay."""
    made = ["Home\n12 34\n----\n\n吾輩は猫である名前はまだ無い", "home!\n12, 34\n----\n\n吾輩は猫である名前はまだ無い\n12 35", "吾輩は犬である名前はまだ無い"]
    found = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, made)).collect()}
    assert found == {0: made[0], 1: "\n12 35", 2: ""}


def test_similar_sets_share_a_rare_unit(spark):
    """Made-up sets with a large common part: every pair at 0.8 or more meets, others mostly do not."""
    draw = np.random.default_rng(5)
    sets = []
    for i in range(60):
        own = draw.integers(1000, 2**32, draw.integers(0, 40), dtype=np.uint32)
        sets.append(np.unique(np.concatenate([np.arange(60, dtype=np.uint32), own])))
        if i % 4 == 0:
            sets.append(np.unique(np.concatenate([sets[-1][: len(sets[-1]) - i % 9], draw.integers(1000, 2**32, i % 5, dtype=np.uint32)])))
    table = spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in enumerate(sets)], "item long, units binary")
    buckets = {}
    for r in rare_units(table).collect():
        buckets.setdefault(r.bucket, set()).add(r.item)
    meet = {(a, b) for found in buckets.values() for a in found for b in found if a < b}
    alike = {(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets)) if len(np.intersect1d(sets[a], sets[b])) >= 0.8 * len(np.union1d(sets[a], sets[b]))}
    assert alike and alike <= meet
    assert len(meet) < len(sets) * (len(sets) - 1) / 2
