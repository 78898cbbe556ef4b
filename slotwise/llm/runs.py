"""Find every window of tokens that also stands earlier in the corpus.

A document has almost as many windows as tokens, too many to shuffle.
Neighbouring windows with the same smallest part (their anchor) form a run, and
only runs travel.  Equal runs are copies as a whole.  Where runs share an
anchor but differ, a copy begins or ends, or the anchor recurs by chance.  These
are opened: parted again by longer anchors, which recur less, and at last into
single windows.  Since equal windows have equal anchors, none is missed.

Each task first settles what it can by itself, so a passage in a large part of
all documents reaches the shuffle once per lot of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm import texthash
from slotwise.llm.common import stored
from slotwise.llm.texthash import Texts, U, mix, windows

# Kinds of rows: a run to compare, one whose anchor has other runs too, a copy, and a run to open.
RUN, SHARED, COPY, OPEN = range(4)
# Start, number of windows and kind share one number, so that less is shuffled.
ROW = "anchor long, body long, doc_id long, place long"
SPANS = "array<struct<start:int,end:int>>"
# Rows that a task settles at once, which bounds its memory however long the texts are.
LOT = 1 << 20


class Tokens(NamedTuple):
    """Hashes of the tokens of some texts, and where each text begins and ends among them."""

    hashes: np.ndarray
    bounds: np.ndarray


class Search(NamedTuple):
    """How to look for repeated windows.

    `size` is the tokens of a window and `parts` those of an anchor, first for
    all windows and then each time that runs are opened.  With `within`, an
    earlier place in the same document counts as well.
    """

    tokens: Callable[[Texts], Tokens]
    size: int
    parts: tuple[int, ...]
    within: bool


class Rows(NamedTuple):
    anchor: np.ndarray
    body: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    kind: np.ndarray

    def pick(self, which: np.ndarray) -> Rows:
        return Rows(*(column[which] for column in self))

    def batch(self) -> pa.RecordBatch:
        place = self.start.astype(np.int64) << 32 | self.windows.astype(np.int64) << 2 | self.kind
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (*self[:3], place)], ["anchor", "body", "doc_id", "place"])

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Rows:
        anchor, body, doc_id, place = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        return cls(anchor, body, doc_id, (place >> 32).astype(np.int32), (place >> 2 & 0x3FFFFFFF).astype(np.int32), (place & 3).astype(np.int8))


def joined(parts: list[Rows]) -> Rows:
    return Rows(*(np.concatenate(columns) for columns in zip(*parts)))


def make_rows(anchor, body, doc_id, start, count, kind) -> Rows:
    n = len(start)
    return Rows(anchor.view(np.int64), body.view(np.int64), doc_id, start.astype(np.int32), np.broadcast_to(count, n).astype(np.int32), np.full(n, kind, np.int8))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` consecutive values."""
    length = 1
    while 2 * length <= width:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = width - length
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def text_runs(tokens: Tokens, doc_ids: np.ndarray, search: Search, part: int, spans: tuple[np.ndarray, np.ndarray] | None = None) -> Rows:
    """The runs of windows of each text with anchors of `part` tokens; single windows if that is their size.

    `spans` tells where the windows to look at begin and end, if not all count.
    """
    hashes, bounds, size = tokens.hashes, tokens.bounds, search.size
    if len(hashes) < size:
        return make_rows(np.zeros(0, U), np.zeros(0, U), doc_ids[:0], np.zeros(0), 0, RUN)
    parts = windows(hashes, part)
    least = sliding_least(parts, size - part + 1)
    # No window starts where it would reach into the next text.
    first, last = spans or (bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - size + 1))
    steps = np.zeros(len(hashes) + 1, np.int32)
    np.add.at(steps, first, 1)
    np.add.at(steps, last, -1)
    barred = np.cumsum(steps[: len(least)]) == 0
    if part == size:
        starts = np.flatnonzero(~barred)
        owner = np.searchsorted(bounds, starts, "right") - 1
        return make_rows(least[starts], np.zeros(len(starts), U), doc_ids[owner], starts - bounds[owner], 1, RUN)
    edges = barred.copy()
    edges[0] = True
    edges[1:] |= (least[1:] != least[:-1]) | barred[:-1]
    edges = np.flatnonzero(edges)
    ends = np.append(edges[1:], len(least))
    open_ = ~barred[edges]
    starts, ends = edges[open_], ends[open_]
    power, inverse = texthash.powers(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, U)
    np.cumsum(hashes * power[: len(hashes)], out=sums[1:])
    body = mix((sums[ends + size - 1] - sums[starts]) * inverse[starts] + (ends - starts).astype(U))
    owner = np.searchsorted(bounds, starts, "right") - 1
    # Part of an anchor's hash is enough to bring its runs together; their bodies tell them apart.
    anchor = least[starts] & U((1 << 48) - 1)
    found = make_rows(anchor, body, doc_ids[owner], starts - bounds[owner], ends - starts, RUN)
    if search.within:
        # A run that holds its anchor twice may repeat a window in itself.
        width = ends - starts + size - part
        heads = np.cumsum(width) - width
        places = np.repeat(starts - heads, width) + np.arange(width.sum())
        anchors = np.add.reduceat(parts[places] == np.repeat(least[starts], width), heads, dtype=np.int64) if len(starts) else heads
        found.kind[anchors > 1] = SHARED
    return found


def settle(rows: Rows, within: bool) -> Rows:
    """Mark what the rows themselves show: copies, and runs to open.

    All rows of an anchor that are known must be in `rows`.  Of those to open,
    one stays in sight for other tasks as SHARED.
    """
    done, rows = rows.pick(rows.kind >= COPY), rows.pick(rows.kind < COPY)
    if not len(rows.start):
        return done
    rows = rows.pick(np.lexsort((rows.start, rows.doc_id, rows.body, rows.anchor)))
    new_anchor = np.concatenate([[True], rows.anchor[1:] != rows.anchor[:-1]])
    new_body = new_anchor | np.concatenate([[True], rows.body[1:] != rows.body[:-1]])
    first = np.flatnonzero(new_body)[np.cumsum(new_body) - 1]
    copy = rows.doc_id > rows.doc_id[first]
    if within:
        copy |= (rows.doc_id == rows.doc_id[first]) & (rows.start > rows.start[first])
    heads = np.flatnonzero(new_anchor)
    several = (np.add.reduceat(new_body.astype(np.int64), heads) > 1) | (np.maximum.reduceat(rows.kind, heads) == SHARED)
    several = several[np.cumsum(new_anchor) - 1]
    kind = np.where(copy, COPY, np.where(several, OPEN, RUN)).astype(np.int8)
    seen = rows.pick(heads)._replace(kind=np.full(len(heads), SHARED, np.int8)).pick(several[heads])
    return joined([done, rows._replace(kind=kind), seen])


def merged(rows: Rows, kind: int, size: int) -> Rows:
    """Rows of the kind whose windows meet or overlap, as one; other rows as they are.

    They need no anchor any more, and are spread by document.
    """
    others, rows = rows.pick(rows.kind != kind), rows.pick(rows.kind == kind)
    if not len(rows.start):
        return others
    rows = rows.pick(np.lexsort((rows.start, rows.doc_id)))
    ends = rows.start.astype(np.int64) + rows.windows
    # Ends only grow within a document once each document is moved past the one before.
    shift = np.cumsum(np.concatenate([[False], rows.doc_id[1:] != rows.doc_id[:-1]])) * (int(ends.max()) + size + 1)
    reach = np.maximum.accumulate(ends + shift)
    new = np.concatenate([[True], rows.start[1:] + shift[1:] > reach[:-1]])
    heads = np.flatnonzero(new)
    last = np.append(heads[1:], len(new)) - 1
    start = rows.start[heads]
    spread = mix(rows.doc_id[heads].astype(U))
    return joined([others, make_rows(spread, np.zeros_like(spread), rows.doc_id[heads], start, reach[last] - shift[last] - start, kind)])


def _settled(rows: Rows, search: Search, kinds: tuple[int, ...] = (RUN, SHARED, COPY, OPEN)) -> pa.RecordBatch:
    rows = settle(rows, search.within)
    return merged(merged(rows.pick(np.isin(rows.kind, kinds)), COPY, search.size), OPEN, search.size).batch()


def _open_windows(spans: pa.Array, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows of each text's spans begin and end among the tokens of all texts."""
    lengths, spans = spans.value_lengths().to_numpy(zero_copy_only=False), spans.flatten()
    owner = np.repeat(np.arange(len(lengths)), lengths)
    start, end = (spans.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
    # A row that repeats a doc_id with a shorter text has no such windows.
    end = np.minimum(end, np.diff(bounds)[owner] - size + 1)
    real = start < end
    return (start + bounds[owner])[real], (end + bounds[owner])[real]


def _find_runs(search: Search, part: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The runs of `doc_id, text`, or only those in the third column's spans, settled lot by lot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened = batch.num_columns > 2
            if opened:
                batch = batch.filter(batch.column(2).is_valid())
            doc_ids, found, held = batch.column(0).to_numpy(zero_copy_only=False), [], 0
            for texts in texthash.blocks(batch.column(1)):
                tokens = search.tokens(texts)
                spans = _open_windows(batch.column(2).slice(texts.first, len(texts.bounds) - 1), tokens.bounds, search.size) if opened else None
                found.append(text_runs(tokens, doc_ids[texts.first :], search, part, spans))
                held += len(found[-1].start)
                if held >= LOT:
                    yield _settled(joined(found), search)
                    found, held = [], 0
            if found:
                yield _settled(joined(found), search)

    return run


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
    """Sorted rows in lots that part no anchor."""
    rest: list[Rows] = []
    for batch in batches:
        rows = Rows.of(batch)
        if not len(rows.start):
            continue
        cut = int(np.searchsorted(rows.anchor, rows.anchor[-1]))
        if cut:
            yield joined([*rest, rows.pick(np.arange(cut))])
            rest = []
        rest.append(rows.pick(np.arange(cut, len(rows.start))))
    if rest:
        yield joined(rest)


def _compare(search: Search, kinds: tuple[int, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_anchors(batches):
            yield _settled(rows, search, kinds)

    return run


def _kind() -> Column:
    return F.col("place").bitwiseAND(F.lit(3))


def _by_document(rows: DataFrame, kind: int, name: str) -> DataFrame:
    start = F.shiftright("place", 32)
    span = F.struct(start.cast("int").alias("start"), (start + F.shiftright("place", 2).bitwiseAND(F.lit(0x3FFFFFFF))).cast("int").alias("end"))
    return rows.where(_kind() == kind).groupBy("doc_id").agg(F.collect_list(span).alias(name))


def repeated_windows(docs: DataFrame, search: Search) -> DataFrame:
    """`doc_id, text, spans`: starts of the windows that also stand earlier.

    `docs` has the columns `doc_id` and `text`.  `spans` is null without any.
    """

    def compared(rows: DataFrame, part: int, kinds: tuple[int, ...]) -> DataFrame:
        ordered = rows.mapInArrow(_find_runs(search, part), ROW).repartition("anchor").sortWithinPartitions("anchor")
        return ordered.mapInArrow(_compare(search, kinds), ROW).select("doc_id", "place")

    def to_open(runs: DataFrame) -> DataFrame:
        return docs.join(_by_document(runs, OPEN, "spans").hint("shuffle_hash"), "doc_id", "left")

    found = [stored(compared(docs.where(F.col("doc_id").isNotNull()), search.parts[0], (COPY, OPEN)), "window-runs")]
    for part in search.parts[1:]:
        found.append(stored(compared(to_open(found[-1]), part, (COPY, OPEN)), "window-runs"))
    # Both joins read one shuffle of the texts, so both keep all documents.
    rows = compared(to_open(found[-1]), search.size, (COPY,))
    for runs in found:
        rows = rows.unionByName(runs.where(_kind() == COPY))
    return docs.join(_by_document(rows, COPY, "spans").hint("shuffle_hash"), "doc_id", "left")


def covered(spans: list[dict] | None, size: int, most: int) -> list[tuple[int, int]]:
    """The stretches of tokens that the windows of the spans cover, in order and apart."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], min(s["end"] + size - 1, most)) for s in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        elif start < end:
            merged.append((start, end))
    return merged
