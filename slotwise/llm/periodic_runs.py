"""Find stretches of words that repeat with a fixed period, and shorten them to one period.

A text is cut into overlapping tiles at several scales: small tiles for short
periods, larger ones for long periods.  Each tile is solved on its own.  Per
octave of periods it sets boundaries so densely that every run covers one,
and measures how far the words at a boundary agree with those one period on,
forwards and backwards (the Z-function at that boundary).  Stretches found in
neighbouring tiles are then shuffled by document and period and stitched.

Tiles are solved where their text is read: together they hold several times
its words, and the work on a tile is nearly linear in its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm import texthash
from slotwise.llm.common import stored

LEAST = 12
# Words in a tile of the smallest scale, and how many times more those of each next scale hold.
TILE, SCALE = 1 << 17, 16

STRETCHES = "array<struct<start:long,end:long,period:long>>"
RUNS = "array<struct<start:long,length:long,period:long>>"
RESULT = f"doc_id long, n_words long, runs {RUNS}, collapsed string"


def _agree(words: np.ndarray, here: np.ndarray, there: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from each pair of places on, in the direction of `step`.

    `words` ends with a value that no word has; it also stands for what lies
    before the first word.
    """
    same, last = np.zeros(len(here), np.int64), len(words) - 1
    going, width = np.arange(len(here)), 8
    while len(going):
        ahead = step * (same[going, None] + np.arange(width))
        equal = words[np.clip(here[going, None] + ahead, -1, last)] == words[np.clip(there[going, None] + ahead, -1, last)]
        whole = equal.all(1)
        same[going] += np.where(whole, width, equal.argmin(1))
        going = going[whole]
        width = min(2 * width, max(8, (1 << 22) // max(1, len(going))))
    return same


def runs_in(words: np.ndarray, longest: int, least: int = LEAST) -> np.ndarray:
    """Start, end and smallest period of each run in a tile, one per row.

    A run spans two periods and `least` words or more, and no neighbouring word
    extends it.  `longest` is the most words that any text in the tile has.
    """
    found = [np.zeros((0, 3), np.int64)]
    if not len(words):
        return found[0]
    closed = np.append(words, np.uint64(0))
    # The known run that covers a word and ends last.
    ends, periods = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    low = 1
    while 2 * low <= longest:
        # So many words in a row, at least, equal those one period on; boundaries lie half as far apart.
        agreeing = min(max(p, least - p) for p in range(low, min(2 * low, least + low)))
        apart = 1 << ((agreeing + 1) // 2).bit_length() - 1
        after = np.zeros(len(words) + 2 * low + apart, np.uint64)
        hashes = texthash.windows(words, apart)
        after[: len(hashes)] = hashes
        # Well inside a known run, only multiples of its period agree, and they add nothing.
        places = np.arange(0, len(hashes), apart)
        places = places[(ends[places] < places + 2 * low + apart) | (periods[places] > apart)]
        boundary, period = np.nonzero(sliding_window_view(after[low:], low)[places] == hashes[places, None])
        boundary, period = places[boundary], period + low
        fresh = (period % periods[boundary] != 0) | (boundary + apart + period > ends[boundary])
        boundary, period = boundary[fresh], period[fresh]
        order = np.argsort(period, kind="stable")
        boundary, period = boundary[order], period[order]
        # Neighbouring boundaries that agree at the same period belong to one stretch.
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = (np.diff(period) != 0) | (np.diff(boundary) != apart)
        first, last, period = boundary[new[:-1]], boundary[new[1:]] + apart, period[new[:-1]]
        start = first - _agree(closed, first - 1, first - 1 + period, -1)
        end = last + period + _agree(closed, last, last + period, 1)
        runs = np.stack([start, end, period], 1)[end - start >= np.maximum(2 * period, least)]
        for a, b, p in runs[np.lexsort((runs[:, 2], runs[:, 0]))].tolist():
            if b > ends[a] or p < periods[a]:
                longer = slice(a, b) if b > ends[a:b].max() else a + np.flatnonzero(ends[a:b] < b)
                ends[longer], periods[longer] = b, p
        found.append(runs)
        low *= 2
    every = np.concatenate(found)
    every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
    return every[np.append(True, (np.diff(every[:, :2], axis=0) != 0).any(1))] if len(every) else every


def _tiles(n_words: int, tile: int) -> Iterator[tuple[int, int]]:
    """Begin and end of the tiles of a text at all scales; each scale's tiles overlap by half."""
    while n_words > tile:
        for begin in range(0, n_words - tile // 2, tile // 2):
            yield begin, min(begin + tile, n_words)
        tile *= SCALE
    yield 0, n_words


def _stretches(texts: texthash.Texts, tile: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the start, end and period of the runs in each tile of some texts."""
    words = texthash.words(texts)
    sizes = np.diff(words.bounds)
    # The same word differs between texts, so that no run spans two of them.
    own = texthash.mix(words.hashes + np.repeat(np.arange(1, len(sizes) + 1, dtype=np.uint64), sizes) * np.uint64(0x9E3779B97F4A7C15))
    if len(sizes) == 1:
        runs = np.concatenate([runs_in(own[a:b], b - a, least) + [a, a, 0] for a, b in _tiles(len(own), tile)])
    else:
        runs = runs_in(own, int(sizes.max()), least)
    number = np.searchsorted(words.bounds, runs[:, 0], "right") - 1
    return number, runs - words.bounds[number, None] * [1, 1, 0]


def _scan(tile: int, least: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            for texts in texthash.blocks(batch.column(1)):
                number, runs = _stretches(texts, tile, least)
                for i, (start, end, period) in zip(number.tolist(), runs.tolist()):
                    found[texts.first + i].append({"start": start, "end": end, "period": period})
            n_words, joined = [], []
            for text in batch.column(1):
                # bytes.split() parts words at ASCII white space only.
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                joined.append(b" ".join(words))
            columns = [
                batch.column(0),
                pa.array(n_words, pa.int64()),
                pa.array(joined, pa.binary()).cast(pa.string()),
                pa.array(found, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "end", "period")]))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "text", "stretches"])

    return scan


def _stitch(stretches: DataFrame) -> DataFrame:
    """Each document's runs, from stretches that overlap by a period or more."""
    before = Window.partitionBy("row", "period").orderBy("start", "end")
    earlier = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    parted = stretches.withColumn("parted", F.coalesce(F.col("start") > earlier - F.col("period"), F.lit(False)).cast("int"))
    runs = parted.withColumn("run", F.sum("parted").over(before)).groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    return runs.groupBy("row").agg(F.array_sort(F.collect_list(run)).alias("runs"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text less what its runs hold after their first period."""
    for batch in batches:
        kept = []
        for text, runs in zip(batch.column(2), batch.column(3)):
            words, parts, done = text.as_py().split(" "), [], 0
            for start, end in sorted((run["start"] + run["period"], run["start"] + run["length"]) for run in runs.as_py()):
                if start > done:
                    parts += words[done:start]
                done = max(done, end)
            kept.append(" ".join(parts + words[done:]))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], batch.column(3), pa.array(kept, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame, least: int = LEAST, tile: int = TILE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its periodic runs and its text without their repeats.

    A run is a stretch of words in which words `period` apart are equal.  It
    has the smallest such period, spans at least two periods and `least` words,
    and cannot be extended by a neighbouring word.  `collapsed` leaves out what
    any run holds after its first period and joins the other words by one
    blank.  Words are parted by ASCII white space and compared unchanged.

    Null and empty texts have no words and no runs; an empty table gives an
    empty one.  Repeated rows, also with the same or no `doc_id`, are each
    judged by their own text.  Very long texts are solved in tiles of `tile`
    words and more.  Other columns are ignored.

    Returns `doc_id, n_words, runs, collapsed`.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    scanned = rows.mapInArrow(_scan(tile, least), f"doc_id long, n_words long, text string, stretches {STRETCHES}")
    # Only texts with a run are stored and shuffled; the others end here, at the price of a second scan.
    repeating = stored(scanned.where(F.size("stretches") > 0).withColumn("row", F.monotonically_increasing_id()), "periodic-texts")
    runs = _stitch(repeating.select("row", F.inline("stretches")))
    shortened = repeating.join(runs, "row").select("doc_id", "n_words", "text", "runs").mapInArrow(_collapse, RESULT)
    plain = scanned.where(F.size("stretches") == 0)
    return shortened.unionByName(plain.select("doc_id", "n_words", F.array().cast(RUNS).alias("runs"), F.col("text").alias("collapsed")))
