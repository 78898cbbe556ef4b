"""Remove lines that nearly repeat a line elsewhere in the corpus.

Lines are normalised to their letters, so changed digits, case, punctuation or
spacing leave equal lines.  Two kinds of buckets bring lines with small changes
together.  SimHash cut into four blocks finds lines that differ in up to two
bits, as two blocks at least agree.  A changed word in a short line changes more
bits, but leaves stretches of characters as they were, so lines also meet in a
sample of their character runs.  Lines that meet are compared by edit distance,
and one occurrence of each connected group stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm import texthash
from slotwise.llm.common import stored
from slotwise.llm.linking import linked_groups
from slotwise.llm.texthash import U

# Shorter lines are only compared for equality, and SimHash needs some words.
MIN_CHARS, MIN_SIM_CHARS = 9, 30
LEAST = 0.8
# Bytes of a run, the longest line that has such runs, and how many are sampled.
# A change leaves shorter runs of a short line.
RUN_LENGTHS = ((20, None, 8), (6, 64, 12), (4, 24, 12))
# First bit and width of each block of the 64-bit hash.
BLOCKS = ((0, 16), (16, 16), (32, 16), (48, 16))
PLACE = ("doc_id", "version", "line")


_NO_LETTERS, _NO_DIGITS, _BLANKS = (regex.compile(others) for others in (r"[^\p{L}\p{M}\n]+", r"[^\p{N}]+", r"[\s\p{Z}]+"))


def normalised(text: str) -> Iterator[tuple[int, str, bool]]:
    """Number and normalised form of each line that is not blank, and whether it has letters.

    That is the line's letters in lower case, other characters as single
    blanks.  A line without letters is known by its digits, and one without
    either by its other characters.
    """
    lines = None
    for i, letters in enumerate(_NO_LETTERS.sub(" ", text.lower()).split("\n")):
        letters = letters.strip(" ")
        if letters:
            yield i, letters, True
            continue
        lines = lines or text.split("\n")
        other = _NO_DIGITS.sub(" ", lines[i]).strip() or _BLANKS.sub(" ", lines[i]).strip()
        if other:
            yield i, other, False


def simhashes(words: texthash.Words) -> np.ndarray:
    """For each text, a hash whose bits are the majority of its word pairs' bits.

    Single words would not do: the most frequent ones decide most bits, and
    unrelated lines look alike.
    """
    counts = np.maximum(np.diff(words.bounds) - 1, 0)
    result = np.zeros(len(counts), U)
    has = counts > 0
    if has.any():
        pairs = texthash.windows(words.hashes, 2)
        # The pair that reaches into the next text weighs nothing.
        bits = np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1)
        inner = np.ones(len(pairs), bool)
        inner[words.bounds[1:-1][(words.bounds[1:-1] > 0) & (words.bounds[1:-1] <= len(pairs))] - 1] = False
        bits = bits[inner]
        starts = np.cumsum(counts) - counts
        ones = np.add.reduceat(bits, starts[has], axis=0, dtype=np.int32)
        result[has] = np.packbits(2 * ones > counts[has][:, None], axis=1).view(U).ravel()
    return result


def _sampled_runs(codes: np.ndarray, bounds: np.ndarray, size: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to `most` runs of each text: its number, the run's hash and place.

    Runs are dealt to lots by their hash and the least of each lot is taken, so
    texts that have most runs in common also share samples.
    """
    hashes = texthash.windows(codes, size)
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = texthash.ranks(owner)
    hashes = hashes[bounds[owner] + place]
    lot = owner * most + (hashes % U(most)).astype(np.int64)
    hashes = texthash.mix(hashes + U(size))
    least = np.full(len(counts) * most, np.iinfo(U).max, U)
    np.minimum.at(least, lot, hashes)
    taken = np.flatnonzero(hashes == least[lot])
    taken = taken[np.unique(lot[taken], return_index=True)[1]]
    return owner[taken], hashes[taken], place[taken]


def _line_runs(texts: texthash.Texts, fuzzy: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Hashes of the sampled runs of each line to compare, and the character at which each begins."""
    chars = np.append(0, np.cumsum(texts.data & 0xC0 != 0x80))
    length = np.diff(chars[texts.bounds])
    found = []
    for size, longest, most in RUN_LENGTHS:
        which = np.flatnonzero(fuzzy & (length >= MIN_CHARS) & (length <= (longest or length.max(initial=0))))
        if not len(which):
            continue
        count = np.diff(texts.bounds)[which]
        bounds = np.append(0, np.cumsum(count))
        source = np.repeat(texts.bounds[which] - bounds[:-1], count) + np.arange(bounds[-1])
        owner, hashes, place = _sampled_runs(texthash.mix(texts.data[source].astype(U) + U(1)), bounds, size, most)
        owner = which[owner]
        found.append((owner, hashes, chars[texts.bounds[owner] + place] - chars[texts.bounds[owner]]))
    owner, hashes, place = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))
    order = np.argsort(owner, kind="stable")
    offsets = pa.array(np.searchsorted(owner[order], np.arange(len(length) + 1)).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(hashes[order].view(np.int64))), pa.ListArray.from_arrays(offsets, pa.array(place[order].astype(np.int32)))


LINES = "doc_id {}, version long, line int, content long, sim long, words string, runs array<long>, places array<int>"


def _hashed(rows: list[tuple], doc_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """One row per line; only lines that may be compared by their letters carry them."""
    doc_ids, versions, numbers, forms, letters = (list(column) for column in zip(*rows))
    column, fuzzy = pa.array(forms, pa.string()), np.array(letters)
    for texts in texthash.blocks(column):
        n = len(texts.bounds) - 1
        part = slice(texts.first, texts.first + n)
        words = texthash.words(texts)
        # The sum of its words' places and hashes tells a line from others.
        places = texthash.ranks(np.repeat(np.arange(n), np.diff(words.bounds))).astype(U)
        whole = np.append(np.zeros(1, U), np.cumsum(texthash.mix(words.hashes + places), dtype=U))
        content = whole[words.bounds[1:]] - whole[words.bounds[:-1]]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(doc_ids[part], doc_type),
                pa.array(versions[part], pa.int64()),
                pa.array(numbers[part], pa.int32()),
                pa.array(content.view(np.int64)),
                pa.array(simhashes(words).view(np.int64)),
                column.slice(texts.first, n),
                *_line_runs(texts, fuzzy[part]),
            ],
            [*PLACE, "content", "sim", "words", "runs", "places"],
        )


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, held = [], 0
        for doc_id, version, text in zip(*batch.columns):
            doc_id, version = doc_id.as_py(), version.as_py()
            for line in normalised(text.as_py()):
                rows.append((doc_id, version, *line))
                held += len(line[1])
            if held > texthash.BLOCK:
                yield from _hashed(rows, batch.column(0).type)
                rows, held = [], 0
        if rows:
            yield from _hashed(rows, batch.column(0).type)


def _can_be_alike(one: Column, other: Column) -> Column:
    """Whether lines that share a run at these places can be within the edit distance.

    What stands before the run, and what follows it, differs at least by its length.
    """
    before = one["place"] - other["place"]
    after = one["length"] - other["length"] - before
    # SimHash buckets tell no places.
    return F.coalesce(F.abs(before) + F.abs(after) <= _most_edits(one["length"], other["length"]), F.lit(True))


def _most_edits(one: Column, other: Column) -> Column:
    return F.floor((1 - LEAST) * F.greatest(one, other) + 1e-6).cast("int")


def _blocks(sim: Column) -> Column:
    parts = [F.shiftrightunsigned(sim, first).bitwiseAND(F.lit((1 << width) - 1)) for first, width in BLOCKS]
    pairs = [F.shiftleft(F.shiftleft(parts[a], 16).bitwiseOR(parts[b]), 4).bitwiseOR(F.lit(n)) for n, (a, b) in enumerate(combinations(range(len(BLOCKS)), 2))]
    return F.array(*pairs)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its text less the lines that nearly repeat others.

    Two lines are alike when their normalised forms are equal, or when they
    have an edit distance of at most a fifth of the longer one.  The distance is
    only taken of lines with letters and at least nine characters, and only
    where two share SimHash blocks or a sampled run of characters: changed
    words leave such runs, many single letters changed all over a line may not.
    Of connected lines the first stays, by `doc_id` (null last) and place in the
    text.  Blank lines always stay.  Null counts as empty text.  Rows equal in
    `doc_id` and text count as one document and get equal results.  Other
    columns are ignored.

    Returns `doc_id, n_lines, n_removed, text`.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    hashed = stored(source.select("doc_id", "version", "text").mapInArrow(_hash_lines, LINES.format(source.schema["doc_id"].dataType.simpleString())), "line-hashes", "zstd")
    order = F.struct(F.col("doc_id").isNull(), *PLACE)
    # Equal lines have equal runs, so those of any copy will do.
    known = hashed.groupBy("content", "sim").agg(
        F.min(order).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("runs").alias("runs"), F.first("places").alias("places"), F.first(F.length("words")).alias("length")
    )
    distinct = stored(known, "distinct-lines")
    long_enough = distinct.where(F.size("runs") > 0)
    # SimHash says little about a line of few words.
    blocks = long_enough.where(F.col("length") >= MIN_SIM_CHARS).select(F.explode(_blocks(F.col("sim"))).alias("bucket"), F.col("content").alias("item"))
    runs = long_enough.select(F.col("content").alias("item"), "length", F.explode(F.arrays_zip("runs", "places")).alias("run"))
    runs = runs.select(F.col("run.runs").alias("bucket"), "item", F.struct(F.col("run.places").alias("place"), "length").alias("about"))
    buckets = runs.unionByName(blocks.withColumn("about", F.lit(None).cast(runs.schema["about"].dataType)))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select((F.col("bucket") + 0).alias("bucket"))
    buckets = stored(buckets.join(shared, "bucket"), "line-buckets")
    # Only lines that meet another one are spelt out.
    met = buckets.select(F.col("item").alias("content")).distinct().join(distinct.select("content", "first"), "content")
    met = met.select("content", *[F.col(f"first.{x}").alias(f"first_{x}") for x in PLACE])
    at_first = [F.col(x).eqNullSafe(F.col(f"first_{x}")) for x in PLACE]
    spelt = hashed.select(*PLACE, "content", "words").join(met, "content").where(at_first[0] & at_first[1] & at_first[2])
    texts = stored(spelt.select(F.col("content").alias("item"), "words").dropDuplicates(["item"]), "line-texts")

    def similar(pairs: DataFrame) -> DataFrame:
        one = texts.select(F.col("item").alias("a"), F.col("words").alias("words_a"))
        other = texts.select(F.col("item").alias("b"), F.col("words").alias("words_b"))
        most = _most_edits(F.length("words_a"), F.length("words_b"))
        near = F.abs(F.length("words_a") - F.length("words_b")) <= most
        # The distance of texts further apart than the bound is -1.  Its cost grows with the
        # bound, so low ones come first: most lines that are alike differ in few places.
        low, middle, full = [
            F.call_function("levenshtein", F.col("words_a"), F.col("words_b"), bound) >= 0
            for bound in (F.least(most, F.lit(16)), F.least(most, F.lit(128)), most)
        ]
        return pairs.join(one, "a").join(other, "b").where(F.when(near, low | middle | full)).select("a", "b")

    teams = linked_groups(buckets, similar, fits=_can_be_alike).select(F.col("item").alias("content"), "team")
    groups = stored(distinct.join(teams, "content", "left").withColumn("team", F.coalesce("team", "content")), "line-groups")
    stays = groups.groupBy("team").agg(F.min("first").alias("stays"), F.sum("copies").alias("n")).where("n > 1")
    repeated = groups.join(stays.withColumn("team", F.col("team") + 0), "team").select((F.col("content") + 0).alias("content"), "stays")
    removed = (
        hashed.join(repeated, "content")
        .where(order != F.col("stays"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("line").alias("removed"))
        .select(F.col("doc_id").alias("of"), F.col("version").alias("of_version"), "removed")
    )
    all_lines = F.split("text", "\n")
    return (
        source.join(removed.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")
        .select(
            "doc_id",
            F.size(all_lines).cast("long").alias("n_lines"),
            F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
            F.when(F.col("removed").isNull(), F.col("text"))
            .otherwise(F.array_join(F.filter(all_lines, lambda _, i: ~F.array_contains("removed", i)), "\n"))
            .alias("text"),
        )
    )
