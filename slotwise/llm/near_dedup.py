"""Near duplicates by DartMinHash signatures of word shingles.

A text's weighted set holds each run of five words as often as it occurs.
Every unit of weight throws hashed darts at the signature's coordinates; the
earliest dart at a coordinate is its value.  All darts of a text are thrown
once, instead of once per coordinate, so long texts cost no more than reading
them.  Bands of coordinates are joined, and pairs are checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm import texthash
from slotwise.llm.common import stored
from slotwise.llm.linking import linked_groups
from slotwise.llm.texthash import U, mix

WORDS, LEAST = 5, 0.8
# A pair at the least similarity shares no band with a probability of 0.0001.
BANDS, ROWS = 24, 5
SKETCH = "row long, doc_id long, low long, high long, bands array<long>, units binary"


def shingle_units(words: texthash.Words, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the weight units of each text, and each unit's text.

    The n-th copy of a shingle is a unit of its own, so that sets of units
    compare as weighted sets.  A text of fewer words is one shingle.
    """
    counts = np.diff(words.bounds)
    starts = np.repeat(words.bounds[:-1], np.maximum(counts - size + 1, 0)) + texthash.ranks(np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0)))
    owner = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    shingles = texthash.windows(words.hashes, size)[starts] if len(starts) else np.zeros(0, U)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [texthash.windows(words.hashes[words.bounds[i] : words.bounds[i + 1]], int(counts[i]))[0] for i in short]
        shingles, owner = np.append(shingles, np.array(whole, U)), np.append(owner, short)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    copy = texthash.ranks(mix(shingles + owner.astype(U) * U(0x9E3779B97F4A7C15)))
    return mix(shingles + copy.astype(U) * U(0xC2B2AE3D27D4EB4F)), owner


def dart_signatures(units: np.ndarray, owner: np.ndarray, texts: int, coordinates: int) -> np.ndarray:
    """The earliest dart at each coordinate for each text; rows of texts without units stay at the largest value.

    In round r each unit throws 2^r darts; a later round only counts where no
    earlier dart fell, so a text leaves when its coordinates are all hit.
    """
    never = np.iinfo(np.uint64).max
    earliest = np.full(texts * coordinates, never, U)
    turn = 0
    while len(units):
        for dart in range(1 << turn):
            thrown = mix(units + U((turn << 32 | dart) * 0x9FB21C651E98DF25 + 1 & 0xFFFFFFFFFFFFFFFF))
            at = owner * coordinates + (thrown % U(coordinates)).astype(np.int64)
            np.minimum.at(earliest, at, mix(thrown) >> U(8) | U(turn << 56))
        missing = (earliest.reshape(texts, coordinates) == never).any(axis=1)[owner]
        units, owner, turn = units[missing], owner[missing], turn + 1
    return earliest.reshape(texts, coordinates)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in texthash.blocks(batch.column(2)):
            n = len(texts.bounds) - 1
            units, owner = shingle_units(texthash.words(texts))
            signature = dart_signatures(units, owner, n, BANDS * ROWS)
            bands = np.zeros((n, BANDS), U)
            for i in range(ROWS):
                bands = mix(bands * U(0x9E3779B97F4A7C15) + signature[:, i::ROWS] + np.arange(BANDS, dtype=U))
            short = units.astype(np.uint32)
            short = short[np.lexsort((short, owner))]
            edges = np.searchsorted(owner, np.arange(n + 1))
            total = [np.append(np.zeros(1, U), np.cumsum(mix(units + U(seed)), dtype=U)) for seed in (1, 2)]
            low, high = [(t[edges[1:]] - t[edges[:-1]]).view(np.int64) for t in total]
            has = np.diff(edges) > 0
            lists = np.append(0, np.cumsum(has * BANDS)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(texts.first, n),
                    batch.column(1).slice(texts.first, n),
                    pa.array(low),
                    pa.array(high),
                    pa.ListArray.from_arrays(lists, pa.array(bands[has].ravel().view(np.int64))),
                    pa.array([short[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary()),
                ],
                ["row", "doc_id", "low", "high", "bands", "units"],
            )


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, other in zip(batch.column(2), batch.column(3)):
            one, other = np.frombuffer(one.as_buffer(), np.uint32), np.frombuffer(other.as_buffer(), np.uint32)
            both = np.sort(np.concatenate([one, other]), kind="stable")
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(common >= LEAST * (len(both) - common))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, packed in zip(batch.column(0).to_numpy(), batch.column(1)):
            units = np.frombuffer(packed.as_buffer(), np.uint32).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(units), item)), pa.array(np.full(len(units), len(units))), pa.array(units)], ["item", "held", "unit"])


def rare_units(sets: DataFrame) -> DataFrame:
    """`bucket, item, about`: the rarest fifth of each item's units, and one more.

    `sets` has `item, units`.  Two sets with a similarity of 0.8 or more have
    at least one of these in common, as both leave out fewer units than they
    share.  Texts that only have frequent passages in common share none.
    """
    units = sets.select("item", "units").mapInArrow(_listed, "item long, held long, unit long")
    shared = units.groupBy("unit").agg(F.count(F.lit(1)).alias("found")).where("found > 1").select((F.col("unit") + 0).alias("unit"), "found")
    own = Window.partitionBy("item")
    # Units found once come first in the order, but nothing meets in them.
    place = F.row_number().over(own.orderBy("found", "unit")) + F.col("held") - F.count(F.lit(1)).over(own)
    first = F.col("held") - F.ceil(F.col("held") * LEAST - 1e-6) + 1
    return units.join(shared, "unit").withColumn("place", place).where(F.col("place") <= first).select(
        F.col("unit").alias("bucket"), "item", F.struct("place", "held").alias("about")
    )


def can_be_alike(one: Column, other: Column) -> Column:
    """Whether two sets can reach the similarity if this is the first unit that they share.

    They then share at most this one and those that follow it in both.
    """
    most = 1 + F.least(one["held"] - one["place"], other["held"] - other["place"])
    return most >= LEAST / (1 + LEAST) * (one["held"] + other["held"]) - 1e-6


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the group of near copies that it belongs to.

    Two texts are linked when the weighted Jaccard similarity of their
    five-word shingles is 0.8 or more; groups are the connected texts.  Words
    are parted by ASCII white space.  `group_id` is the smallest `doc_id` of
    the group, and `kept` marks one row of each.  Null, empty and blank texts
    are alone in their groups; equal rows share one.  Other columns are
    ignored.

    Returns `doc_id, group_id, kept`.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(numbered.mapInArrow(_sketches, SKETCH), "signatures")
    has_words = F.size("bands") > 0
    # Texts with equal weighted sets count as one item, named after its first row.
    items = sketches.where(has_words).groupBy("low", "high").agg(F.min("row").alias("item"))
    rows = stored(
        sketches.select("row", "doc_id", "low", "high").join(items.select((F.col("low") + 0).alias("low"), "high", "item"), ["low", "high"], "left").select(
            "row", "doc_id", F.coalesce("item", "row").alias("item")
        ),
        "items",
    )
    firsts = rows.where(F.col("row") == F.col("item")).select("item")
    bands = sketches.select(F.col("row").alias("item"), "bands").join(firsts, "item", "left_semi")
    buckets = stored(bands.select("item", F.explode("bands").alias("bucket")), "bands")
    crowded = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select((F.col("bucket") + 0).alias("bucket"))
    candidates = buckets.join(crowded, "bucket").select("item").distinct()
    sets = stored(sketches.select(F.col("row").alias("item"), "units").join(candidates, "item", "left_semi"), "shingle-sets")

    def similar(pairs: DataFrame) -> DataFrame:
        one = sets.select(F.col("item").alias("a"), F.col("units").alias("units_a"))
        other = sets.select(F.col("item").alias("b"), F.col("units").alias("units_b"))
        return pairs.join(one, "a").join(other, "b").select("a", "b", "units_a", "units_b").mapInArrow(_alike, "a long, b long")

    teams = linked_groups(buckets, similar, lambda items: rare_units(sets.join(items, "item", "left_semi")), can_be_alike)
    grouped = stored(rows.join(teams, "item", "left").select("row", "doc_id", F.coalesce("team", "item").alias("team")), "near-groups")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    kept = grouped.groupBy("team").agg(F.min(order).alias("keep")).select((F.col("team") + 0).alias("team"), "keep")
    return grouped.join(kept, "team").select("doc_id", F.col("keep.doc_id").alias("group_id"), (F.col("row") == F.col("keep.row")).alias("kept"))
