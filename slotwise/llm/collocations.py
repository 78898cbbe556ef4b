"""Find phrases whose words stand together more often than their parts let expect.

Documents are gathered into shards of one language, and each shard gets an
FM-index over the numbers of its words: the Burrows-Wheeler transform of its
text with suffixes in the order of their first words.  In such an index all
places of a phrase form one interval.  A phrase's interval is both a backward
step from the interval of its last words (it extends them to the left) and a
part of the interval of its first words (it extends those to the right), so
one pass over the index extends all phrases of one length at once.

Pairs of words are counted first.  Their counts are summed over all shards, and
every shard is told which of its own pairs are frequent; only where all pairs of
a longer phrase are frequent can it be.  The sums over longer phrases then take
few rows, and no shard or task ever holds the phrases of all shards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm import texthash
from slotwise.llm.common import stored

# Bytes of text that a task gathers before it indexes them.
GATHERED = 1 << 22
# Parts into which a language's phrases are dealt before the last ranking.
DEALS = 64

INDEX = "shard long, lang string, n_words long, transform binary, hashes binary, words binary"
COUNTS = "shard long, place int, phrase long, n long"
PHRASES = "lang string, phrase string, n_words int, n long"

# A-Z become a-z, and marks that part phrases become line feeds.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_FOLDED[[*b".,;:!?\n\v\f\r"]] = ord("\n")


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return new


def _transform(text: np.ndarray, most_words: int) -> np.ndarray:
    """The word before each suffix of a text of word numbers, with suffixes in the order of their first words."""
    rank, width = text.astype(np.int64), 1
    while width < most_words:
        step = min(width, most_words - width)
        rank = rank * (int(rank.max()) + 1) + np.roll(rank, -step)
        rank = np.unique(rank, return_inverse=True)[1]
        width += step
    return text[np.argsort(rank, kind="stable") - 1]


def _shard(texts: pa.Array, most_words: int) -> tuple[int, bytes, bytes, bytes]:
    """The number of words, the index, and the hash and spelling of each word of some texts."""
    hashes, spelled, pieces, n_pieces = [], [], [], 0
    for block in texthash.blocks(texts):
        data = _FOLDED[block.data]
        found = texthash.words(block._replace(data=data))
        parted = np.zeros(len(data) + 1, np.int64)
        np.cumsum(data == ord("\n"), out=parted[1:])
        # Words of one piece have the same number of marks and of text ends before them.
        piece = parted[found.starts] + np.repeat(np.arange(len(block.bounds) - 1), np.diff(found.bounds))
        distinct, at = np.unique(found.hashes, return_index=True)
        spelled.append((distinct, [data[a:b].tobytes() for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist())]))
        hashes.append(found.hashes)
        pieces.append(piece + n_pieces)
        n_pieces += int(parted[-1]) + len(block.bounds)
    every, piece = np.concatenate(hashes), np.concatenate(pieces)
    if not len(every):
        return 0, b"", b"", b""
    distinct, number = np.unique(every, return_inverse=True)
    # Number 0 closes each piece.
    closed = np.insert(number + 1, np.flatnonzero(_new(piece)), 0).astype(np.int32)
    spelling = {h: word for known, words in spelled for h, word in zip(known.tolist(), words)}
    words = b" ".join(spelling[h] for h in distinct.tolist())
    return len(every), _transform(closed, most_words).tobytes(), distinct.tobytes(), words


def _build(most_words: int, gathered: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in INDEX.split(", ")]
        shard = TaskContext.get().partitionId() << 32
        waiting: dict[str, list[pa.Array]] = {}
        size = 0

        def shards() -> Iterator[pa.RecordBatch]:
            nonlocal shard
            for lang, parts in waiting.items():
                n_words, *indexed = _shard(pa.concat_arrays(parts), most_words)
                if n_words:
                    yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (shard, lang, n_words, *indexed)], names)
                    shard += 1
            waiting.clear()

        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
            for block in texthash.blocks(texts, gathered // 4):
                place = block.first, len(block.bounds) - 1
                numbers = langs.indices.slice(*place)
                for i in numbers.unique().to_pylist():
                    waiting.setdefault(langs.dictionary[i].as_py(), []).append(texts.slice(*place).filter(pc.equal(numbers, i)))
                size += len(block.data)
                if size >= gathered:
                    yield from shards()
                    size = 0
        yield from shards()

    return build


class _Length:
    """The phrases of one length in a shard: where the interval of each begins, its size and its hash.

    `rows` are the rows of the index that begin with one of them, and `number` says with which.
    """

    def __init__(self, rows: np.ndarray, new: np.ndarray, hashes: np.ndarray, n_rows: int) -> None:
        first = np.flatnonzero(new)
        self.begins, self.sizes, self.hashes = rows[first], np.diff(np.append(first, len(rows))), hashes
        self.rows, self.number, self.n_rows = rows, np.cumsum(new, dtype=np.int32) - 1, n_rows
        self.places = np.arange(len(first), dtype=np.int32)

    def only(self, places: np.ndarray) -> None:
        """Leave out all phrases but those at `places`."""
        kept = np.zeros(len(self.begins), bool)
        kept[places] = True
        inside = kept[self.number]
        self.rows, self.number, self.places = self.rows[inside], self.number[inside], np.flatnonzero(kept).astype(np.int32)

    def of_rows(self) -> np.ndarray:
        """The phrase with which each row of the index begins, or -1."""
        of_row = np.full(self.n_rows, -1, np.int32)
        of_row[self.rows] = self.number
        return of_row


def _lengths(transform: np.ndarray, hashes: np.ndarray, frequent: list[np.ndarray], most_words: int) -> tuple[np.ndarray, np.ndarray, list[_Length]]:
    """Phrases of each length from one to `most_words` words.

    `frequent` has, for two words and as many more as are known, the places of
    the phrases that are frequent in all shards together.  Also returns each
    row's next row and first word.
    """
    following = np.argsort(transform, kind="stable").astype(np.int32)
    word = transform[following]
    rows = np.arange(np.searchsorted(word, 1), len(word), dtype=np.int32)
    new = _new(word[rows])
    lengths = [_Length(rows, new, hashes[word[rows[new]] - 1], len(word))]
    while len(lengths) < most_words:
        last = lengths[-1]
        # Each row's phrase goes on to the right of its first words and to the left of its last ones.
        first_words, last_words = last.number, last.of_rows()[following[last.rows]]
        whole = last_words >= 0
        rows, first_words, last_words = last.rows[whole], first_words[whole], last_words[whole]
        new = _new(first_words, last_words)
        mixed = texthash.mix(last.hashes[first_words[new]] * np.uint64(0x9E3779B97F4A7C15) + last.hashes[last_words[new]])
        lengths.append(_Length(rows, new, mixed, len(word)))
        if len(frequent) > len(lengths) - 2:
            lengths[-1].only(frequent[len(lengths) - 2])
    return following, word, lengths


def _indexes(batches: Iterator[pa.RecordBatch], most_words: int | None = None) -> Iterator[tuple[dict, tuple[np.ndarray, np.ndarray, list[_Length]]]]:
    """Each shard with its phrases, by default up to one word longer than those known to be frequent."""
    for batch in batches:
        for i in range(len(batch)):
            row = {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}
            # The same phrase differs between languages.
            language = np.uint64(zlib.crc32(row["lang"].as_py().encode()))
            hashes = texthash.mix(np.frombuffer(row["hashes"].as_buffer(), np.uint64) + language)
            frequent = [places.values.to_numpy() for places in row["frequent"]]
            yield row, _lengths(np.frombuffer(row["transform"].as_buffer(), np.int32), hashes, frequent, most_words or len(frequent) + 2)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the longest phrases stand in each shard."""
    for row, (_, _, lengths) in _indexes(batches):
        found = lengths[-1]
        columns = [np.full(len(found.places), row["shard"].as_py()), found.places, found.hashes.view(np.int64), found.sizes]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["shard", "place", "phrase", "n"])


def _spell(most_words: int):
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All words of each shard and its phrases that may be frequent, spelled out and counted."""
        for row, (following, word, lengths) in _indexes(batches, most_words):
            words = np.array([b"", *row["words"].as_py().split(b" ")], object)
            for n_words, found in enumerate(lengths, 1):
                at = found.begins[found.places]
                phrases = words[word[at]]
                for _ in range(n_words - 1):
                    at = following[at]
                    phrases = phrases + b" " + words[word[at]]
                n = len(phrases)
                columns = [pa.array([row["lang"].as_py()] * n, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string())]
                columns += [pa.array(np.full(n, n_words, np.int32)), pa.array(found.sizes[found.places])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n_words", "n"])

    return spell


def frequent_phrases(index: DataFrame, most_words: int, least: int, known: int) -> DataFrame:
    """Phrases of up to `most_words` words that stand `least` times or more in a language: `lang, phrase, n_words, n`."""
    frequent = None

    def told(*columns: str) -> DataFrame:
        """The shards with what is known of their phrases."""
        shards = index.select("shard", *columns)
        # The lists are far smaller than the shards, which then need no sorting.
        return shards.select("*", F.array().cast("array<array<int>>").alias("frequent")) if frequent is None else shards.join(frequent.hint("shuffle_hash"), "shard")

    for _ in range(2, known + 1):
        counts = told("lang", "transform", "hashes").mapInArrow(_count, COUNTS)
        # A phrase has at most one row per shard.
        everywhere = F.sum("n").over(Window.partitionBy("phrase"))
        places = counts.withColumn("total", everywhere).where(F.col("total") >= least).groupBy("shard").agg(F.collect_list("place").alias("places"))
        longer = F.array_append("frequent", F.coalesce("places", F.array().cast("array<int>")))
        frequent = stored(told().join(places, "shard", "left").select("shard", longer.alias("frequent")), "frequent-phrases")
    spelled = told("lang", "transform", "hashes", "words").mapInArrow(_spell(most_words), PHRASES)
    return spelled.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _scored(phrases: DataFrame, totals: DataFrame, covered: int) -> DataFrame:
    """Each phrase of two words or more at its weakest cut, less those that longer phrases stand for."""
    words = F.split("phrase", " ")
    cuts = phrases.where("n_words > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut"))
    cuts = cuts.select(
        "lang",
        "phrase",
        "n_words",
        F.col("n").alias("a"),
        "cut",
        F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("n_words") - F.col("cut")), " ").alias("right"),
    )
    counted = (
        cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(totals, "lang")
    )
    # Whole decimals: the products may pass 64 bits.
    wide = "cast({} as decimal(19, 0))".format
    score = F.expr(f"({wide('1000 * a')} * {wide('n')}) div ({wide('l')} * {wide('r')})")
    weakest = counted.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    # A longer phrase is nowhere more frequent than its parts, so looking one word further is enough.
    ends = F.filter(F.array(F.when(F.col("cut") == 1, F.col("right")), F.when(F.col("cut") == F.col("n_words") - 1, F.col("left"))), lambda part: part.isNotNull())
    longer = cuts.select("lang", F.explode(ends).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))
    return weakest.join(longer, ["lang", "phrase"], "left").where(alone).select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def collocations(
    docs: DataFrame,
    most_words: int = 5,
    least: int = 100,
    top: int = 2000,
    covered: int = 100,
    known: int = 2,
    gathered: int = GATHERED,
    lang: str = "lang",
    text: str = "text",
) -> DataFrame:
    """The `top` phrases of each language by how much more often they stand than their parts let expect.

    Texts are lower-cased (A-Z), parted at `.,;:!?` and line ends, and then into
    words at blanks and tabs.  A phrase has two to `most_words` words and stands
    `least` times or more, overlaps included.  Cut in two, it gets the score
    `1000 * a * n / (l * r)`, rounded down, from its own count, the language's
    number of words and the counts of both parts; its lowest score counts, and
    of equal ones the first cut.  A phrase is left out where a longer one has
    `covered` percent of its places.  Ranks go by score, count and phrase.

    `known` is how many words phrases have whose sums are told to the shards
    before longer ones are counted.  It changes no result; where nearly all
    pairs of words are frequent, a larger number saves shuffled rows.

    Null texts count as empty and texts without a language as `und`.  Repeated
    rows count each time.  An empty table gives an empty result.  A task gathers
    about `gathered` bytes of text at a time, or one text if that is longer.
    Other columns are ignored.

    Returns `lang, rank, phrase, a, l, r, n, score`.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    index = stored(texts.mapInArrow(_build(most_words, gathered), INDEX), "word-index")
    phrases = stored(frequent_phrases(index, most_words, least, known), "phrases")
    scored = _scored(phrases, index.groupBy("lang").agg(F.sum("n_words").alias("n")), covered)
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each deal first, so that the last ranking sorts few rows however many a language has.
    dealt = scored.withColumn("deal", F.pmod(F.xxhash64("phrase"), F.lit(DEALS)))
    dealt = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "deal").orderBy(*best))).where(F.col("rank") <= top)
    ranked = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
