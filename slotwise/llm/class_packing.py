"""Pack tokenised documents into sequences by classes of length.

Harmonic packing: class k holds pieces longer than 1/(k+1) and at most 1/k of a
sequence, so any k of them fit and fill one.  A document whose length would
leave much of its sequences empty is cut at the next such fraction, and its
rest goes to a class of shorter pieces.  Every worker fills the sequences of
its own classes; nothing is shuffled, and no worker waits for another.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 4096
# The id that closes a document.
END = 2
# A class whose sequences stay empty by more than this share gets no uncut piece.
SLACK = 1 / 64

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
TYPES = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


def _class(kind: str) -> str:
    """The characters up to U+017F of a general category."""
    return "".join(re.escape(chr(c)) for c in range(0x180) if unicodedata.category(chr(c))[0] == kind)


class WordTokenizer:
    """Token ids, as little-endian 32-bit values, of a lower-casing BPE file that drops white space.

    Texts of common characters are parted at white space here, and each part is looked up once it is known.
    """

    COMMON = re.compile("[\t\n\r\x20-\x7e\xa1-įı-ſ]*")
    WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_class('L')}]+|[{_class('N')}]|[^\\s{_class('L')}{_class('N')}]+")
    MOST_KNOWN = 1 << 20

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.exact = Tokenizer.from_file(path)
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.model = self.exact.model
        self.special = re.compile("|".join(re.escape(token.content) for token in self.exact.get_added_tokens_decoder().values()) or r"(?!)")
        self.parts: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            # The model takes each byte of a word as a character of its own; for ASCII words it is the same one.
            shown = word if word.isascii() else self.bytes.pre_tokenize_str(word)[0][0]
            found = self.words[word] = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(shown)])
        return found

    def ids(self, text: str) -> bytes:
        if not self.COMMON.fullmatch(text) or self.special.search(text):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        for known in (self.parts, self.words):
            if len(known) > self.MOST_KNOWN:
                known.clear()
        parts = text.lower().split()
        found = list(map(self.parts.get, parts))
        if None in found:
            for i, part in enumerate(parts):
                if found[i] is None:
                    found[i] = self.parts[part] = b"".join(map(self._word, self.WORDS.findall(part)))
        return b"".join(found)


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The file's tokenizer; Python workers keep what it has looked up for later tasks."""
    return WordTokenizer(path)


def parts(length: int, capacity: int = CAPACITY, slack: float = SLACK) -> Iterator[tuple[int, int]]:
    """The lengths into which a document is cut, each with the number of such pieces that fill a sequence."""
    while length:
        fits = capacity // min(length, capacity)
        piece = min(length, capacity)
        if capacity - fits * piece > max(slack * capacity, capacity % fits):
            fits += 1
            piece = capacity // fits
        yield piece, fits
        length -= piece


class Sequences:
    """One worker's sequences: an open one per class, and what to do with those left open."""

    def __init__(self, capacity: int, first_id: int) -> None:
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        """The rows of a filled sequence, from (doc_id, start, ids, doc_tokens)."""
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            yield doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_tokens, self.next_id, offset
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc_id: int | None, ids: bytes, slack: float) -> Iterator[tuple]:
        start, total = 0, len(ids) // 4
        for length, fits in parts(total, self.capacity, slack):
            pieces = self.open.setdefault(fits, [])
            pieces.append((doc_id, start, ids[4 * start : 4 * (start + length)], total))
            start += length
            if len(pieces) == fits:
                yield from self.close(self.open.pop(fits))

    def finish(self) -> Iterator[tuple]:
        """Pieces of the classes left open, one after another in full sequences; the last ones hold a power of two."""
        left = [piece for fits in sorted(self.open) for piece in self.open[fits]]
        tokens = sum(len(ids) for _, _, ids, _ in left) // 4
        taken: list[tuple] = []
        room = size = min(self.capacity, 1 << max(0, tokens.bit_length() - 1))
        for doc_id, start, ids, total in left:
            while ids:
                now, ids = ids[: 4 * room], ids[4 * room :]
                taken.append((doc_id, start, now, total))
                start, room = start + len(now) // 4, room - len(now) // 4
                if not room:
                    yield from self.close(taken)
                    taken, tokens = [], tokens - size
                    room = size = min(self.capacity, 1 << max(0, tokens.bit_length() - 1))


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, slack: float = SLACK, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    `tokenizer` is the path of a lower-casing BPE file that all executors can
    read; by default `word_bpe_49k.json` in the folder that the environment
    variable TOKENIZER_DIR names.  `capacity` is a power of two.  Each text is
    closed by id 2, so null and empty texts are one id long.  Very long texts
    fill sequences of their own, but for their end.  Repeated rows are packed
    each; an empty table gives an empty one; other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = word_tokenizer(path), END.to_bytes(4, "little")
        sequences = Sequences(capacity, TaskContext.get().partitionId() << 40)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)] or [[]] * len(TYPES), schema=TYPES)

        for batch in batches:
            rows: list[tuple] = []
            for number, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows += sequences.add(number, tokens.ids(content.as_py() or "") + end, slack)
            yield table(rows)
        yield table(list(sequences.finish()))

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(fill, PIECES)
