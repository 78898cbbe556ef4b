"""Pack tokenised documents into sequences of fixed capacity.

Best-fit decreasing: pieces are placed from the longest to the shortest, each
into the open sequence that it fills best.  A segment tree over the remaining
capacities finds that sequence in logarithmic time.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.common import stored

CAPACITY = 2048
# Pieces packed together; a sequence or two per such lot may stay part empty.
LOT = 100_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

# How both tokenizer libraries split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters outside these may be classed differently by the two libraries.
COMMON = re.compile(r"[\t\n\r\x20-\x7e\xa1-ſ]*")


class BestFit:
    """Open sequences by remaining capacity; a tree node counts those below it."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(self.size)]

    def _add(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The open sequence with the least room for `length`, and its room."""
        node = length + self.size
        if not self.count[node]:
            # Up to the first right-hand neighbour that holds one, then down to its least.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return self.open[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it for each piece length (1 to `capacity`)."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    fit, made = BestFit(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = fit.take(length)
        if found is None:
            found = (made, capacity)
            made += 1
        sequence, room = found
        sequences[i], offsets[i] = sequence, capacity - room
        if room > length:
            fit.put(sequence, room - length)
    return sequences, offsets


class TextTokenizer:
    """Token ids of a byte-level BPE file, computed by the faster of two libraries where they agree."""

    def __init__(self, path: str) -> None:
        import json

        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        shown = _shown_bytes()
        special = [x["content"] for x in model["added_tokens"]]
        ranks = {bytes(shown[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.special = tuple(special)
        self.fast = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if COMMON.fullmatch(text) and not any(x in text for x in self.special):
            return np.array(self.fast.encode_ordinary(text), "<u4")
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4")


def _shown_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def cut(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The documents' token pieces of at most `capacity`, each text closed by id 0."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TextTokenizer(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokens.ids(text.as_py() or ""), np.uint32(0)).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = list(zip(*rows)) or [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(pieces, PIECES)


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    `tokenizer` is the path of a byte-level BPE file that all executors can
    read; by default `byte_bpe_50k.json` in the folder that the environment
    variable TOKENIZER_DIR names.  A document longer than `capacity` is cut;
    its first piece takes the odd length.  Null and empty texts are one id
    long.  Repeated rows are packed each; other columns are ignored.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored(cut(docs.select(F.col(doc_id).cast("long"), F.col(text)), tokenizer, capacity), "token-pieces")
    whole = pieces.where(F.col("length") == capacity)
    parts = pieces.where(F.col("length") < capacity)
    lots = parts.count() // LOT + 1

    def place(lot: pa.Table) -> pa.Table:
        sequences, offsets = best_fit_decreasing(lot["length"].to_numpy(), capacity)
        number = lot["lot"][0].as_py() * LOT * 16 + sequences
        return lot.drop_columns(["lot"]).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offsets))

    packed = (
        parts.withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(lots)))
        .groupBy("lot")
        .applyInArrow(place, f"{PIECES}, sequence_id long, offset long")
    )
    # A full piece is a sequence of its own, numbered below zero.
    alone = whole.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    return packed.unionByName(alone)
