"""Harmonic packing: every token lies in one piece, and sequences have few empty places."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from slotwise.llm.class_packing import WordTokenizer, pack, parts
from tests.llm.rows import documents, texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD = ["It's  THE\tstraße's 1234 ²½ — “quoted”…", "İstanbul ΣΑΣ", "<|endoftext|> a<|startoftext|>", "é ﬁ 漢字 😀!!", "a\x1cb\x85c\xa0d", "''s'll''", "ĳ ŉ"]


def test_token_ids(path):
    exact, own = Tokenizer.from_file(path), WordTokenizer(path)
    for text in [*ODD, *(t or "" for t in texts())] * 2:
        assert np.frombuffer(own.ids(text), "<u4").tolist() == exact.encode(text, add_special_tokens=False).ids


def test_pack(spark, path):
    made = [*ODD, *texts(), *texts(2, 200), "word " * 20_000]
    found = pack(documents(spark, made).repartition(3), path).collect()
    exact = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in found:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc, text in enumerate(made):
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        place = 0
        for row in sorted(pieces[doc], key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (place, len(ids)) and row.length > 0
            place += row.length
            assert row.ids_crc32 == zlib.crc32(ids[row.start : place].tobytes())
        assert place == len(ids)
    padding = 0
    for spans in sequences.values():
        place = 0
        for offset, length in sorted(spans):
            assert offset == place
            place += length
        assert place <= 4096
        padding += 0 if place.bit_count() == 1 else 4096 - place
    assert padding <= sum(row.length for row in found) / 64


def test_parts_fill_their_class():
    for length in [*range(1, 5000), 1_000_000]:
        cut = list(parts(length))
        assert sum(piece for piece, _ in cut) == length
        for piece, fits in cut:
            assert 0 <= 4096 - piece * fits <= max(64, 4096 % fits)


def test_empty_and_repeated_rows(spark, path):
    assert pack(documents(spark, ["x"]).limit(0), path).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert sum(r.length for r in pack(rows, path).collect()) == 9
