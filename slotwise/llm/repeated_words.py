"""Remove word sequences that stand earlier in the corpus.

Neighbouring windows of words travel as one run, and equal runs are copies as a
whole.  Where runs differ in part, their windows are compared one by one by
hash.  Each entry keeps its document and place, which tell the first copy from
later ones (see `runs`).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm import runs, texthash
from slotwise.llm.texthash import Texts

WINDOW = 20


def _words(texts: Texts) -> runs.Tokens:
    found = texthash.words(texts)
    return runs.Tokens(found.hashes, found.bounds)


SEARCH = runs.Search(_words, WINDOW, (6,), within=True)
RESULT = f"doc_id long, n_words long, removed {runs.SPANS}, kept string"


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            # bytes.split() parts words at ASCII white space only.
            words = (text.as_py() or "").encode().split()
            cut = runs.covered(spans.as_py(), WINDOW, len(words))
            sizes.append(len(words))
            removed.append([{"start": a, "end": b} for a, b in cut])
            for a, b in reversed(cut):
                del words[a:b]
            kept.append(b" ".join(words).decode())
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, spans_type), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "removed", "kept"])


def remove_repeated_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document without the words that stand in repeated windows.

    A word goes when a window of 20 consecutive words that covers it also
    starts earlier: in a document with a smaller `doc_id`, or before it in the
    same one.  All windows are judged on the input.  Words are parted by ASCII
    white space and compared unchanged.  Null counts as no words.  Rows
    without a `doc_id` stay whole.  Equal rows get equal results; where rows
    repeat a `doc_id` with other texts, places found in one are removed in
    each.  Other columns are ignored.

    Returns `doc_id, n_words, removed, kept`: the removed stretches, and the
    other words joined by one blank.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return runs.repeated_windows(rows, SEARCH).mapInArrow(_remove, RESULT)
