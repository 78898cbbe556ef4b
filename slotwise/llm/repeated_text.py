"""Remove text that an earlier document has, byte by byte.

Only matches of a set length matter, so strings of that many bytes are grouped by
their hashes, and only where runs of them may begin or end a copy (see `runs`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm import runs
from slotwise.llm.texthash import Texts, U, mix

LENGTH = 50
_BYTES = mix(np.arange(1, 257, dtype=U) * U(0x9E3779B97F4A7C15))


def _bytes(texts: Texts) -> runs.Tokens:
    return runs.Tokens(_BYTES[texts.data], texts.bounds)


# Shorter parts make fewer runs, but recur by chance, and then runs are opened in vain.
SEARCH = runs.Search(_bytes, LENGTH, (16, 34), within=False)
RESULT = f"doc_id long, n_bytes long, removed {runs.SPANS}, kept binary"


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data = (text.as_py() or "").encode()
            cut = runs.covered(spans.as_py(), LENGTH, len(data))
            edges = [0, *(x for span in cut for x in span), len(data)]
            sizes.append(len(data))
            removed.append([{"start": a, "end": b} for a, b in cut])
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, spans_type), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document without the bytes that an earlier document has.

    A byte goes when a 50-byte string that covers it also starts in a document
    with a smaller `doc_id`; all strings are judged on the input.  Null counts
    as empty text.  Texts of under 50 bytes stay whole, and so do rows without
    a `doc_id`.  Equal rows get equal results; where rows repeat a `doc_id`
    with other texts, places found in one are removed in each.  Other columns
    are ignored.

    Returns `doc_id, n_bytes, removed, kept`: the removed stretches and the
    remaining bytes, which may break a character of several bytes.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return runs.repeated_windows(rows, SEARCH).mapInArrow(_remove, RESULT)
