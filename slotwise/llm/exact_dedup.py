"""Exact duplicates by recipes of content-defined chunks.

Each text is cut where its own content says so, and described by the ordered
list of its chunks.  Only digests of chunks travel between machines, so a long
document is read once and never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.common import WHITE_SPACE, bind, stored

# A chunk ends at the first sentence mark after 1,024 characters, or at 8,192.
CHUNK = r"(?s).{1024,8191}?[.!?;:]|.{1,8192}"


def _chunk_digests(text: Column) -> Column:
    chunks = F.when(text == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)))
    return F.transform(chunks, lambda c: F.sha2(c, 256))


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the document that stays for its text.

    Texts are equal when identical after deleting all ASCII white space; null
    counts as empty, and all empty texts are equal.  Of equal texts the row
    with the most code points in its original text stays, then the smallest
    `doc_id`.  Of rows that also share the `doc_id`, one stays.  A null
    `doc_id` comes last.  Other columns of `docs` are ignored.

    Returns `doc_id, keep_id, group_size, kept, text_sha256`.
    """
    original = F.coalesce(F.col(text), F.lit(""))
    recipes = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(doc_id).alias("doc_id"),
            F.length(original).cast("long").alias("n_chars"),
            bind(
                F.regexp_replace(original, f"{WHITE_SPACE}+", ""),
                lambda t: F.struct(F.sha2(t, 256).alias("sha256"), _chunk_digests(t).alias("chunks")),
            ).alias("t"),
        ).select("row", "doc_id", "n_chars", F.col("t.sha256").alias("text_sha256"), F.col("t.chunks").alias("chunks")),
        "chunk-recipes",
    )
    places = recipes.select("row", F.posexplode("chunks").alias("place", "digest"))
    # A chunk is known by the place of its first copy, checked by its SHA-256 digest.
    first_copies = places.groupBy("digest").agg(F.min(F.struct("row", "place")).alias("copy"))
    # Joining on a computed key gives the small side an exchange of its own, so that
    # adaptive execution can split a chunk which a large part of all texts share.
    first_copies = first_copies.withColumn("digest", F.concat("digest", F.lit("")))
    listed = (
        places.join(first_copies, "digest")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("place", "copy"))).alias("recipe"))
    )
    rows = stored(
        recipes.drop("chunks").join(listed, "row").withColumn("recipe", F.to_json("recipe.copy")),
        "chunk-lists",
    )
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    groups = rows.groupBy("recipe").agg(
        F.min_by(F.struct("doc_id", "row"), order).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    groups = groups.withColumn("recipe", F.concat("recipe", F.lit("")))
    return rows.join(groups, "recipe").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )
