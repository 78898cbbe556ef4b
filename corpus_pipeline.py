"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept.  The last one returns
token pieces placed in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import exact_dedup, jobs, mixing, near_dedup, packing, quality_rules
from slotwise.llm.common import stored, table, without_copies


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.judge(docs).where(F.col("quality.kept")).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return without_copies(docs, exact_dedup.exact_groups(docs), "keep_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_copies(docs, near_dedup.near_groups(docs), "group_id")


def meet_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents chosen so that four fifths of all tokens meet the target weights, none twice."""
    mixed = mixing.mix(docs, jobs.domain_of_source(), jobs.TARGETS, budget_share=0.8, max_epochs=1)
    return mixed.where(F.col("mix.copies") > 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces placed in sequences of 2,048."""
    return packing.pack(docs)


STAGES = [
    ("quality_rules", keep_good_text),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", meet_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is stored for the next stage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
