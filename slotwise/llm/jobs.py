"""The text operators applied to the tables of a folder.

Each job takes a SparkSession and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import class_packing, collocations, exact_dedup, html_text, license_scan, line_dedup, mixing, near_dedup, packing, periodic_runs, quality_rules, repeated_text, repeated_words
from slotwise.llm.common import table

# What the corpus should hold of each kind of text.
TARGETS = mixing.Targets(
    domain={"web": 0.6, "reference": 0.25, "forum": 0.15},
    language={"en": 0.7, "de": 0.1, "es": 0.1, "fr": 0.1},
)


def domain_of_source() -> Column:
    """Sources carry no domain of their own; their names deal them out to three."""
    part = F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(10))
    return F.when(part < 5, "web").when(part < 8, "reference").otherwise("forum")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 2,048 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"))


def pack_documents_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 4,096 tokens, filled by classes of length."""
    return class_packing.pack(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text counts and whether the quality rules keep it."""
    judged = quality_rules.judge(table(spark, tables_dir, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules")
    return judged.select("doc_id", *[F.col("quality")[name].alias(name) for name in names])


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return license_scan.scan_licenses(table(spark, tables_dir, "documents"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is used so that half of all tokens meet the target weights."""
    mixed = mixing.mix(table(spark, tables_dir, "documents"), domain_of_source(), TARGETS)
    return mixed.select("doc_id", "mix.domain", "mix.language", "mix.source", "mix.copies")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the copy that stays for its text."""
    return exact_dedup.exact_groups(table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its group of near copies."""
    return near_dedup.near_groups(table(spark, tables_dir, "documents"))


def _removed(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def text_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's digest after removing 50-byte strings that an earlier document has."""
    found = repeated_text.remove_repeated_text(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", _removed(F.col("removed")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def words_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's digest after removing 20-word windows that stand earlier."""
    found = repeated_words.remove_repeated_words(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", _removed(F.col("removed")).alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without lines that nearly repeat earlier ones."""
    return line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = html_text.extract(table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words are bound most strongly."""
    return collocations.collocations(table(spark, tables_dir, "documents"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its longest one, and digests of all runs and of the text without repeats."""
    runs = F.col("runs")
    # The greatest length first; then the smallest start and period.
    longest = F.array_min(F.transform(runs, lambda r: F.struct((-r["length"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = -F.col("longest.rank"), F.col("longest.period")
    return (
        periodic_runs.find_runs(docs)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size(runs).cast("long").alias("n_runs"),
            F.col("longest.start").alias("start"),
            length.alias("length"),
            period.alias("period"),
            F.floor(1000 * length / period).alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
