"""Ingest of host log lines (`YYMM.h`).

Each poll writes, per host, a host line followed by one indented line per
queue on that host.  Only line order ties a queue line to its host, so the
operators carry the latest host line down to the lines after it within the
file (`carry_last` over segments of line ids).

Three rule sets read the same lines differently; each mirrors one report:

* ``sizes`` (host queue samples, host-size usage): the line is stripped at
  both ends; a queue line is digits, at least two whitespace characters the
  last of which is a space, a name, a field and a field starting
  ``n/n/n``; a host line is any other line of digits, name, field and a
  field starting with digits (its ncpu).
* ``usage`` (per-host totals): the same patterns, but a line that starts
  with whitespace is ignored.
* ``inventory`` (host queue inventory): fields split on blanks and tabs; a
  host line has ``linux-x64`` as field 3, a queue line has ``BIP`` as field
  3 and exactly ``n/n/n`` as field 4.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.numbers import to_bigint_digits
from slotwise.functions.text import blank_split, field, starts_with_whitespace, strip_ws, whitespace_split
from slotwise.functions.time import src_month_of
from slotwise.operators.barriers import computed_once
from slotwise.operators.ordered import carry_last, line_segment

# Exact slot triple of the inventory rules.
SLOT_TRIPLE = r"^[0-9]+/[0-9]+/[0-9]+\z"

INVENTORY_ARCH = "linux-x64"
INVENTORY_QTYPE = "BIP"

# The inventory rules on a whole line, whose fields are parted by blanks and tabs.
_TWO_FIELDS = r"^[ \t]*+[^ \t]++[ \t]++[^ \t]++[ \t]++"
INVENTORY_HOST_LINE = rf"{_TWO_FIELDS}{INVENTORY_ARCH}(?:[ \t]|\z)"
INVENTORY_QUEUE_LINE = rf"{_TWO_FIELDS}{INVENTORY_QTYPE}[ \t]++[0-9]++/[0-9]++/[0-9]++(?:[ \t]|\z)"

HOST_SAMPLE_COLUMNS = (
    "line_id",
    "src_month",
    "timestamp",
    "hostname",
    "ncpu",
    "queue",
    "cores_util",
    "cores_total",
)

DEFAULT_LINES_PER_SEGMENT = 1 << 16


# A queue's fourth field is its slots as reserved/used/total, a host's is its
# number of cores; the scheduler writes a wider gap between time and name
# before a queue.
QUEUE_LINE = r"^[0-9]++\s+ \S++\s++\S++\s++[0-9]++/[0-9]++/[0-9]"
HOST_LINE = r"^[0-9]++\s++\S++\s++\S++\s++[0-9]"


def _leading_number(text: Column) -> Column:
    """BIGINT value of the digits that `text`, which has no sign, starts with."""
    return F.coalesce(text.try_cast("bigint"), F.regexp_extract(text, "^[0-9]+", 0).try_cast("bigint"))


def line_kind(text: Column) -> Column:
    """`queue`, `host` or NULL for a line without white space before it.

    Told by patterns on the whole line, so most lines need a single match
    and none has to be split for it.
    """
    return F.when(text.rlike(QUEUE_LINE), F.lit("queue")).when(text.rlike(HOST_LINE), F.lit("host"))


def with_line_kind(lines: DataFrame, text: Column) -> DataFrame:
    """Add `kind` (see `line_kind`), the text `_text`, its fields `_f` and a queue's `_slots`.

    `text` must not start with white space where a line is to be recognised.
    Each text is split once, however many columns are read off its fields.
    """
    texts = lines.select("*", computed_once(text).alias("_text"))
    kinds = texts.select("*", computed_once(line_kind(F.col("_text"))).alias("kind"), computed_once(whitespace_split(F.col("_text"))).alias("_f"))
    slots = F.when(F.col("kind") == "queue", F.split(field(F.col("_f"), 4), "/"))
    return kinds.select("*", computed_once(slots).alias("_slots"))


def classify_host_lines(lines: DataFrame, rules: str = "sizes") -> DataFrame:
    """Tag each line as host, queue or NULL (other) and extract its fields.

    `rules` is ``"sizes"`` or ``"usage"`` (see the module docstring).
    Columns: line_id, file_name, src_month, kind, ts_text, timestamp,
    hostname, ncpu, queue, cores_util, cores_total.

    Each line is split once; its kind and fields are read off the parts.
    """
    if rules == "sizes":
        text = strip_ws(F.col("line"))
        gate = F.lit(True)
    elif rules == "usage":
        text = F.col("line")
        gate = ~starts_with_whitespace(F.col("line"))
    else:
        raise ValueError(f"unknown rule set {rules!r}")
    kinds = with_line_kind(lines.select("line_id", "file_name", "line"), F.when(gate, text))
    of_host, of_queue = F.col("kind") == "host", F.col("kind") == "queue"
    ts_text = F.when(F.col("kind").isNotNull(), field(F.col("_f"), 1)).otherwise(F.regexp_extract("_text", "^[0-9]+", 0))
    timed = kinds.withColumn("ts_text", computed_once(F.coalesce(ts_text, F.lit(""))))
    return timed.select(
        "line_id",
        "file_name",
        src_month_of(F.col("file_name")).alias("src_month"),
        "kind",
        "ts_text",
        F.col("ts_text").try_cast("bigint").alias("timestamp"),
        F.when(of_host, field(F.col("_f"), 2)).alias("hostname"),
        F.when(of_host, _leading_number(field(F.col("_f"), 4))).alias("ncpu"),
        F.when(of_queue, field(F.col("_f"), 2)).alias("queue"),
        F.when(of_queue, field(F.col("_slots"), 2).try_cast("bigint")).alias("cores_util"),
        F.when(of_queue, _leading_number(field(F.col("_slots"), 3))).alias("cores_total"),
    )


def carry_host(
    classified: DataFrame,
    host_fields: list[str],
    lines_per_segment: int = DEFAULT_LINES_PER_SEGMENT,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add struct `host` (line_id + `host_fields`) of the latest host line.

    The host line itself carries its own fields; lines before any host line
    of their file get NULL.  Blocks never cross files.  `keep` names the
    other columns to return, all by default.
    """
    host = F.when(
        F.col("kind") == "host",
        F.struct(F.col("line_id").alias("line_id"), *[F.col(c) for c in host_fields]),
    )
    return carry_last(
        classified.where(F.col("kind").isNotNull()),
        by=["file_name"],
        order=["line_id"],
        value=host,
        out="host",
        segment=line_segment("line_id", lines_per_segment),
        null_keys=False,
        keep=keep,
    )


def host_block_lines(lines: DataFrame, lines_per_segment: int = DEFAULT_LINES_PER_SEGMENT) -> DataFrame:
    """Every host or queue line with the fields of its block's host line."""
    blocks = carry_host(
        classify_host_lines(lines, "sizes"), ["timestamp", "hostname", "ncpu"], lines_per_segment, ["line_id", "src_month", "kind"]
    )
    return blocks.select(
        "line_id",
        "src_month",
        "kind",
        F.col("host.line_id").alias("host_line_id"),
        F.col("host.timestamp").alias("host_timestamp"),
        F.col("host.hostname").alias("hostname"),
        F.col("host.ncpu").alias("ncpu"),
    )


def host_queue_samples(lines: DataFrame, lines_per_segment: int = DEFAULT_LINES_PER_SEGMENT) -> DataFrame:
    """Each queue line with its own time and the preceding host's name and ncpu."""
    own = ["line_id", "src_month", "kind", "timestamp", "queue", "cores_util", "cores_total"]
    blocks = carry_host(classify_host_lines(lines, "sizes"), ["hostname", "ncpu"], lines_per_segment, own)
    return blocks.where(F.col("kind") == "queue").select(
        "line_id",
        "src_month",
        "timestamp",
        F.col("host.hostname").alias("hostname"),
        F.col("host.ncpu").alias("ncpu"),
        "queue",
        "cores_util",
        "cores_total",
    )


def host_usage(lines: DataFrame, lines_per_segment: int = DEFAULT_LINES_PER_SEGMENT) -> DataFrame:
    """One row per host line with the used slots of its queue lines.

    Only queue lines whose time text equals the host line's count; a host
    with no such line gets 0.  The per-host sum is a partial aggregation,
    so large blocks do not skew a task.
    """
    return host_usage_of_classified(classify_host_lines(lines, "usage"), lines_per_segment)


def host_usage_of_classified(
    classified: DataFrame, lines_per_segment: int = DEFAULT_LINES_PER_SEGMENT, with_host_line: bool = False
) -> DataFrame:
    """`host_usage` over lines already classified by the usage rules.

    An optional `base_used` column on host rows is added to that host's
    total, so a host whose block continues in later lines can resume from
    the slots counted so far.  With `with_host_line` the host line's
    `file_name` and `ts_text` are added, and as `host_lines` how often it
    stands in `classified`.
    """
    if "base_used" not in classified.columns:
        classified = classified.withColumn("base_used", F.lit(0).cast("bigint"))
    own, host_fields, month = ["kind", "ts_text", "cores_util", "base_used"], ["ts_text", "timestamp", "hostname", "ncpu"], F.col("src_month")
    if with_host_line:
        # The host's file tells the month, so the lines need not carry it.
        host_fields, month = [*host_fields, "file_name"], src_month_of(F.col("host.file_name"))
    else:
        own = ["src_month", *own]
    blocks = carry_host(classified, host_fields, lines_per_segment, own)
    counted = F.when(
        (F.col("kind") == "queue") & (F.col("ts_text") == F.col("host.ts_text")),
        F.col("cores_util"),
    ).otherwise(F.lit(0)) + F.when(F.col("kind") == "host", F.coalesce(F.col("base_used"), F.lit(0))).otherwise(
        F.lit(0)
    )
    host_line = ["h.file_name", "h.ts_text", "host_lines"] if with_host_line else []
    return (
        blocks.where(F.col("host").isNotNull())
        .groupBy(month.alias("src_month"), F.col("host").alias("h"))
        .agg(F.sum(counted).alias("total_used"), F.count_if(F.col("kind") == "host").alias("host_lines"))
        .select(
            "src_month",
            F.col("h.line_id").alias("line_id"),
            F.col("h.timestamp").alias("timestamp"),
            F.col("h.hostname").alias("hostname"),
            F.col("h.ncpu").alias("ncpu"),
            "total_used",
            *host_line,
        )
    )


def classify_inventory_lines(lines: DataFrame) -> DataFrame:
    """Tag lines by the inventory rules and keep their text fields."""
    tokenized = lines.select("line_id", "file_name", computed_once(blank_split(F.col("line"))).alias("_t"))
    t = F.col("_t")
    is_host = field(t, 3) == INVENTORY_ARCH
    is_queue = (field(t, 3) == INVENTORY_QTYPE) & field(t, 4).rlike(SLOT_TRIPLE)
    return tokenized.select(
        "line_id",
        "file_name",
        src_month_of(F.col("file_name")).alias("src_month"),
        F.when(is_host, F.lit("host")).when(is_queue, F.lit("queue")).alias("kind"),
        field(t, 1).alias("time"),
        field(t, 2).alias("name"),
        field(t, 4).alias("f4"),
        field(t, 5).alias("f5"),
        field(t, 6).alias("f6"),
        field(t, 7).alias("f7"),
    )


INVENTORY_COLUMNS = (
    "src_month",
    "line_id",
    "time",
    "host",
    "cores",
    "MEMTOT",
    "MEMUSE",
    "queue",
    "used",
    "drained",
)


def host_queue_inventory(
    lines: DataFrame,
    lines_per_segment: int = DEFAULT_LINES_PER_SEGMENT,
    with_total: bool = False,
    with_host_line: bool = False,
) -> DataFrame:
    """Each queue line beside its host's time, cores and memory (as text).

    A host line whose block holds no queue line gives one row with NULL
    queue, used and drained.  With `with_total` a `total` column (last
    number of the slot triple) is added for queue rows; with
    `with_host_line` a `host_line_id` column names the host line each row
    belongs to.
    """
    classified = classify_inventory_lines(lines).select(
        "*",
        F.col("name").alias("host_name"),
        F.col("f4").alias("cores"),
        F.col("f6").alias("MEMTOT"),
        F.col("f7").alias("MEMUSE"),
    )
    blocks = carry_host(
        classified, ["time", "host_name", "cores", "MEMTOT", "MEMUSE"], lines_per_segment, ["src_month", "line_id", "kind", "name", "f4", "f5"]
    )
    triple = F.split(F.col("f4"), "/")
    queue_rows = blocks.where(F.col("kind") == "queue").select(
        "src_month",
        "line_id",
        F.col("host.time").alias("time"),
        F.col("host.host_name").alias("host"),
        F.col("host.cores").alias("cores"),
        F.col("host.MEMTOT").alias("MEMTOT"),
        F.col("host.MEMUSE").alias("MEMUSE"),
        F.col("name").alias("queue"),
        to_bigint_digits(F.get(triple, 1)).alias("used"),
        F.col("f5").alias("drained"),
        to_bigint_digits(F.get(triple, 2)).alias("total"),
        F.col("host.line_id").alias("host_line_id"),
    )
    lone_hosts = (
        blocks.where(F.col("host").isNotNull())
        .groupBy("src_month", F.col("host").alias("h"))
        .agg(F.count_if(F.col("kind") == "queue").alias("_nq"))
        .where(F.col("_nq") == 0)
        .select(
            "src_month",
            F.col("h.line_id").alias("line_id"),
            F.col("h.time").alias("time"),
            F.col("h.host_name").alias("host"),
            F.col("h.cores").alias("cores"),
            F.col("h.MEMTOT").alias("MEMTOT"),
            F.col("h.MEMUSE").alias("MEMUSE"),
            F.lit(None).cast("string").alias("queue"),
            F.lit(None).cast("bigint").alias("used"),
            F.lit(None).cast("string").alias("drained"),
            F.lit(None).cast("bigint").alias("total"),
            F.col("h.line_id").alias("host_line_id"),
        )
    )
    rows = queue_rows.unionByName(lone_hosts)
    cols = list(INVENTORY_COLUMNS) + (["total"] if with_total else []) + (["host_line_id"] if with_host_line else [])
    return rows.select(*cols)


def _kind(value: Column) -> Column:
    return F.coalesce(value, F.lit("other"))


def host_log_line_kinds(lines: DataFrame) -> DataFrame:
    """Every host log line classified under the three readers' rules.

    The size reader strips both ends of a line, the usage reader skips lines
    that start with whitespace, and the inventory reader splits on blanks
    and tabs and wants exact architecture, queue type and slot triple.
    Kinds are host, queue or other.  The size and usage readers see the same
    fields in a line that starts without white space, so one match tells both
    kinds.  No line is split.
    """
    inventory = F.when(F.col("line").rlike(INVENTORY_QUEUE_LINE), F.lit("queue")).when(F.col("line").rlike(INVENTORY_HOST_LINE), F.lit("host"))
    kinds = lines.select(
        "line_id",
        "file_name",
        "line",
        computed_once(line_kind(strip_ws(F.col("line")))).alias("kind"),
        computed_once(inventory).alias("inventory"),
    )
    return kinds.select(
        "line_id",
        src_month_of(F.col("file_name")).alias("src_month"),
        _kind(F.col("kind")).alias("kind_sizes"),
        _kind(F.when(~starts_with_whitespace(F.col("line")), F.col("kind"))).alias("kind_usage"),
        _kind(F.col("inventory")).alias("kind_inventory"),
        "line",
    )


def host_log_quarantine(lines: DataFrame) -> DataFrame:
    """Host log lines that no reader uses, with why: blank, heading or unparsed."""
    kinds = host_log_line_kinds(lines)
    unused = kinds.where(
        (F.col("kind_sizes") == "other") & (F.col("kind_usage") == "other") & (F.col("kind_inventory") == "other")
    )
    second = F.get(F.regexp_extract_all(F.col("line"), F.lit(r"\S+"), 0), 1)
    heading = second.isin("HOSTNAME", "global") | second.startswith("-")
    reason = (
        F.when(F.col("line").rlike(r"^\s*\z"), F.lit("blank"))
        .when(F.coalesce(heading, F.lit(False)), F.lit("heading"))
        .otherwise(F.lit("unparsed"))
    )
    return unused.select("line_id", "src_month", reason.alias("reason"), "line")
