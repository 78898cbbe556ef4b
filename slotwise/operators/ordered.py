"""Order-dependent scans that scale past one task per group.

A window partitioned only by file (or by queue, or by host) sorts the whole
group in a single task.  These helpers split each group into ordered
segments (for example a range of line ids, or a date), run the window
within (group, segment), reduce every segment to one summary row, carry the
summaries across segments on that much smaller table, and join the carried
value back.  Results equal a plain window over the whole group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.operators.barriers import computed_once

_SEG = "_segment"


def _join_back(df: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    renamed = summary
    for c in keys:
        renamed = renamed.withColumnRenamed(c, f"_k_{c}")
    cond = reduce(
        lambda a, b: a & b,
        [df[c].eqNullSafe(renamed[f"_k_{c}"]) for c in keys],
    )
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_k_{c}" for c in keys])


def carry_last(
    df: DataFrame,
    by: list[str],
    order: list[str],
    value: Column,
    out: str,
    segment: Column,
    inclusive: bool = True,
    reverse: bool = False,
    null_keys: bool = True,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add `out`: the non-null `value` of the nearest row before each row.

    Rows are ordered by `order` within each `by` group.  With
    `inclusive=True` the row itself counts.  With `reverse=True` the scan
    runs the other way (the nearest row *after*).  `segment` must never
    decrease along `order` within a group; it bounds how many rows one
    window task sorts.  Carry a struct to keep several fields together.
    `null_keys=False` says that the `by` columns hold no nulls, which saves
    a shuffle.  `keep` names the columns of `df` to return, so that others
    are not shuffled; without it all are.

    `df` is read and shuffled once.  The last value of each segment is taken
    from the shuffled rows; both readers of that shuffle ask for whole rows,
    so Spark sees one and the same exchange.  Only the values are sorted
    for it, not whole rows.
    """
    if not null_keys:
        # Changes no row, but keeps the join below from filtering only one of the two readers.
        for name in by:
            df = df.where(F.col(name).isNotNull())
    names = list(dict.fromkeys([*by, *order]))
    packed = F.struct(*(keep or df.columns), value.alias("_val")).alias("_row")
    spread = df.select(*names, segment.alias(_SEG), packed).repartition(*by, _SEG)
    order_cols = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    frame_end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*by, _SEG).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, frame_end)
    with_local = spread.select(*by, _SEG, computed_once(F.col("_row")).alias("_row"), F.last("_row._val", ignorenulls=True).over(local_w).alias("_local"))

    pick = F.min_by if reverse else F.max_by
    # Segments without a value count too: they hand on what was carried to them.
    whole = spread.select(*names, _SEG, computed_once(F.col("_row")).alias("_row"))
    ends = whole.groupBy(*by, _SEG).agg(pick("_row._val", F.when(F.col("_row._val").isNotNull(), F.struct(*order))).alias("_end"))
    seg_order = F.col(_SEG).desc() if reverse else F.col(_SEG).asc()
    carry_w = Window.partitionBy(*by).orderBy(seg_order).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*by, _SEG, F.last("_end", ignorenulls=True).over(carry_w).alias("_carry"))
    joined = _join_back(with_local, carried, [*by, _SEG]) if null_keys else with_local.join(carried, [*by, _SEG], "left")
    return joined.select("_row.*", F.coalesce("_local", "_carry").alias(out)).drop("_val")


def previous_row(
    df: DataFrame,
    by: list[str],
    order: list[str],
    fields: list[str],
    out: str,
    segment: Column,
) -> DataFrame:
    """Add `out`: a struct of `fields` from the previous row (lag by one)."""
    return carry_last(df, by, order, F.struct(*fields), out, segment, inclusive=False)


def running_max_before(
    df: DataFrame,
    by: list[str],
    order: list[str],
    value: str,
    out: str,
    segment: Column,
) -> DataFrame:
    """Add `out`: the largest `value` among all earlier rows of the group."""
    seg_df = df.withColumn(_SEG, segment)
    local_w = (
        Window.partitionBy(*by, _SEG)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_local = seg_df.withColumn("_local", F.max(value).over(local_w))
    seg_max = seg_df.groupBy(*by, _SEG).agg(F.max(value).alias("_segmax"))
    carry_w = Window.partitionBy(*by).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    carried = seg_max.select(*by, _SEG, F.max("_segmax").over(carry_w).alias("_carry"))
    joined = _join_back(with_local, carried, [*by, _SEG])
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop(_SEG, "_local", "_carry")


def line_segment(line_id: str = "line_id", lines_per_segment: int = 1 << 20) -> Column:
    """Segment of consecutive line ids, for ordered scans over log files."""
    return F.floor(F.col(line_id) / F.lit(lines_per_segment))
