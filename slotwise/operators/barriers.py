"""Keeping parsed columns computed once per row.

Catalyst pushes a filter below a projection by substituting each column's
definition into the condition, and merges projections the same way.  When a
column comes from tokenizing a line, a filter that checks several fields
repeats the tokenizing for every reference.  A projection holding a
non-deterministic expression is neither merged into its readers nor filtered
through, so wrapping the tokenizing in one keeps it to once per row; later
filters read the tokens as a plain value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(col: Column) -> Column:
    """`col` unchanged, evaluated in its own projection once per row."""
    return F.when(F.spark_partition_id() >= 0, col)
