"""Column expressions shared by the operators.

All helpers return `pyspark.sql.Column` objects built from Spark's built-in
functions, so they stay inside whole-stage code generation.
"""

from slotwise.functions.text import (
    NA_TOKENS,
    blank_split,
    field,
    rstrip_ws,
    strip_ws,
    whitespace_split,
)
from slotwise.functions.numbers import to_bigint_digits, to_number, memory_gib
from slotwise.functions.time import (
    EPOCH_LIMIT_S,
    epoch_day,
    epoch_in_range,
    epoch_to_date,
    epoch_to_hour,
    epoch_to_timestamp,
    src_month_of,
)

__all__ = [
    "NA_TOKENS",
    "EPOCH_LIMIT_S",
    "blank_split",
    "epoch_day",
    "epoch_in_range",
    "epoch_to_date",
    "epoch_to_hour",
    "epoch_to_timestamp",
    "field",
    "memory_gib",
    "rstrip_ws",
    "src_month_of",
    "strip_ws",
    "to_bigint_digits",
    "to_number",
    "whitespace_split",
]
