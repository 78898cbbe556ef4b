"""Strict text-to-number conversions.

Spark's cast accepts forms such as `12d` or `1f`; log fields must be plain
decimal numbers, so every conversion checks the text first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, or infinity.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INFINITY = r"^(?i)[+-]?(inf|infinity)\z"


def to_number(text: Column) -> Column:
    """DOUBLE value of a numeric token, NULL when missing or non-numeric."""
    ok = text.rlike(_DECIMAL) | text.rlike(_INFINITY)
    return F.when(ok, text.try_cast("double"))


def to_bigint_digits(text: Column) -> Column:
    """BIGINT value of an all-digit token, NULL otherwise or on overflow."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


# Binary size suffixes and their power of 1024 relative to one GiB.
_GIB_EXPONENT = {"K": -2, "M": -1, "G": 0, "T": 1}


def memory_gib(text: Column) -> Column:
    """Size text such as `255.7G` in GiB; NULL for `-` or anything else."""
    number = F.regexp_extract(text, r"^([0-9]+\.?[0-9]*|\.[0-9]+)([KMGT])\z", 1)
    unit = F.regexp_extract(text, r"^([0-9]+\.?[0-9]*|\.[0-9]+)([KMGT])\z", 2)
    scale = F.when(unit == "K", F.lit(1024.0 ** _GIB_EXPONENT["K"]))
    for suffix in ("M", "G", "T"):
        scale = scale.when(unit == suffix, F.lit(1024.0 ** _GIB_EXPONENT[suffix]))
    return F.when(unit != "", number.try_cast("double") * scale)
