"""Tokenizing and null-token handling for raw log lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that stand for a missing value in queue logs: the scheduler's own
# `-NA-` plus the default missing-value spellings of common CSV readers.
# Matching is exact and case sensitive.
NA_TOKENS = (
    "-NA-",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


# What `\s` stands for in patterns.
WHITESPACE = " \t\n\x0b\f\r"


def _fields(text: Column, separators: str) -> Column:
    """Runs of characters other than `separators`, which include the blank.

    Most log lines hold blanks only; cutting at these takes half the time of
    a pattern, which is left to the lines with other separators.
    """
    others = reduce(lambda a, b: a | b, [text.contains(c) for c in separators.replace(" ", "")])
    return F.when(others, F.regexp_extract_all(text, F.lit(f"[^{separators}]+"), 0)).otherwise(F.array_remove(F.split(text, " "), ""))


def whitespace_split(text: Column) -> Column:
    """Fields of `text` split on runs of whitespace (space, tab, CR, ...).

    Leading and trailing whitespace yield no empty field.
    """
    return _fields(text, WHITESPACE)


def blank_split(text: Column) -> Column:
    """Fields split on runs of blanks and tabs only (awk's default).

    A carriage return is not a separator, so it stays part of the last field.
    """
    return _fields(text, " \t")


def field(tokens: Column, n: int) -> Column:
    """The n-th field (1-based) of a token array, NULL when absent."""
    return F.get(tokens, n - 1)


def null_if_na(token: Column, tokens=NA_TOKENS) -> Column:
    """NULL when the token is one of the missing-value spellings."""
    return F.when(~token.isin(*tokens), token)


def starts_with_whitespace(text: Column) -> Column:
    return F.ascii(text).isin(*[ord(c) for c in WHITESPACE])


def strip_ws(text: Column) -> Column:
    """Remove whitespace at both ends (tabs and CR included)."""
    return F.btrim(text, F.lit(WHITESPACE))


def rstrip_ws(text: Column) -> Column:
    """Remove whitespace at the right end (tabs and CR included)."""
    return F.regexp_replace(text, r"\s+$", "")
