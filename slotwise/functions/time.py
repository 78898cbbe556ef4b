"""Epoch and calendar helpers.

Dates are computed from epoch seconds arithmetically, so they are UTC dates
whatever the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest magnitude of epoch seconds that a nanosecond timestamp can hold;
# times beyond it are treated as unparseable.
EPOCH_LIMIT_S = 9223372036

_SECONDS_PER_DAY = 86400


def epoch_in_range(epoch_s: Column) -> Column:
    """True when the epoch value is a usable time (finite and in range)."""
    return epoch_s.between(-EPOCH_LIMIT_S, EPOCH_LIMIT_S)


def epoch_to_date(epoch_s: Column) -> Column:
    """UTC calendar date of epoch seconds; NULL when out of range."""
    day = F.floor(epoch_s / F.lit(_SECONDS_PER_DAY)).try_cast("int")
    return F.when(epoch_in_range(epoch_s), F.date_from_unix_date(day))


def epoch_to_timestamp(epoch_s: Column) -> Column:
    """Epoch seconds as a UTC TIMESTAMP_NTZ (microsecond precision)."""
    day = F.floor(epoch_s / F.lit(_SECONDS_PER_DAY))
    micros = F.round((epoch_s - day * F.lit(_SECONDS_PER_DAY)) * F.lit(1_000_000)).cast("bigint")
    midnight = F.date_from_unix_date(day.try_cast("int")).cast("timestamp_ntz")
    return F.when(epoch_in_range(epoch_s), F.timestamp_add("MICROSECOND", micros, midnight))


def epoch_to_hour(epoch_s: Column) -> Column:
    """Epoch seconds truncated to the UTC hour, as TIMESTAMP_NTZ."""
    return epoch_to_timestamp(F.floor(epoch_s / F.lit(3600)) * F.lit(3600))


def epoch_day() -> Column:
    """The date 1970-01-01, on which bogus small epoch values fall."""
    return F.lit(_dt.date(1970, 1, 1))


def src_month_of(file_name: Column) -> Column:
    """`20YY-MM` from a log file name `YYMM.q` / `YYMM.h`."""
    return F.concat(F.lit("20"), F.substring(file_name, 1, 2), F.lit("-"), F.substring(file_name, 3, 2))


def with_valid_date(df: DataFrame, epoch_col: str = "epoch_s", out: str = "date") -> DataFrame:
    """Add the UTC date of `epoch_col`; drop rows whose time is unusable."""
    return df.withColumn(out, epoch_to_date(F.col(epoch_col).cast("double"))).where(F.col(out).isNotNull())


def drop_epoch_day(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Drop rows dated 1970-01-01, where bogus small times land; earlier dates stay."""
    return df.where(F.col(date_col) != epoch_day())
