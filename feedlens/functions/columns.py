"""Column expressions shared by the operators. All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECONDS_PER_DAY = 86_400


def col_or(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(epoch) -> Column:
    """UTC date of an epoch-seconds column; NULL with it, or when the day does not fit a date."""
    days = F.floor(col_or(epoch) / F.lit(SECONDS_PER_DAY))
    return F.when(days.between(-(2**31), 2**31 - 1), F.date_from_unix_date(days.cast("int")))


def measure(df: DataFrame, name: str) -> Column:
    """A measure as a double: stored text is cast (empty text is NULL, other junk raises); numbers pass."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return F.nullif(F.col(name), F.lit("")).cast("double")
    return F.col(name).cast("double")


def ratio(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(col_or(num), col_or(den))


def in_calendar(epoch, first: int, last: int) -> Column:
    return col_or(epoch).between(F.lit(first), F.lit(last))


def is_true_text(c) -> Column:
    """The stored verified flag: the text 'true' exactly (a boolean column is accepted too)."""
    return col_or(c).cast("string") == F.lit("true")


def verified_filter(c, require_verified: bool) -> Column:
    return is_true_text(c) if require_verified else F.lit(True)


def day_text(c) -> Column:
    return F.date_format(col_or(c), "yyyy-MM-dd")
