"""Reads: stored rows for a day range, the calendar with row counts, and the SQL catalog of views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.config import DEFAULT, FeedConfig
from feedlens.functions.columns import SECONDS_PER_DAY, in_calendar, measure, utc_day
from feedlens.operators.provenance import union_all
from feedlens.sources.schemas import ATTEMPT_MEASURES


def _epoch_of(day) -> int:
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return (d - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def rows_for_days(attempt_rows: DataFrame, first_day, last_day, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Stored attempt rows whose start_epoch falls on the UTC days first_day..last_day, typed.

    The day range becomes a start_epoch range (intersected with the calendar) that reaches the Parquet
    scan as pushed filters; on a store partitioned by ``day`` it also prunes partitions."""
    lo = max(_epoch_of(first_day), cfg.calendar_first_epoch)
    hi = min(_epoch_of(last_day) + SECONDS_PER_DAY - 1, cfg.calendar_last_epoch)
    rows = attempt_rows
    if "day" in rows.columns:
        rows = rows.filter(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    rows = rows.filter(F.col("start_epoch").between(F.lit(lo), F.lit(hi)))
    cols = [measure(rows, c).alias(c) if c in ATTEMPT_MEASURES else F.col(c) for c in rows.columns if c != "day"]
    return rows.select(*cols, utc_day("start_epoch").alias("day"))


def recent_rows(table: DataFrame, n: int, order=("block_number", "log_index")) -> DataFrame:
    """The newest n rows of any table keyed by block and log index, newest first (a distributed top-n)."""
    return table.orderBy(*[F.col(c).desc() for c in order]).limit(n)


def day_bounds(attempt_rows: DataFrame, result_rows: DataFrame, first_day, last_day, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """The calendar over first_day..last_day (clipped to the calendar) with each table's row count."""
    spark = attempt_rows.sparkSession
    first = max(_epoch_of(first_day), cfg.calendar_first_epoch) // SECONDS_PER_DAY
    last = min(_epoch_of(last_day), cfg.calendar_last_epoch) // SECONDS_PER_DAY
    lo, hi = first * SECONDS_PER_DAY, last * SECONDS_PER_DAY + SECONDS_PER_DAY - 1
    days = spark.range(first, last + 1).select(F.col("id").alias("d"))

    def counts(rows: DataFrame, name: str) -> DataFrame:
        inside = rows.filter(in_calendar("start_epoch", lo, hi))
        return inside.groupBy(F.floor(F.col("start_epoch") / F.lit(SECONDS_PER_DAY)).alias("d")).agg(
            F.count(F.lit(1)).alias(name)
        )

    out = days.join(counts(attempt_rows, "attempt_row_count"), "d", "left").join(counts(result_rows, "result_row_count"), "d", "left")
    return out.select(
        F.date_from_unix_date(F.col("d").cast("int")).alias("day"),
        (F.col("d") * F.lit(SECONDS_PER_DAY)).alias("first_start_epoch"),
        (F.col("d") * F.lit(SECONDS_PER_DAY) + F.lit(SECONDS_PER_DAY - 1)).alias("last_start_epoch"),
        F.coalesce("attempt_row_count", F.lit(0)).alias("attempt_row_count"),
        F.coalesce("result_row_count", F.lit(0)).alias("result_row_count"),
    )


def view_catalog(spark: SparkSession, relations: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Register each relation as a temporary view for ad-hoc SQL and list them with their columns,
    description and row count. ``relations`` maps a view name to (frame, kind, description)."""
    parts = []
    for name, (df, kind, description) in relations.items():
        df.createOrReplaceTempView(name)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
        parts.append(
            spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("view"), F.lit(kind).alias("kind"), F.lit(description).alias("description"),
                F.lit(columns).alias("columns"), "rows",
            )
        )
    return union_all(parts)
