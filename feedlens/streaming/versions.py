"""Append-only building blocks for the streaming jobs.

* Landing: each micro-batch's input is appended to ``<root>/<table>`` as an attempt, and the attempt's name to a
  small table of commits. A batch replayed after a restart writes a new attempt; readers keep one committed
  attempt per batch, so replays never duplicate input.
* Versioned day tables: each update writes the recomputed rows of the days it touched as a new
  version, with the list of touched days. Readers take, for every day, the newest committed version
  that touched it, so a day is replaced whole, and a day recomputed to no rows disappears, without
  deleting or rewriting any earlier file.
* Folding: the newest version of every day is copied into a new generation of the table, which readers
  and writers then use. Reads stay short however many versions there were.

Commits are joined, never listed in a plan, so plans have the same size after any number of batches.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.sources import store

VERSION = "_version"
ATTEMPT = "_attempt"
# A folded version's name sorts before those of all batches.
FOLDED = "!"


def attempt_name(batch_id: int) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{batch_id:012d}-{stamp}-{uuid.uuid4().hex[:6]}"


def land(df: DataFrame, root: str, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Append one micro-batch of ``table`` under a new attempt partition, then commit the attempt. Large
    partitions are written by several tasks."""
    name = attempt_name(batch_id)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.withColumn(ATTEMPT, F.lit(name)).write.mode("append").partitionBy(ATTEMPT, *(partition_by or [])).parquet(
        f"{root}/{table}"
    )
    store.commit_run(df.sparkSession, f"{root}/{table}_commits", name)


def landed(spark: SparkSession, root: str, table: str, schema: T.StructType, partition_by: list[str] | None = None) -> DataFrame:
    """Everything landed for ``table``: the first committed attempt of every batch. ``schema`` lists the
    data columns and then the ``partition_by`` columns."""
    if not store.exists(spark, f"{root}/{table}_commits/committed"):
        return spark.createDataFrame([], schema)
    batch = F.substring_index(store.RUN, "-", 1)
    first = store.committed_runs(spark, f"{root}/{table}_commits").groupBy(batch).agg(F.min(store.RUN).alias(ATTEMPT))
    part_names = set(partition_by or [])
    data = [f for f in schema.fields if f.name not in part_names]
    parts = [f for f in schema.fields if f.name in part_names]
    full = T.StructType(data + [T.StructField(ATTEMPT, T.StringType())] + parts)
    rows = spark.read.schema(full).parquet(f"{root}/{table}")
    return rows.join(first, ATTEMPT, "left_semi").select(*schema.fieldNames())


def generation(spark: SparkSession, root: str) -> str:
    """The folder that holds the table's current versions."""
    newest = store.committed_runs(spark, f"{root}/generations").agg(F.max(store.RUN)).first()[0]
    return f"{root}/{newest or 'first'}"


def _add_version(rows: DataFrame, days: DataFrame, folder: str, version: str) -> None:
    """Rows first, then the touched days, then the commit. Uncommitted rows are never read."""
    rows.hint("rebalance", "day").withColumn(VERSION, F.lit(version)).write.mode("append").partitionBy(VERSION, "day").parquet(f"{folder}/rows")
    days.select("day", F.lit(version).alias(VERSION)).coalesce(1).write.mode("append").parquet(f"{folder}/touched")
    store.commit_run(rows.sparkSession, folder, version)


def write_version(rows: DataFrame, touched_days: list, root: str, version: str) -> None:
    """Append the recomputed rows of ``touched_days`` as version ``version``. If the table was folded
    meanwhile, the version is written again where readers now look."""
    spark = rows.sparkSession
    days = spark.createDataFrame([(d,) for d in touched_days], "day date")
    folder = None
    while folder != generation(spark, root):
        folder = generation(spark, root)
        _add_version(rows, days, folder, version)


def newest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """``day`` and its newest committed version, one small row for each day."""
    if not store.exists(spark, f"{folder}/touched"):
        return spark.createDataFrame([], f"day date, {VERSION} string")
    touched = spark.read.schema(f"day date, {VERSION} string").parquet(f"{folder}/touched")
    committed = store.committed_runs(spark, folder).withColumnRenamed(store.RUN, VERSION)
    return touched.join(committed, VERSION, "left_semi").groupBy("day").agg(F.max(VERSION).alias(VERSION))


def _rows_of(spark: SparkSession, folder: str, versions: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of the given days' versions. One row per day is broadcast, which prunes the partitions."""
    if not store.exists(spark, f"{folder}/rows"):
        return spark.createDataFrame([], schema)
    data_fields = [f for f in schema.fields if f.name != "day"]
    row_schema = T.StructType(data_fields + [T.StructField(VERSION, T.StringType()), T.StructField("day", T.DateType())])
    rows = spark.read.schema(row_schema).parquet(f"{folder}/rows")
    return rows.join(F.broadcast(versions), ["day", VERSION], "left_semi").select(*schema.fieldNames())


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The table as of its newest versions: for each day, the rows of the newest committed version that
    touched it (a day whose newest version has no rows is absent)."""
    folder = generation(spark, root)
    return _rows_of(spark, folder, newest_versions(spark, folder), schema)


def _carry_over(spark: SparkSession, old: str, new: str, schema: T.StructType) -> None:
    """Copy versions that were committed to the old generation after its fold had begun."""
    seen = spark.read.schema(f"{store.RUN} string").parquet(f"{new}/folded")
    there = store.committed_runs(spark, new).select(F.rtrim(store.RUN, F.lit("+")).alias(store.RUN))
    late = store.committed_runs(spark, old).join(seen.unionAll(there), store.RUN, "left_anti")
    for (missed,) in sorted(late.collect()):  # those of the moments a fold takes
        touched = spark.read.schema(f"day date, {VERSION} string").parquet(f"{old}/touched").filter(F.col(VERSION) == missed)
        _add_version(_rows_of(spark, old, touched, schema), touched, new, f"{missed}+")


def fold(spark: SparkSession, root: str, schema: T.StructType) -> str:
    """Leave one version of every day that has rows, in a new generation, and return its folder.

    Readers keep the old generation until the new one is complete and committed. A version that a writer
    commits to the old one meanwhile is carried over, by the writer or by this or the next fold. A fold that
    was stopped before its commit leaves nothing visible. The files of earlier generations stay, for readers
    that have begun, and may be deleted by whoever looks after the storage."""
    names = ["first", *sorted(r[0] for r in store.committed_runs(spark, f"{root}/generations").collect())]
    old, name = f"{root}/{names[-1]}", store.new_run()
    if len(names) > 1:
        _carry_over(spark, f"{root}/{names[-2]}", old, schema)
    new = f"{root}/{name}"
    store.committed_runs(spark, old).coalesce(1).write.parquet(f"{new}/folded")
    rows = read_current(spark, root, schema)
    _add_version(rows, rows.select("day").distinct(), new, f"{FOLDED}{name}")
    store.commit_run(spark, f"{root}/generations", name)
    _carry_over(spark, old, new, schema)
    return new
