"""Writing derived tables, and reading them back so later stages start from the written files instead of
recomputing the lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedlens.session import run_folder


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode).option("maxRecordsPerFile", 1_000_000)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(df_like: DataFrame, path: str) -> DataFrame:
    """Read a written table with the schema and column order of the frame that produced it."""
    spark = df_like.sparkSession
    return spark.read.schema(df_like.schema).parquet(path).select(*df_like.columns)


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table under the session's checkpoint folder and return its scan.

    For the daily tables this is used for (one row per indexer or allocation and day), rows are first
    clustered by the partition columns, so each day is one file instead of one per task."""
    path = run_folder(df.sparkSession, name)
    write_table(df.repartition(*partition_by) if partition_by else df, path, partition_by)
    return read_table(df, path)
