"""Reading the feed's base tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedlens.sources import schemas


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: a ``<name>.parquet`` file or folder, else ``<name>``."""
    candidate = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(candidate):
        return candidate
    return os.path.join(root, name)


def scan_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read one base table with its declared schema (no inference; partition columns are kept)."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


@dataclass(frozen=True)
class FeedTables:
    """The eight base tables of a feed, as lazily scanned DataFrames."""

    edge_txs: DataFrame
    attempt_docs: DataFrame
    result_docs: DataFrame
    attempt_rows: DataFrame
    result_rows: DataFrame
    fetched_docs: DataFrame
    publishers: DataFrame
    chain_block_times: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "FeedTables":
        return cls(**{name: scan_table(spark, root, name) for name in schemas.TABLES})

    def docs(self, label: str) -> DataFrame:
        return self.attempt_docs if label == "indexer" else self.result_docs

    def rows(self, label: str) -> DataFrame:
        return self.attempt_rows if label == "indexer" else self.result_rows

    def replace(self, **tables: DataFrame) -> "FeedTables":
        values = {name: getattr(self, name) for name in schemas.TABLES}
        values.update(tables)
        return FeedTables(**values)
