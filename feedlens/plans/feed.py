"""The feed's derived relations as one lazy plan.

:class:`Feed` wires the operators together the way the daily jobs read them. Each property builds a
DataFrame once per Feed object; nothing runs until an action, so Catalyst sees the whole chain from the
Parquet scans to the figures and prunes columns and pushes filters through it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedlens.config import DEFAULT, FeedConfig
from feedlens.operators import calls, dedup, lag, provenance, rollups
from feedlens.sources.tables import FeedTables


class Feed:
    def __init__(self, tables: FeedTables, cfg: FeedConfig = DEFAULT):
        self.tables = tables
        self.cfg = cfg

    @classmethod
    def load(cls, spark: SparkSession, root: str, cfg: FeedConfig = DEFAULT) -> "Feed":
        return cls(FeedTables.load(spark, root), cfg)

    @property
    def spark(self) -> SparkSession:
        return self.tables.edge_txs.sparkSession

    # Calls and postings
    @cached_property
    def calls(self) -> DataFrame:
        return calls.contract_calls(self.tables.edge_txs, self.cfg)

    @cached_property
    def decoded(self) -> DataFrame:
        return calls.decode_calls(self.calls, self.cfg)

    @cached_property
    def published(self) -> DataFrame:
        return calls.published_calls(self.decoded, self.tables.publishers)

    @cached_property
    def postings(self) -> DataFrame:
        return calls.postings(self.decoded, self.tables.publishers, self.cfg)

    @cached_property
    def refs(self) -> DataFrame:
        return calls.document_refs(self.decoded, self.cfg)

    # Documents and trust
    @cached_property
    def stored(self) -> DataFrame:
        return provenance.stored_documents(self.tables.attempt_docs, self.tables.result_docs, self.cfg)

    @cached_property
    def rejected(self) -> DataFrame:
        return provenance.rejected_documents(self.tables.attempt_rows, self.tables.result_rows, self.published)

    @cached_property
    def trusted_attempts(self) -> DataFrame:
        return provenance.trusted_attempts(self.tables.attempt_rows, self.tables.attempt_docs, self.published, self.cfg)

    @cached_property
    def trusted_results(self) -> DataFrame:
        return provenance.trusted_results(self.tables.result_rows, self.tables.result_docs, self.published, self.cfg)

    @cached_property
    def indexer_attempts(self) -> DataFrame:
        return dedup.indexer_attempts(self.trusted_attempts)

    @cached_property
    def query_results(self) -> DataFrame:
        return dedup.query_results(self.trusted_results)

    # Rollups
    @cached_property
    def allocation_bucket(self) -> DataFrame:
        return rollups.allocation_bucket(self.indexer_attempts)

    @cached_property
    def allocation_daily(self) -> DataFrame:
        return rollups.allocation_daily(self.allocation_bucket, self.cfg)

    @cached_property
    def indexer_bucket(self) -> DataFrame:
        return rollups.indexer_bucket(self.allocation_bucket)

    @cached_property
    def indexer_daily(self) -> DataFrame:
        return rollups.indexer_daily(self.allocation_bucket, self.cfg)

    @cached_property
    def deployment_daily(self) -> DataFrame:
        return rollups.deployment_daily(self.query_results)

    # Lag
    @cached_property
    def deployment_lag(self) -> DataFrame:
        return lag.indexer_deployment_lag(self.allocation_daily, self.tables.chain_block_times)

    @cached_property
    def lag_floor(self) -> DataFrame:
        return lag.deployment_lag_floor(self.deployment_lag, self.cfg)

    @cached_property
    def seconds_behind(self) -> DataFrame:
        return lag.seconds_behind(self.deployment_lag, self.cfg)

    @cached_property
    def indexer_seconds_behind(self) -> DataFrame:
        return lag.indexer_seconds_behind(self.seconds_behind, self.cfg)
