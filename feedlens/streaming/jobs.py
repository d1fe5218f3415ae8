"""Streaming jobs: continuous ingestion, the daily table kept current, reference resolution, and the
batch upsert of newly stored documents into the daily table.

Every stream reads Parquet files with a declared schema, runs its work in ``foreachBatch`` (ranking
windows and exact distinct counts are not available on streaming plans, and the work is a recompute of
the touched days anyway), and checkpoints its progress under the session's checkpoint folder. Each
batch first lands its input as a committed attempt (:mod:`feedlens.streaming.versions`), so a batch
replayed after a kill changes nothing, and results are written as new versions, never in place.
By default a stream takes in everything landed and stops; with ``every`` it keeps following the feed.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.config import DEFAULT, FeedConfig
from feedlens.functions.columns import utc_day
from feedlens.operators import calls, documents, health
from feedlens.plans import ingest, stored_days
from feedlens.plans.feed import Feed
from feedlens.session import checkpoint_root, run_folder
from feedlens.sources import schemas, store
from feedlens.sources.tables import FeedTables, table_path
from feedlens.streaming import daily, versions

KIND = "_kind"


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A streaming scan of table ``name`` under ``root`` (a folder of Parquet files, or one file)."""
    path = table_path(root, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def tagged_union(parts: dict[str, DataFrame]) -> DataFrame:
    """One stream of several inputs, each row tagged with its table name."""
    frames = [df.withColumn(KIND, F.lit(name)) for name, df in parts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def split_batch(batch: DataFrame, name: str) -> DataFrame:
    return batch.filter(F.col(KIND) == F.lit(name)).select(*schemas.TABLES[name].fieldNames())


LANDED_ROWS = T.StructType(schemas.ATTEMPT_ROWS.fields + [T.StructField("day", T.DateType())])
FETCHES_LANDED =T.StructType(schemas.FETCHED_DOCS.fields + [T.StructField("cid_bucket", T.IntegerType())])


def land_fetches(fetches: DataFrame, land_root: str, batch_id: int) -> None:
    """Land fetches partitioned by CID bucket, so later batches scan only buckets of pending CIDs."""
    versions.land(fetches.withColumn("cid_bucket", documents.cid_bucket()), land_root, "fetched_docs", batch_id, ["cid_bucket"])


def landed_fetches(spark: SparkSession, land_root: str) -> DataFrame:
    return versions.landed(spark, land_root, "fetched_docs", FETCHES_LANDED, ["cid_bucket"])


def run_stream(stream: DataFrame, handler, checkpoint: str, every: str | None = None) -> None:
    """Process everything available, then stop; or, with an interval such as '5 minutes', go on with what
    arrives until the query is stopped. Progress is kept in ``checkpoint``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    q.awaitTermination()


# The daily table
def follow_daily(
    spark: SparkSession, rows_stream: DataFrame, docs_stream: DataFrame, static: FeedTables,
    work: str, checkpoint: str, cfg: FeedConfig = DEFAULT, every: str | None = None,
) -> DataFrame:
    """Keep ``<work>/daily`` current while attempt rows and documents stream in; returns the table."""
    land_root, daily_root = f"{work}/landed", f"{work}/daily"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_rows, new_docs = split_batch(batch, "attempt_rows"), split_batch(batch, "attempt_docs")
        # Rows land by UTC day, with a small index of which documents have rows on which days.
        new_rows = new_rows.withColumn("day", utc_day("start_epoch"))
        versions.land(new_rows, land_root, "attempt_rows", batch_id, ["day"])
        versions.land(daily.document_days(new_rows), land_root, "document_days", batch_id)
        versions.land(new_docs, land_root, "attempt_docs", batch_id)
        all_rows = versions.landed(spark, land_root, "attempt_rows", LANDED_ROWS, ["day"])
        all_docs = versions.landed(spark, land_root, "attempt_docs", schemas.DOCS)
        index = versions.landed(spark, land_root, "document_days", daily.DOCUMENT_DAYS)
        touched = sorted(set(daily.days_of(new_rows, cfg)) | set(daily.touched_by_documents(new_docs, index)))
        if touched:
            tables = static.replace(attempt_rows=all_rows, attempt_docs=all_docs)
            daily.update_days(tables, touched, daily_root, versions.attempt_name(batch_id), cfg)

    run_stream(tagged_union({"attempt_rows": rows_stream, "attempt_docs": docs_stream}), handle, checkpoint, every)
    return daily.read_daily(spark, daily_root)


def stream_daily(spark: SparkSession, root: str) -> DataFrame:
    """Streams the stored attempt rows and documents under ``root`` into a new daily table."""
    work = run_folder(spark, "stream-daily")
    static = FeedTables.load(spark, root)
    return follow_daily(
        spark, stream_table(spark, root, "attempt_rows"), stream_table(spark, root, "attempt_docs"),
        static, work, f"{work}/_checkpoint",
    )


# A day range's edge and a day near the end of the feed.
SAMPLE_DAYS = (dt.date(2026, 4, 10), dt.date(2026, 4, 11), dt.date(2026, 5, 29))


def indexer_daily_for_days(spark: SparkSession, root: str, days=SAMPLE_DAYS) -> DataFrame:
    """The daily figures of the given UTC days, from the rows that start on them alone."""
    wanted = sorted(set(days))
    tables = FeedTables.load(spark, root)
    return daily.recompute_days(tables, wanted) if wanted else Feed(tables).indexer_daily.limit(0)


def merge_touched_days(spark: SparkSession, root: str) -> DataFrame:
    """Builds the daily table from the stored feed, ingests the landed calls and fetches, then
    recomputes and replaces exactly the days the new typed rows touch."""
    tables = FeedTables.load(spark, root)
    work = run_folder(spark, "merge-days")
    daily_root, store_root = f"{work}/daily", f"{work}/store"
    stored_daily(tables, daily_root)
    ingest.ingest_feed(tables, store_root)
    return merge_new_documents(spark, tables, store_root, daily_root)


def merge_new_documents(spark: SparkSession, tables: FeedTables, store_root: str, daily_root: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Recompute the days touched by documents that were stored or replaced since the last merge, and
    replace them in the daily table."""
    merged = f"{daily_root}/merged"
    runs = stored_days.new_runs(spark, store_root, merged)
    if runs is not None:
        touched = stored_days.touched_days(spark, store_root, runs, "indexer", cfg)
        if touched:
            daily.update_days(ingest.with_store(tables, store_root), touched, daily_root, versions.attempt_name(1), cfg)
        runs.coalesce(1).write.mode("append").parquet(merged)
    return daily.read_daily(spark, daily_root)


def stored_daily(tables: FeedTables, daily_root: str, cfg: FeedConfig = DEFAULT) -> None:
    """Store ``indexer_daily`` as the first version of a daily table."""
    f = Feed(tables, cfg)
    days = f.trusted_attempts.select("day").distinct().collect()
    versions.write_version(f.indexer_daily, [r.day for r in days], daily_root, versions.attempt_name(0))


def apply_publisher_list(spark: SparkSession, root: str, old_list: DataFrame | None = None) -> DataFrame:
    """Stores the daily table under an earlier allowlist, then brings it to the current one. By default the
    earlier list held one of today's publishers and everyone who has been removed since."""
    tables = FeedTables.load(spark, root)
    if old_list is None:
        listed = tables.publishers.select("address")
        removed = Feed(tables).decoded.select(F.col("tx_from").alias("address")).distinct().join(listed, "address", "left_anti")
        old_list = listed.agg(F.min("address").alias("address")).unionAll(removed)
    daily_root = f"{run_folder(spark, 'publisher-list')}/daily"
    stored_daily(tables.replace(publishers=old_list), daily_root)
    return daily.apply_publisher_list(tables, old_list, daily_root, versions.attempt_name(1))


# Continuous ingestion
def follow_ingest(
    spark: SparkSession, calls_stream: DataFrame, fetch_stream: DataFrame, static: FeedTables,
    work: str, checkpoint: str, cfg: FeedConfig = DEFAULT, every: str | None = None,
) -> DataFrame:
    """Run the ingest job on every micro-batch of calls and fetches; returns each reference's status."""
    land_root, store_root = f"{work}/landed", f"{work}/store"
    checkpoint_root(spark)

    def landed() -> FeedTables:
        return static.replace(
            edge_txs=versions.landed(spark, land_root, "edge_txs", schemas.EDGE_TXS),
            fetched_docs=landed_fetches(spark, land_root),
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions.land(split_batch(batch, "edge_txs"), land_root, "edge_txs", batch_id)
        land_fetches(split_batch(batch, "fetched_docs"), land_root, batch_id)
        ingest.ingest_feed(landed(), store_root, cfg)

    run_stream(tagged_union({"edge_txs": calls_stream, "fetched_docs": fetch_stream}), handle, checkpoint, every)
    return ingest.current_statuses(landed(), store_root, cfg)


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Streams the landed calls and fetches under ``root`` through the ingest job."""
    work = run_folder(spark, "stream-ingest")
    return follow_ingest(
        spark, stream_table(spark, root, "edge_txs"), stream_table(spark, root, "fetched_docs"),
        FeedTables.load(spark, root), work, f"{work}/_checkpoint",
    )


# Reference resolution
RESOLUTION_COLUMNS = ["topic", "block_number", "cid", "state", "resolved_at"]


def resolution_states(
    tables: FeedTables, give_up_after: int = 86_400, cfg: FeedConfig = DEFAULT, decided: DataFrame | None = None,
) -> DataFrame:
    """Every reference as stored, given_up or pending. A reference is stored when its document is
    already stored, or the fetch ingestion would store it from landed no later than the reference's
    block time plus give_up_after; it is given up once the newest call is past that deadline.
    ``decided`` holds decisions made before; else all landed content is decided on now."""
    call_rows = calls.contract_calls(tables.edge_txs, cfg)
    refs = calls.document_refs(calls.decode_calls(call_rows, cfg), cfg)
    call_time = call_rows.select("block_number", F.col("log_index").alias("source_log_index"), "block_timestamp")
    newest = call_rows.agg(F.max("block_timestamp").alias("newest_call"))
    already = documents.stored_keys(tables.attempt_docs, tables.result_docs).distinct().withColumn("already", F.lit(True))
    decided = (ingest.decide(tables, cfg) if decided is None else decided).select("topic", "block_number", "cid", "status", "fetched_at")
    joined = (
        refs.join(call_time, ["block_number", "source_log_index"], "left")
        .join(already, documents.REF_KEY, "left")
        .join(decided, documents.REF_KEY, "left")
        .crossJoin(F.broadcast(newest))
    )
    deadline = F.col("block_timestamp") + F.lit(give_up_after)
    in_time = (F.col("status") == F.lit("stored")) & (F.unix_micros("fetched_at") <= deadline * 1_000_000)
    state = (
        F.when(F.col("already").isNotNull() | in_time, F.lit("stored"))
        .when(F.col("newest_call") > deadline, F.lit("given_up"))
        .otherwise(F.lit("pending"))
    )
    resolved_at = F.when(F.col("already").isNull() & in_time, F.col("fetched_at"))
    return joined.select("topic", "block_number", "cid", state.alias("state"), resolved_at.alias("resolved_at"))


def health_tables(tables: FeedTables, states: DataFrame, cfg: FeedConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Freshness and day resolution with stored = stored documents plus references resolved in time."""
    f = Feed(tables, cfg)
    # Documents stored earlier are in f.stored already, if they are verified.
    resolved = states.filter(F.col("resolved_at").isNotNull()).select(*documents.REF_KEY)
    stored = f.stored.unionByName(resolved).distinct()
    return health.feed_freshness(f.postings, stored, cfg), health.day_resolution(f.postings, stored)


def follow_resolution(
    spark: SparkSession, calls_stream: DataFrame, fetch_stream: DataFrame, static: FeedTables,
    work: str, checkpoint: str, give_up_after: int = 86_400, cfg: FeedConfig = DEFAULT, every: str | None = None,
) -> DataFrame:
    """Track reference states per micro-batch and keep freshness and day resolution current under
    ``<work>/current/<version>``; returns the final states. Decisions on content are stored, so a batch parses
    only what is new to it."""
    land_root = f"{work}/landed"
    checkpoint_root(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions.land(split_batch(batch, "edge_txs"), land_root, "edge_txs", batch_id)
        land_fetches(split_batch(batch, "fetched_docs"), land_root, batch_id)
        tables = static.replace(
            edge_txs=versions.landed(spark, land_root, "edge_txs", schemas.EDGE_TXS),
            fetched_docs=landed_fetches(spark, land_root),
        )
        name = versions.attempt_name(batch_id)
        out = f"{work}/current/{name}"
        ingest.record_decisions(tables, f"{work}/decisions", cfg)
        states = resolution_states(tables, give_up_after, cfg, ingest.past_decisions(spark, f"{work}/decisions"))
        states.write.mode("errorifexists").parquet(f"{out}/states")
        written = spark.read.parquet(f"{out}/states")
        freshness, resolution = health_tables(tables, written, cfg)
        freshness.write.mode("errorifexists").parquet(f"{out}/feed_freshness")
        resolution.write.mode("errorifexists").parquet(f"{out}/day_resolution")
        store.commit_run(spark, f"{work}/current", name)

    run_stream(tagged_union({"edge_txs": calls_stream, "fetched_docs": fetch_stream}), handle, checkpoint, every)
    return current_output(spark, work, "states")


def current_output(spark: SparkSession, work: str, table: str) -> DataFrame:
    """The newest committed version of one of the resolution outputs."""
    newest = store.committed_runs(spark, f"{work}/current").agg(F.max(store.RUN)).first()[0]
    if newest is None:
        return spark.createDataFrame([], "topic string, block_number bigint, cid string, state string, resolved_at timestamp")
    return spark.read.parquet(f"{work}/current/{newest}/{table}")


def stream_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Streams the landed calls and fetches under ``root`` and tracks every reference's state."""
    work = run_folder(spark, "stream-resolution")
    return follow_resolution(
        spark, stream_table(spark, root, "edge_txs"), stream_table(spark, root, "fetched_docs"),
        FeedTables.load(spark, root), work, f"{work}/_checkpoint",
    ).select(*RESOLUTION_COLUMNS)
