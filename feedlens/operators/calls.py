"""Contract calls: the landed transactions, their decoded payloads, the postings and document references
they carry, and who sent them.

Calls grow with time (two per five minutes), not with document width, so these relations stay small;
the only shuffles are a de-duplication on the call key and the per-CID planning of references.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.config import DEFAULT, FeedConfig
from feedlens.functions import payload as P
from feedlens.functions.columns import utc_day

CALL_KEY = ["block_number", "log_index"]


def contract_calls(edge_txs: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Top-level calls to the feed contract from its start block, once each; every selector is kept."""
    calls = edge_txs.filter(
        (F.lower("address") == F.lit(cfg.contract.lower())) & (F.col("block_number") >= F.lit(cfg.start_block))
    )
    # Rows sharing a call key are whole-row copies, so a distinct over the kept columns leaves one each
    # (a hash aggregate with map-side combine; calls are a few hundred a day).
    return calls.select(
        "block_number",
        "log_index",
        "block_timestamp",
        "tx_hash",
        F.lower("selector").alias("selector"),
        "input",
        F.lower("tx_from").alias("tx_from"),
    ).distinct()


def decode_calls(calls: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Submit calls with their single bytes argument as ``0x`` hex (NULL when the calldata is malformed)."""
    return calls.filter(F.col("selector") == F.lit(cfg.submit_selector.lower())).select(
        "block_number", "log_index", "block_timestamp", "tx_from", P.abi_bytes_arg("input").alias("payload")
    )


def _topic_label(topic, cfg: FeedConfig):
    expr = None
    for name, label in cfg.topics.items():
        expr = (F.when(topic == F.lit(name), F.lit(label))) if expr is None else expr.when(topic == F.lit(name), F.lit(label))
    return expr


def posted_objects(decoded: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """One row per JSON object of each call's payload with a known topic, before any trust filter."""
    objs = decoded.select(
        "block_number",
        "log_index",
        "block_timestamp",
        "tx_from",
        F.posexplode(P.payload_objects(P.payload_text("payload"))).alias("position", "obj"),
    )
    return objs.select(
        "block_number",
        "log_index",
        "block_timestamp",
        "tx_from",
        "position",
        _topic_label(P.object_text("obj", "$.topic"), cfg).alias("topic"),
        P.object_text("obj", "$.hash").alias("hash_text"),
        P.object_string("obj", "$.hash").alias("hash_string"),
        P.object_integer("obj", "$.timestamp").alias("timestamp"),
    ).filter(F.col("topic").isNotNull())


def document_refs(decoded: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Document references by topic, block and CID, planned once from the first call naming the CID in
    its block, whoever sent it. One aggregate with map-side combine; no window over the calls."""
    objs = posted_objects(decoded, cfg).filter(F.col("hash_string").isNotNull())
    first = F.min(F.struct("log_index", "position", "tx_from", "timestamp")).alias("first")
    refs = objs.groupBy("topic", "block_number", F.col("hash_string").alias("cid")).agg(first)
    return refs.select(
        "topic",
        "block_number",
        "cid",
        F.col("first.log_index").alias("source_log_index"),
        F.col("first.position").cast("int").alias("position"),
        F.col("first.tx_from").alias("tx_from"),
        F.col("first.timestamp").alias("bucket_end"),
    )


def listed(calls: DataFrame, publishers: DataFrame) -> DataFrame:
    """Calls whose (already lower-cased) sender is on the allowlist. The allowlist is a fixed, tiny
    table, so it is broadcast."""
    allow = F.broadcast(publishers.select(F.col("address").alias("tx_from")))
    return calls.join(allow, "tx_from", "left_semi")


def published_calls(decoded: DataFrame, publishers: DataFrame) -> DataFrame:
    """Submit calls sent by a listed publisher; a malformed payload still counts as a published call."""
    return listed(decoded, publishers).select("block_number", "log_index")


def postings(decoded: DataFrame, publishers: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Each listed publisher's posted objects with a known topic: CID, bucket start and its UTC day."""
    objs = posted_objects(listed(decoded, publishers), cfg)
    bucket_start = F.col("timestamp") - F.lit(cfg.bucket_seconds)
    return objs.select(
        "block_number",
        "log_index",
        "block_timestamp",
        "topic",
        F.col("hash_text").alias("cid"),
        bucket_start.alias("bucket_start"),
        utc_day(bucket_start).alias("day"),
    )


def publisher_activity(decoded: DataFrame, publishers: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Per sender and UTC day of the block: submit calls, postings they carry, calls with none, block span."""
    known = F.array(*[F.lit(t) for t in cfg.topics])
    objs = P.payload_objects(P.payload_text("payload"))
    n_postings = F.coalesce(
        F.size(F.filter(objs, lambda o: F.array_contains(known, P.object_text(o, "$.topic")))), F.lit(0)
    )
    per_call = decoded.select(
        F.col("tx_from").alias("sender"),
        utc_day("block_timestamp").alias("day"),
        "block_number",
        n_postings.alias("n_postings"),
    )
    allow = F.broadcast(publishers.select(F.col("address").alias("sender"), F.lit(True).alias("listed")))
    daily = per_call.groupBy("sender", "day").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("n_postings").cast("long").alias("postings"),
        F.count_if(F.col("n_postings") == 0).alias("bad_calls"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )
    return daily.join(allow, "sender", "left").select(
        "sender",
        "day",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        "calls",
        "postings",
        "bad_calls",
        "first_block",
        "last_block",
    )


def recent_calls(calls: DataFrame, n: int) -> DataFrame:
    """The newest n calls, newest first: a distributed top-n, then a rank over those n rows only."""
    order = [F.col("block_number").desc(), F.col("log_index").desc()]
    top = calls.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "block_number",
        "log_index",
        "block_timestamp",
        "tx_hash",
        "selector",
        "tx_from",
    )


CALL_ID = re.compile(r"^(\d{12})-(\d{6})$")


def call_id(block_number="block_number", log_index="log_index"):
    return F.format_string("%012d-%06d", F.col(block_number), F.col(log_index))


def entity_by_id(calls: DataFrame, id_text: str) -> DataFrame:
    """One call by its ``<12-digit block>-<6-digit log index>`` id; none for an unknown or malformed id.
    The id becomes two equality filters, which reach the Parquet scan."""
    m = CALL_ID.match(id_text or "")
    cond = (F.col("block_number") == F.lit(int(m.group(1)))) & (F.col("log_index") == F.lit(int(m.group(2)))) if m else F.lit(False)
    return calls.filter(cond).select(
        call_id().alias("id"),
        "block_number",
        "log_index",
        "block_timestamp",
        "tx_hash",
        "selector",
        "input",
        "tx_from",
    )
