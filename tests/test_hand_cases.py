"""Hand-worked cases for the rollups, the peer lag and the feed's edge cases. All input is made up."""

import datetime as dt

import pytest

from feedlens.config import FeedConfig
from feedlens.operators import analysis, calls
from feedlens.plans.feed import Feed as FeedPlan
from tests.feedmaker import PUBLISHER, STRANGER, T0, TOPICS, Feed, abi_bytes, attempt, posting

DAY = dt.date(2026, 9, 7)
ATTEMPT_COLS = "indexer string, deployment string, chain string, gateway string, day date, bucket_start bigint, " \
    "query_count double, num_200 double, avg_latency_ms double, avg_blocks_behind double, total_query_fees double"


def by(rows, key):
    return {r[key]: r for r in rows}


PEERS = [("p1", "D", "base", 100.0, 1.0), ("p2", "D", "base", 100.0, 6.0), ("p3", "D", "base", 200.0, 201.0),
         ("p4", "D", "base", 99.0, 0.0), ("p5", "D", "base", 100.0, None)]


def _two_document_feed(first_sender=PUBLISHER, first_verified="true"):
    f = Feed()
    f.post(100, 0, first_sender, posting(TOPICS["indexer"], "cidA", T0 + 300))
    f.post(101, 0, PUBLISHER, posting(TOPICS["indexer"], "cidB", T0 + 300))
    f.document("indexer", 100, 1_000_000, "cidA", 0, [attempt("0xAA", "Qm1", T0, 100, 90)], verified=first_verified)
    f.document("indexer", 101, 1_000_000, "cidB", 0,
               [attempt("0xAA", "Qm1", T0, 200, 180), attempt("0xBB", "Qm1", T0, 50, 50)])
    return f


def test_first_document_wins_whole_bucket(spark):
    out = FeedPlan(_two_document_feed().tables(spark)).indexer_daily.collect()
    assert [(r.indexer, r.query_count) for r in out] == [("0xaa", 100.0)]


def test_strangers_and_unverified_documents_cannot_take_a_bucket(spark):
    for feed in (_two_document_feed(first_sender=STRANGER), _two_document_feed(first_verified="false")):
        plan = FeedPlan(feed.tables(spark))
        assert sorted((r.indexer, r.query_count) for r in plan.indexer_daily.collect()) == [("0xaa", 200.0), ("0xbb", 50.0)]
    stranger = FeedPlan(_two_document_feed(first_sender=STRANGER).tables(spark))
    assert [(r.topic, r.cid, r.rows) for r in stranger.rejected.collect()] == [("indexer", "cidA", 1)]


def test_unverified_counts_when_the_switch_is_off(spark):
    plan = FeedPlan(_two_document_feed(first_verified="false").tables(spark), FeedConfig(require_verified=False))
    assert [(r.indexer, r.query_count) for r in plan.indexer_daily.collect()] == [("0xaa", 100.0)]


def test_rows_outside_the_calendar_vanish(spark):
    f = Feed()
    f.post(100, 0, PUBLISHER, posting(TOPICS["indexer"], "cidA", T0 + 300))
    f.document("indexer", 100, 1_000_000, "cidA", 0,
               [attempt("a", "Qm", T0, 10, 10), attempt("b", "Qm", 0, 10, 10), attempt("c", "Qm", T0 * 1000, 10, 10)])
    assert [r.indexer_wallet for r in FeedPlan(f.tables(spark)).trusted_attempts.collect()] == ["a"]


def test_payload_edge_cases(spark):
    f = Feed()
    topic = TOPICS["indexer"]
    f.post(1, 0, PUBLISHER, posting(topic, "ok", T0 + 86400))
    f.post(1, 1, PUBLISHER, posting(topic, "both-i", T0 + 600), posting(TOPICS["query"], "both-q", T0 + 600))
    f.post(1, 2, PUBLISHER, {"topic": topic, "hash": "quoted", "timestamp": str(T0 + 900)})
    f.post(1, 3, PUBLISHER, {"topic": "unknown_topic", "hash": "x", "timestamp": T0})
    f.post(1, 4, PUBLISHER, posting(topic, "mixed", T0), 7)
    f.call(1, 5, PUBLISHER, b"\xff\xfe not utf-8")
    f.call(1, 6, PUBLISHER, b"not json at all")
    f.call(1, 7, PUBLISHER, "0xzz")
    f.call(1, 8, PUBLISHER, abi_bytes(b'{"topic": "a"}')[:-80])
    f.post(1, 9, PUBLISHER, {"topic": topic, "timestamp": T0 + 1200})
    tables = f.tables(spark)
    decoded = calls.decode_calls(calls.contract_calls(tables.edge_txs))
    got = sorted((r.log_index, r.topic, r.cid, r.bucket_start, r.day) for r in calls.postings(decoded, tables.publishers).collect())
    assert got == [
        (0, "indexer", "ok", T0 + 86100, DAY),
        (1, "indexer", "both-i", T0 + 300, DAY),
        (1, "query", "both-q", T0 + 300, DAY),
        (2, "indexer", "quoted", T0 + 600, DAY),
        (9, "indexer", None, T0 + 900, DAY),
    ]
    payloads = {r.log_index: r.payload for r in decoded.collect()}
    assert payloads[8] is None and payloads[7] is None


def test_streaks_cross_midnight_and_break_on_gaps(spark):
    cols = "indexer string, day date, bucket_start bigint, query_count double, num_200 double"
    nxt = DAY + dt.timedelta(days=1)
    rows = [
        ("a", DAY, T0 + 86100 - 300, 100.0, 10.0), ("a", DAY, T0 + 86100, 100.0, 10.0),
        ("a", nxt, T0 + 86400, 100.0, 10.0), ("a", nxt, T0 + 86700, 100.0, 95.0),
        ("a", nxt, T0 + 87000, 100.0, 10.0), ("a", nxt, T0 + 87600, 100.0, 10.0),
    ]
    out = sorted((r.streak_start, r.buckets, r.query_count) for r in analysis.bad_bucket_streaks(spark.createDataFrame(rows, cols)).collect())
    assert out == [(T0 + 85800, 3, 300.0), (T0 + 87000, 1, 100.0), (T0 + 87600, 1, 100.0)]


def test_served_share_null_never_matches_and_may_exceed_one(spark):
    alloc = spark.createDataFrame(
        [("ix", "Qm", "base", "gw", DAY, 150.0, 140.0), ("ix", "Qm", "base", None, DAY, 10.0, 10.0)],
        "indexer string, deployment string, chain string, gateway string, day date, query_count double, num_200 double",
    )
    gateway = spark.createDataFrame(
        [("Qm", "base", "gw", DAY, 100.0, 3), ("Qm", "base", None, DAY, 50.0, 3)],
        "deployment string, chain string, gateway string, day date, query_count double, buckets bigint",
    )
    out = {r.gateway: r for r in analysis.served_share(alloc, gateway).collect()}
    assert (out["gw"].query_share, out["gw"].success_share) == (1.5, 1.4)
    assert (out[None].gateway_query_count, out[None].query_share) == (None, None)
