"""Row accounting, open postings, peers of bad buckets, publishing, changed allowlists and folded versions, on
small feeds made up for these tests and on the given tables."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedlens.operators import analysis, peers
from feedlens.operators.accounting import account_for_rows
from feedlens.plans import jobs, stored_days
from feedlens.plans.feed import Feed as FeedPlan
from feedlens.sources import schemas
from feedlens.sources.tables import FeedTables
from feedlens.streaming import versions
from feedlens.streaming import jobs as stream_jobs
from tests.compare import diff_rows, spark_rows
from tests.feedmaker import PUBLISHER, STRANGER, T0, TOPICS, Feed, attempt, posting
from tests.test_plans import plan_text
from tests.test_streaming import arrive, split_into_files

DAY = 86_400


def small_feed(late_document=False):
    """Three days with one bucket each; the second day's query document is missing unless it comes late."""
    feed = Feed()
    for i in range(3):
        start, block = T0 + i * DAY, 10 * (i + 1)
        feed.post(block, 1, PUBLISHER, posting(TOPICS["indexer"], f"a{i}", start + 300), posting(TOPICS["query"], f"q{i}", start + 300))
        feed.document("indexer", block, 1_000_001, f"a{i}", 1, [attempt("0xA1", "QmOne", start, 100, 80 + i), attempt("0xB2", "QmOne", start, 60, 60)])
        if i != 1 or late_document:
            feed.document("query", block, 1_000_002, f"q{i}", 1, [{
                "subgraph_deployment_ipfs_hash": "QmOne", "chain": "base", "gateway_id": "gw1", "start_epoch": start, "end_epoch": start + 300, "query_count": 160}])
    return feed


def test_every_row_has_its_first_outcome(spark):
    feed = small_feed()
    feed.post(11, 1, STRANGER, posting(TOPICS["indexer"], "s", T0 + 300))
    feed.document("indexer", 11, 1_000_003, "s", 1, [attempt("0xA1", "QmOne", T0, 5, 5)])
    feed.post(12, 1, PUBLISHER, posting(TOPICS["indexer"], "again", T0 + 300))
    feed.document("indexer", 12, 1_000_004, "again", 1, [attempt("0xC3", "QmOne", T0, None, None), attempt("0xA1", "QmOne", 0, 7, 7)])
    feed.document("indexer", 13, 1_000_005, "unproven", 9, [attempt("0xA1", "QmOne", 0, 1, 1)], verified="false")
    feed.document("indexer", 14, 1_000_006, "gone", 1, [attempt("0xA1", "QmOne", T0, 2, 2)])
    feed.attempt_docs.pop()
    plan = FeedPlan(feed.tables(spark))
    got = {(r.topic, r.day and str(r.day), r.outcome): (r.rows, r.documents, r.query_count) for r in account_for_rows(plan.tables, plan.published).collect()}
    counted = {("indexer", f"2026-09-0{7 + i}", "counted"): (2, 1, 160.0) for i in range(3)}
    assert got == counted | {("query", f"2026-09-0{7 + i}", "counted"): (1, 1, 160.0) for i in (0, 2)} | {
        ("indexer", "2026-09-07", "unlisted_sender"): (1, 1, 5.0), ("indexer", "2026-09-07", "later_document"): (1, 1, None),
        ("indexer", None, "off_calendar"): (1, 1, 7.0), ("indexer", None, "unverified"): (1, 1, 1.0), ("indexer", "2026-09-07", "no_document"): (1, 1, 2.0)}


def test_outcomes_add_up_and_counted_rows_make_the_figures(spark, small_root):
    plan = FeedPlan.load(spark, small_root)
    rows = jobs.account_for_rows(spark, small_root).collect()
    total = Counter()
    for r in rows:
        total[r.topic] += r.rows
    assert total == {"indexer": plan.tables.attempt_rows.count(), "query": plan.tables.result_rows.count()}
    for topic, kept in (("indexer", plan.indexer_attempts), ("query", plan.query_results)):
        assert {r.day: r.rows for r in rows if (r.topic, r.outcome) == (topic, "counted")} == {r.day: r["count"] for r in kept.groupBy("day").count().collect()}


def test_open_postings_are_the_unresolved_documents(spark, small_root):
    found = {(r.day, r.topic): r["count"] for r in jobs.open_postings(spark, small_root).groupBy("day", "topic").count().collect()}
    assert found == {(r.day, r.topic): r.unresolved_documents for r in jobs.day_resolution(spark, small_root).collect() if r.unresolved_documents}


def plain_peers(rows):
    """Pairs every bad bucket with every other indexer, one row at a time."""
    own, totals = defaultdict(lambda: [0.0, 0.0]), defaultdict(lambda: [0.0, 0.0])
    for who, deployment, chain, _, start, q, ok in rows:
        for group, key in ((own, (start, deployment, chain, who)), (totals, (start, who))):
            group[key][0] += q
            group[key][1] += ok or 0.0
    out = {}
    for (start, who), (q, ok) in totals.items():
        if q >= 50 and ok < 0.9 * q:
            compared, others, expected = 0.0, set(), 0.0
            for (s, d, c, i), (n, _) in own.items():
                theirs = {k[3]: v for k, v in own.items() if k[:3] == (s, d, c) and k[3] != who and v[0] > 0}
                if (s, i) == (start, who) and None not in (d, c) and theirs:
                    compared, others = compared + n, others | set(theirs)
                    expected += n * sum(v[1] for v in theirs.values()) / sum(v[0] for v in theirs.values())
            out[start, who] = (compared, len(others), expected / compared if compared else None)
    return out


def test_peers_of_bad_buckets_equal_plain_python(spark):
    import random

    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", "c", "d", None]), rng.choice(["Q1", "Q2", None]), rng.choice(["base", None]), f"g{i % 3}", T0 + 300 * (i % 4),
             float(rng.choice([0, 20, 90])), None) for i in range(90)]
    rows = [(*r[:6], r[5] * rng.choice([0.5, 0.8, 1.0]) if i % 7 else None) for i, r in enumerate(rows)]
    buckets = spark.createDataFrame(rows, "indexer string, deployment string, chain string, gateway string, bucket_start long, query_count double, num_200 double")
    buckets = buckets.withColumn("day", F.to_date(F.timestamp_seconds("bucket_start")))
    totals = buckets.groupBy("indexer", "day", "bucket_start").agg(F.sum("query_count").alias("query_count"), F.sum("num_200").alias("num_200"))
    got = {(r.bucket_start, r.indexer): (r.compared_queries, r.peers, r.peer_success_rate) for r in peers.bad_bucket_peers(buckets, totals).collect()}
    want = plain_peers(rows)
    assert len(want) > 5 and set(got) == set(want)
    for key, (compared, n, rate) in want.items():
        assert got[key][:2] == (compared, n) and got[key][2] == (rate if rate is None else pytest.approx(rate))


def test_latency_profile_equals_single_queries(spark):
    day = dt.date(2026, 4, 1)
    rows = [("a", day, 3.0, 10.0, 2.0, 50.0), ("a", day, 5.0, 20.0, 0.0, None), ("a", day, 2.0, 90.0, 1.0, 99.0), ("a", day, 0.0, 500.0, 1.0, 999.0),
            ("a", day, 4.0, None, 1.0, 999.0), (None, day, 1.0, 7.0, None, None), (None, day, 99.0, 6.0, 1.0, None)]
    frame = spark.createDataFrame(rows, "indexer string, day date, query_count double, avg_latency_ms double, stdev_latency_ms double, max_latency_ms double")
    got = {r.indexer: r for r in analysis.latency_profile(frame).collect()}
    single = [x + s * sign for _, _, q, x, s, _ in rows[:3] for _ in range(int(q)) for sign in (-1, 1)]  # a spread of s around x
    mean = sum(single) / len(single)
    r = got["a"]
    assert (r.query_count, r.p50_ms, r.p90_ms, r.p99_ms, r.max_ms) == (10, 20, 90, 90, 99) and r.mean_ms == pytest.approx(mean)
    assert r.stdev_ms == pytest.approx((sum((x - mean) ** 2 for x in single) / len(single)) ** 0.5)
    assert (got[None].p50_ms, got[None].p99_ms, got[None].stdev_ms, got[None].max_ms) == (6, 6, None, None)


VERSIONED = "name string, day date"


def write(spark, root, batch, *rows, days):
    versions.write_version(spark.createDataFrame([(n, dt.date(2026, 1, d)) for n, d in rows], VERSIONED), [dt.date(2026, 1, d) for d in days], root, versions.attempt_name(batch))


def current(spark, root):
    return sorted((r.name, r.day.day) for r in versions.read_current(spark, root, spark.createDataFrame([], VERSIONED).schema).collect())


def test_plans_do_not_grow_with_the_number_of_batches(spark, scratch):
    rows, sizes = spark.createDataFrame([("0xaa", "one")], schemas.TABLES["publishers"]), []
    for batch in range(6):
        versions.land(rows, scratch, "publishers", batch)
        landed = versions.landed(spark, scratch, "publishers", schemas.TABLES["publishers"])
        sizes.append(len(landed._jdf.queryExecution().optimizedPlan().toString().splitlines()))
    versions.land(rows, scratch, "publishers", 5)  # a replay
    assert versions.landed(spark, scratch, "publishers", schemas.TABLES["publishers"]).count() == 6
    assert sizes[1] == sizes[-1]


def test_a_day_argument_limits_the_scan(spark, small_root):
    day = dt.date(2026, 4, 2)
    board = jobs.daily_leaderboard(spark, small_root, day)
    pushed = [line for line in plan_text(board).splitlines() if "PushedFilters" in line and "start_epoch" in line]
    assert pushed and all("start_epoch,1775088000" in line and "start_epoch,1775174399" in line for line in pushed)
    whole = FeedPlan.load(spark, small_root).indexer_daily.filter(F.col("day") == day)
    assert diff_rows(spark_rows(board.drop("rank")), spark_rows(whole)) == ""


def test_resolution_after_a_restart_equals_one_pass(spark, data_dir, scratch):
    static = FeedTables.load(spark, os.path.join(data_dir, "sf0.01"))
    watch = f"{scratch}/watch"
    txs = split_into_files(static.edge_txs, f"{scratch}/stage/txs", 2, "block_number")
    fetches = split_into_files(static.fetched_docs, f"{scratch}/stage/fetches", 2, "cid")
    for part in range(2):
        arrive(spark, txs[part], f"{watch}/edge_txs")
        arrive(spark, fetches[1 - part], f"{watch}/fetched_docs")
        got = stream_jobs.follow_resolution(
            spark, stream_jobs.stream_table(spark, watch, "edge_txs"), stream_jobs.stream_table(spark, watch, "fetched_docs"),
            static, f"{scratch}/work", f"{scratch}/checkpoint")
    want = stream_jobs.resolution_states(static)
    assert diff_rows(spark_rows(got), spark_rows(want)) == ""
    for name, table in zip(("feed_freshness", "day_resolution"), stream_jobs.health_tables(static, want)):
        assert diff_rows(spark_rows(stream_jobs.current_output(spark, f"{scratch}/work", name)), spark_rows(table)) == ""
