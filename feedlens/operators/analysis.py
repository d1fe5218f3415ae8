"""Analyses over the daily tables: leaderboards, multi-day rollups, shares, trends, streaks and changes.

All of them read the daily grain (one row per allocation-day or indexer-day) or the bucket grain, never
the typed rows. Ratios are always re-weighted from sums. Ordered work is partitioned by indexer over
days, or split into per-day segments stitched at midnight, so no task holds more than one indexer's
history at the daily grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.config import DEFAULT, FeedConfig
from feedlens.functions.columns import ratio
from feedlens.operators.rollups import ALLOCATION, null_safe_keys

INDEXER_DAILY_COLUMNS = [
    "indexer", "day", "query_count", "num_200", "success_rate", "latency_ms", "blocks_behind",
    "total_query_fees", "avg_query_fee", "allocations", "buckets", "bad_buckets", "worst_bucket_start",
    "worst_bucket_success_rate", "worst_bucket_queries",
]


def _day(d) -> Column:
    return F.lit(d).cast("date")


def daily_leaderboard(indexer_daily: DataFrame, day, n: int | None = None) -> DataFrame:
    """One day's indexers by descending query count (NULLs last, ties by indexer), optionally the first n."""
    order = [F.col("query_count").desc_nulls_last(), F.col("indexer").asc()]
    rows = indexer_daily.filter(F.col("day") == _day(day))
    if n is not None:
        rows = rows.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return rows.select(rank.alias("rank"), *INDEXER_DAILY_COLUMNS)


def lag_leaderboard(indexer_seconds: DataFrame, day) -> DataFrame:
    """One day's indexers by seconds behind their peers, most behind first."""
    rows = indexer_seconds.filter((F.col("day") == _day(day)) & F.col("seconds_behind_peers").isNotNull())
    rank = F.row_number().over(Window.orderBy(F.col("seconds_behind_peers").desc(), F.col("indexer").asc())).cast("int")
    return rows.select(
        rank.alias("rank"), "indexer", "seconds_behind_peers", "share_queries_over_5min_behind", "share_with_block_time"
    )


def indexer_day_report(indexer_daily: DataFrame, indexer_seconds: DataFrame) -> DataFrame:
    """Daily service figures beside the peer-lag figures, one row per indexer-day."""
    # A NULL indexer is one group on both sides; matching on a non-null form of it keeps the join a
    # plain equi-join.
    keys = [F.col("indexer").isNull().alias("_ix_null"), F.coalesce("indexer", F.lit("")).alias("_ix"), "day"]
    lagged = indexer_seconds.select(
        *keys, "seconds_behind_peers", "share_queries_over_5min_behind", "share_with_block_time"
    )
    daily = indexer_daily.select("*", *keys[:2])
    return daily.join(lagged, ["_ix_null", "_ix", "day"], "left").select(
        *INDEXER_DAILY_COLUMNS, "seconds_behind_peers", "share_queries_over_5min_behind", "share_with_block_time"
    )


def deployment_day_overview(lag: DataFrame, deployment_daily: DataFrame, floor: DataFrame) -> DataFrame:
    """Per deployment, chain and day: indexers serving it, attempt and gateway-side totals, the floor."""
    keys = ["deployment", "chain", "day"]
    served = lag.groupBy(*keys).agg(F.count(F.lit(1)).alias("indexers"), F.sum("query_count").alias("attempt_queries"))
    gateway = deployment_daily.groupBy(*keys).agg(F.sum("query_count").alias("gateway_queries"))
    return (
        served.join(gateway, keys, "left")
        .join(floor.select(*keys, "floor_seconds_behind", "credible_peers"), keys, "left")
        .select(*keys, "indexers", "attempt_queries", "gateway_queries", "floor_seconds_behind", "credible_peers")
    )


def served_share(alloc_daily: DataFrame, deployment_daily: DataFrame) -> DataFrame:
    """Each allocation-day's share of its deployment's gateway-side query total."""
    keys = ["deployment", "chain", "gateway", "day"]
    gateway = deployment_daily.select(*keys, F.col("query_count").alias("gateway_query_count"))
    joined = alloc_daily.join(gateway, keys, "left")
    return joined.select(
        *ALLOCATION, "day", "query_count", "num_200", "gateway_query_count",
        ratio("query_count", "gateway_query_count").alias("query_share"),
        ratio("num_200", "gateway_query_count").alias("success_share"),
    )


def _in_range(first_day, last_day) -> Column:
    return F.col("day").between(_day(first_day), _day(last_day))


def allocation_period_rollup(alloc_daily: DataFrame, first_day, last_day) -> DataFrame:
    """Multi-day figures per allocation, re-weighted from the kept sums."""
    rows = alloc_daily.filter(_in_range(first_day, last_day))
    agg = rows.groupBy(*ALLOCATION).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("query_count").alias("query_count"),
        F.sum("num_200").alias("num_200"),
        F.sum("total_query_fees").alias("total_query_fees"),
        F.sum("buckets").alias("buckets"),
        F.sum("bad_buckets").alias("bad_buckets"),
        F.sum("latency_x_queries").alias("lat"),
        F.sum("blocks_behind_x_queries").alias("bb"),
    )
    return agg.select(
        *ALLOCATION, _day(first_day).alias("first_day"), _day(last_day).alias("last_day"), "days",
        "query_count", "num_200", "total_query_fees", "buckets", "bad_buckets",
        ratio("num_200", "query_count").alias("success_rate"),
        ratio("lat", "query_count").alias("latency_ms"),
        ratio("bb", "query_count").alias("blocks_behind"),
        ratio("total_query_fees", "query_count").alias("avg_query_fee"),
    )


def indexer_period_rollup(alloc_daily: DataFrame, indexer_daily: DataFrame, first_day, last_day) -> DataFrame:
    """Multi-day figures per indexer; bucket counts are the indexer-grain daily counts."""
    daily = indexer_daily.filter(_in_range(first_day, last_day)).groupBy("indexer").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("query_count").alias("query_count"),
        F.sum("num_200").alias("num_200"),
        F.sum("total_query_fees").alias("total_query_fees"),
        F.sum("buckets").alias("buckets"),
        F.sum("bad_buckets").alias("bad_buckets"),
    )
    weights = alloc_daily.filter(_in_range(first_day, last_day)).groupBy(F.col("indexer").alias("w_indexer")).agg(
        F.sum("query_count").alias("aq"),
        F.sum("latency_x_queries").alias("lat"),
        F.sum("blocks_behind_x_queries").alias("bb"),
    )
    joined = daily.join(weights, null_safe_keys(daily, weights, {"indexer": "w_indexer"}), "left")
    return joined.select(
        "indexer", _day(first_day).alias("first_day"), _day(last_day).alias("last_day"), "days",
        "query_count", "num_200", "total_query_fees",
        ratio("num_200", "query_count").alias("success_rate"),
        ratio("lat", "aq").alias("latency_ms"),
        ratio("bb", "aq").alias("blocks_behind"),
        ratio("total_query_fees", "query_count").alias("avg_query_fee"),
        "buckets", "bad_buckets",
    )


def rolling_indexer_quality(alloc_daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day query-weighted figures per indexer-day, from sums over a range frame."""
    per_day = alloc_daily.groupBy("indexer", "day").agg(
        F.sum("query_count").alias("q"),
        F.sum("num_200").alias("n"),
        F.sum("latency_x_queries").alias("lat"),
        F.sum("blocks_behind_x_queries").alias("bb"),
    )
    w = Window.partitionBy("indexer").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    rolled = per_day.select(
        "indexer", "day",
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
        F.sum("q").over(w).alias("query_count"),
        F.sum("n").over(w).alias("n"),
        F.sum("lat").over(w).alias("lat"),
        F.sum("bb").over(w).alias("bb"),
    )
    return rolled.select(
        "indexer", "day", "days_present", "query_count",
        ratio("n", "query_count").alias("success_rate"),
        ratio("lat", "query_count").alias("latency_ms"),
        ratio("bb", "query_count").alias("blocks_behind"),
    )


def indexer_day_over_day(indexer_daily: DataFrame) -> DataFrame:
    """Change in queries and success rate since the indexer's previous day with figures."""
    w = Window.partitionBy("indexer").orderBy("day")
    prev = indexer_daily.select(
        "indexer", "day", "query_count", "success_rate",
        F.lag("day").over(w).alias("prev_day"),
        F.lag("query_count").over(w).alias("prev_query_count"),
        F.lag("success_rate").over(w).alias("prev_success_rate"),
    )
    return prev.select(
        "indexer", "day", "query_count", "success_rate", "prev_day", "prev_query_count", "prev_success_rate",
        (F.col("query_count") - F.col("prev_query_count")).alias("query_change"),
        (F.col("success_rate") - F.col("prev_success_rate")).alias("success_change"),
        F.datediff("day", "prev_day").cast("int").alias("gap_days"),
    )


def worst_buckets_top(indexer_bucket: DataFrame, k: int = 10, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Per day, the k lowest-success indexer buckets with enough queries. The rank filter becomes a
    window group limit, applied before the shuffle as well as after."""
    eligible = indexer_bucket.filter((F.col("query_count") >= F.lit(cfg.min_queries)) & F.col("num_200").isNotNull())
    rate = ratio("num_200", "query_count")
    w = Window.partitionBy("day").orderBy(
        rate.asc(), F.col("query_count").desc(), F.col("indexer").asc(), F.col("bucket_start").asc()
    )
    ranked = eligible.select("*", rate.alias("success_rate"), F.row_number().over(w).cast("int").alias("rank"))
    return ranked.filter(F.col("rank") <= F.lit(k)).select(
        "day", "rank", "indexer", "bucket_start", "query_count", "num_200", "success_rate"
    )


def allocation_changes(alloc_daily: DataFrame) -> DataFrame:
    """Allocations that appeared or departed against the previous UTC day, where both days have rows.
    NULL key members match NULL."""
    present = alloc_daily.select(*ALLOCATION, "day").distinct()
    days = present.select("day").distinct()
    prev_days = days.select(F.date_add("day", 1).alias("day"))
    compared = days.join(prev_days, "day", "left_semi")
    shifted = present.select(*ALLOCATION, F.date_add("day", 1).alias("day"))

    def null_safe(a: DataFrame, b: DataFrame):
        return [a[c].eqNullSafe(b[c]) for c in ALLOCATION] + [a["day"] == b["day"]]

    today = present.join(compared, "day", "left_semi")
    yesterday = shifted.join(compared, "day", "left_semi")
    appeared = today.join(yesterday, null_safe(today, yesterday), "left_anti").withColumn("change", F.lit("appeared"))
    departed = yesterday.join(today, null_safe(yesterday, today), "left_anti").withColumn("change", F.lit("departed"))
    return appeared.unionByName(departed).select("day", *ALLOCATION, "change")


def _bad_flag(cfg: FeedConfig) -> Column:
    q, n = F.col("query_count"), F.col("num_200")
    return F.coalesce((q >= F.lit(cfg.min_queries)) & (n < F.lit(cfg.bad_below) * q), F.lit(False))


def bad_bucket_streaks(indexer_bucket: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Maximal runs of an indexer's consecutive bad buckets, across midnight.

    Runs are found inside each (indexer, day) first (bucket index minus row number); only segments that
    touch a day boundary are then stitched, over at most two rows per indexer-day."""
    step = cfg.bucket_seconds
    bad = indexer_bucket.filter(_bad_flag(cfg)).select("indexer", "day", "bucket_start", "query_count", "num_200")
    in_day = Window.partitionBy("indexer", "day").orderBy("bucket_start")
    breaks = F.coalesce(F.col("bucket_start") - F.lag("bucket_start").over(in_day) != F.lit(step), F.lit(True))
    flagged = bad.select("*", breaks.cast("int").alias("brk"))
    island = F.sum("brk").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    segments = flagged.select("*", island.alias("island")).groupBy("indexer", "day", "island").agg(
        F.min("bucket_start").alias("seg_start"),
        F.max("bucket_start").alias("seg_last"),
        F.count(F.lit(1)).alias("buckets"),
        F.sum("query_count").alias("query_count"),
        F.sum("num_200").alias("num_200"),
    )
    day_start = F.unix_date("day").cast("long") * F.lit(86_400)
    touches = (F.col("seg_start") - F.lit(step) < day_start) | (F.col("seg_last") + F.lit(step) >= day_start + F.lit(86_400))
    segs = segments.select("indexer", "seg_start", "seg_last", "buckets", "query_count", "num_200", touches.alias("touches"))
    inner = segs.filter(~F.col("touches")).drop("touches")
    edge = segs.filter(F.col("touches"))
    w = Window.partitionBy("indexer").orderBy("seg_start")
    starts = F.coalesce(F.col("seg_start") != F.lag("seg_last").over(w) + F.lit(step), F.lit(True))
    grouped = edge.select("*", F.sum(starts.cast("int")).over(w).alias("run"))
    stitched = grouped.groupBy("indexer", "run").agg(
        F.min("seg_start").alias("seg_start"),
        F.max("seg_last").alias("seg_last"),
        F.sum("buckets").alias("buckets"),
        F.sum("query_count").alias("query_count"),
        F.sum("num_200").alias("num_200"),
    ).drop("run")
    runs = inner.unionByName(stitched)
    return runs.select(
        "indexer",
        F.col("seg_start").alias("streak_start"),
        (F.col("seg_last") + F.lit(step)).alias("streak_end"),
        F.col("buckets").cast("long").alias("buckets"),
        "query_count",
        "num_200",
        ratio("num_200", "query_count").alias("success_rate"),
    )


def latency_profile(attempts: DataFrame) -> DataFrame:
    """How response times spread per indexer and day. A row stands for its queries at its mean latency, so the
    percentiles are latencies that occurred. Equal latencies are summed before anything is ordered."""
    rows = attempts.filter("query_count > 0 and avg_latency_ms is not null").groupBy("indexer", "day", "avg_latency_ms").agg(
        F.sum("query_count").alias("queries"), F.sum(F.col("query_count") * F.col("stdev_latency_ms") ** 2).alias("within"),
        F.count_if(F.col("stdev_latency_ms").isNull()).alias("unknown"), F.max("max_latency_ms").alias("peak"))
    day = Window.partitionBy("indexer", "day")
    upto = day.orderBy("avg_latency_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        "*", F.sum("queries").over(day).alias("total"), F.sum("queries").over(upto).alias("upto"),
        F.sum(F.col("queries") * F.col("avg_latency_ms")).over(day).alias("weighted")).withColumn("mean", ratio("weighted", "total"))
    percentile = lambda p: F.min(F.when(100 * F.col("upto") >= p * F.col("total"), F.col("avg_latency_ms"))).alias(f"p{p}_ms")
    spread = F.sum(F.col("within") + F.col("queries") * (F.col("avg_latency_ms") - F.col("mean")) ** 2)
    return rows.groupBy("indexer", "day").agg(
        F.max("total").alias("query_count"), F.max("mean").alias("mean_ms"), percentile(50), percentile(90), percentile(99),
        F.when(F.sum("unknown") == 0, F.sqrt(spread / F.max("total"))).alias("stdev_ms"), F.max("peak").alias("max_ms"))
