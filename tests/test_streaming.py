"""Streaming equals batch: inputs split into files that arrive over two runs sharing one checkpoint
(a stop and restart), with documents arriving after their rows."""

import os
import shutil
from feedlens.plans.feed import Feed as FeedPlan
from feedlens.sources.tables import FeedTables
from feedlens.streaming import jobs
from tests.compare import diff_rows, spark_rows


def split_into_files(df, folder: str, parts: int, key: str) -> list[str]:
    """Write ``df`` as ``parts`` separate Parquet folders under a staging area; returns their paths."""
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i}"
        df.filter(f"pmod(hash({key}), {parts}) = {i}").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def arrive(spark, staged: str, table_dir: str) -> None:
    """Copy one staged part into the watched folder as a new file."""
    os.makedirs(table_dir, exist_ok=True)
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            shutil.copyfile(os.path.join(staged, name), os.path.join(table_dir, f"{os.path.basename(staged)}-{name}"))


def test_stream_daily_equals_batch_after_restart(spark, small_root, scratch):
    static = FeedTables.load(spark, small_root)
    rows = split_into_files(static.attempt_rows, f"{scratch}/stage/rows", 3, "block_number")
    docs = split_into_files(static.attempt_docs, f"{scratch}/stage/docs", 2, "block_number")
    watch = f"{scratch}/watch"
    work, checkpoint = f"{scratch}/work", f"{scratch}/checkpoint"

    def run():
        return jobs.follow_daily(
            spark, jobs.stream_table(spark, watch, "attempt_rows"), jobs.stream_table(spark, watch, "attempt_docs"),
            static, work, checkpoint,
        )

    arrive(spark, rows[0], f"{watch}/attempt_rows")
    arrive(spark, rows[1], f"{watch}/attempt_rows")
    arrive(spark, docs[0], f"{watch}/attempt_docs")
    run()
    arrive(spark, docs[1], f"{watch}/attempt_docs")
    arrive(spark, rows[2], f"{watch}/attempt_rows")
    got = spark_rows(run())
    want = spark_rows(FeedPlan(static).indexer_daily)
    assert want and diff_rows(got, want) == ""


def test_chosen_days_equal_the_full_history(spark, small_root):
    whole = FeedPlan(FeedTables.load(spark, small_root)).indexer_daily
    days = [r[0] for r in whole.select("day").distinct().orderBy("day").limit(3).collect()]
    want = spark_rows(whole.filter(whole["day"].isin(days)))
    assert want and diff_rows(spark_rows(jobs.indexer_daily_for_days(spark, small_root, [*reversed(days), days[0]])), want) == ""
    assert jobs.indexer_daily_for_days(spark, small_root, []).count() == 0
