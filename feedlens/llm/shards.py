"""Deal documents to shards of equal bytes, as contiguous ranges of a key.

1. Every row is measured once: the text's bytes and checksum, written with the key and a row number that
   makes repeated keys distinct.
2. Rows drawn with a chance proportional to their size suggest splitters: their quantiles cut the keys into
   ranges of about equal bytes, many for each shard.
3. The exact sizes of the ranges are summed. A range well over its even share is subdivided by splitters
   drawn inside it, until only single huge rows keep ranges from being even.
4. Within a range, running sums in key order give each row its place in the whole. The shard of a row
   follows from the bytes before it, so that shards differ by about one document.

Only splitters and the sizes of ranges reach the driver, and their number is bounded by the settings. All
steps on rows are built-in column functions.

The key may be a number, a text or a date.

Defined results: a NULL or empty text has size 1; rows without a key come first; rows that repeat a key stay
apart, in a stable order; an empty table gives an empty result. Carried columns that have the name of a result
are replaced.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import corpus_table
from feedlens.sources.sinks import materialize


@dataclass(frozen=True)
class ShardSettings:
    shards: int = 8
    # Ranges hold about so many rows, but there are at least 16 for each shard and at most 4,096.
    rows_per_range: int = 250_000
    max_ranges: int = 4_096
    # Sampled rows for each range; more make the first cut more even.
    draws: int = 16
    # A range with more than this many times its even share is subdivided.
    overfull: float = 2.0


def _listed(values: list, schema: str) -> Column:
    """A constant array of structs, given as one literal however long it is."""
    return F.from_json(F.lit(json.dumps(values, default=str)), f"array<{schema}>")


def range_of(place: Column, splitters: list, schema: str) -> Column:
    """How many of the sorted splitters are not above the place, by binary search in an array."""
    if not splitters:
        return F.lit(0)
    listed = _listed([{"key": key, "row": row} for key, row in splitters], schema)
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(splitters).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(listed, at + step - 1) <= place, at + step).otherwise(at))


def in_order(places) -> list:
    """Sorted as Spark sorts them, rows without a key first."""
    return sorted(places, key=lambda place: (place[0] is not None, *place))


def draw_splitters(rows: DataFrame, wanted: int, total: int, draws: int, seed: int) -> list:
    """About ``wanted`` splitters of the rows: evenly spaced among rows drawn in proportion to their size."""
    chance = F.col("size") * F.lit(wanted * draws / max(total, 1))
    luck = F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    drawn = in_order((r.place.key, r.place.row) for r in rows.filter(luck < chance).select("place").collect())
    return [drawn[i * len(drawn) // wanted] for i in range(1, wanted)] if drawn else []


def cut_ranges(rows: DataFrame, settings: ShardSettings) -> tuple[list, list]:
    """Splitters of the rows, and ``(range, rows, bytes)`` of each range that has rows."""
    n, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    wanted = min(max(16 * settings.shards, n // settings.rows_per_range), settings.max_ranges)
    splitters, tries = in_order(set(draw_splitters(rows, wanted, total, settings.draws, 0))), 0
    while True:
        placed = rows.withColumn("range", range_of(F.col("place"), splitters, rows.schema["place"].dataType.simpleString()))
        sizes = {r: (n, size) for r, n, size in placed.groupBy("range").agg(F.count(F.lit(1)), F.sum("size")).collect()}
        full = {r: size for r, (n, size) in sizes.items() if n > 1 and size > settings.overfull * total / wanted}
        tries += 1
        pieces = 2 * sum(-(-size * wanted // total) for size in full.values())
        more = set(draw_splitters(placed.filter(F.col("range").isin(*full)), pieces, sum(full.values()), settings.draws, tries)) if full else set()
        if more <= set(splitters):
            return splitters, sizes
        splitters = in_order(more.union(splitters))


def deal_to_shards(docs: DataFrame, settings: ShardSettings = ShardSettings(), key: str = "doc_id", text: str = "text",
                   carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of ``docs`` (all by default) with the text's ``size`` (bytes and one more) and
    ``text_crc32``, the ``shard`` and the row's ``slot`` in it, from 0 in key order."""
    results = ("size", "text_crc32", "shard", "slot")
    carry = [c for c in (docs.columns if carry is None else carry) if c.lower() not in results]
    content = F.coalesce(F.col(text), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.lit(None).cast("string")
    measured = materialize(docs.select(
        F.struct(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row")).alias("place"),
        (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"), row.alias("document")), "measured")
    splitters, sizes = cut_ranges(measured.select("place", "size"), settings)

    before, n, total = [], 0, 0
    for i in range(len(splitters) + 1):
        before.append({"rows": n, "bytes": total})
        n, total = n + sizes.get(i, (0, 0))[0], total + sizes.get(i, (0, 0))[1]
    first = F.get(_listed(before, "struct<rows:bigint,bytes:bigint>"), F.col("range"))
    ordered = Window.partitionBy("range").orderBy("place")
    upto = F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = measured.withColumn("range", range_of(F.col("place"), splitters, measured.schema["place"].dataType.simpleString())).select(
        "document", "size", "text_crc32", (first["rows"] + F.row_number().over(ordered) - 1).alias("position"), (first["bytes"] + upto).alias("upto"))
    # The shard that holds the middle byte of the row.
    shard = F.call_function("div", (2 * F.col("upto") - F.col("size")) * settings.shards, F.lit(max(2 * total, 1)).cast("long"))
    placed = materialize(placed.withColumn("shard", shard.cast("int")).drop("upto"), "shards")
    starts = {r.shard: r.start for r in placed.groupBy("shard").agg(F.min("position").alias("start")).collect()}
    start = F.get(F.array(*[F.lit(starts.get(i, 0)).cast("long") for i in range(settings.shards)]), F.col("shard"))
    return placed.select(*[F.col("document")[c].alias(c) for c in carry], "size", "text_crc32", "shard", (F.col("position") - start).alias("slot"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Write dealt rows as Parquet, one folder for each shard, its files in the order of the slots."""
    part = F.floor(F.col("slot") / rows_per_file)
    sharded.repartition("shard", part).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal the documents of the corpus to eight shards of equal bytes."""
    dealt = deal_to_shards(corpus_table(spark, root, "documents"), carry=["doc_id"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
