"""Group texts into batches of similar length, so that padding wastes few tokens.

A histogram of all lengths goes to the driver: lengths are rounded up to a grid whose steps grow with the
length, so it has a few hundred bins at most, each with its longest text. Dynamic programming over it finds
the bucket bounds with the least padding; every bound is the length of the bucket's longest text. Inside a bucket, every batch takes as many texts as fit the token budget at that bound.

Defined results: NULL and empty texts have length 0 and share the first bucket; a text longer than the
budget is a batch of its own and stays whole; repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.shared_files import slices
from feedlens.llm.tables import corpus_table
from feedlens.sources.sinks import materialize

# How the byte-level tokenizer's file splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RESULTS = ("n_tokens", "bucket", "bucket_length", "batch", "padding")


@dataclass(frozen=True)
class PackingSettings:
    buckets: int = 12
    batch_tokens: int = 65_536
    # Steps of the length grid between one power of two and the next.
    grid_steps: int = 16
    # Rows that are numbered together; a bucket is numbered in many such parts.
    rows_per_part: int = 50_000


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def with_token_lengths(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) and ``n_tokens``, the text's length in tokens."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text"))

    def measure(batches):
        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            n = [len(encoding.encode_ordinary(t)) if t else 0 for (texts,) in slices([batch.select(["text"])]) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(n, pa.int64())], ["row", "n_tokens"])

    return rows.mapInArrow(measure, f"row {rows.schema['row'].dataType.simpleString()}, n_tokens long")


def grid_length(n: Column, steps: int) -> Column:
    """``n`` rounded up to the grid: exact up to ``2 * steps``, then ``steps`` values for each doubling."""
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(n, F.lit(1)))) - F.lit(steps.bit_length() - 1))
    return F.when(n <= 2 * steps, n).otherwise((F.ceil(n / step) * step).cast("long"))


def optimal_bounds(histogram: dict[int, tuple[int, int]], buckets: int) -> list[int]:
    """The bucket bounds with the least padding. ``histogram`` has, for the longest text of each bin, the
    number of texts in the bin and the sum of their lengths."""
    lengths = sorted(histogram)
    if not lengths:
        return []
    texts = np.concatenate([[0], np.cumsum([histogram[n][0] for n in lengths])]).astype(np.float64)
    tokens = np.concatenate([[0], np.cumsum([histogram[n][1] for n in lengths])]).astype(np.float64)
    bound = np.array([0, *lengths], dtype=np.float64)
    # padding[i, j]: of one bucket that holds the bins after the i-th up to the j-th
    padding = bound[None, :] * (texts[None, :] - texts[:, None]) - (tokens[None, :] - tokens[:, None])
    padding[np.tril_indices(len(bound))] = np.inf
    best, cuts = padding[0], []
    for _ in range(min(buckets, len(lengths)) - 1):
        total = best[:, None] + padding
        cuts.append(total.argmin(axis=0))
        best = total.min(axis=0)
    at, chosen = len(lengths), [lengths[-1]]
    for cut in reversed(cuts):
        at = int(cut[at])
        if at:
            chosen.append(lengths[at - 1])
    return sorted(set(chosen))


def pack(docs: DataFrame, ranks_file: str, settings: PackingSettings = PackingSettings(), carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of ``docs`` (all by default) with ``n_tokens``, ``bucket``, ``bucket_length``,
    ``batch`` (unique within the result) and the text's ``padding``. Carried columns with the name of a
    result are replaced."""
    carry = [c for c in (docs.columns if carry is None else carry) if c.lower() not in RESULTS]
    measured = with_token_lengths(docs, ranks_file).select(F.struct(*[F.col("row")[c].alias(c) for c in carry]).alias("row"), "n_tokens")
    rows = materialize(measured.select("*", F.xxhash64("row", "n_tokens").alias("tie"), grid_length(F.col("n_tokens"), settings.grid_steps).alias("grid")), "packing")
    histogram = {r[1]: (r[2], r[3]) for r in rows.groupBy("grid").agg(F.max("n_tokens"), F.count(F.lit(1)), F.sum("n_tokens")).collect()}
    bounds = optimal_bounds(histogram, settings.buckets)
    limits = F.array(*[F.lit(b).cast("long") for b in bounds]) if bounds else F.array(F.lit(0).cast("long"))
    rows = rows.withColumn("bucket", F.size(F.filter(limits, lambda b: b < F.col("n_tokens"))))
    rows = rows.withColumn("bucket_length", F.get(limits, F.col("bucket")))
    # Number the rows of a bucket over many parts: each part continues where those before it end.
    parts = max(1, -(-sum(n for n, _ in histogram.values()) // settings.rows_per_part))
    rows = rows.withColumn("part", F.pmod("tie", F.lit(parts)))
    sizes = rows.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.selectExpr("bucket", "part", "coalesce(sum(n) over (partition by bucket order by part rows between unbounded preceding and 1 preceding), 0) as before")
    numbered = rows.selectExpr("*", "row_number() over (partition by bucket, part order by n_tokens, tie) as number")
    numbered = numbered.join(before, ["bucket", "part"])
    capacity = F.greatest(F.lit(1), F.floor(F.lit(settings.batch_tokens) / F.greatest(F.col("bucket_length"), F.lit(1))))
    batch = F.concat_ws("-", F.col("bucket").cast("string"), F.floor((F.col("before") + F.col("number") - 1) / capacity).cast("string"))
    return numbered.select(*[F.col("row")[c].alias(c) for c in carry], "n_tokens", "bucket", "bucket_length",
                           batch.alias("batch"), (F.col("bucket_length") - F.col("n_tokens")).alias("padding"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack the corpus into batches."""
    return pack(corpus_table(spark, root, "documents"), default_ranks(), carry=["doc_id"])
