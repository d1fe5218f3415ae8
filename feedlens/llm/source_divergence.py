"""How far the sources of a language differ in their words: a price for each pair of sources, and the terms
that set a source apart from its whole language.

A term is a run of letters or non-ASCII characters, with A-Z lower-cased. A language keeps the terms that
enough of its documents hold. Every source gives each kept term a smoothed share in billionths, and two
shares p and q cost floor((p - q)^2 / (p + q)); a pair's price is the sum over all kept terms.

1. Tasks count terms and their documents; one shuffle by language and term adds them up and drops rare ones.
2. The kept terms of a language are dealt to blocks of bounded size and numbered within them. A source's
   counts in a block are two sorted arrays: term numbers and counts.
3. Each unordered pair of sources is a task for each block, which gets the two sources' arrays. It looks the
   shorter one up in the longer and returns what the terms cost beyond being absent from both; terms that
   neither has are priced together.

All arithmetic is on whole numbers and exact.

Defined results: NULL text, language or source count as empty; a source without kept terms is compared like
any other; a language without kept terms has prices of 0; repeated rows count again; an empty table gives an
empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.shared_files import slices
from feedlens.llm.tables import corpus_table
from feedlens.sources.sinks import materialize

SCALE = 1_000_000_000
# What each byte becomes before words are split at blanks: ASCII letters lower-cased, other ASCII a blank.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


@dataclass(frozen=True)
class DivergenceSettings:
    min_documents: int = 10
    top_terms: int = 10
    # Terms that a task prices at a time; their numbers fit into 16 bits.
    block: int = 1 << 16
    # Terms that a counting task holds before it hands them on.
    held_terms: int = 400_000


def _count_terms(settings: DivergenceSettings):
    def rows(counts, documents):
        for (lang, source), terms in counts.items():
            held = documents[lang, source]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64()),
                pa.array([held[t] for t in terms], pa.int64())], ["lang", "source", "term", "n", "documents"])

    def count(batches):
        counts, documents = defaultdict(Counter), defaultdict(Counter)
        for langs, sources, texts in slices(batches):
            for lang, source, text in zip(langs, sources, texts):
                terms = text.translate(_TERM_BYTES).split()
                counts[lang, source].update(terms)
                documents[lang, source].update(set(terms))
            if sum(map(len, counts.values())) > settings.held_terms:
                yield from rows(counts, documents)
                counts, documents = defaultdict(Counter), defaultdict(Counter)
        yield from rows(counts, documents)

    return count


def kept_terms(docs: DataFrame, settings: DivergenceSettings) -> DataFrame:
    """``lang``, ``source``, ``term`` and its count ``n`` there, with ``n_lang`` in the whole language, for the
    terms that enough documents of the language hold."""
    parts = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        _count_terms(settings), "lang string, source string, term string, n long, documents long")
    summed = parts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")
    totals = summed.select("lang", "source", "term", "n", F.sum("n").over(term).alias("n_lang"), F.sum("documents").over(term).alias("held"))
    return totals.filter(F.col("held") >= settings.min_documents).drop("held")


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths; exact for any counts."""
    scaled = (count + 2).cast("decimal(20,0)") * F.lit(SCALE)
    return F.call_function("div", scaled, (total + 2 * terms).cast("decimal(20,0)")) + 1


def price(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """``share`` of an array. Divides in three steps of a thousand, so that no product passes 64 bits."""
    whole = total + 2 * terms
    rest, found = counts.astype(np.int64) + 2, np.zeros(len(counts), np.int64)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // whole
        rest %= whole
    return found + 1


def prices(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """One source's counts in one block as two sorted arrays, each in the narrowest type that holds it."""
    rows = rows.sort_values("number")
    counts = rows["n"].to_numpy()
    packed = rows.iloc[:1][["lang", "source", "block", "total", "terms"]].copy()
    packed["numbers"] = [rows["number"].to_numpy().astype(np.uint16).tobytes()]
    packed["counts"] = [counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()]
    packed["width"] = np.min_scalar_type(int(counts.max())).itemsize
    return packed


def _price_pair(key, rows: pd.DataFrame) -> pd.DataFrame:
    """What the terms of a block cost a pair of sources beyond being absent from both."""
    lang, _, one, other = key
    sides = {r.source: r for r in rows.itertuples()}
    numbers, own, absent = [], [], []
    for name, total in ((one, rows["one_total"].iloc[0]), (other, rows["other_total"].iloc[0])):
        side, terms = sides.get(name), int(rows["terms"].iloc[0])
        numbers.append(np.frombuffer(side.numbers if side else b"", np.uint16))
        counts = np.frombuffer(side.counts, f"u{side.width}") if side else np.zeros(0, np.int64)
        own.append(shares(counts, int(total), terms))
        absent.append(shares(np.zeros(1, np.int64), int(total), terms))
    nothing = prices(absent[0], absent[1])
    alone = [prices(own[0], absent[1]), prices(absent[0], own[1])]
    value = sum(int((a - nothing).sum()) for a in alone)
    short, long = (0, 1) if len(numbers[0]) <= len(numbers[1]) else (1, 0)
    at = np.searchsorted(numbers[long], numbers[short])
    met = np.flatnonzero(at < len(numbers[long]))
    met = met[numbers[long][at[met]] == numbers[short][met]]
    there = at[met]
    value += int((prices(own[short][met], own[long][there]) - alone[short][met] - alone[long][there] + nothing).sum())
    return pd.DataFrame({"lang": [lang], "one": [one], "other": [other], "value": [value]})


def pair_values(kept: DataFrame, groups: DataFrame, settings: DivergenceSettings) -> DataFrame:
    """``lang``, ``one``, ``other`` and ``value`` for each unordered pair of a language's sources (``one`` < ``other``)."""
    blocks = F.ceil(F.col("terms") / settings.block * 1.25)  # room for uneven blocks
    dealt = kept.join(groups, ["lang", "source"]).withColumn("block", F.pmod(F.xxhash64("term"), F.greatest(blocks, F.lit(1))))
    numbered = dealt.withColumn("number", F.dense_rank().over(Window.partitionBy("lang", "block").orderBy("term")) - 1)
    arrays = numbered.groupBy("lang", "source", "block").applyInPandas(
        _pack, "lang string, source string, block long, total long, terms long, numbers binary, counts binary, width int")
    left, right = groups.select("lang", F.col("source").alias("one"), F.col("total").alias("one_total"), "terms"), groups.select(
        "lang", F.col("source").alias("other"), F.col("total").alias("other_total"))
    pairs = left.join(right, "lang").filter("one < other")
    sides = pairs.select("*", F.explode(F.array("one", "other")).alias("source")).drop("terms")
    found = arrays.drop("total").join(sides, ["lang", "source"]).groupBy("lang", "block", "one", "other").applyInPandas(
        _price_pair, "lang string, one string, other string, value long")
    beyond = found.groupBy("lang", "one", "other").agg(F.sum("value").alias("beyond"))
    zero = F.lit(0).cast("long")
    nothing = F.when(F.col("terms") > 0, F.col("terms") * price(share(zero, F.col("one_total"), F.col("terms")), share(zero, F.col("other_total"), F.col("terms"))))
    return pairs.join(beyond, ["lang", "one", "other"], "left").select(
        "lang", "one", "other", (F.coalesce(nothing, zero) + F.coalesce("beyond", zero)).alias("value"))


def audit_sources(docs: DataFrame, settings: DivergenceSettings = DivergenceSettings()) -> DataFrame:
    """For each source of each language: the other sources by their price (``part`` is 'pair') and the terms
    that it uses most above the language's share ('term'), as ``item``, ``value`` and ``rank``."""
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = materialize(kept_terms(docs, settings), "terms")
    terms = kept.select("lang", "term").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    groups = materialize(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
        .select("lang", "source", F.coalesce("total", zero).alias("total"), F.coalesce("terms", zero).alias("terms")), "sources")

    pairs = materialize(pair_values(kept, groups, settings), "pairs")
    both = pairs.selectExpr("lang", "one as source", "other as item", "value").unionAll(pairs.selectExpr("lang", "other", "one", "value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    by_pair = both.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    shared = kept.join(groups, ["lang", "source"]).join(whole, "lang").select(
        "lang", "source", F.col("term").alias("item"), share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("n_lang"), F.col("lang_total"), F.col("terms")).alias("q"))
    above = shared.filter("p > q").select("lang", "source", F.lit("term").alias("part"), "item", price(F.col("p"), F.col("q")).alias("value"))
    by_term = above.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= settings.top_terms)
    return by_pair.unionByName(by_term)


def audit_document_sources(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sources of the corpus within each language."""
    return audit_sources(corpus_table(spark, root, "documents"))
