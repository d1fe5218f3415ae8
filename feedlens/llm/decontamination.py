"""Find benchmark passages in the corpus, also when a few characters differ.

A passage may differ from a benchmark item by an error budget that grows with the item's length. The
item is cut into one piece more than the budget has errors, so at least one piece must occur unchanged.
One Aho-Corasick pass over a text finds all pieces of all items, and Myers' bit-parallel algorithm computes
the edit distance around each hit. The pieces come from halving the item and its budget again and again, so
from one of the unchanged pieces on, each larger part keeps within its own share of the budget. Most chance
hits fail at the first, shortest part. Texts and items are compared in lower case with every run of
white space as one blank.

Benchmark items go to the tasks in blocks of bounded size, and every block is compared with all texts.

Defined results: NULL and empty texts and items match nothing; repeated rows match alike; equal items all
match; items too short for an error are searched as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.shared_files import slices
from feedlens.llm.tables import corpus_table


@dataclass(frozen=True)
class MatchSettings:
    # Errors allowed for each character of an item.
    error_rate: float = 0.1
    # Shorter items say too little for a text to be dropped because of them.
    min_telling: int = 16
    # Characters of benchmark text that one pass over the corpus searches for.
    block_chars: int = 4_000_000


def normalised(text: str) -> str:
    return " ".join(text.lower().split())


def best_match(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """The least edit distance between ``pattern`` and any part of ``text``, with that part's end; None if
    it exceeds ``budget``. Myers' algorithm: one step of integer bit operations for each character."""
    size = len(pattern)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << size - 1
    plus, minus, distance = full, 0, size
    best = (size, 0)
    for end, c in enumerate(text, 1):
        equal = where.get(c, 0)
        vertical = equal | minus
        diagonal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | ~(diagonal | plus) & full
        down = plus & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(vertical | up) & full
        minus = up & vertical
        if distance < best[0]:
            best = (distance, end)
    return best if best[0] <= budget else None


def parts_of(start: int, end: int, budget: int, above: tuple = ()) -> list[tuple]:
    """The pieces that must be unchanged: each a tuple of ``(start, end, budget)`` from the piece to the whole."""
    path = ((start, end, budget), *above)
    if budget == 0:
        return [path]
    left = (budget - 1) // 2
    middle = start + (end - start) * (left + 1) // (budget + 1)
    return parts_of(start, middle, left, path) + parts_of(middle, end, budget - 1 - left, path)


class PassageFinder:
    """Searches texts for a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], settings: MatchSettings):
        self.items, self.automaton = [], ahocorasick.Automaton()
        pieces: dict[str, list[tuple[int, tuple]]] = {}
        for item_id, text in items:
            text = normalised(text)
            if not text:
                continue
            budget = int(len(text) * settings.error_rate)
            for path in parts_of(0, len(text), budget):
                pieces.setdefault(text[path[0][0]:path[0][1]], []).append((len(self.items), path))
            self.items.append((item_id, text, budget))
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """For each item found its id, the least distance, and the start and end in the normalised text."""
        if not text or not self.items:
            return []
        text = normalised(text)
        found: dict[int, tuple[int, int, int]] = {}
        tried = set()
        for at, places in self.automaton.iter(text):
            for number, path in places:
                first = at + 1 - path[0][1]  # where the item would start without insertions or deletions
                if (number, first) in tried or found.get(number, (1,))[0] == 0:
                    continue
                _, pattern, budget = self.items[number]
                if not all(best_match(pattern[a:b], text[max(0, first + a - n):max(0, first + b + n)], n) for a, b, n in path[1:-1]):
                    continue
                tried.add((number, first))
                if text.startswith(pattern, max(first, 0)) and first >= 0:
                    found[number] = (0, first, first + len(pattern))
                    continue
                low = max(0, first - budget)
                window = text[low:first + len(pattern) + budget]
                hit = best_match(pattern, window, budget)
                if hit and hit[0] < found.get(number, (budget + 1,))[0]:
                    end = low + hit[1]
                    start = end - best_match(pattern[::-1], text[max(0, end - len(pattern) - budget):end][::-1], len(pattern))[1]
                    found[number] = (hit[0], start, end)
        return [(self.items[number][0], *hit) for number, hit in sorted(found.items())]


def find_passages(docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings(),
                  key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each text and benchmark item found in it: ``doc_id``, ``item_id``, ``distance`` and the
    span ``start`` to ``end`` in the normalised text."""
    items = benchmark.select(F.col(item_key).cast("long").alias("item"), F.col(item_text).alias("text")).filter("text is not null")
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-total // settings.block_chars) or 1
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).filter("text is not null")
    results = []
    for block in range(blocks):
        chosen = [tuple(r) for r in items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item", "text").collect()]
        results.append(rows.mapInArrow(_search(chosen, settings), "doc_id long, item_id long, distance int, start int, end int"))
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    return found


def _search(items: list[tuple[int, str]], settings: MatchSettings):
    def search(batches):
        finder = PassageFinder(items, settings)
        for ids, texts in slices(batches):
            rows = [(i, *hit) for i, t in zip(ids, texts) for hit in finder.find(t)]
            columns = [pa.array([r[n] for r in rows], kind) for n, kind in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "distance", "start", "end"])

    return search


def decontaminate(docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()) -> DataFrame:
    """``docs`` without the texts that hold a benchmark passage of telling length. Rows without ``doc_id`` are
    kept unless another row without one holds a passage."""
    telling = benchmark.filter(F.length("text") >= settings.min_telling)
    found = find_passages(docs, telling, settings).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["doc_id"].cast("long").eqNullSafe(found["_found"]), "left_anti")


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage in the corpus."""
    return find_passages(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
