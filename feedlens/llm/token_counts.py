"""Count the tokens of whole texts under a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton over the vocabulary lists every piece that ends at a character. Dynamic
programming carries, for each end, only the best score and the number of tokens on its path. Of equally
good paths, the one whose last piece starts first wins, as in the tokenizer itself. Characters that no
piece covers cost ``UNKNOWN_PENALTY`` below the lowest score and count as one token for each UTF-8 byte.

Blanks separate words, and a piece never spans two words, so recurring words are counted once per task.

Defined results: NULL and empty texts have no tokens; an empty vocabulary counts bytes.
"""

from __future__ import annotations

import math
import os

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.shared_files import slices
from feedlens.llm.tables import corpus_table

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
MAX_REMEMBERED = 1_500_000


def load_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece file with log probabilities that fall with their rank (Zipf's law);
    control and byte pieces are left out."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return [(piece, -math.log(rank * total)) for rank, piece in enumerate(pieces, 1)]


class TokenCounter:
    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        if vocabulary:
            self.automaton.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.remembered: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of one word, which starts with the blank sign."""
        ends = [[] for _ in word]
        if len(self.automaton):
            for end, piece in self.automaton.iter(word):
                ends[end].append(piece)  # longest first
        scores, counts = [0.0], [0]
        for end, pieces in enumerate(ends):
            best, count = None, 0
            for size, score in pieces:
                total = score + scores[end + 1 - size]
                if best is None or total > best:
                    best, count = total, counts[end + 1 - size] + 1
            if not pieces or pieces[-1][0] > 1:
                total = self.unknown + scores[end]
                if best is None or total > best:
                    best, count = total, counts[end] + len(word[end].encode("utf-8", "replace"))
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        words = (text[1:] if text[0] in (" ", BLANK) else text).replace(BLANK, " ").split(" ")
        known = list(map(self.remembered.get, words))
        if None in known:
            if len(self.remembered) > MAX_REMEMBERED:
                self.remembered.clear()
            for i, n in enumerate(known):
                if n is None:
                    known[i] = self.remembered[words[i]] = self.count_word(BLANK + words[i])
        return sum(known)


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, which replaces an input column of that name."""
    carried = [c for c in docs.columns if c.lower() != "n_tokens"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), F.col(text).alias("text"))

    def count(batches):
        counter = TokenCounter(vocabulary)
        for batch in batches:
            n = [counter.count(t) for (texts,) in slices([batch.select(["text"])]) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(n, pa.int64())], ["row", "n_tokens"])

    out = rows.mapInArrow(count, f"row {rows.schema['row'].dataType.simpleString()}, n_tokens long")
    return out.select(*[F.col("row")[c].alias(c) for c in carried], "n_tokens")


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Count the unigram tokens of every document."""
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(corpus_table(spark, root, "documents").select("doc_id", "text"), vocabulary).drop("text")
