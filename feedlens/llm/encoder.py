"""Fast encoding of whole texts with a byte-level tokenizer file."""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

BLANK = "Ġ"  # how byte-level vocabularies write a blank
SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
# Bytes of new words that are encoded at a time.
JOINED = 1 << 16


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def runs(strings: pa.Array, size: int) -> np.ndarray:
    """Offsets that cut strings into runs of about ``size`` bytes; a run never has more than one string beyond that."""
    ends = np.cumsum(pc.binary_length(strings).to_numpy(zero_copy_only=False) + 1) // size
    return np.append(np.flatnonzero(np.diff(ends, prepend=-1)), len(strings))


class TextEncoder:
    """Encodes texts to the ids that the tokenizer gives, remembering the ids of recurring words.

    A blank between two characters that are not white space always starts a new piece of a byte-level
    tokenizer. So a text without other blanks is the sequence of its words, each encoded on its own. New
    words are encoded together, joined by blanks; each begins at the next token that starts with a blank."""

    def __init__(self, tokenizer_file: str, max_remembered: int = 64 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_word[[i for token, i in vocabulary.items() if token.startswith(BLANK)]] = True
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.odd = "|".join([r"\A\z", rf"(?:\A| ){SPACE}", rf"{SPACE}(?: |\z)", *special])
        self.max_remembered = max_remembered  # bytes
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.uint32()))

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where distinct words stand among the remembered ones, which they join if they are new."""
        if self.words.nbytes + self.ids.nbytes > self.max_remembered:
            self._forget()
        places = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy(zero_copy_only=False).copy()
        new = words.filter(pa.array(places < 0))
        if len(new):
            places[places < 0] = np.arange(len(self.words), len(self.words) + len(new))
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(runs(new, JOINED), pa.int32()), new), " ")
            ids = np.concatenate([self._encode(" " + text.as_py()) for text in joined])
            starts = np.append(np.flatnonzero(self.starts_word[ids]), len(ids))
            if len(starts) != len(new) + 1:
                raise ValueError(f"{len(new)} words begin at {len(starts) - 1} tokens: this is not a byte-level tokenizer")
            self.words = pa.concat_arrays([self.words, new])
            self.ids = pa.concat_arrays([self.ids, pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))])
        return places

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The token ids of each text, without special tokens added."""
        texts = texts.cast(pa.string())
        odd = pc.match_substring_regex(texts, self.odd)  # white space beside a blank or an end, or a special token's text
        split = pc.split_pattern(texts.filter(pc.invert(odd)), " ")
        words = split.flatten().dictionary_encode()
        places = self._places(words.dictionary)
        ids = self.ids.take(pa.array(places[words.indices.to_numpy()]))
        bounds, ids = ids.offsets.to_numpy(), ids.values.to_numpy()
        word = split.offsets.to_numpy()
        firsts = pc.list_element(split, 0).to_pylist()  # the first word has no blank before it
        plain = (np.concatenate([self._encode(first), ids[bounds[start + 1]:bounds[end]]])
                 for first, start, end in zip(firsts, word, word[1:]))
        return [self._encode(text.as_py()) if is_odd else next(plain) for text, is_odd in zip(texts, odd.to_pylist())]


@cache
def process_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this Python process, which keeps the words it has learned from one task to the next."""
    return TextEncoder(tokenizer_file)
