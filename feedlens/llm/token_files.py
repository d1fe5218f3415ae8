"""Compact binary files of token ids, in patched frame-of-reference blocks.

A block holds up to ``BLOCK`` ids. The block's minimum is subtracted, and the rest is packed at the width
that fits ``FIT`` percent of the values; the high bits of the others go to an exception list. A file is::

    "TOK1" | blocks | index | documents | footer

    block      minimum u32, width u8, n_exceptions u16, packed low bits, exceptions (position u16 each, then high bits u32 each)
    index      start of every block in the file, u64 each
    documents  doc_id i64 each, then ids of the document u64 each
    footer     number of ids u64, blocks u64, documents u64

All numbers are little-endian. Documents lie in ascending order of doc_id over all files, and blocks run
on from one document to the next, so any range of ids can be read through the index.

Defined results: a NULL or empty text has only the end id; rows with equal doc_id follow each other; an
empty table gives no rows.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.encoder import default_tokenizer, process_encoder, runs
from feedlens.llm.shared_files import locate, slices
from feedlens.llm.tables import corpus_table
from feedlens.session import run_folder
from feedlens.sources.sinks import materialize

MAGIC, BLOCK, FIT = b"TOK1", 1024, 97
_HEAD, _FOOT = struct.Struct("<IBH"), struct.Struct("<QQQ")
END_ID = 2
# Ids that a writer or reader holds at a time.
CHUNK = BLOCK * 256
# Bytes of text that a writer encodes at a time.
TEXTS = 16 << 20


def encode_block(ids: np.ndarray) -> bytes:
    low = int(ids.min())
    rest = ids - np.uint32(low)
    fit = -(-FIT * (len(ids) - 1) // 100)
    width = int(np.partition(rest, fit)[fit]).bit_length()
    at = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, int)
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return b"".join((_HEAD.pack(low, width, len(at)), np.packbits(bits, bitorder="little").tobytes(),
                     at.astype("<u2").tobytes(), (rest[at] >> np.uint32(width)).astype("<u4").tobytes()))


@cache
def _places(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte and bit at which each value of a block begins."""
    at = np.arange(BLOCK) * width
    return at >> 3, (at & 7).astype(np.uint64)


def decode_block(data: bytes, start: int, size: int) -> np.ndarray:
    low, width, exceptions = _HEAD.unpack_from(data, start)
    start += _HEAD.size
    packed = (size * width + 7) // 8
    # Each value lies in the eight bytes that begin with its first bit's byte.
    byte, bit = _places(width)
    eight = np.ndarray(packed + 1, "<u8", data[start:start + packed] + bytes(8), strides=(1,))
    ids = (eight[byte[:size]] >> bit[:size] & np.uint64((1 << width) - 1)).astype(np.uint32)
    at = np.frombuffer(data, "<u2", exceptions, start + packed)
    ids[at] |= np.frombuffer(data, "<u4", exceptions, start + packed + 2 * exceptions) << np.uint32(width)
    return ids + np.uint32(low)


class TokenWriter:
    """Writes documents to one file, block by block."""

    def __init__(self, sink):
        self.sink, self.at, self.waiting = sink, len(MAGIC), []
        self.blocks, self.keys, self.sizes, self.held, self.total = [], [], [], 0, 0
        sink.write(MAGIC)

    def add(self, key: int, ids: np.ndarray) -> None:
        self.keys.append(key)
        self.sizes.append(len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= CHUNK:
            self._write(last=False)

    def _write(self, last: bool) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        end = len(ids) if last else len(ids) // BLOCK * BLOCK
        for start in range(0, end, BLOCK):
            block = encode_block(ids[start:min(start + BLOCK, end)])
            self.blocks.append(self.at)
            self.sink.write(block)
            self.at += len(block)
        self.total += end
        self.waiting, self.held = [ids[end:]], len(ids) - end

    def close(self) -> None:
        self._write(last=True)
        for values, kind in ((self.blocks, "<u8"), (self.keys, "<i8"), (self.sizes, "<u8")):
            self.sink.write(np.array(values, dtype=kind).tobytes())
        self.sink.write(_FOOT.pack(self.total, len(self.blocks), len(self.keys)))


def read_documents(source):
    """Yield doc_id and ids of each document of a file, a few blocks at a time."""
    source.seek(source.size() - _FOOT.size)
    total, n_blocks, n_docs = _FOOT.unpack(source.read(_FOOT.size))
    index = source.size() - _FOOT.size - 8 * n_blocks - 16 * n_docs
    source.seek(index)
    tables = source.read(8 * n_blocks + 16 * n_docs)
    starts = [*np.frombuffer(tables, "<u8", n_blocks).tolist(), index]
    keys = np.frombuffer(tables, "<i8", n_docs, 8 * n_blocks).tolist()
    sizes = np.frombuffer(tables, "<u8", n_docs, 8 * (n_blocks + n_docs)).tolist()
    held, block = np.zeros(0, np.uint32), 0
    for key, size in zip(keys, sizes):
        parts, missing = [held[:size]], size - len(held)
        held = held[size:]
        while missing > 0:
            upto = min(block + CHUNK // BLOCK, n_blocks)
            source.seek(starts[block])
            data = source.read(starts[upto] - starts[block])
            ids = np.concatenate([decode_block(data, starts[b] - starts[block], min(BLOCK, total - b * BLOCK)) for b in range(block, upto)])
            parts.append(ids[:missing])
            held, missing, block = ids[missing:], missing - len(ids), upto
        yield key, np.concatenate(parts)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts into token files in ``folder``, each document followed by ``end_id``. Returns one
    row for each file: ``path``, ``start`` (ids in the files before it), ``n_tokens`` and ``n_docs``.

    Every attempt of a task writes a file of its own; only the files of successful attempts are listed."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key", "text")

    def write(batches):
        system, base = locate(folder)
        system.create_dir(base, recursive=True)
        part = TaskContext.get().partitionId()
        path, encoder, writer = f"{base}/part-{part:06d}-{uuid.uuid4().hex}.tok", process_encoder(tokenizer_file), None
        end = np.array([end_id], np.uint32)
        with system.open_output_stream(path) as sink:
            writer = TokenWriter(sink)
            for batch in batches:
                for start, stop in pairwise(runs(batch["text"], TEXTS)):
                    keys, texts = batch.slice(start, stop - start).columns
                    for k, ids in zip(keys.to_pylist(), encoder.encode(texts)):
                        writer.add(k or 0, np.concatenate([ids, end]))
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_tokens": [writer.total], "n_docs": [len(writer.keys)]})

    files = materialize(rows.mapInArrow(write, "part long, path string, n_tokens long, n_docs long"), "token-files")
    listed, start = [], 0
    for f in sorted(files.filter("n_docs > 0").collect()):  # one row for each file
        listed.append((f.path, start, f.n_tokens, f.n_docs))
        start += f.n_tokens
    spark = docs.sparkSession
    table = spark.createDataFrame(listed, "path string, start long, n_tokens long, n_docs long")
    return table.repartition(max(1, len(listed)))


def read_token_files(files: DataFrame, folder: str, ids: bool = True) -> DataFrame:
    """The documents of the listed files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers) and, if asked for, the ``ids`` themselves."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * ids

    def read(batches):
        system, _ = locate(folder)
        for paths, starts in slices(batches):
            for path, start in zip(paths, starts):
                with system.open_input_file(path) as source:
                    rows = []
                    for key, found in read_documents(source):
                        row = [key, start, len(found), zlib.crc32(found.astype("<u4").tobytes())]
                        rows.append(row + [found.tolist()] * ids)
                        start += len(found)
                        if len(rows) == 1000:
                            yield _batch(rows, ids)
                            rows = []
                    yield _batch(rows, ids)

    return files.select("path", "start").mapInArrow(read, schema)


def _batch(rows: list, ids: bool) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()} | ({"ids": pa.list_(pa.int64())} if ids else {})
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))


def store_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokenize the corpus into token files and report each document's place and checksum from them."""
    folder = run_folder(spark, "tokens")
    files = write_token_files(corpus_table(spark, root, "documents"), folder, default_tokenizer())
    return read_token_files(files, folder, ids=False)
