"""Packing tokenised documents into training sequences of a fixed length with little padding.

Each task packs its own documents online in bounded space. A few windows stay open; a piece of a document goes to the
open window that it fills best, and when none has room the fullest is emitted and a new one opened. A document longer
than a window first gives whole windows. When the task's documents end, the windows left over are merged: their pieces
are joined and cut anew, so that a task pads one sequence only, besides the small gaps of windows emitted earlier.
Nothing is shuffled, and a task that is run again gives the same sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm.storage import bound_batches
from brisa.llm.words import slices, text_bytes, word_hashes, word_spans
from brisa.sources.tables import read_table

LENGTH = 2048
OPEN_WINDOWS = 64
KEPT_WORDS = 4_000_000  # words whose ids a worker keeps between batches, in about 40 bytes each
END_ID = 1

PIECE = pa.schema([("doc", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                   ("offset", pa.int64()), ("ids", pa.list_(pa.int32()))])
PIECE_DDL = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids array<int>"

TOKENIZERS: dict[str, object] = {}


def tokenizer(path: str):
    """The tokenizer of a file, read once per worker; ``path`` may also be its JSON text."""
    if path not in TOKENIZERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        TOKENIZERS.clear()
        TOKENIZERS[path] = Tokenizer.from_str(path), WordIds()
    return TOKENIZERS[path]


class WordIds:
    """Token ids by word hash, in sorted arrays: ``ids[begin : begin + length]`` are those of a key."""

    def __init__(self):
        self.keys, self.begin, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.ones(len(keys), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys

    def add(self, keys: np.ndarray, length: np.ndarray, ids: np.ndarray) -> None:
        """``keys`` are sorted and new; ``ids`` holds their ids one after another."""
        at = np.searchsorted(self.keys, keys)
        self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(length) - length)
        self.keys, self.length = np.insert(self.keys, at, keys), np.insert(self.length, at, length)
        self.ids = np.concatenate([self.ids, ids])


def token_ids(column: pa.Array, definition: str) -> Iterator[np.ndarray]:
    """The token ids of each text. The tokenizer must treat words between white space alone, as word-end BPE does.

    Each distinct word is tokenised once, and its ids are looked up for all its places.
    """
    model, known = tokenizer(definition)
    data, bounds = text_bytes(column)
    starts, ends, first = word_spans(data, bounds)
    hashes, _ = word_hashes(column)
    distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
    if len(known.keys) > KEPT_WORDS:
        known.__init__()
    new = np.flatnonzero(known.missing(distinct))
    if len(new):
        raw = data.tobytes()
        words = [raw[a:b].decode() for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist())]
        ids, lengths = [], []
        for at in range(0, len(words), 1000):
            part = words[at : at + 1000]
            encoded = model.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(encoded.ids, np.int32))
            lengths.append(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(part)))
        known.add(distinct[new], np.concatenate(lengths), np.concatenate(ids))
    place = np.searchsorted(known.keys, distinct)
    table, begin, length = known.ids, known.begin[place], known.length[place]
    each = length[which]
    upto = np.concatenate([[0], np.cumsum(each)])
    flat = table[np.arange(upto[-1]) + np.repeat(begin[which] - upto[:-1], each)]
    for a, b in zip(upto[first[:-1]].tolist(), upto[first[1:]].tolist()):
        yield flat[a:b]


class Packer:
    """Bounded-space online packing of one task's documents."""

    def __init__(self, length: int, open_windows: int, task: int):
        self.length, self.most, self.next_id = length, open_windows, task << 33
        self.windows: list[list] = []  # [free tokens, pieces]
        self.done: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, total, ids in pieces:
            self.done.append((doc, start, total, self.next_id, offset, ids))
            offset += len(ids)
        self.next_id += 1

    def place(self, piece: tuple) -> None:
        size = len(piece[3])
        fitting = [w for w in self.windows if w[0] >= size]
        if fitting:
            window = min(fitting, key=lambda w: w[0])
        else:
            if len(self.windows) == self.most:
                fullest = min(self.windows, key=lambda w: w[0])
                self.windows.remove(fullest)
                self.emit(fullest[1])
            window = [self.length, []]
            self.windows.append(window)
        window[0] -= size
        window[1].append(piece)
        if not window[0]:
            self.windows.remove(window)
            self.emit(window[1])

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        whole = len(ids) // self.length * self.length
        for start in range(0, whole, self.length):
            self.emit([(doc, start, len(ids), ids[start : start + self.length])])
        if whole < len(ids):
            self.place((doc, whole, len(ids), ids[whole:]))

    def close(self) -> None:
        """Join the pieces of the windows left over and cut them into full windows and one last sequence."""
        free, pieces = self.length, []
        for doc, start, total, ids in (piece for window in self.windows for piece in window[1]):
            while len(ids):
                pieces.append((doc, start, total, ids[:free]))
                start, ids, free = start + len(pieces[-1][3]), ids[free:], free - len(pieces[-1][3])
                if not free:
                    self.emit(pieces)
                    free, pieces = self.length, []
        if pieces:
            self.emit(pieces)
        self.windows = []

    def taken(self) -> Iterator[pa.RecordBatch]:
        done, self.done = self.done, []
        if done:
            docs, starts, totals, sequences, offsets, ids = zip(*done)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            numbers = (pa.array(x, pa.int64()) for x in (docs, starts, totals, sequences, offsets))
            yield pa.RecordBatch.from_arrays([*numbers, listed], schema=PIECE)


def packed(docs: DataFrame, tokenizer_json: str, length: int = LENGTH, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pieces of the tokenised documents and their places in sequences of at most ``length`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and ``ids``. Every document ends with the id 1; a null or empty text is that id alone.
    Each token is in exactly one piece. ``tokenizer_json`` is the text of a tokenizer file. Repeated rows are packed
    each; other columns are not read.
    """
    bound_batches(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, open_windows, TaskContext.get().partitionId())
        for batch in slices(batches, "text"):
            for doc, ids in zip(batch.column(0).to_pylist(), token_ids(batch.column(1), definition.value)):
                packer.add(doc, np.append(ids, np.int32(END_ID)))
            yield from packer.taken()
        packer.close()
        yield from packer.taken()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, PIECE_DDL)


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the word-end BPE with 49,408 ids in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: a row per piece with a checksum of its ids."""
    pieces = packed(read_table(spark, tables, "documents"), read_tokenizer())

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(5)
            values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
            sums = [crc32(values[a:b].astype("<u4").tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            doc, start, total, sequence, offset = batch.columns[:5]
            columns = [doc, start, pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64()), total, sequence, offset]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return pieces.mapInArrow(
        digest, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
