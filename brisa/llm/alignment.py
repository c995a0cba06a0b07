"""Aligning the tokens of two tokenizers: which tokens of one overlap which of the other in the same text.

Tokenizer A is a byte-level BPE, tokenizer B a SentencePiece BPE with byte fallback. Both split a text before every space
that follows a character other than white space, and neither joins anything across such a place. So a text is cut there
into segments, each distinct segment is tokenised and aligned once per worker, and a document is put together from its
segments. That holds for any text; one without spaces is a single segment.

Alignment works on sparse 0/1 matrices held as row bounds and columns. Row by row, the product of the matrix of A's tokens
and bytes with that of bytes and B's tokens gives the overlap links. Places where tokens of both end cut the bytes into
groups, and the same product over groups instead of bytes gives the tokens that share a group.

Texts are tokenised once. The linked ids of each document are stored as numbers; how many documents hold a pair is counted from
them and then looked up for each link. The table of pairs is broadcast in parts of bounded size, and a worker holds one part
at a time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.llm.storage import bound_batches, stored
from brisa.llm.words import slices
from brisa.sources.tables import read_table

KEPT_SEGMENTS = 600_000  # segments a worker keeps between slices
KEPT_LINKS = 8_000_000
PART_PAIRS = 4_000_000  # id pairs of one part of the table, in 16 bytes each
TURN_BATCHES = 32  # batches of links for which a worker goes through several parts
PRODUCT_ENTRIES = 2_000_000  # entries that a matrix product expands at once


UNEVEN = re.compile(r"(?:\A|\s)(?: |\Z)")  # white space at either end of a text or before a space


class Sparse:
    """A 0/1 matrix: row i has its ones in ``columns[bounds[i] : bounds[i + 1]]``."""

    def __init__(self, bounds: np.ndarray, columns: np.ndarray, width: int):
        self.bounds, self.columns, self.width = bounds, columns, width

    @classmethod
    def of_spans(cls, ends: np.ndarray) -> Sparse:
        """Row i has the columns from the end of row i - 1 up to ``ends[i]``."""
        total = int(ends[-1]) if len(ends) else 0
        return cls(np.append(0, ends), np.arange(total), total)

    def transposed(self) -> Sparse:
        rows = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        order = np.argsort(self.columns, kind="stable")
        return Sparse(np.append(0, np.cumsum(np.bincount(self.columns, minlength=self.width))), rows[order], len(self.bounds) - 1)

    def times(self, other: Sparse) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and columns of the entries of the product, in order, in blocks of rows.

        Row i of the product merges the rows of ``other`` that row i of this matrix names.
        """
        sizes = np.diff(other.bounds)[self.columns]
        upto = np.append(0, np.cumsum(sizes))[self.bounds]
        row = 0
        while row < len(self.bounds) - 1:
            end = max(row + 1, int(np.searchsorted(upto, upto[row] + PRODUCT_ENTRIES, side="right")) - 1)
            named = slice(self.bounds[row], self.bounds[end])
            size = sizes[named]
            owner = np.repeat(np.repeat(np.arange(row, end), np.diff(self.bounds[row : end + 1])), size)
            at = np.arange(size.sum()) + np.repeat(other.bounds[self.columns[named]] - np.cumsum(size) + size, size)
            merged = owner * max(other.width, 1) + other.columns[at]
            merged.sort(kind="stable")  # quick where the entries come in order, as those of spans do
            merged = merged[np.append(True, merged[1:] != merged[:-1])[: len(merged)]]
            yield merged // max(other.width, 1), merged % max(other.width, 1)
            row = end


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it can be printed, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, a_json: str, b_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(a_json), SentencePieceProcessor(model_proto=b_model)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, number in self.a.get_vocab().items():
            self.a_bytes[number] = bytes(letters[x] for x in token) if all(x in letters for x in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.space = pieces.index("▁")
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in known]) for known in (self.a_bytes, self.b_bytes))

    def encode(self, segments: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each segment with a space before it. B adds that space itself, but not to nothing."""
        a = [e.ids for e in self.a.encode_batch_fast([" " + s for s in segments], add_special_tokens=False)]
        return a, [ids or [self.space] for ids in self.b.encode(segments, num_threads=1)]


def segments_of(text: str) -> list[str]:
    """The parts of a text that both tokenizers treat alone, without the space before each."""
    parts = text.split(" ")
    if not UNEVEN.search(text):
        return parts
    out, open_part = [], None
    for part in parts:
        whole = part if open_part is None else f"{open_part} {part}"
        open_part = whole if not part or part[-1].isspace() else None
        if open_part is None:
            out.append(whole)
    return out if open_part is None else [*out, open_part]


class Aligner:
    """Aligned segments, by number. ``links`` holds the id pairs of their links one after another."""

    FIELDS = ("n_a", "n_b", "n_groups", "n_links", "n_shared")

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.good = np.zeros(0, bool)
        self.values = np.zeros((0, len(self.FIELDS)), np.int64)
        self.bounds, self.links = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def documents(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's segments; none if a segment can't be aligned. Earlier numbers may be void."""
        if len(self.number) > KEPT_SEGMENTS or len(self.links) > KEPT_LINKS:
            self.clear()
        split = [segments_of(t) if t else [] for t in texts]
        new = [s for s in set(chain.from_iterable(split)) if s not in self.number]
        for some in batched(new, 20_000):
            self.add(list(some))
        found = [np.fromiter(map(self.number.__getitem__, parts), np.int64, len(parts)) for parts in split]
        return [d if self.good[d].all() else d[:0] for d in found]

    def restored(self, segments: list[str], a: list[list[int]], b: list[list[int]]) -> np.ndarray:
        """Which segments both tokenizers give back byte for byte."""
        a_bytes, b_bytes = self.tokenizers.a_bytes, self.tokenizers.b_bytes
        good = np.zeros(len(segments), bool)
        for k, segment in enumerate(segments):
            whole = (" " + segment).encode()
            good[k] = b"".join([a_bytes[i] for i in a[k]]) == whole == b"".join([b_bytes[i] for i in b[k]])
        return good

    def add(self, segments: list[str]) -> None:
        a, b = self.tokenizers.encode(segments)
        good = self.restored(segments, a, b)
        if not good.all():
            a, b = ([ids if g else [] for g, ids in zip(good, x)] for x in (a, b))
        a_first, b_first = (np.append(0, np.cumsum(list(map(len, x)), dtype=np.int64)) for x in (a, b))
        a_ids, b_ids = (np.fromiter(chain.from_iterable(x), np.int64, n[-1]) for x, n in ((a, a_first), (b, b_first)))
        a_ends, b_ends = np.cumsum(self.tokenizers.a_sizes[a_ids]), np.cumsum(self.tokenizers.b_sizes[b_ids])
        owner = np.repeat(np.arange(len(segments)), np.diff(a_first))
        count = lambda rows: np.bincount(owner[rows], minlength=len(segments))

        none = np.zeros(0, np.int64)
        blocks = Sparse.of_spans(a_ends).times(Sparse.of_spans(b_ends).transposed())
        rows, columns = (np.concatenate(x) for x in zip((none, none), *blocks))
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_groups, b_groups = (Sparse.of_spans(np.searchsorted(x, ends, side="right")) for x in (a_ends, b_ends))
        shared = sum((count(rows) for rows, _ in a_groups.transposed().times(b_groups)), np.zeros(len(segments), np.int64))
        first = np.searchsorted(owner[a_groups.bounds[:-1]], np.arange(len(segments) + 1))
        a_text, b_text = list(map(str, a_ids.tolist())), list(map(str, b_ids.tolist()))
        cut = zip(*(x for g in (a_groups, b_groups) for x in (g.bounds[:-1].tolist(), g.bounds[1:].tolist())))
        texts = [f"{','.join(a_text[i:j])}|{','.join(b_text[k:m])}" for i, j, k, m in cut]

        self.number |= zip(segments, range(len(self.groups), len(self.groups) + len(segments)))
        self.groups += [";".join(texts[i:j]) for i, j in zip(first[:-1].tolist(), first[1:].tolist())]
        self.good = np.concatenate([self.good, good])
        numbers = np.stack([np.diff(a_first), np.diff(b_first), np.diff(first), count(rows), shared], axis=1)
        self.values = np.concatenate([self.values, numbers])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(count(rows))])
        self.links = np.concatenate([self.links, a_ids[rows] * len(self.tokenizers.b_bytes) + b_ids[columns]])

    def links_of(self, segments: np.ndarray) -> np.ndarray:
        """The id pairs of all links of segments, as numbers."""
        size = self.bounds[segments + 1] - self.bounds[segments]
        return self.links[np.arange(size.sum()) + np.repeat(self.bounds[segments] - np.cumsum(size) + size, size)]


KEPT: list[tuple] = []  # the tokenizers that a worker used last, and their aligner


def aligner_of(shared) -> Aligner:
    """The worker's aligner for a pair of tokenizers, kept from task to task."""
    if not KEPT or KEPT[0][0] is not shared.value:
        KEPT[:] = [(shared.value, Aligner(Tokenizers(*shared.value)))]
    return KEPT[0][1]


def aligned_texts(shared, digest: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(shared)
        for batch in slices(batches, "text"):
            documents = aligner.documents(batch.column(1).to_pylist())
            sums = np.array([aligner.values[d].sum(axis=0) for d in documents], np.int64).reshape(-1, len(Aligner.FIELDS))
            groups = [";".join([aligner.groups[k] for k in d.tolist()]) for d in documents]
            if digest:
                groups = [g and sha256(g.encode()).hexdigest() for g in groups]
            links = aligner.links_of(np.concatenate(documents)).astype(np.int32)
            bounds = np.append(0, np.cumsum(sums[:, Aligner.FIELDS.index("n_links")])).astype(np.int32)
            columns = [batch.column(0), *(pa.array(c) for c in sums.T), pa.array(groups, pa.string()), pa.ListArray.from_arrays(bounds, links)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *Aligner.FIELDS, "groups", "links"])

    return run


def links_in(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The id pairs of a column of links, and the row of each."""
    sizes = np.diff(column.offsets.to_numpy())
    return column.flatten().to_numpy().astype(np.int64), np.repeat(np.arange(len(column)), sizes)


def pairs_counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each batch hold an id pair linked."""
    for batch in batches:
        pairs, rows = links_in(batch.column(0))
        pairs, counts = np.unique(np.unique(pairs << 32 | rows) >> 32, return_counts=True)
        yield pa.RecordBatch.from_pydict({"pair": pairs, "n": pa.array(counts, pa.int64())})


def with_worth(parts: list, n_b: int):
    """Add up over each document's links in how many documents their pair is linked, and where that is the most for the A id."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn in batched(batches, TURN_BATCHES if len(parts) > 1 else 1):
            found = [links_in(batch.column("links")) for batch in turn]
            worth = [np.zeros(len(pairs), np.int64) for pairs, _ in found]
            for number, shared in enumerate(parts):
                # ``value`` would keep each part in memory until the task ends.
                keys, values = shared.value if len(parts) == 1 else shared.load_from_path(shared._path)
                for (pairs, _), known in zip(found, worth):
                    mine = pairs // n_b % len(parts) == number
                    known[mine] = values[np.searchsorted(keys, pairs[mine])]
                del keys, values
            for batch, (_, rows), known in zip(turn, found, worth):
                upto = np.append(0, np.cumsum(known >> 1)), np.append(0, np.cumsum(known & 1))
                ends = np.append(0, np.cumsum(np.bincount(rows, minlength=len(batch))))
                sums = [pa.array(np.diff(x[ends])) for x in upto]
                names = batch.schema.names[:-1]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *sums], [*names, "count_sum", "n_best"])

    return run


def read_tokenizers(a_path: str | None = None, b_path: str | None = None) -> tuple[str, bytes]:
    """The contents of both tokenizer files; by default those of 50,257 and 32,000 ids in the folder TOKENIZER_DIR."""
    with open(a_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as a:
        with open(b_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as b:
            return a.read(), b.read()


def aligned(docs: DataFrame, tokenizers: tuple[str, bytes], digest: bool = False, part_pairs: int = PART_PAIRS) -> DataFrame:
    """The alignment of each text, one row per row of ``docs``.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (token pairs that overlap), ``n_shared`` (token
    pairs in the same group), ``groups`` (ids of A and B by group, as in ``a1,a2|b1;a3|b2``, or with ``digest`` the SHA-256 of
    that), ``count_sum`` (over links, the documents that hold their id pair linked) and ``n_best`` (links whose id pair is linked
    in as many documents as any pair of its A id). Texts are tokenised with a space before them. A null or empty text, and one
    that a tokenizer doesn't give back byte for byte, has no tokens and an empty ``groups``. Repeated rows count as documents
    each; other columns are not read. The product of both vocabulary sizes must be below 2 ** 31.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    known = Tokenizers(*tokenizers)
    n_b = len(known.b_bytes)
    if len(known.a_bytes) * n_b >= 1 << 31:
        raise ValueError("the vocabularies are too large: a pair of ids must fit into 31 bits")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shared = spark.sparkContext.broadcast(tokenizers)
    columns = ", ".join(f"{c} long" for c in ("doc_id", *Aligner.FIELDS)) + ", groups string"
    found = stored(docs.mapInArrow(aligned_texts(shared, digest), f"{columns}, links array<int>"), "token-links", "zstd")

    pairs = found.select("links").mapInArrow(pairs_counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    a_id = F.floor(F.col("pair") / n_b)
    most = F.max("n").over(Window.partitionBy(a_id))  # an A id has one pair with each B id at most
    worth = F.col("n") * 2 + (F.col("n") == most).cast("long")
    pairs = stored(pairs.select("pair", worth.alias("worth"), a_id.alias("a")), "token-pairs")
    n_parts, parts = max(1, -(-pairs.count() // part_pairs)), []
    for number in range(n_parts):
        table = pairs.where(F.col("a") % n_parts == number).select("pair", "worth").toArrow()
        keys, values = (table.column(c).to_numpy() for c in ("pair", "worth"))
        order = np.argsort(keys)
        parts.append(spark.sparkContext.broadcast((keys[order], values[order])))
    return found.mapInArrow(with_worth(parts, n_b), f"{columns}, count_sum long, n_best long")


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The alignment of all documents between both tokenizers, with a checksum of the groups."""
    found = aligned(read_table(spark, tables, "documents"), read_tokenizers(), digest=True)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"), "n_shared")
