"""Byte-level BPE encoding and decoding with a two-tier lookup."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.llm.words import pieces, window_hashes

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 300_000  # pieces of text that a worker keeps with their ids


def read_ranks(path: str | None = None) -> list[bytes]:
    """The vocabulary of a rank file, token by token; the file's default is
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return [ranks[i] for i in range(len(ranks))]


def hashes(tokens: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(t) for t in tokens], dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    letters = np.frombuffer(b"".join(tokens), np.uint8).astype(np.uint64) + np.uint64(1)
    return window_hashes(letters, starts, ends)


class PerfectHash:
    """A minimal perfect hash: each of n tokens has one of n places.

    Tokens are dealt into groups. From the largest group on, each gets the
    first shift that sends all its members to free places; a group of one
    stores its place itself, as a negative number.
    """

    def __init__(self, tokens: list[bytes]):
        values, n = hashes(tokens), len(tokens)
        self.shift = np.zeros(n // 4 + 1, np.int64)
        self.token = np.full(n, -1, np.int64)
        group = (values % np.uint64(len(self.shift))).astype(np.int64)
        order = np.argsort(group, kind="stable")
        members = np.split(order, np.cumsum(np.bincount(group, minlength=len(self.shift)))[:-1])
        free = None
        for own in sorted(members, key=len, reverse=True):
            if len(own) == 0:
                break
            g = group[own[0]]
            if len(own) == 1:
                free = free or np.flatnonzero(self.token < 0).tolist()
                place = free.pop()
                self.shift[g] = -1 - place
                self.token[place] = own[0]
                continue
            shifts = np.arange(256)[:, None]
            while True:
                places = self._places(values[own], shifts)
                fits = (self.token[places] < 0).all(1) & (np.diff(np.sort(places, 1), axis=1) > 0).all(1)
                if fits.any():
                    break
                shifts += 256
            shift, places = int(shifts[fits][0, 0]), places[fits][0]
            self.shift[g] = shift
            self.token[places] = own

    def _places(self, values: np.ndarray, shift: np.ndarray) -> np.ndarray:
        mixed = (values >> np.uint64(20)) + (values | np.uint64(1)) * np.asarray(shift).astype(np.uint64)
        return ((mixed >> np.uint64(7)) % np.uint64(len(self.token))).astype(np.int64)

    def candidates(self, pieces: list[bytes]) -> np.ndarray:
        """The only token that each piece can be; the caller compares them."""
        values = hashes(pieces)
        shift = self.shift[(values % np.uint64(len(self.shift))).astype(np.int64)]
        return self.token[np.where(shift < 0, -1 - shift, self._places(values, np.maximum(shift, 0)))]


class Codec:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.whole = PerfectHash(tokens)
        self.prepared = False

    def _prepare(self) -> None:
        """What each worker builds for itself."""
        if not self.prepared:
            self.ranks = {t: i for i, t in enumerate(self.tokens)}
            self.split = regex.compile(SPLIT)
            self.known: dict[str, bytes] = {}
            self.prepared = True

    def merge(self, piece: bytes) -> list[int]:
        """Join the neighbours of lowest rank, leftmost first, until none is in
        the vocabulary. ``after`` and ``before`` link the parts by their first byte."""
        n, rank_of = len(piece), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 1, i + 2) for i in range(n - 1) if (r := rank_of(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, a, b, c = heappop(heap)
            if after[a] != b or after[b] != c:
                continue  # one of the two has been joined since
            after[a], after[b] = c, 0
            if c < n:
                before[c] = a
                end = after[c]
                if (r := rank_of(piece[a:end])) is not None:
                    heappush(heap, (r, a, c, end))
            if a and (r := rank_of(piece[(p := before[a]) : c])) is not None:
                heappush(heap, (r, p, a, c))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        self._prepare()
        found = [self.split.findall(t) for t in texts]
        fresh = [x for x in set().union(*found) if x not in self.known]
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known, fresh = {}, list(set().union(*found))
        if fresh:
            parts = [x.encode() for x in fresh]
            for text, part, whole in zip(fresh, parts, self.whole.candidates(parts).tolist()):
                ids = [whole] if self.tokens[whole] == part else self.merge(part)
                self.known[text] = array("I", ids).tobytes()
        return [b"".join(map(self.known.__getitem__, x)) for x in found]


def encode(docs: DataFrame, tokens: list[bytes], key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """``key`` and ``ids`` of every row: the token ids as little-endian
    unsigned 32-bit integers. Null and empty texts have no ids. With
    ``decoded``, the ids are decoded again in the same pass, as :func:`decode`
    would, which needs half as many Python workers."""
    codec = docs.sparkSession.sparkContext.broadcast(Codec(tokens))
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            ids = codec.value.encode([x or "" for x in batch.column("text").to_pylist()])
            columns = [batch.column("id"), pa.array(ids, pa.binary())]
            if decoded:
                columns.append(pa.array([_bytes_of(x, codec.value.tokens) for x in ids], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded"][: len(columns)])
        codec.value.known = {}  # an idle worker keeps no memory

    fields = f"id {docs.schema['id'].dataType.simpleString()}, ids binary" + ", decoded binary" * decoded
    return docs.mapInArrow(encoded, fields).withColumnRenamed("id", key)


def _bytes_of(ids: bytes | None, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Add ``decoded``, the bytes that column ``ids`` stands for."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    names = encoded.columns

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in pieces(batches, "ids"):
            texts = [_bytes_of(x, vocabulary) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decoded, f"{fields}, decoded binary")
