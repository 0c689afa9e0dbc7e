"""Bulk word hashing with numpy, and the document blocks that tasks work on.

Tasks see the texts of many documents as one byte buffer. Words are found by a
table that marks separator bytes, and all their hashes come from one running
sum, so the cost per byte is constant whatever the length of words and texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions.sql import lit
from outreach.session import materialize

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())
MULTIPLIER = 0x9E3779B97F4A7C15
PIECE_BYTES = 2_000_000


def free_name(name: str, columns: list[str]) -> str:
    """``name``, with underscores added until no column is called so."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(multiplier: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd multiplier modulo 2**64 and their inverses."""
    out = []
    for base in (multiplier, pow(multiplier, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def window_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, multiplier: int = MULTIPLIER) -> np.ndarray:
    """Rabin-Karp hashes of ``values[start:end]``, modulo 2**64, then mixed."""
    size = 1 << max(16, int(len(values) + 1).bit_length())
    up, down = _powers(multiplier, size)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


@lru_cache(maxsize=4)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


class Words:
    """The words of some texts: byte offsets, hashes and the text each is in."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False):
        closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string()))
        self.count = len(closed)
        self.text_starts = np.frombuffer(closed.buffers()[1], np.int64, len(closed) + 1) if len(closed) else np.zeros(1, np.int64)
        self.buffer = np.frombuffer(closed.buffers()[2], np.uint8, int(self.text_starts[-1])) if len(closed) else np.zeros(0, np.uint8)
        table = np.zeros(256, bool)
        table[list(separators)] = True
        inside = np.zeros(len(self.buffer) + 1, np.int8)
        inside[1:] = ~table[self.buffer]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.fold_case = fold_case
        self.first = np.searchsorted(self.starts, self.text_starts)  # of each text, and the end
        self.text_of = np.repeat(np.arange(self.count), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return window_hashes(_byte_values(self.fold_case)[self.buffer], self.starts, self.ends)

    def runs(self, hashes: np.ndarray, size: int, multiplier: int = MULTIPLIER) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every ``size`` consecutive words of one text."""
        last = len(hashes) - size + 1
        if last <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text_of[:last] == self.text_of[size - 1 :])
        return at, window_hashes(hashes, at, at + size, multiplier)


# What a byte is to the split pattern of byte-level tokenizers: 1 letter, 2 digit,
# 3 apostrophe, 4 other mark, 5 space, 6 other white space; 0 is anything else.
_KINDS = np.array([1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 if b == 0x27 else 5 if b == 0x20 else 4 if 0x20 < b < 0x7F
                   else 6 if b in WHITE_SPACE else 0 for b in range(0x80)] + [0] * 0x80, np.uint8)
_LETTER_PAIRS = np.isin(np.arange(256), [*range(0xC3, 0xC9), 0xD0, 0xD1])  # first bytes of Latin and Cyrillic letters
_CUTS = np.zeros(64, bool)  # by the kinds of the two bytes around a place
_CUTS[[8 * a + b for a in range(1, 5) for b in (5, 6)] + [8 * 6 + b for b in range(1, 5)]] = True
_CUTS[[8 * a + b for a, b in ((1, 2), (1, 3), (1, 4), (2, 1), (2, 3), (2, 4), (4, 1), (4, 2))]] = True


def text_parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts into parts that byte-level tokenizers encode independently.

    Cuts lie between letters, digits and marks, but not after an apostrophe,
    which may start an ending such as "'s"; where white space begins; and around
    its last character, which stays with the next word if it is a space.
    Returns the parts as bytes and the first part of each text, followed by the
    number of parts. Null texts have no parts.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    size = int(places[-1] - places[0])
    if not size:
        return pa.array([], pa.large_binary()), np.zeros(len(texts) + 1, np.int64)
    buffer = np.frombuffer(texts.buffers()[2], np.uint8)[places[0] : places[-1]]
    places = places - places[0]
    kinds = _KINDS[buffer]
    at = np.flatnonzero(_LETTER_PAIRS[buffer])
    at = at[(buffer[at] != 0xC3) | ((buffer[at + 1] != 0x97) & (buffer[at + 1] != 0xB7))]  # the signs for times and divided by
    kinds[at] = kinds[at + 1] = 1
    cut = np.ones(size + 1, bool)
    cut[1:-1] = _CUTS[8 * kinds[:-1] + kinds[1:]]
    solid = (kinds >= 1) & (kinds <= 4)
    solid[places[places < size]] = False  # a text's last white space stays whole
    cut[:-2] |= (kinds[:-1] >= 5) & solid[1:]
    # After any other character, a space starts a part unless the character
    # may be white space itself.
    at = np.flatnonzero((buffer[:-1] >= 0x80) & (kinds[1:] == 5)) + 1
    third, second, last = buffer[at - 3], buffer[at - 2], buffer[at - 1]
    blank = ((second == 0xC2) & ((last == 0x85) | (last == 0xA0)) | (third == 0xE1) & (second == 0x9A)
             | (third == 0xE2) & (second <= 0x81) | (third == 0xE3) & (second == 0x80))
    cut[at[~blank]] = True
    cut[places] = True
    edges = np.flatnonzero(cut)
    parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(buffer)])
    return parts, np.searchsorted(edges, places)


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run of ``size`` words from ``starts``."""
    steps = np.zeros(total + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, total), -1)
    return np.cumsum(steps[:-1]) > 0


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``size`` bytes; a
    longer text makes a batch of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(lengths) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def block_count(text_bytes: int, block_bytes: int) -> int:
    """Blocks for so many bytes of text. Blocks grow with the root of the
    input once it is large, which keeps what each pair of them exchanges from
    becoming tiny."""
    return max(1, math.ceil(text_bytes / max(block_bytes, math.isqrt(400 * text_bytes))))


def _id_ranges(docs: DataFrame, key: str, text: str, block_bytes: int) -> list[tuple[int | None, int]]:
    """The first id of each range, in order, and how many blocks the range
    needs: more than one only if a single id has that much text."""
    sizes = materialize(docs.groupBy(F.col(key).alias("id")).agg(
        F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("bytes"), F.count("*").alias("rows")), "id-sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    most = math.ceil(total / block_count(total, block_bytes))
    if total <= most:
        return []
    fine = max(1, most // 8)

    parts = max(1, min(200, total // (64 * most)))
    ordered = sizes.repartitionByRange(parts, "id").withColumn("part", F.spark_partition_id())
    order = Window.partitionBy("part").orderBy("id")
    cut = ordered.withColumn("step", F.floor(F.sum("bytes").over(order) / fine)).withColumn(
        "heavy", F.coalesce(F.sum((F.col("bytes") > fine).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranges = cut.groupBy("part", "step", "heavy").agg(F.min("id").alias("id"), F.sum("bytes").alias("bytes"), F.max("rows").alias("rows")).collect()
    starts, held = [], most
    for r in sorted(ranges, key=lambda r: (r["id"] is not None, r["id"])):
        if starts and held + r["bytes"] <= most:
            held += r["bytes"]
        else:
            starts.append((r["id"], max(1, min(r["rows"], math.ceil(r["bytes"] / most)))))
            held = r["bytes"]
    return starts


def id_blocks(docs: DataFrame, key: str, text: str, block_bytes: int = 3_000_000) -> tuple[Column, int]:
    """A column that deals documents into consecutive ranges of ids, which are
    whole numbers or texts, with at most about ``block_bytes`` of text each, and how many ranges there are.

    The edges come from the bytes of text that each id has, so gaps between
    ids and long texts don't matter. A lower id never lies in a later block,
    and null ids come first. Where one id, or null, has more text than a block
    may hold, its rows are dealt to several blocks by a hash of their text.
    """
    starts = _id_ranges(docs, key, text, block_bytes)
    if sum(n for _, n in starts) < 2:
        return F.lit(0), 1
    # Place 0 is for ids before the first edge: nulls, or else the lowest ids.
    edges, parts = [i for i, _ in starts[1:]], [n for _, n in starts]
    last = np.cumsum(parts) - 1
    listed = lambda values: f"array({','.join(map(lit, values))})" if isinstance(values[0], str) else f"cast(split('{','.join(map(str, values))}', ',') AS array<bigint>)"
    steps = [1 << i for i in reversed(range(len(edges).bit_length()))]
    place = (f"aggregate({listed(steps)}, 0L, (at, step) -> if(get({listed(edges)}, int(at + step - 1)) <= `{key}`, at + step, at)"
             if edges else "aggregate(array(0L), 0L, (at, step) -> at")
    spread = f" - pmod(xxhash64(`{text}`), get({listed(parts)}, int(at)))" if max(parts) > 1 else ""
    return F.expr(f"{place}, at -> int(get({listed(last)}, int(at)){spread}))"), int(last[-1]) + 1
