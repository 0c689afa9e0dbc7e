"""Removal of passages that occur earlier in the corpus."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.llm.words import Words, id_blocks, covered

HASH_BYTES = 7  # the bucket adds more bits, and the more windows, the more buckets
SECOND_MULTIPLIER = 0xD1342543DE82EF95


def _windows(texts: pa.Array, size: int, buckets: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    words = Words(texts)
    hashes = words.hashes()
    at, value = words.runs(hashes, size)
    _, other = words.runs(hashes, size, SECOND_MULTIPLIER)
    return words, at, value >> np.uint64(64 - 8 * HASH_BYTES), (other % np.uint64(buckets)).astype(np.uint64)


def _packed(values: np.ndarray) -> bytes:
    """Sorted values byte by byte, highest last; equal leading bytes then compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(HASH_BYTES, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :HASH_BYTES] = planes.T
    return out.reshape(-1).view("<u8").astype(np.uint64)


def _joined(value: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    return value + bucket * np.uint64(0x9E3779B97F4A7C15)


def remove_repeats(docs: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word covered by a window of ``window`` consecutive words
    that also starts earlier: in a smaller id, or earlier in the same text.

    Blocks of documents send the Rabin-Karp hashes of all their windows, each
    once, to buckets. A bucket counts in which blocks a window occurs and
    tells all but the first of them. Each block then merges what it was told,
    and what repeats within itself, into removal intervals. A passage in every
    document costs one hash per block, so no task grows with it.

    Returns ``key``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by single spaces. Null texts have no words. Rows that share
    an id count as separate documents in the order of their texts; those
    without an id come first.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    block, buckets = id_blocks(docs, "id", "text")
    blocks = docs.withColumn("block", block)

    def sent(table: pa.Table) -> pa.Table:
        _, _, value, bucket = _windows(table["text"].combine_chunks(), window, buckets)
        order = np.lexsort((value, bucket))
        value, bucket = value[order], bucket[order]
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (bucket[1:] != bucket[:-1])
        value, bucket = value[new], bucket[new]
        names, first = np.unique(bucket, return_index=True)
        parts = np.split(value, first[1:]) if len(first) else []
        return pa.table({
            "bucket": pa.array(names.astype(np.int32)),
            "block": pa.array(np.full(len(names), table["block"][0].as_py(), np.int32)),
            "hashes": pa.array([_packed(p) for p in parts], pa.binary()),
        })

    def counted(table: pa.Table) -> pa.Table:
        order = np.argsort(table["block"].to_numpy(), kind="stable")
        packets = table["hashes"].take(pa.array(order)).to_pylist()
        names = table["block"].to_numpy()[order]
        values = [_unpacked(p) for p in packets]
        owner = np.repeat(np.arange(len(values)), [len(v) for v in values])
        values = np.concatenate(values)
        by_hash = np.argsort(values, kind="stable")
        again = np.zeros(len(values), bool)
        again[by_hash[1:]] = values[by_hash[1:]] == values[by_hash[:-1]]
        told = np.flatnonzero(again)
        owners, first = np.unique(owner[told], return_index=True)
        parts = np.split(values[told], first[1:]) if len(first) else []
        return pa.table({
            "block": pa.array(names[owners].astype(np.int32)),
            "bucket": pa.array(np.full(len(owners), table["bucket"][0].as_py(), np.int32)),
            "hashes": pa.array([_packed(p) for p in parts], pa.binary()),
        })

    def cut(table: pa.Table, told: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("text", "ascending")], null_placement="at_start") if table.num_rows else table
        texts = table["text"].combine_chunks()
        words, at, value, bucket = _windows(texts, window, buckets)
        keys = _joined(value, bucket)
        earlier = np.sort(np.concatenate([np.zeros(0, np.uint64), *(
            _joined(_unpacked(h), np.array([b], np.uint64)) for b, h in zip(told["bucket"].to_pylist(), told["hashes"].to_pylist())
        )]))
        repeated = np.ones(len(keys), bool)
        repeated[np.unique(keys, return_index=True)[1]] = False
        if len(earlier):
            near = np.minimum(np.searchsorted(earlier, keys), len(earlier) - 1)
            repeated |= earlier[near] == keys
        gone = covered(at[repeated], window, len(words.starts))
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        kept = []
        for i, value in enumerate(texts.to_pylist()):
            own = (value or "").encode().split()
            a, b = words.first[i], words.first[i + 1]
            kept.append(b" ".join(compress(own, ~gone[a:b]) if removed[i] else own).decode())
        return pa.table({
            "id": table["id"],
            "n_words": pa.array(np.diff(words.first).astype(np.int64)),
            "n_removed": pa.array(removed.astype(np.int64)),
            "kept": pa.array(kept, pa.string()),
        })

    kind = docs.schema["id"].dataType.simpleString()
    packets = blocks.groupBy("block").applyInArrow(sent, "bucket int, block int, hashes binary")
    repeats = packets.groupBy("bucket").applyInArrow(counted, "block int, bucket int, hashes binary")
    out = blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(
        cut, f"id {kind}, n_words long, n_removed long, kept string")
    return out.withColumnRenamed("id", key)
