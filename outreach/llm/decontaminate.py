"""Find benchmark passages in documents by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.joins import bounded_broadcast
from outreach.llm.words import NOT_ALPHANUMERIC, Words, covered, free_name, pieces

GRAM = 5


def _words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = Words(texts, NOT_ALPHANUMERIC, fold_case=True)
    return words, words.hashes()


def winnowed(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Which text, and hash, of the smallest ``GRAM``-word hash in every run of
    ``window`` words. Equal runs have equal minima, so texts that share a run
    of ``window`` words share a fingerprint."""
    at, grams = words.runs(hashes, min(GRAM, window))
    width = window - min(GRAM, window) + 1
    if len(at) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = np.lib.stride_tricks.sliding_window_view(grams, width).min(1)
    text = words.text_of[at]
    inside = text[: len(least)] == text[width - 1 :]
    text, least = text[: len(least)][inside], least[inside]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    return text[new], least[new]


def _fingerprints(table: DataFrame, lengths: list[int], window: int, of_items: bool) -> DataFrame:
    """``id``, ``size`` and ``hash``. A short item is one window of its own
    length; documents get fingerprints for every length that items have."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words, hashes = _words(batch.column("text"))
            for size in lengths:
                text, value = winnowed(words, hashes, size)
                if of_items:
                    own = np.minimum(np.diff(words.first), window)[text] == size
                    text, value = text[own], value[own]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(text)), pa.array(np.full(len(text), size, np.int32)), pa.array(value.view(np.int64))],
                    ["id", "size", "hash"])

    kind = table.schema["id"].dataType.simpleString()
    return table.mapInArrow(listed, f"id {kind}, size int, hash long")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", prefix: str = "") -> DataFrame:
    """Find every run of ``window`` words that a document shares with an item.

    Words are runs of ASCII letters, digits and non-ASCII characters, without
    ASCII case. An item with fewer words is one window; one without words, or
    with a null text or id, is never found.

    Fingerprints of both sides are joined, which names the few items that may
    occur in a document. The document's own words then extend each hit to the
    whole shared spans. The item side is broadcast only if a count shows that
    it is small. Documents are told apart by a hash of id and text, so those
    without an id, or with the same one, are searched like all others.

    Returns the columns of ``docs`` plus ``n_words``, ``n_hit`` (words inside
    shared runs), ``items`` (sorted ids, as strings, of the items found) and
    ``clean_text`` (the text without shared spans; unchanged if there is none). ``prefix`` keeps these names apart from
    columns that ``docs`` has.
    """
    added = [prefix + name for name in ("n_words", "n_hit", "items", "clean_text")]
    own_key = F.xxhash64(key, text)
    docs_ = docs.select(own_key.alias("id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_key).alias("id"), F.col(item_text).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            counts = np.diff(Words(batch.column("text"), NOT_ALPHANUMERIC).first)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.minimum(counts, window)).astype(np.int32))], ["size"])

    lengths = sorted(r.size for r in items.mapInArrow(sizes, "size int").distinct().collect() if r.size)
    prints = _fingerprints(items, lengths, window, True).distinct().withColumnRenamed("id", "item")
    found = _fingerprints(docs_, lengths, window, False).join(bounded_broadcast(prints), ["size", "hash"]).select("id", "item").distinct()
    named = found.join(bounded_broadcast(items.withColumnRenamed("id", "item")), "item")
    near = named.groupBy("id").agg(F.collect_list(F.struct(F.col("item").cast("string").alias("item"), "text")).alias("near"))

    near_id, near_items = free_name("_near_id", docs.columns), free_name("_near", docs.columns)
    near = near.select(F.col("id").alias(near_id), F.col("near").alias(near_items))
    joined = docs.join(near, own_key == near[near_id], "left").drop(near_id)
    names = docs.columns

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            texts = batch.column(text)
            words, hashes = _words(texts)
            hits, found, clean = np.zeros(words.count, np.int64), [[] for _ in range(words.count)], texts.to_pylist()
            for i, near in enumerate(batch.column(near_items).to_pylist()):
                if not near:
                    continue
                a, b = int(words.first[i]), int(words.first[i + 1])
                own, hit = hashes[a:b], np.zeros(b - a, bool)
                ids = set()
                items, values = _words(pa.array([x["text"] for x in near], pa.string()))
                for j, item in enumerate(near):
                    value = values[items.first[j] : items.first[j + 1]]
                    size = min(window, len(value))
                    if size > len(own):
                        continue
                    runs = np.lib.stride_tricks.sliding_window_view(own, size)
                    first = np.flatnonzero(np.isin(own[: len(runs)], value))
                    wanted = {x.tobytes() for x in np.lib.stride_tricks.sliding_window_view(value, size)}
                    starts = np.array([s for s in first.tolist() if runs[s].tobytes() in wanted], np.int64)
                    if len(starts):
                        hit |= covered(starts, size, len(own))
                        ids.add(item["item"])
                if ids:
                    hits[i], found[i] = hit.sum(), sorted(ids)
                    clean[i] = _without(words, i, hit)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(np.diff(words.first).astype(np.int64)), pa.array(hits),
                 pa.array(found, pa.list_(pa.string())), pa.array(clean, pa.string())], [*names, *added])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(extended, f"{fields}, " + ", ".join(f"`{name}` {kind}" for name, kind in zip(added, ("long", "long", "array<string>", "string"))))


def _without(words: Words, i: int, hit: np.ndarray) -> str:
    """Text ``i`` with each span of hit words, and what lies between them, cut out."""
    a, start, end = int(words.first[i]), int(words.text_starts[i]), int(words.text_starts[i + 1]) - 1
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    out, at = [], start
    for first, last in edges.reshape(-1, 2).tolist():
        out.append(words.buffer[at : words.starts[a + first]].tobytes())
        at = int(words.ends[a + last - 1])
    out.append(words.buffer[at:end].tobytes())
    return b"".join(out).decode()
