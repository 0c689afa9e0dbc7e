"""Ranked search for a set of items by dense blocks of term weights.

A document scores for an item what its terms weigh together. Tasks hold the
items as a matrix (terms by items) and multiply it with tiles of documents
(documents by terms). All factors are whole numbers and no partial sum reaches
2**53, so floating-point products are exact and equal scores stay equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outreach.llm.words import NOT_ALPHANUMERIC, Words, pieces

BEST_IMPACT = 1_000_000  # what a term's impact stays below, however often it occurs
EXACT = 1 << 53
TILE_DOCUMENTS, TILE_TERMS = 512, 4096
BLOCK_ITEMS, BLOCK_CHARACTERS = 512, 2_000_000  # items searched for in one pass over the documents
LENGTH_SHARE = 75  # percent of the length correction that depends on the document

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_INSIDE = np.ones(256, bool)
_INSIDE[list(NOT_ALPHANUMERIC)] = False


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms in order, A to Z in lower case, and the number of each one's text."""
    words = Words(texts, NOT_ALPHANUMERIC)
    letters = _LOWER[words.buffer[_INSIDE[words.buffer]]]
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int64)
    found = pa.Array.from_buffers(pa.large_string(), len(words.starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return found, words.text_of


@dataclass
class Items:
    """A block of items: their distinct terms, and how often each item has each."""

    vocabulary: pa.Array
    first: np.ndarray  # place of a term's first entry in the next two, and the end
    item: np.ndarray
    times: np.ndarray
    count: int

    @classmethod
    def of(cls, texts: list[str | None]) -> Items:
        found, item = terms(pa.array(texts, pa.string()))
        coded = found.dictionary_encode()
        cell, times = np.unique(coded.indices.to_numpy().astype(np.int64) * len(texts) + item, return_counts=True)
        first = np.searchsorted(cell, np.arange(len(coded.dictionary) + 1) * len(texts))
        return cls(coded.dictionary, first, cell % len(texts), times, len(texts))

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms of each text, and text, term and count of all terms of the vocabulary."""
        found, text = terms(texts)
        term = pc.fill_null(pc.index_in(found, value_set=self.vocabulary), -1).to_numpy()
        hit, width = term >= 0, max(1, len(self.vocabulary))
        cell, times = np.unique(text[hit] * width + term[hit], return_counts=True)
        return np.bincount(text, minlength=len(texts)), cell // width, cell % width, times

    def weighted(self, some: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Rows for some terms, one column an item: count times weight."""
        sizes = self.first[some + 1] - self.first[some]
        row = np.repeat(np.arange(len(some)), sizes)
        at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(self.first[some], sizes)
        out = np.zeros((len(some), self.count), np.int64)
        out[row, self.item[at]] = self.times[at] * weights[some[row]]
        return out


def _product(impacts: np.ndarray, weighted: np.ndarray) -> np.ndarray:
    """An exact product: by BLAS unless a sum could reach 2**53."""
    if int(weighted.sum(0).max(initial=0)) * BEST_IMPACT < EXACT:
        return (impacts.astype(np.float64) @ weighted.astype(np.float64)).astype(np.int64)
    return impacts @ weighted


def _scores(items: Items, weights: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, documents: int) -> np.ndarray:
    """Scores of a tile of documents (rows) for all items (columns)."""
    out = np.zeros((documents, items.count), np.int64)
    present, place = np.unique(term, return_inverse=True)
    for start in range(0, len(present), TILE_TERMS):
        some = present[start : start + TILE_TERMS]
        own = (place >= start) & (place < start + len(some))
        impacts = np.zeros((documents, len(some)), np.int64)
        impacts[doc[own], place[own] - start] = impact[own]
        out += _product(impacts, items.weighted(some, weights))
    return out


def _best(rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of each item, equal scores by ascending document."""
    rows = rows.sort_by([("item", "ascending"), ("score", "descending"), ("doc", "ascending")])
    item = rows["item"].to_numpy()
    return rows.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < k))


def _statistics(docs: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and documents with each item term."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        total = np.zeros(len(block.vocabulary) + 2, np.int64)
        for batch in pieces(batches):
            sizes, _, term, _ = block.occurrences(batch.column("text"))
            total[:-2] += np.bincount(term, minlength=len(block.vocabulary))
            total[-2:] += np.count_nonzero(sizes), sizes.sum()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["place", "count"])

    total = np.zeros(len(items.vocabulary) + 2, np.int64)
    for place, count in docs.select("text").mapInArrow(counted, "place long, count long").groupBy("place").agg(F.sum("count")).collect():
        total[place] = count
    return int(total[-2]), int(total[-1]), total[:-2]


def _search_block(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """``item`` (its number in the block), ``doc`` and ``score`` of the best documents."""
    count, length, holding = _statistics(docs, items)
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((items, weights))
    id_type = docs.schema["id"].dataType.simpleString()

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, weights = shared.value
        best, least = None, np.ones(block.count, np.int64)
        for batch in pieces(batches):
            sizes, doc, term, times = block.occurrences(batch.column("text"))
            norm = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * count // max(1, length) for n in sizes.tolist()], np.int64)
            impact = 1_000_000_000 * times // (1000 * times + 8 * norm[doc])
            for start in range(0, len(batch), TILE_DOCUMENTS):
                some = slice(*np.searchsorted(doc, [start, start + TILE_DOCUMENTS]))
                ids = batch.column("id")[start : start + TILE_DOCUMENTS]
                scores = _scores(block, weights, doc[some] - start, term[some], impact[some], len(ids))
                row, item = np.nonzero(scores >= least)
                if not len(row):
                    continue
                rows = pa.table({"item": pa.array(item), "doc": ids.take(pa.array(row)), "score": pa.array(scores[row, item])})
                best = _best(rows if best is None else pa.concat_tables([best, rows]), k)
                at, full = np.unique(best["item"].to_numpy(), return_counts=True)
                last = np.cumsum(full) - 1
                least[at[full == k]] = best["score"].to_numpy()[last[full == k]]
        if best is not None:
            yield from best.combine_chunks().to_batches()

    found = docs.mapInArrow(searched, f"item long, doc {id_type}, score long").withColumn("part", F.spark_partition_id() % 64)
    order = [F.col("score").desc(), F.col("doc").asc_nulls_last()]
    for group in (["item", "part"], ["item"]):  # in two steps, as each task sends k documents for an item
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
    return found.drop("part")


def _blocks(items: DataFrame) -> Iterator[list]:
    """The items in blocks of bounded number and length. A longer item makes
    a block of its own."""
    block, size = [], 0
    for row in items.toLocalIterator():
        length = len(row["text"] or "")
        if block and (len(block) == BLOCK_ITEMS or size + length > BLOCK_CHARACTERS):
            yield block
            block, size = [], 0
        block.append(row)
        size += length
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item, with ``rank`` from
    1 and ``score``; equal scores go by ascending ``key``, null keys last.

    Terms are runs of letters and digits. Rare terms, frequent ones within a
    document and short documents count more. Null texts have no terms. Documents
    with score 0 are left out, so an item without known terms has no rows. Items
    that share an id are ranked each by itself. The documents are read twice for
    every ``BLOCK_ITEMS`` items.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    items = items.select(F.col(item_key).alias("id"), F.col(text).alias("text"))
    out = None
    for block in _blocks(items):
        names = spark.createDataFrame([(i, row["id"]) for i, row in enumerate(block)], f"item long, id {items.schema['id'].dataType.simpleString()}")
        found = _search_block(docs, Items.of([row["text"] for row in block]), k).join(F.broadcast(names), "item")
        found = found.select(F.col("id").alias(item_key), "rank", F.col("doc").alias(key), "score")
        out = found if out is None else out.unionByName(found)
    if out is None:
        kinds = {c: t for c, t in [(item_key, items.schema["id"].dataType), (key, docs.schema["id"].dataType)]}
        return spark.createDataFrame([], f"`{item_key}` {kinds[item_key].simpleString()}, rank int, `{key}` {kinds[key].simpleString()}, score long")
    return out
