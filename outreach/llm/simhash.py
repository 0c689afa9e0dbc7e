"""Near-duplicate groups from SimHash fingerprints and the Hamming balls around them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.llm.words import free_name, pieces
from outreach.session import materialize

SEED = 42
CHUNK = 1 << 16
MAX_SETS = 1_000_000  # sets of 64 row numbers, 16 bytes each, that go to every task


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.concatenate([[0], np.cumsum(lengths)])
    size = min(shingle, len(words))
    ends = (starts[size:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        part = hashes[i : i + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (long) of every row."""
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            values = [fingerprint(x, shingle) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values, pa.int64())], ["id", "fingerprint"])

    return docs.mapInArrow(signed, f"id {docs.schema['id'].dataType.simpleString()}, fingerprint long")


def near_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values at
    ``max_bits`` or fewer differing bits.

    Every value enters the table under each member of its small Hamming ball,
    the whole value with up to half of ``max_bits`` bits flipped, rounded up.
    Two values are close exactly when
    their balls, of half the distance each, meet. A key can't hold more values
    than a ball has members, so large groups of near copies never turn into
    all their pairs; within a key, one member is compared with the others.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must lie between 0 and 4")
    wide, narrow = (max_bits + 1) // 2, max_bits // 2
    masks = [(sum(1 << b for b in bits), n) for n in range(wide + 1) for bits in combinations(range(64), n)]
    probes = sum(n <= narrow for _, n in masks)
    signed = ",".join(str(np.uint64(m).astype(np.int64)) + "L" if m != 1 << 63 else "(-9223372036854775807L - 1L)" for m, _ in masks)
    table = values.selectExpr("fingerprint", f"posexplode(array({signed})) AS (at, mask)").selectExpr(
        "fingerprint ^ mask AS key", "fingerprint", f"at < {probes} AS probe").repartition("key")
    groups = table.groupBy("key").agg(
        F.min(F.when(F.col("probe"), F.col("fingerprint"))).alias("a"), F.collect_list("fingerprint").alias("all"))
    pairs = groups.where("a IS NOT NULL AND size(all) > 1").select("a", F.explode("all").alias("b"))
    return pairs.where(f"a <> b AND bit_count(a ^ b) <= {max_bits}").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for all linked nodes.

    Each round takes the smallest root among a node's neighbours and then that
    root's own root, which halves long chains. Rounds are written to the shared
    checkpoint folder, so a lost executor costs at most one round.
    """
    both = materialize(links.union(links.select("b", "a")), "simhash-links")
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
    roots = materialize(roots, "simhash-roots")
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        step = roots.join(near, roots["node"] == near["a"]).select("node", F.least("root", "near").alias("root"), F.col("root").alias("old"))
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("beyond"))
        new = materialize(
            step.join(jump, step["root"] == jump["via"], "left").select("node", F.least("root", "beyond").alias("root"), "old"),
            "simhash-roots")
        if new.where("root <> old").isEmpty():
            return new.select("node", "root")
        roots = new.select("node", "root")


def _groups(own: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The ``root`` of every distinct ``fingerprint``, and for each root the
    smallest ``id`` among all rows of its group, ``component_id``."""
    values = own.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected(near_links(values.select("fingerprint"), max_bits))
    rooted = values.join(roots, values["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    return rooted, rooted.groupBy("root").agg(F.min("first").alias("component_id"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked at ``max_bits`` or fewer
    differing bits, directly or through others.

    Returns a row per document: ``key``, ``fingerprint`` (long) and
    ``component_id``, the smallest id in its group. Texts without words,
    nulls included, have fingerprint 0. Copies share a fingerprint and enter
    the search once. Rows without an id get the smallest id of their group,
    which is null if no member has one.
    """
    own = materialize(fingerprints(docs, shingle, key, text), "simhash")
    rooted, groups = _groups(own, max_bits)
    named = rooted.join(groups, "root").select(F.col("fingerprint").alias("value"), "component_id")
    return own.join(named, own["fingerprint"] == named["value"]).select(F.col("id").alias(key), "fingerprint", "component_id")


def _with_numbers(rows: DataFrame, number: str, chosen: DataFrame) -> DataFrame:
    """The ``rows`` whose ``number`` is among those of ``chosen``.

    The numbers of 64 neighbours are the bits of one value, so those of many
    millions of rows are small enough to go to every task, and the rows with
    their texts stay where they are. Beyond ``MAX_SETS`` values they are moved.
    """
    block, bits = free_name("_block", rows.columns), free_name("_bits", rows.columns)
    sets = materialize(chosen.groupBy(F.expr(f"`{number}` div 64").alias(block)).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int(`{number}` % 64))")).alias(bits)), "simhash-kept")
    sets = F.broadcast(sets) if sets.count() <= MAX_SETS else sets
    found = rows.withColumn(block, F.expr(f"`{number}` div 64")).join(sets, block)
    return found.where(f"getbit({bits}, int(`{number}` % 64)) = 1").drop(block, bits)


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep exactly one row of each group: the one with the smallest id, and
    among rows that share it the one with the smallest hash of its text. A row
    without an id is kept only if no member of its group has one.

    Rows are numbered in a written table, as ids may be missing or repeated.
    """
    row, ranked = free_name("_row", docs.columns), free_name("_rank", docs.columns)
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "simhash-rows")
    rank = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("id"), F.xxhash64(text).alias("text_key"), F.col(row).alias("row"))
    own = materialize(fingerprints(numbered.withColumn(ranked, rank), shingle, ranked, text), "simhash")
    _, groups = _groups(own, max_bits)
    return _with_numbers(numbered, row, groups.select(F.col("component_id.row").alias(row))).select(*docs.columns)
