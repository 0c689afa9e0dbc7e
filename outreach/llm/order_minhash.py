"""Order MinHash fingerprints, which follow the edit distance of texts.

A plain MinHash sees a text as a set. Here each part of the fingerprint keeps
two minimal word k-mers in the order in which they stand in the text, and
repeated k-mers are told apart by their occurrence number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions.joins import bounded_broadcast
from outreach.llm.words import id_blocks

PARTS = 64
WORDS = r"[\\x20\\x09-\\x0D]+"


def with_next(docs: DataFrame, key: str = "doc_id", text: str = "text", block_bytes: int = 2_000_000) -> DataFrame:
    """Number all rows in descending order of ``key`` within blocks.

    Returns ``block``, ``n``, ``id``, ``text``, ``next_text`` and ``extra``.
    The first row of each block also ends the block before it, marked
    ``extra``, and the very first ends the last, so every other row finds its
    successor in its own block. Texts are shuffled once. Null keys come last;
    rows that share a key follow the order of their texts within a block.
    """
    block, count = id_blocks(docs, key, text, block_bytes)
    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"), block.alias("block"))
    heads = rows.groupBy("block").agg(F.max("id").alias("head"))
    by_block = Window.orderBy(F.desc("block"))  # one small row for each block
    heads = heads.select(F.col("block").alias("of"), "head", F.lag("block").over(by_block).alias("before"), F.min("block").over(Window.partitionBy()).alias("last"))
    heads = heads.select("of", "head", F.coalesce("before", "last").alias("also"))
    dealt = rows.join(bounded_broadcast(heads), (F.col("block") == F.col("of")) & F.col("id").eqNullSafe(F.col("head")), "left").selectExpr(
        "id", "text", "inline(if(also IS NULL, array(struct(block, false AS extra)),"
        " array(struct(block, false AS extra), struct(also AS block, true AS extra))))")
    order = Window.partitionBy("block").orderBy("extra", F.desc_nulls_last("id"), "text")
    return dealt.repartition(count, "block").select(
        "block", F.row_number().over(order).alias("n"), "id", "text", F.lead("text").over(order).alias("next_text"), "extra")


def signatures(texts: DataFrame, keys: list[str], k: int = 3) -> DataFrame:
    """``fingerprint``, an array of ``PARTS`` numbers, for each row of
    ``keys`` and ``text``. A part without any k-mer is null. Texts of fewer
    than ``k`` words, empty ones included, are one k-mer."""
    members = ", ".join(f"get(words, i + {j})" for j in range(k))
    grams = texts.select(*keys, F.expr(f"split(text, '{WORDS}')").alias("words")).selectExpr(
        *keys, f"posexplode(transform(sequence(0, greatest(size(words) - {k}, 0)), i -> xxhash64({members}))) AS (at, gram)")
    earlier = Window.partitionBy(*keys, "gram").orderBy("at")
    numbered = grams.select(*keys, "at", F.xxhash64("gram", F.row_number().over(earlier)).alias("hash"))
    least = numbered.groupBy(*keys, F.expr(f"cast(pmod(hash, {2 * PARTS}) AS int)").alias("half")).agg(
        F.min("hash").alias("hash"), F.min_by("at", "hash").alias("at"))
    pairs = least.groupBy(*keys, F.expr("half div 2").alias("part")).agg(
        F.min_by("hash", "at").alias("first"), F.max_by("hash", "at").alias("second"))
    found = pairs.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(
        F.col("part").cast("int").alias("part"), F.expr("shiftrightunsigned(xxhash64(first, second), 32)").alias("value")))).alias("found"))
    return found.select(*keys, F.expr(f"transform(sequence(0, {PARTS - 1}), i -> found[i])").alias("fingerprint"))


def likeness(a: str, b: str) -> str:
    """SQL for the share of equal parts among those that either text has."""
    return (f"aggregate(zip_with({a}, {b}, (x, y) -> int(coalesce(x = y, false))), 0, (n, x) -> n + x)"
            f" / greatest(1, size(array_compact(zip_with({a}, {b}, (x, y) -> coalesce(x, y)))))")


def compare_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edit of it: the second half of its
    characters gives way to the beginning of the next text, in descending
    order of ``key``; after the last comes the first.

    Returns ``key``, ``n_chars``, ``edited_sha256``, both fingerprints in hex
    (a part without k-mers is eight dashes), and ``near_edited`` and
    ``near_next``, the likeness to the edited and to the next text. Null
    texts count as empty; two empty texts are alike.
    """
    rows = with_next(docs, key, text).selectExpr(
        "block", "n", "id", "extra", "text", "char_length(text) AS n_chars",
        "concat(left(text, char_length(text) - char_length(text) div 2), left(next_text, char_length(text) div 2)) AS edited")
    versions = rows.selectExpr("block", "n", "inline(array(struct(false AS edit, text), struct(true AS edit, edited AS text)))").where("text IS NOT NULL")
    prints = signatures(versions, ["block", "n", "edit"]).groupBy("block", "n").agg(
        F.max_by("fingerprint", ~F.col("edit")).alias("own"), F.max_by("fingerprint", "edit").alias("changed"))
    about = rows.select("block", "n", "id", "extra", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
    order = Window.partitionBy("block").orderBy("n")
    both = about.join(prints, ["block", "n"]).withColumn("following", F.lead("own").over(order)).where("NOT extra")
    shown = "array_join(transform({0}, x -> coalesce(lower(lpad(hex(x), 8, '0')), '--------')), '') AS {1}"
    return both.selectExpr(
        f"id AS `{key}`", "cast(n_chars AS long) AS n_chars", "edited_sha256", shown.format("own", "fingerprint"),
        shown.format("changed", "edited_fingerprint"), f"{likeness('own', 'changed')} AS near_edited", f"{likeness('own', 'following')} AS near_next")
