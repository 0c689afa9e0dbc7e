"""Join helpers: size-checked broadcast and longest-prefix lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are broadcast; larger ones are left to
# the planner (AQE still converts a join to broadcast when the runtime size is
# small enough).
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows``
    rows; otherwise return it unchanged so Spark plans a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_join(rows: DataFrame, table: DataFrame, key: str, spread_by: str, max_rows: int = BROADCAST_MAX_ROWS,
                parts: int = 32) -> DataFrame:
    """Left join to a table with one row per ``key``, where a single key may
    hold a large share of ``rows``.

    A table of at most ``max_rows`` rows is broadcast, so no row moves. Beyond
    that, the rows of each key are dealt into ``parts`` groups by a hash of
    ``spread_by``, and every group gets its own copy of the table's row.
    """
    if table.limit(max_rows + 1).count() <= max_rows:
        return rows.join(F.broadcast(table), key, "left")
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    return dealt.join(copies, [key, "_part"], "left").drop("_part")


def with_longest_prefix(rows: DataFrame, value_col: str, prefixes: DataFrame, prefix_col: str, payload: str,
                        out_col: str, spread_by: str, max_prefixes: int = 1000) -> DataFrame:
    """Add ``out_col``: ``payload`` of the longest prefix that ``value_col``
    starts with, null when none does.

    A table of at most ``max_prefixes`` rows goes along with every task as one
    sorted list, so no row moves and rows without a value aren't brought
    together. Beyond that, each distinct value is looked up once.
    """
    if prefixes.limit(max_prefixes + 1).count() > max_prefixes:
        found = longest_prefix(rows, value_col, prefixes, prefix_col, [payload])
        return lookup_join(rows, found.select(value_col, F.col(payload).alias(out_col)), value_col, spread_by)
    known = prefixes.where(F.col(prefix_col).isNotNull())
    listed = known.agg(F.sort_array(
        F.collect_list(F.struct(F.length(prefix_col).alias("n"), F.col(prefix_col).alias("prefix"), F.col(payload).alias("v"))),
        asc=False).alias("_prefixes"))
    first = F.get(F.filter("_prefixes", lambda p: F.startswith(F.col(value_col), p["prefix"])), F.lit(0))
    return rows.crossJoin(F.broadcast(listed)).withColumn(out_col, first["v"]).drop("_prefixes")


def longest_prefix(values: DataFrame, value_col: str, prefixes: DataFrame, prefix_col: str,
                   payload: list[str]) -> DataFrame:
    """For each distinct value, the longest prefix from ``prefixes`` that it
    starts with, with that prefix's payload columns (null when none matches).

    Each value is expanded into all its leading substrings and equi-joined to
    the prefix table, so no range or theta join is needed.
    """
    distinct = values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    candidates = distinct.select(
        value_col,
        F.explode(F.sequence(F.lit(1), F.length(value_col))).alias("_len"),
    ).withColumn("_cand", F.substr(F.col(value_col), F.lit(1), F.col("_len")))
    table = bounded_broadcast(prefixes.select(F.col(prefix_col).alias("_cand"), *payload))
    matched = candidates.join(table, "_cand").groupBy(value_col).agg(
        F.max_by(F.struct(F.col("_cand").alias(prefix_col), *payload), F.col("_len")).alias("_best")
    )
    return distinct.join(matched, value_col, "left").select(value_col, "_best.*")
