"""Deterministic dense numbering without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_ids(keys: DataFrame, key_col: str, base: int, id_col: str = "new_id", buckets: int = 64) -> DataFrame:
    """Number the distinct values of ``key_col`` as base+1 .. base+n.

    A global ``row_number`` would sort every key in one task. Instead keys are
    hashed into ``buckets`` buckets, numbered by sort order within each bucket,
    and each bucket is offset by the sizes of the buckets before it. The
    offsets table has one row per bucket, so broadcasting it is bounded. The
    result depends only on the keys, never on partitioning.
    """
    distinct = keys.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    return with_dense_ids(distinct, key_col, base, id_col, buckets)


def with_dense_ids(rows: DataFrame, key: str | Column, base: int, id_col: str, buckets: int = 64) -> DataFrame:
    """Add the ids of :func:`dense_ids` to rows whose ``key`` is unique and
    never null, moving each row once. A key built from other columns stays
    behind and is built anew. ``rows`` is read twice."""
    key = F.col(key) if isinstance(key, str) else key
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).alias("_bucket")
    sizes = rows.select(bucket).groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    dealt = rows.select("*", bucket).repartition("_bucket").withColumn("_key", key)
    return (
        dealt.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy("_key")))
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (F.lit(base) + F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_offset", "_rn", "_key")
    )


def max_or_zero(df: DataFrame, c: str | Column) -> int:
    """The largest value of a numeric column, 0 for an empty table. One scalar
    comes back to the driver."""
    value = df.agg(F.max(c)).first()[0]
    return int(value) if value is not None else 0
