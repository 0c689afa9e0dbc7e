"""Stored tables, read with their explicit schemas.

A folder holds one Parquet file (or directory) per table, named
``<table>.parquet``. Reading through :class:`Tables` keeps every job's scan
typed by the schema in :mod:`outreach.schemas`, so column pruning and filter
pushdown reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from outreach.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).visits``.

    Individual tables can be replaced (``tables.replace(messages=df)``) to run
    a job against state that another job produced, without touching storage.
    """

    def __init__(self, spark: SparkSession, folder: str, **overrides: DataFrame):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = dict(overrides)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._cache)
        merged.update(frames)
        return Tables(self.spark, self.folder, **merged)
