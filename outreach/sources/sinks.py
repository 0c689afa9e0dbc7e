"""Writers. Outputs always go to a new location; a job never overwrites a
path that its own plan is reading."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists",
              together: bool = False) -> str:
    """Write UTF-8 CSV with a header, quotes escaped by doubling and spaces
    kept as they are. Column names with dots are written as they are.

    With ``partition_by``, the rows of a folder are first brought together, so
    that it gets few files; a large folder is still written by several tasks.
    ``together`` says that they already are."""
    if partition_by and not together:
        df = df.hint("rebalance", *partition_by)
    writer = (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path
