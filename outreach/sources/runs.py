"""Tables that grow run by run.

    <root>/<output>/run=<n>/   rows that run n wrote to one output
    <root>/done/run=<n>/       written last, when all its outputs are complete

Readers take finished runs only, so they never see half a run. A run that was
stopped writes its folders anew; finished runs are never written again.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class RunLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def path(self, output: str, run: int) -> str:
        return os.path.join(self.root, output, f"run={run}")

    def finish(self, run: int) -> None:
        """Make the run's outputs visible to readers."""
        self.spark.range(1).coalesce(1).write.mode("overwrite").parquet(self.path("done", run))

    def finished(self) -> list[int]:
        """The numbers of all finished runs, in order."""
        try:
            done = self.spark.read.schema("id long, run long").parquet(os.path.join(self.root, "done"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(row["run"] for row in done.select("run").distinct().collect())

    def read(self, output: str, runs: Sequence[int], schema: str | None = None) -> DataFrame:
        """Rows of these runs, at least one, with the number of each in column
        ``run``. Only the folders of these runs are listed and read."""
        reader = self.spark.read.option("basePath", os.path.join(self.root, output))
        if schema:
            reader = reader.schema(f"{schema}, run long")
        return reader.parquet(*(self.path(output, run) for run in runs))
