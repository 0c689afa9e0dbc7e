"""Session set-up and the shared folder that jobs write their outputs to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app: str = "outreach",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session configured for these jobs.

    Session time zone is UTC: notices and event feeds carry UTC instants and
    the ledger stores UTC wall-clock times. AQE stays on so joins and
    aggregations re-plan at run time (skew splitting, partition coalescing).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = "16g"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster sets it to storage every executor can reach. Only when it is
    unset (a local run or a test) do we make a fresh local folder and set it.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="outreach-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of job ``name``."""
    return os.path.join(checkpoint_root(spark), name, uuid.uuid4().hex)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to a new folder under the shared
    checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan a single
    time, and later readers get column pruning and filter pushdown. The folder
    survives executor loss because it lives on shared storage.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
