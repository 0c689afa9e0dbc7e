"""Event feeds as Structured Streaming queries.

Each feed keeps its per-key state in Spark's checkpointed state store (a
streaming ``groupBy().agg()`` in update mode, with ``dropDuplicates`` on the
event id where repeats must not count twice). No watermark is set: a late
event must still win when it is newer by event time, so no key may be
forgotten. The folds are "latest wins" (``max`` over an ordering struct) and
counts of distinct events, so arrival order never changes the result.

Updated keys leave each micro-batch through :class:`BatchDeltaSink`. The current
table is the newest row per key, read from the last snapshot and the batches
after it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from outreach.operators.events import DELIVERY_STATES, OPT_ACTIONS, ANSWER_ORDER, _lookup
from outreach.sources.runs import RunLog


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class BatchDeltaSink:
    """Keeps the rows that each micro-batch changed, and after every
    ``snapshot_every`` batches a snapshot: the newest row per key up to there.

    A batch that is replayed after a failure is skipped if it was complete and
    written anew otherwise.
    """

    root: str
    keys: tuple[str, ...]
    snapshot_every: int = 20

    def _logs(self, spark: SparkSession) -> tuple[RunLog, RunLog]:
        return RunLog(spark, os.path.join(self.root, "batches")), RunLog(spark, os.path.join(self.root, "snapshots"))

    def write(self, df: DataFrame, batch_id: int) -> None:
        batches, snapshots = self._logs(df.sparkSession)
        done = batches.finished()
        if batch_id not in done:
            df.write.mode("overwrite").parquet(batches.path("rows", batch_id))
            batches.finish(batch_id)
            done.append(batch_id)
        last = max(snapshots.finished(), default=-1)
        if sum(run > last for run in done) >= self.snapshot_every:
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
            self.current(df.sparkSession, schema).write.mode("overwrite").parquet(snapshots.path("rows", batch_id))
            snapshots.finish(batch_id)

    def current(self, spark: SparkSession, schema: str) -> DataFrame:
        """The newest row per key over all complete batches."""
        batches, snapshots = self._logs(spark)
        last = max(snapshots.finished(), default=-1)
        later = [run for run in batches.finished() if run > last]
        parts = [log.read("rows", runs, schema) for log, runs in ((snapshots, [last] if last >= 0 else []), (batches, later)) if runs]
        if not parts:
            return spark.createDataFrame([], schema)
        rows = reduce(DataFrame.unionByName, parts)
        values = [c for c in rows.columns if c not in self.keys and c != "run"]
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("run")).alias("_v")).select(*self.keys, "_v.*")


def table_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of one table.

    ``folder`` may hold the table as ``<name>.parquet`` (a file or a folder
    of files). New files that arrive are picked up in later micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = os.path.join(folder, f"{name}.parquet")
    if os.path.isdir(path) or "://" in folder:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def start(updates: DataFrame, sink: BatchDeltaSink, checkpoint: str, available_now: bool = True,
          transform: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Run ``updates`` in update mode into ``sink`` with its progress in
    ``checkpoint``. The state lies in RocksDB, so it may outgrow the memory."""

    def each_batch(df: DataFrame, batch_id: int) -> None:
        sink.write(transform(df) if transform else df, batch_id)

    writer = updates.writeStream.outputMode("update").foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    conf = updates.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        conf.set(key, value)
    try:
        return writer.start()  # the query keeps these settings
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


# ---- opt-outs --------------------------------------------------------------

OPT_STATE_SCHEMA = "PatientID bigint, event_time timestamp, received_at timestamp, event_id bigint, action string"


def opt_out_updates(events: DataFrame) -> DataFrame:
    """Per patient the latest opt-out or opt-in event seen so far."""
    ev = events.where(F.col("action").isin(*OPT_ACTIONS))
    return ev.groupBy("PatientID").agg(
        F.max(F.struct("event_time", "received_at", "event_id", "action")).alias("d")
    ).select("PatientID", "d.event_time", "d.received_at", "d.event_id", "d.action")


# ---- delivery outcomes -----------------------------------------------------

DELIVERY_STATE_SCHEMA = "MessageID bigint, ReasonID int, state_time timestamp, events bigint"


def delivery_updates(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Per message the winning delivery state and its count of distinct events."""
    statuses = [s for s, _, _ in DELIVERY_STATES]
    ev = events.where(F.col("status").isin(statuses)).join(messages.select("MessageID"), "MessageID", "left_semi")
    ev = ev.dropDuplicates(["event_id"])
    ev = ev.withColumn("ReasonID", _lookup("status", 1)).withColumn("rank", _lookup("status", 2))
    return ev.groupBy("MessageID").agg(
        F.max(F.struct("event_time", "rank", "ReasonID")).alias("s"),
        F.count(F.lit(1)).alias("events"),
    ).select("MessageID", F.col("s.ReasonID").alias("ReasonID"), F.col("s.event_time").alias("state_time"), "events")


# ---- responses -------------------------------------------------------------

RESPONSE_SCHEMA = (
    "VisitID string, QuestionID bigint, SurveyID string, DTG timestamp_ntz, Question string, AnswerID bigint, "
    "Answer string, Score int"
)
FIRST_RESPONSE_SCHEMA = "VisitID string, first_dtg timestamp_ntz"


def response_updates(answers: DataFrame, visits: DataFrame) -> DataFrame:
    """Per (visit, question) the winning answer so far, for known visits."""
    known = answers.join(visits.select("VisitID"), "VisitID", "left_semi")
    return known.groupBy("VisitID", "QuestionID").agg(
        F.max(F.struct(*ANSWER_ORDER, "SurveyID", "Question")).alias("a")
    ).select("VisitID", "QuestionID", "a.SurveyID", "a.DTG", "a.Question", "a.AnswerID", "a.Answer", "a.Score")


def first_response_updates(answers: DataFrame, visits: DataFrame) -> DataFrame:
    """Per known visit the earliest answer time so far."""
    known = answers.join(visits.select("VisitID"), "VisitID", "left_semi")
    return known.groupBy("VisitID").agg(F.min("DTG").alias("first_dtg"))


# ---- hourly send windows ---------------------------------------------------

WINDOW_SCHEMA = "window_start timestamp, status string, MessageID bigint, events bigint"


def send_window_updates(events: DataFrame) -> DataFrame:
    """Distinct events per (hour window, status, message) so far. Summing
    over messages gives events; counting them gives distinct messages."""
    ev = events.dropDuplicates(["event_id"])
    w = ev.groupBy(F.window("event_time", "1 hour").alias("w"), "status", "MessageID").agg(
        F.count(F.lit(1)).alias("events")
    )
    return w.select(F.col("w.start").alias("window_start"), "status", "MessageID", "events")


def send_windows(current: DataFrame) -> DataFrame:
    return current.groupBy("window_start", "status").agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("messages")
    )
