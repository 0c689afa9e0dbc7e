"""Intake as a stream of storage notices.

Each micro-batch of notices runs the batch intake (:func:`run_intake`) over
the files first notified in it, against the stored tables plus everything
earlier micro-batches loaded, skipping files and request ids they already
took. Within a micro-batch files are taken in order of arrival time, then
name, exactly as the batch run orders them, so the stream ends with the same
ledger rows and entities as one batch run over the same files.

A micro-batch is one run of a :class:`~outreach.sources.runs.RunLog`: it counts
once all its outputs are complete. After a stop, Spark's checkpoint under
``<out_root>/progress`` hands out the same notices again, and the batch is
written anew, or skipped if it was complete. The campaign hand-off is written
after the ledger rows and segments.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from outreach.plans.intake import LEDGER_COLUMNS, IntakeOptions
from outreach.plans.intake_run import append_run
from outreach.schemas import FILE_NOTICES, MESSAGES
from outreach.session import work_dir
from outreach.sources.runs import RunLog
from outreach.sources.tables import Tables
from outreach.streaming.feeds import table_stream


def stream_intake(spark: SparkSession, folder: str | Tables, out_root: str | None = None, max_files: int | None = None,
                  options: IntakeOptions | None = None, feed_folder: str | None = None) -> DataFrame:
    """Process intake files as their notices arrive; returns every ledger row
    the stream has written so far (a restart with the same ``out_root``
    resumes). ``feed_folder``, when given, holds the notices instead of ``folder``,
    which may then also be a set of tables."""
    out_root = out_root or work_dir(spark, "stream_intake")
    base = folder if isinstance(folder, Tables) else Tables(spark, folder)
    log = RunLog(spark, os.path.join(out_root, "runs"))
    notices = table_stream(spark, feed_folder or folder, "file_notices", FILE_NOTICES, max_files)

    def each_batch(df: DataFrame, batch_id: int) -> None:
        append_run(base, log, batch_id, df, options)

    query = (
        notices.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", os.path.join(out_root, "progress"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    done = log.finished()
    ledger = log.read("messages", done) if done else spark.createDataFrame([], MESSAGES)
    return ledger.select(*LEDGER_COLUMNS)
