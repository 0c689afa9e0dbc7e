"""Runnable streaming jobs over a folder of tables.

Each job streams one feed table from ``folder`` (every Parquet file of the
table, in arrival order when the files are split by arrival), keeps its
progress under ``out_root`` and returns the current result table. Calling a
job again with the same ``out_root`` resumes from the saved progress: files
already processed are skipped and replayed batches overwrite only their own
output, so a stop at any point followed by a restart gives the same result.
``feed_folder``, when given, holds the feed table instead of ``folder``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from outreach.operators.events import apply_opt_outs, with_first_response
from outreach.schemas import DELIVERY_EVENTS, OPTOUT_EVENTS, SURVEY_ANSWERS
from outreach.session import work_dir
from outreach.sources.tables import Tables
from outreach.streaming import feeds


def _run(updates: DataFrame, sink: feeds.BatchDeltaSink, out_root: str, name: str) -> None:
    q = feeds.start(updates, sink, os.path.join(out_root, "progress", name))
    q.awaitTermination()


def stream_opt_outs(spark: SparkSession, folder: str, out_root: str | None = None,
                    max_files: int | None = None, feed_folder: str | None = None) -> DataFrame:
    """Apply the opt-out feed as a stream; returns patients with OptOut as
    the latest event per patient decides."""
    out_root = out_root or work_dir(spark, "stream_opt_outs")
    t = Tables(spark, folder)
    events = feeds.table_stream(spark, feed_folder or folder, "optout_events", OPTOUT_EVENTS, max_files)
    sink = feeds.BatchDeltaSink(os.path.join(out_root, "state"), ("PatientID",))
    _run(feeds.opt_out_updates(events), sink, out_root, "opt_outs")
    return apply_opt_outs(t.patients, sink.current(spark, feeds.OPT_STATE_SCHEMA))


def stream_delivery_outcomes(spark: SparkSession, folder: str, out_root: str | None = None,
                             max_files: int | None = None, feed_folder: str | None = None) -> DataFrame:
    """Each message's delivery state, maintained from the delivery event stream."""
    out_root = out_root or work_dir(spark, "stream_delivery_outcomes")
    t = Tables(spark, folder)
    events = feeds.table_stream(spark, feed_folder or folder, "delivery_events", DELIVERY_EVENTS, max_files)
    sink = feeds.BatchDeltaSink(os.path.join(out_root, "state"), ("MessageID",))
    _run(feeds.delivery_updates(events, t.messages), sink, out_root, "delivery")
    return sink.current(spark, feeds.DELIVERY_STATE_SCHEMA)


def stream_responses(spark: SparkSession, folder: str, out_root: str | None = None,
                     max_files: int | None = None, feed_folder: str | None = None) -> DataFrame:
    """Survey answers loaded as they stream in: one answer per visit and
    question. The visits with their first response time are kept beside it
    (see :func:`streamed_visits`)."""
    out_root = out_root or work_dir(spark, "stream_responses")
    t = Tables(spark, folder)
    answers = feeds.table_stream(spark, feed_folder or folder, "survey_answers", SURVEY_ANSWERS, max_files)
    responses = feeds.BatchDeltaSink(os.path.join(out_root, "responses"), ("VisitID", "QuestionID"))
    first = feeds.BatchDeltaSink(os.path.join(out_root, "first_response"), ("VisitID",))
    _run(feeds.response_updates(answers, t.visits), responses, out_root, "responses")
    answers = feeds.table_stream(spark, feed_folder or folder, "survey_answers", SURVEY_ANSWERS, max_files)
    _run(feeds.first_response_updates(answers, t.visits), first, out_root, "first_response")
    return responses.current(spark, feeds.RESPONSE_SCHEMA)


def streamed_visits(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Visits with Responded set from a :func:`stream_responses` run."""
    first = feeds.BatchDeltaSink(os.path.join(out_root, "first_response"), ("VisitID",))
    current = first.current(spark, feeds.FIRST_RESPONSE_SCHEMA).withColumnRenamed("first_dtg", "_first")
    return with_first_response(Tables(spark, folder).visits, current)


def stream_send_windows(spark: SparkSession, folder: str, out_root: str | None = None,
                        max_files: int | None = None, feed_folder: str | None = None) -> DataFrame:
    """Delivery events per status in hourly event-time windows, from the stream."""
    out_root = out_root or work_dir(spark, "stream_send_windows")
    events = feeds.table_stream(spark, feed_folder or folder, "delivery_events", DELIVERY_EVENTS, max_files)
    sink = feeds.BatchDeltaSink(os.path.join(out_root, "state"), ("window_start", "status", "MessageID"))
    _run(feeds.send_window_updates(events), sink, out_root, "windows")
    return feeds.send_windows(sink.current(spark, feeds.WINDOW_SCHEMA))
