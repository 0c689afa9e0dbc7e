"""Streams that are stopped and restarted. All rows are made up for the test."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from outreach.streaming import feeds
from outreach.streaming.intake_stream import stream_intake
from tests.golden import AS_OF, BUCKET, KEY, ROWS, golden_tables, intake_frame, request_id, visit

LATER_KEY = "input/later-batch.csv"
LATER_ROWS = [visit(1), visit(10), visit(2, Age="40"), visit(11, LocationName="test  bus"), visit(9, PatientName=None)]
OUTPUTS = ["quarantine", "kept", "superseded", "files", "patients", "locations", "visits", "messages", "error", "dispositions",
           "recipients", "segment", "campaigns"]


@pytest.fixture(scope="module")
def two_files(spark):
    """Tables with two intake files; the later one repeats a request of the first."""
    tables = golden_tables(spark)
    record = lambda key, minute: f"named_struct('eventTime', '{AS_OF.replace(':30:', f':{minute}:')}', 'eventName', 'ObjectCreated:Put', 's3', " \
        f"named_struct('bucket', named_struct('name', '{BUCKET}'), 'object', named_struct('key', '{key}', 'size', 1L)))"
    notices = spark.sql(" UNION ALL ".join(
        f"SELECT {i}L AS notice_id, timestamp'2022-03-20 09:0{i}:00' AS received_at, array({record(key, 30 + i)}) AS Records"
        for i, key in enumerate((KEY, LATER_KEY))))
    rows = intake_frame(spark, ROWS).unionByName(intake_frame(spark, LATER_ROWS, f"{BUCKET}/{LATER_KEY}"))
    return tables.replace(file_notices=notices, intake_rows=rows)


def ledger_rows(ledger):
    return sorted(tuple(r) for r in ledger.select("VisitID", "TypeID", "ReasonID", "Address", "SurveyLink", "Updated").fillna("").collect())


def test_the_newest_rows_come_from_one_snapshot_and_later_batches(spark):
    sink = feeds.BatchDeltaSink(tempfile.mkdtemp(prefix="sink-"), ("k",), snapshot_every=3)
    schema, newest = "k int, v string", {}
    assert sink.current(spark, schema).count() == 0
    for batch in range(8):
        rows = {k: f"{k} in {batch}" for k in (batch, batch % 3, 100)}
        newest |= rows
        sink.write(spark.createDataFrame(list(rows.items()), schema), batch)
        sink.write(spark.createDataFrame([(100, "replayed")], schema), batch)  # complete, so skipped
        assert dict(map(tuple, sink.current(spark, schema).collect())) == newest
    folders = {re.search("(batches|snapshots)/rows/run=[0-9]+", f)[0] for f in sink.current(spark, schema).inputFiles()}
    assert folders == {"snapshots/rows/run=5", "batches/rows/run=6", "batches/rows/run=7"}


def test_delivery_states_survive_a_restart_on_disk(spark):
    """Late and repeated events, one batch before and one after a restart."""
    folder, out = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="delivery-")
    messages = spark.createDataFrame([(1,), (2,)], "MessageID long")
    schema = "event_id long, MessageID long, status string, event_time timestamp, received_at timestamp, detail string"
    parts = [[(1, 1, "SEGMENT_CREATED", 10), (2, 2, "CAMPAIGN_CREATED", 30), (2, 2, "CAMPAIGN_CREATED", 30)],
             [(3, 1, "CAMPAIGN_CREATED", 20), (1, 1, "SEGMENT_CREATED", 10), (4, 2, "CAMPAIGN_FAILED", 5), (2, 2, "CAMPAIGN_CREATED", 30), (5, 9, "SEGMENT_CREATED", 1)]]
    sink = feeds.BatchDeltaSink(os.path.join(out, "state"), ("MessageID",))
    for rows in parts:
        frame = spark.createDataFrame([(i, m, s, None, None, str(t)) for i, m, s, t in rows], schema)
        frame.withColumn("event_time", F.timestamp_seconds(F.col("detail").cast("long"))).write.mode("append").parquet(f"{folder}/delivery_events.parquet")
        events = feeds.table_stream(spark, folder, "delivery_events", frame.schema)
        feeds.start(feeds.delivery_updates(events, messages), sink, os.path.join(out, "progress")).awaitTermination()
    found = {r.MessageID: (r.ReasonID, r.state_time.second, r.events) for r in sink.current(spark, feeds.DELIVERY_STATE_SCHEMA).collect()}
    assert {m: (t, n) for m, (_, t, n) in found.items()} == {1: (20, 2), 2: (30, 2)}
    state = {f for _, _, names in os.walk(os.path.join(out, "progress", "state")) for f in names}
    assert any(f.endswith((".changelog", ".zip")) for f in state) and not any(f.endswith(".delta") for f in state)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") == ""  # the session's own settings are back
