"""Folding event feeds into state: delivery outcomes, opt-outs and answers.

Every fold is an associative "latest wins" (``max`` over an ordering struct)
or a count of distinct event ids, so it can be computed over the whole feed
at once or merged micro-batch by micro-batch with the same result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions.dates import utc_instant, utc_instant_sql, utc_wall_clock
from outreach.functions.sql import Expr, case
from outreach.plans.intake import MESSAGE_COLUMNS, PATIENT_COLUMNS, VISIT_COLUMNS

# Delivery statuses that change a message's state: (status, ReasonID, rank).
# At equal event times the higher rank wins.
DELIVERY_STATES = [
    ("SEGMENT_CREATED", 12, 1),
    ("CAMPAIGN_FAILED", 14, 2),
    ("SYSTEM_FAILURE", 13, 3),
    ("CAMPAIGN_CREATED", 15, 4),
]


def _lookup(col: str, index: int) -> F.Column:
    return F.expr(case(col, [(row[0], row[index]) for row in DELIVERY_STATES]))


def valid_delivery_events(delivery_events: DataFrame, messages: DataFrame) -> DataFrame:
    """Events with a state-changing status for a known message, one row per event id."""
    statuses = [s for s, _, _ in DELIVERY_STATES]
    ev = delivery_events.where(F.col("status").isin(statuses)).select("event_id", "MessageID", "status", "event_time",
                                                                      "received_at")
    ev = ev.join(messages.select("MessageID"), "MessageID", "left_semi")
    ev = ev.groupBy("event_id").agg(F.min_by(F.struct("MessageID", "status", "event_time", "received_at"),
                                             F.col("received_at")).alias("e")).select("event_id", "e.*")
    return ev.withColumn("ReasonID", _lookup("status", 1)).withColumn("rank", _lookup("status", 2))


def fold_delivery_states(events: DataFrame) -> DataFrame:
    """Per message: the winning state (latest event time, then highest rank)
    and the number of distinct events."""
    return events.groupBy("MessageID").agg(
        F.max(F.struct("event_time", "rank", "ReasonID")).alias("s"),
        F.count_distinct("event_id").alias("events"),
    ).select("MessageID", F.col("s.ReasonID").alias("ReasonID"), F.col("s.event_time").alias("state_time"), "events")


def delivery_outcomes(messages: DataFrame, delivery_events: DataFrame) -> DataFrame:
    """Each message's current delivery state, as reasons 12 to 15."""
    return fold_delivery_states(valid_delivery_events(delivery_events, messages))


def ledger_with_outcomes(messages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The ledger with each message's delivery state written into ReasonID
    and Updated (UTC wall clock of the state's event)."""
    o = outcomes.select("MessageID", F.col("ReasonID").alias("_r"), F.col("state_time").alias("_t"))
    m = messages.join(o, "MessageID", "left")
    cols = []
    for c in MESSAGE_COLUMNS:
        if c == "ReasonID":
            cols.append(F.coalesce("_r", "ReasonID").alias(c))
        elif c == "Updated":
            cols.append(F.when(F.col("_t").isNotNull(), utc_wall_clock("_t")).otherwise(F.col("Updated")).alias(c))
        else:
            cols.append(F.col(c))
    return m.select(*cols)


def message_state_as_of(messages: DataFrame, delivery_events: DataFrame, t: datetime) -> DataFrame:
    """Each message's delivery state as known at instant ``t`` (UTC)."""
    at = F.expr(utc_instant_sql(Expr(f"TIMESTAMP_NTZ '{t.isoformat(sep=' ')}'")))
    known = delivery_events.where((F.col("event_time") <= at) & (F.col("received_at") <= at))
    states = fold_delivery_states(valid_delivery_events(known, messages))
    out = messages.select("MessageID").join(states, "MessageID", "left")
    return out.select("MessageID", F.col("ReasonID").alias("ReasonID_as_of"), "state_time")


OPT_ACTIONS = ("OPT_OUT", "OPT_IN")


def deciding_opt_events(optout_events: DataFrame) -> DataFrame:
    """Per patient the latest opt-out or opt-in event (event_time, then
    received_at, then event_id)."""
    ev = optout_events.where(F.col("action").isin(*OPT_ACTIONS))
    return ev.groupBy("PatientID").agg(
        F.max(F.struct("event_time", "received_at", "event_id", "action")).alias("d")
    ).select("PatientID", F.col("d.event_time").alias("event_time"), F.col("d.received_at").alias("received_at"),
             F.col("d.event_id").alias("event_id"), F.col("d.action").alias("action"))


def apply_opt_outs(patients: DataFrame, deciding: DataFrame) -> DataFrame:
    """Patients with each deciding event applied to OptOut; Updated moves to
    the event time only when the flag changes."""
    d = deciding.select("PatientID", F.col("action").alias("_action"), F.col("event_time").alias("_at"))
    p = patients.join(d, "PatientID", "left")
    new_flag = F.when(F.col("_action") == "OPT_OUT", F.lit(1)).when(F.col("_action") == "OPT_IN", F.lit(0))
    changed = new_flag.isNotNull() & (new_flag != F.coalesce(F.col("OptOut"), F.lit(0)))
    cols = []
    for c in PATIENT_COLUMNS:
        if c == "OptOut":
            cols.append(F.coalesce(new_flag, F.col("OptOut")).cast("int").alias(c))
        elif c == "Updated":
            cols.append(F.when(changed, utc_wall_clock("_at")).otherwise(F.col("Updated")).alias(c))
        else:
            cols.append(F.col(c))
    return p.select(*cols)


ANSWER_ORDER = ["DTG", "AnswerID", "Answer", "Score"]


def latest_answers(answers: DataFrame) -> DataFrame:
    """One answer per (visit, question): greatest DTG (null lowest), then
    AnswerID, Answer and Score. Spark orders nulls lowest in ``max``."""
    best = answers.groupBy("VisitID", "QuestionID").agg(
        F.max(F.struct(*ANSWER_ORDER, "SurveyID", "Question")).alias("a")
    )
    return best.select("VisitID", "QuestionID", "a.SurveyID", "a.DTG", "a.Question", "a.AnswerID", "a.Answer",
                       "a.Score")


def load_responses(survey_answers: DataFrame, visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(responses, visits with Responded set to each visit's first answer time)."""
    known = survey_answers.join(visits.select("VisitID"), "VisitID", "left_semi")
    responses = latest_answers(known)
    first = known.groupBy("VisitID").agg(F.min("DTG").alias("_first"))
    return responses, with_first_response(visits, first)


def with_first_response(visits: DataFrame, first: DataFrame) -> DataFrame:
    v = visits.join(first, "VisitID", "left")
    cols = [F.coalesce("Responded", "_first").alias(c) if c == "Responded" else F.col(c) for c in VISIT_COLUMNS]
    return v.select(*cols)


def sent_after_opt_out(messages: DataFrame, visits: DataFrame, optout_events: DataFrame) -> DataFrame:
    """Sent messages that went out while the patient was opted out.

    An as-of join without a range join: events and sends of a patient are
    merged into one time line and each send picks up the last event at or
    before it with a window over that patient's rows.
    """
    ev = optout_events.where(F.col("action").isin(*OPT_ACTIONS)).select(
        "PatientID", F.col("event_time").alias("t"), F.lit(0).alias("kind"), "received_at", "event_id",
        F.struct("action", "event_time").alias("ev"),
        F.lit(None).cast("bigint").alias("MessageID"), F.lit(None).cast("string").alias("VisitID"),
        F.lit(None).cast("timestamp_ntz").alias("DTGSent"),
    ).dropDuplicates(["event_id"])
    sends = messages.where((F.col("Sent") == 1) & F.col("TypeID").between(2, 7) & F.col("DTGSent").isNotNull())
    sends = sends.join(visits.select("VisitID", "PatientID"), "VisitID").select(
        "PatientID", utc_instant("DTGSent").alias("t"), F.lit(1).alias("kind"),
        F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("bigint").alias("event_id"),
        F.lit(None).cast("struct<action:string,event_time:timestamp>").alias("ev"),
        "MessageID", "VisitID", "DTGSent",
    )
    timeline = ev.unionByName(sends)
    w = Window.partitionBy("PatientID").orderBy("t", "kind", "received_at", "event_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    state = timeline.withColumn("_last", F.last("ev", ignorenulls=True).over(w))
    out = state.where((F.col("kind") == 1) & (F.col("_last.action") == "OPT_OUT"))
    return out.select("MessageID", "PatientID", "VisitID", "DTGSent", F.col("_last.event_time").alias("opted_out_at"))


# Reference SQL (DuckDB) for the event folds.
_VALID_DELIVERY = """valid AS (
  SELECT DISTINCT event_id, MessageID, status, event_time, received_at,
    CASE status WHEN 'SEGMENT_CREATED' THEN 12 WHEN 'CAMPAIGN_FAILED' THEN 14 WHEN 'SYSTEM_FAILURE' THEN 13
                WHEN 'CAMPAIGN_CREATED' THEN 15 END AS ReasonID,
    CASE status WHEN 'SEGMENT_CREATED' THEN 1 WHEN 'CAMPAIGN_FAILED' THEN 2 WHEN 'SYSTEM_FAILURE' THEN 3
                WHEN 'CAMPAIGN_CREATED' THEN 4 END AS rank
  FROM delivery_events
  WHERE status IN ('SEGMENT_CREATED', 'CAMPAIGN_FAILED', 'SYSTEM_FAILURE', 'CAMPAIGN_CREATED')
    AND MessageID IN (SELECT MessageID FROM messages) {extra})"""

DELIVERY_OUTCOMES_SQL = "WITH " + _VALID_DELIVERY.format(extra="") + """
SELECT MessageID, arg_max(ReasonID, (event_time, rank)) AS ReasonID, max(event_time) AS state_time,
  count(DISTINCT event_id) AS events FROM valid GROUP BY MessageID"""

MESSAGE_STATE_AS_OF_SQL = "WITH " + _VALID_DELIVERY.format(
    extra="AND event_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND received_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'"
) + """,
s AS (SELECT MessageID, arg_max(ReasonID, (event_time, rank)) AS r, max(event_time) AS t FROM valid GROUP BY MessageID)
SELECT m.MessageID, s.r AS ReasonID_as_of, s.t AS state_time FROM messages m LEFT JOIN s ON m.MessageID = s.MessageID"""

APPLY_OPT_OUTS_SQL = """WITH d AS (
  SELECT PatientID, arg_max(action, (event_time, received_at, event_id)) AS action,
         arg_max(event_time, (event_time, received_at, event_id)) AS decided_at
  FROM optout_events WHERE action IN ('OPT_OUT', 'OPT_IN') GROUP BY PatientID),
j AS (SELECT p.*, CASE d.action WHEN 'OPT_OUT' THEN 1 WHEN 'OPT_IN' THEN 0 END AS flag, d.decided_at FROM patients p
      LEFT JOIN d ON p.PatientID = d.PatientID)
SELECT PatientID, Imported,
  CASE WHEN flag IS NOT NULL AND flag <> coalesce(OptOut, 0) THEN timezone('UTC', decided_at) ELSE Updated END AS Updated,
  PatientLast, PatientFirst, PatientMiddle, Age, Death, Phone, PhoneType, Email, coalesce(flag, OptOut) AS OptOut
FROM j"""

ADVANCE_STATUS_SQL = """WITH acks AS (
  SELECT MessageID, min(event_time) FILTER (WHERE status = 'CAMPAIGN_CREATED') AS campaign,
         min(event_time) FILTER (WHERE status = 'SEGMENT_CREATED') AS segment
  FROM delivery_events WHERE status IN ('SEGMENT_CREATED', 'CAMPAIGN_CREATED') GROUP BY MessageID),
j AS (SELECT m.*, (a.campaign AT TIME ZONE 'UTC') AS c, (a.segment AT TIME ZONE 'UTC') AS s,
        m.TypeID BETWEEN 2 AND 7 AND m.ReasonID IN (1, 9) AS movable FROM messages m
      LEFT JOIN acks a ON m.MessageID = a.MessageID),
k AS (SELECT *, movable AND c IS NOT NULL AS to_sent,
        movable AND c IS NULL AND ReasonID = 1 AND s IS NOT NULL AS to_segment FROM j)
SELECT MessageID, TypeID, CASE WHEN to_sent THEN c WHEN to_segment THEN s ELSE Updated END AS Updated,
  CASE WHEN to_sent THEN c ELSE DTGSent END AS DTGSent, VisitID, CASE WHEN to_sent THEN 1 ELSE Sent END AS Sent,
  CASE WHEN to_sent THEN 2 WHEN to_segment THEN 9 ELSE ReasonID END AS ReasonID, SurveyLink, Address,
  CASE WHEN to_sent THEN 'Campaign created by the delivery service.'
       WHEN to_segment THEN 'Imported into a recipient segment.' ELSE Comments END AS Comments
FROM k"""

LOAD_RESPONSES_SQL = """SELECT VisitID, QuestionID, SurveyID, DTG, Question, AnswerID, Answer, Score FROM (
  SELECT a.*, row_number() OVER (PARTITION BY a.VisitID, a.QuestionID
    ORDER BY a.DTG DESC NULLS LAST, a.AnswerID DESC NULLS LAST, a.Answer DESC NULLS LAST,
             a.Score DESC NULLS LAST, a.SurveyID DESC NULLS LAST, a.Question DESC NULLS LAST) AS rn
  FROM survey_answers a WHERE a.VisitID IN (SELECT VisitID FROM visits)) WHERE rn = 1"""

SENT_AFTER_OPT_OUT_SQL = """WITH ev AS (SELECT DISTINCT event_id, PatientID, action, event_time, received_at
  FROM optout_events WHERE action IN ('OPT_OUT', 'OPT_IN')),
s AS (SELECT m.MessageID, v.PatientID, m.VisitID, m.DTGSent, timezone('UTC', m.DTGSent) AS sent_at
      FROM messages m JOIN visits v ON m.VisitID = v.VisitID
      WHERE m.Sent = 1 AND m.TypeID BETWEEN 2 AND 7 AND m.DTGSent IS NOT NULL),
d AS (SELECT s.MessageID, arg_max(ev.action, (ev.event_time, ev.received_at, ev.event_id)) AS action,
        max(ev.event_time) AS opted_out_at
      FROM s JOIN ev ON ev.PatientID = s.PatientID AND ev.event_time <= s.sent_at GROUP BY s.MessageID)
SELECT s.MessageID, s.PatientID, s.VisitID, s.DTGSent, d.opted_out_at FROM s JOIN d ON s.MessageID = d.MessageID
WHERE d.action = 'OPT_OUT'"""
