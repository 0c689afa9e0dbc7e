"""The decision ledger: planned messages, de-duplication and status changes.

Tables are never updated in place. Each change returns the whole new table,
which the caller writes to a new location (see :mod:`outreach.sources.sinks`).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.contacts import clean_email, email_ok, phone_e164
from outreach.functions.dates import utc_wall_clock
from outreach.functions.joins import bounded_broadcast
from outreach.functions.text import clean
from outreach.plans.intake import (
    DECISIONS_CTE,
    HISTORY_DECISIONS_CTE,
    RESEND_DECISIONS_CTE,
    PATIENT_COLUMNS,
    IntakeBatch,
    IntakeOptions,
    dedup_keys,
    reason_comment,
    with_dedup_key,
    with_line_type,
)
from outreach.functions import oracle as o
from outreach.functions.sql import Expr
from outreach.plans.intake import REASON_SENTENCES
from outreach.schemas import R_ARCHIVE

SENTENCES = dict(REASON_SENTENCES)

PLANNED_COLUMNS = ["VisitID", "TypeID", "ReasonID", "Sent", "Address", "SurveyLink"]


def planned(batch: IntakeBatch, plans: Sequence[int]) -> DataFrame:
    """Pending channel messages of kept rows whose practice is on ``plans``."""
    c = batch.candidates.where((F.col("TypeID") != 0) & F.col("PlanID").isin(list(plans)))
    return c.select(*PLANNED_COLUMNS)


def plan_sms(batch: IntakeBatch) -> DataFrame:
    """Initial text messages for the SMS plan and the stepwise plans."""
    return planned(batch, (1, 4, 5))


def plan_email(batch: IntakeBatch) -> DataFrame:
    """Initial emails, with survey link, for the email plan."""
    return planned(batch, (2,))


def plan_both(batch: IntakeBatch) -> DataFrame:
    """Text and email for the combined plan, each unless its channel is blocked."""
    return planned(batch, (3,))


def dedup_by_reason(batch: IntakeBatch) -> DataFrame:
    """Suppression candidates and whether the ledger already holds them."""
    cand = batch.suppressions.select("VisitID", F.col("ReasonID").cast("int")).distinct()
    held = batch.t.messages.where(F.col("TypeID") == 0).select("VisitID", "ReasonID", F.lit(True).alias("_held")).distinct()
    out = cand.join(held, ["VisitID", "ReasonID"], "left")
    return out.select("VisitID", "ReasonID",
                      F.when(F.col("_held"), F.lit("duplicate")).otherwise(F.lit("new")).alias("outcome"))


def dedup_by_type(batch: IntakeBatch) -> DataFrame:
    """Planned channel messages and whether the visit already has that type."""
    cand = batch.candidates.where(F.col("TypeID") != 0).select("VisitID", "TypeID").distinct()
    held = batch.t.messages.select("VisitID", "TypeID", F.lit(True).alias("_held")).distinct()
    out = cand.join(held, ["VisitID", "TypeID"], "left")
    return out.select("VisitID", "TypeID",
                      F.when(F.col("_held"), F.lit("duplicate")).otherwise(F.lit("new")).alias("outcome"))


def error_export(batch: IntakeBatch) -> DataFrame:
    """Ledger rows refused as duplicates, per intake file."""
    return batch.refused.select("source_file", "VisitID", "TypeID", "ReasonID", "Sent", "Address", "SurveyLink")


def skip_counters(batch: IntakeBatch) -> DataFrame:
    """Per accepted file with rows: new messages and skipped visits by cause."""
    led = batch.new_ledger
    counts = led.groupBy("source_file").agg(
        F.count_if(F.col("TypeID").between(2, 7)).alias("messages"),
        F.count_if(F.col("ReasonID") == 3).alias("skipped_age"),
        F.count_if(F.col("ReasonID") == 4).alias("skipped_death"),
        F.count_if(F.col("ReasonID") == 8).alias("skipped_optout"),
        F.count_if(F.col("ReasonID").isin(5, 6, 7)).alias("skipped_contact"),
        F.count_if(F.col("ReasonID") == 10).alias("skipped_stale"),
    )
    files = batch.accepted_files.select("source_file").join(
        batch.t.intake_rows.select("source_file").distinct(), "source_file", "left_semi"
    )
    cols = ["messages", "skipped_age", "skipped_death", "skipped_optout", "skipped_contact", "skipped_stale"]
    out = files.join(counts, "source_file", "left")
    return out.select("source_file", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def history_backfill(batch: IntakeBatch) -> DataFrame:
    """Archive rows for history-file visits served before their practice's go-live."""
    k = batch.kept.where(F.col("DateOfService_d") < F.col("go_live"))
    rows = k.select(
        F.col("SurveyRequestID").alias("VisitID"), F.lit(0).alias("TypeID"), F.lit(R_ARCHIVE).alias("ReasonID"),
        F.lit(0).alias("Sent"), utc_wall_clock("as_of").alias("Updated"), utc_wall_clock("as_of").alias("DTGSent"),
    )
    held = batch.t.messages.where((F.col("TypeID") == 0) & (F.col("ReasonID") == R_ARCHIVE)).select("VisitID")
    return rows.join(held, "VisitID", "left_anti")


def history_batch(tables) -> IntakeBatch:
    return IntakeBatch(tables, IntakeOptions(routes=("history",)))


def with_contact_blocks(rows: DataFrame, line_prefixes: DataFrame) -> DataFrame:
    """Add the channel blocks of the stored contacts on ``rows`` (columns
    Phone, PhoneType, Email): sms_reason 5 blank or 7 impossible or landline,
    email_reason 6 blank or malformed. Apply it after joining down to the
    patients that matter, so the prefix lookup covers only their phones."""
    p = with_line_type(rows, "Phone", "_class", line_prefixes, "VisitID")
    lt = F.when(clean("Phone").isNotNull(), F.coalesce("PhoneType", "_class"))
    p = p.withColumn("_lt", lt)
    sms_reason = F.when(clean("Phone").isNull(), F.lit(5)).when(
        phone_e164("Phone").isNull() | (F.coalesce(F.col("_lt"), F.lit(-1)) == 2), F.lit(7)
    )
    email_reason = F.when(~email_ok("Email"), F.lit(6))
    return p.withColumn("sms_reason", sms_reason).withColumn("email_reason", email_reason).drop("_class", "_lt")


def resend_messages(tables) -> DataFrame:
    """Resends (types 6 and 7) for visits listed in resend files whose first
    message went out, or type-0 rows when the stored patient now blocks it."""
    batch = IntakeBatch(tables, IntakeOptions(routes=("resend",)))
    rows = batch.typed.join(batch.accepted_files.select("source_file"), "source_file", "left_semi")
    listed = rows.groupBy("SurveyRequestID").agg(F.min("as_of").alias("as_of")).withColumnRenamed(
        "SurveyRequestID", "VisitID"
    )
    sent = tables.messages.where((F.col("Sent") == 1) & F.col("TypeID").isin(2, 3)).select("VisitID", "TypeID").distinct()
    visits = tables.visits.select("VisitID", "PatientID", "ProviderID")
    patients = tables.patients.select("PatientID", "Death", "OptOut", "Phone", "PhoneType", "Email")
    urls = tables.providers.select("ProviderID", "SurveyURL")
    q = listed.join(sent, "VisitID").join(visits, "VisitID").join(patients, "PatientID").join(urls, "ProviderID", "left")
    q = with_contact_blocks(q, tables.line_prefixes)
    sms = F.col("TypeID") == 2
    channel_reason = F.when(sms, F.col("sms_reason")).otherwise(F.col("email_reason"))
    blocks = F.array_compact(F.array(
        F.when(F.col("Death").isNotNull(), F.lit(4)),
        F.when(F.col("OptOut") == 1, F.lit(8)),
        channel_reason,
    ))
    q = q.withColumn("_blocks", blocks)
    at = utc_wall_clock("as_of")
    resend = q.where(F.size("_blocks") == 0).select(
        "VisitID",
        F.when(sms, F.lit(6)).otherwise(F.lit(7)).alias("TypeID"),
        F.lit(1).alias("ReasonID"),
        F.lit(0).alias("Sent"),
        F.when(sms, clean("Phone")).otherwise(clean_email("Email")).alias("Address"),
        F.concat(F.col("SurveyURL"), F.lit("?id="), F.col("VisitID")).alias("SurveyLink"),
        at.alias("Updated"),
    )
    suppressed = q.where(F.size("_blocks") > 0).select(
        "VisitID", F.lit(0).alias("TypeID"), F.explode("_blocks").alias("ReasonID"), F.lit(0).alias("Sent"),
        F.lit(None).cast("string").alias("Address"), F.lit(None).cast("string").alias("SurveyLink"), at.alias("Updated"),
    )
    suppressed = suppressed.groupBy("VisitID", "TypeID", "ReasonID").agg(
        F.first("Sent").alias("Sent"), F.first("Address").alias("Address"),
        F.first("SurveyLink").alias("SurveyLink"), F.min("Updated").alias("Updated"),
    )
    out = with_dedup_key(resend.unionByName(suppressed))
    return out.join(dedup_keys(tables.messages), ["VisitID", "TypeID", "_dkey"], "left_anti").drop("_dkey")


def followup_schedule(tables, as_of: datetime, delay_days: int = 3) -> DataFrame:
    """Next follow-up (type 4 after 2, type 5 after 4) for sent, unanswered
    visits whose last step went out at least ``delay_days`` before ``as_of``."""
    sent = tables.messages.where((F.col("Sent") == 1) & F.col("TypeID").isin(2, 4) & F.col("DTGSent").isNotNull())
    last = sent.groupBy("VisitID").agg(F.max(F.struct("DTGSent", "TypeID")).alias("l")).select(
        "VisitID", F.col("l.DTGSent").alias("last_sent"), F.col("l.TypeID").alias("last_type")
    )
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(delay_days))
    due = last.where(F.col("last_sent") <= cutoff)
    due = due.join(tables.survey_answers.select("VisitID"), "VisitID", "left_anti")
    visits = tables.visits.select("VisitID", "PatientID")
    patients = tables.patients.where(F.col("Death").isNull() & (F.coalesce(F.col("OptOut"), F.lit(0)) != 1)).select(
        "PatientID", "Phone", "PhoneType", "Email"
    )
    due = with_contact_blocks(due.join(visits, "VisitID").join(patients, "PatientID"), tables.line_prefixes)
    due = due.withColumn("next_type", F.when(F.col("last_type") == 2, F.lit(4)).otherwise(F.lit(5)))
    held = tables.messages.select("VisitID", F.col("TypeID").alias("next_type")).distinct()
    due = due.join(held, ["VisitID", "next_type"], "left_anti")
    block = F.when(F.col("next_type") == 4, F.col("sms_reason")).otherwise(F.col("email_reason"))
    address = F.when(F.col("next_type") == 4, clean("Phone")).otherwise(clean_email("Email"))
    return due.select(
        "VisitID",
        F.when(block.isNull(), F.col("next_type")).otherwise(F.lit(0)).alias("TypeID"),
        F.coalesce(block, F.lit(1)).alias("ReasonID"),
        F.lit(0).alias("Sent"),
        F.when(block.isNull(), address).alias("Address"),
    )


ACK_SEGMENT = "SEGMENT_CREATED"
ACK_CAMPAIGN = "CAMPAIGN_CREATED"


def advance_status(messages: DataFrame, delivery_events: DataFrame) -> DataFrame:
    """Apply acknowledgements: a created campaign marks a pending or
    segment-pending message sent (reason 2); an imported segment moves a
    pending one to segment-pending (reason 9). States never move back."""
    acks = delivery_events.where(F.col("status").isin(ACK_SEGMENT, ACK_CAMPAIGN)).groupBy("MessageID").agg(
        F.min(F.when(F.col("status") == ACK_CAMPAIGN, F.col("event_time"))).alias("_campaign"),
        F.min(F.when(F.col("status") == ACK_SEGMENT, F.col("event_time"))).alias("_segment"),
    )
    m = messages.join(acks, "MessageID", "left")
    movable = F.col("TypeID").between(2, 7) & F.col("ReasonID").isin(1, 9)
    to_sent = movable & F.col("_campaign").isNotNull()
    to_segment = movable & ~to_sent & (F.col("ReasonID") == 1) & F.col("_segment").isNotNull()
    campaign_at = utc_wall_clock("_campaign")
    segment_at = utc_wall_clock("_segment")
    return m.select(
        "MessageID", "TypeID",
        F.when(to_sent, campaign_at).when(to_segment, segment_at).otherwise(F.col("Updated")).alias("Updated"),
        F.when(to_sent, campaign_at).otherwise(F.col("DTGSent")).alias("DTGSent"),
        "VisitID",
        F.when(to_sent, F.lit(1)).otherwise(F.col("Sent")).alias("Sent"),
        F.when(to_sent, F.lit(2)).when(to_segment, F.lit(9)).otherwise(F.col("ReasonID")).alias("ReasonID"),
        "SurveyLink", "Address",
        F.when(to_sent, F.lit(SENTENCES[2]))
        .when(to_segment, F.lit(SENTENCES[9]))
        .otherwise(F.col("Comments")).alias("Comments"),
    )


def patch_rows(table: DataFrame, patches: DataFrame, key: str | Sequence[str],
               supplied_col: str | None = None) -> DataFrame:
    """Overwrite only the supplied fields of the rows named by ``patches``.

    Every column of ``patches`` that the table also has is a supplied field
    and is written as given, including NULL; unknown columns are ignored and
    unnamed rows are unchanged. When ``supplied_col`` names an array column,
    only the fields listed there are applied, per patch row. Patches are
    expected to hold one row per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fields = [c for c in patches.columns if c in table.columns and c not in keys]
    renamed = patches.select(
        *keys,
        F.lit(True).alias("_patched"),
        *([F.col(supplied_col).alias("_supplied")] if supplied_col else []),
        *[F.col(c).alias(f"_new_{c}") for c in fields],
    )
    joined = table.join(renamed, keys, "left")
    out = []
    for c in table.columns:
        if c in fields:
            apply = F.coalesce(F.col("_patched"), F.lit(False))
            if supplied_col:
                apply = apply & F.coalesce(F.array_contains("_supplied", F.lit(c)), F.lit(False))
            out.append(F.when(apply, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def withdraw_opted_out(messages: DataFrame, visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Patch pending messages of patients who have since opted out: reason 8,
    address cleared. Uses :func:`patch_rows`, so only those two fields change."""
    opted = patients.where(F.col("OptOut") == 1).select("PatientID")
    targets = (
        messages.where((F.col("ReasonID") == 1) & F.col("TypeID").between(2, 7))
        .join(visits.select("VisitID", "PatientID"), "VisitID")
        .join(opted, "PatientID", "left_semi")
        .select("MessageID", F.lit(8).alias("ReasonID"), F.lit(None).cast("string").alias("Address"))
        .distinct()
    )
    return patch_rows(messages, targets, "MessageID")


def delete_rows(patients: DataFrame, visits: DataFrame, optout_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Erase requests: delete patients no visit refers to, refuse the rest.

    Returns (outcomes, remaining patients)."""
    requested = optout_events.where(F.col("action") == "ERASE").select("PatientID").distinct().join(
        patients.select("PatientID"), "PatientID", "left_semi"
    )
    refs = visits.groupBy("PatientID").agg(F.count(F.lit(1)).alias("_visits"))
    outcome = requested.join(refs, "PatientID", "left").select(
        "PatientID",
        F.when(F.coalesce("_visits", F.lit(0)) > 0, F.lit("blocked")).otherwise(F.lit("deleted")).alias("outcome"),
        F.coalesce("_visits", F.lit(0)).cast("bigint").alias("visits"),
    )
    deleted = outcome.where(F.col("outcome") == "deleted").select("PatientID")
    remaining = patients.join(deleted, "PatientID", "left_anti").select(*PATIENT_COLUMNS)
    return outcome, remaining


def reason_comments(messages: DataFrame, visit_practices: DataFrame, practices: DataFrame) -> DataFrame:
    """Each ledger row's reason as a sentence. The under-age sentence names the
    minimum age of the visit's practice (0 when that is unknown), the pending
    one the row's time."""
    ages = visit_practices.join(bounded_broadcast(practices.select("practice_code", "age_min")), "practice_code")
    rows = messages.join(ages.select("VisitID", "age_min"), "VisitID", "left")
    return rows.select(
        "MessageID", "ReasonID", reason_comment("ReasonID", Expr("coalesce(age_min, 0)"), "Updated").alias("Comments"))


# Reference SQL (DuckDB).
DELETE_ROWS_SQL = """WITH r AS (SELECT DISTINCT PatientID FROM optout_events WHERE action = 'ERASE'
                 AND PatientID IN (SELECT PatientID FROM patients)),
c AS (SELECT PatientID, count(*) AS n FROM visits GROUP BY PatientID)
SELECT r.PatientID, CASE WHEN coalesce(c.n, 0) > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
  coalesce(c.n, 0) AS visits FROM r LEFT JOIN c ON r.PatientID = c.PatientID"""

_PLANNED = f"""WITH {DECISIONS_CTE}
SELECT VisitID, TypeID, ReasonID, Sent, Address, SurveyLink FROM planned"""
PLAN_SMS_SQL = _PLANNED + " WHERE PlanID IN (1, 4, 5)"
PLAN_EMAIL_SQL = _PLANNED + " WHERE PlanID = 2"
PLAN_BOTH_SQL = _PLANNED + " WHERE PlanID = 3"

DEDUP_BY_REASON_SQL = f"""WITH {DECISIONS_CTE}
SELECT DISTINCT VisitID, ReasonID,
  CASE WHEN EXISTS (SELECT 1 FROM messages m WHERE m.VisitID = s.VisitID AND m.TypeID = 0 AND m.ReasonID = s.ReasonID)
       THEN 'duplicate' ELSE 'new' END AS outcome
FROM suppressed s"""

DEDUP_BY_TYPE_SQL = f"""WITH {DECISIONS_CTE}
SELECT DISTINCT VisitID, TypeID,
  CASE WHEN EXISTS (SELECT 1 FROM messages m WHERE m.VisitID = p.VisitID AND m.TypeID = p.TypeID)
       THEN 'duplicate' ELSE 'new' END AS outcome
FROM planned p"""

FOLLOWUP_SCHEDULE_SQL = f"""WITH last AS (
  SELECT VisitID, arg_max(TypeID, (DTGSent, TypeID)) AS last_type, max(DTGSent) AS last_sent
  FROM messages WHERE Sent = 1 AND TypeID IN (2, 4) AND DTGSent IS NOT NULL GROUP BY VisitID),
due AS (
  SELECT l.VisitID, CASE WHEN l.last_type = 2 THEN 4 ELSE 5 END AS next_type, p.Phone, p.PhoneType, p.Email
  FROM last l JOIN visits v ON v.VisitID = l.VisitID JOIN patients p ON p.PatientID = v.PatientID
  WHERE l.last_sent <= TIMESTAMP '2024-06-28 00:00:00'
    AND NOT EXISTS (SELECT 1 FROM survey_answers a WHERE a.VisitID = l.VisitID)
    AND p.Death IS NULL AND coalesce(p.OptOut, 0) <> 1
    AND NOT EXISTS (SELECT 1 FROM messages m WHERE m.VisitID = l.VisitID
                    AND m.TypeID = CASE WHEN l.last_type = 2 THEN 4 ELSE 5 END)),
lt AS (
  SELECT a.e, coalesce(arg_max(lp.line_type, length(lp.prefix)), 1) AS line_type
  FROM (SELECT DISTINCT {o.e164('Phone')} AS e FROM due) a LEFT JOIN line_prefixes lp ON starts_with(a.e, lp.prefix)
  WHERE a.e IS NOT NULL GROUP BY a.e),
b AS (
  SELECT d.*, CASE WHEN next_type = 4 THEN
      CASE WHEN {o.blank('d.Phone')} THEN 5
           WHEN {o.e164('d.Phone')} IS NULL OR coalesce(d.PhoneType, lt.line_type) = 2 THEN 7 END
    ELSE CASE WHEN NOT {o.email_ok('d.Email')} THEN 6 END END AS block
  FROM due d LEFT JOIN lt ON lt.e = {o.e164('d.Phone')})
SELECT VisitID, CASE WHEN block IS NULL THEN next_type ELSE 0 END AS TypeID, coalesce(block, 1) AS ReasonID,
  0 AS Sent,
  CASE WHEN block IS NULL THEN CASE WHEN next_type = 4 THEN {o.trim('Phone')} ELSE lower({o.trim('Email')}) END END
    AS Address
FROM b"""

HISTORY_BACKFILL_SQL = f"""WITH {HISTORY_DECISIONS_CTE}
SELECT SurveyRequestID AS VisitID, 0 AS TypeID, 10 AS ReasonID, 0 AS Sent, as_of AS Updated, as_of AS DTGSent
FROM kept k WHERE DateOfService_d < go_live
  AND NOT EXISTS (SELECT 1 FROM messages m WHERE m.VisitID = k.SurveyRequestID AND m.TypeID = 0 AND m.ReasonID = 10)"""

RESEND_MESSAGES_SQL = f"""WITH {RESEND_DECISIONS_CTE},
listed AS (SELECT SurveyRequestID AS VisitID, min(as_of) AS as_of FROM typed
           WHERE source_file IN (SELECT source_file FROM accepted) GROUP BY 1),
sent AS (SELECT DISTINCT VisitID, TypeID FROM messages WHERE Sent = 1 AND TypeID IN (2, 3)),
q AS (SELECT l.VisitID, l.as_of, s.TypeID, v.ProviderID, p.Death, p.OptOut, p.Phone, p.PhoneType, p.Email
      FROM listed l JOIN sent s ON s.VisitID = l.VisitID JOIN visits v ON v.VisitID = l.VisitID
      JOIN patients p ON p.PatientID = v.PatientID),
qlt AS (SELECT a.e, coalesce(arg_max(lp.line_type, length(lp.prefix)), 1) AS line_type
        FROM (SELECT DISTINCT {o.e164('Phone')} AS e FROM q) a LEFT JOIN line_prefixes lp ON starts_with(a.e, lp.prefix)
        WHERE a.e IS NOT NULL GROUP BY a.e),
b AS (SELECT q.*, list_filter([CASE WHEN q.Death IS NOT NULL THEN 4 END, CASE WHEN q.OptOut = 1 THEN 8 END,
        CASE WHEN q.TypeID = 2 THEN
          CASE WHEN {o.blank('q.Phone')} THEN 5
               WHEN {o.e164('q.Phone')} IS NULL OR coalesce(q.PhoneType, qlt.line_type) = 2 THEN 7 END
        ELSE CASE WHEN NOT {o.email_ok('q.Email')} THEN 6 END END], lambda x: x IS NOT NULL) AS blocks
      FROM q LEFT JOIN qlt ON qlt.e = {o.e164('q.Phone')}),
rows AS (
  SELECT b.VisitID, CASE WHEN b.TypeID = 2 THEN 6 ELSE 7 END AS TypeID, 1 AS ReasonID, 0 AS Sent,
    CASE WHEN b.TypeID = 2 THEN {o.trim('b.Phone')} ELSE lower({o.trim('b.Email')}) END AS Address,
    pr.SurveyURL || '?id=' || b.VisitID AS SurveyLink, b.as_of AS Updated
  FROM b LEFT JOIN providers pr ON pr.ProviderID = b.ProviderID WHERE len(b.blocks) = 0
  UNION ALL
  SELECT VisitID, 0, r, 0, NULL, NULL, min(as_of) FROM (SELECT VisitID, as_of, unnest(blocks) AS r FROM b)
  GROUP BY VisitID, r)
SELECT * FROM rows x WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.VisitID = x.VisitID AND m.TypeID = x.TypeID
  AND (x.TypeID <> 0 OR m.ReasonID = x.ReasonID))"""

SKIP_COUNTERS_SQL = f"""WITH {DECISIONS_CTE},
led AS (
  SELECT s.source_file, 0 AS TypeID, s.ReasonID FROM suppressed s
  WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.VisitID = s.VisitID AND m.TypeID = 0 AND m.ReasonID = s.ReasonID)
  UNION ALL
  SELECT k.source_file, p.TypeID, p.ReasonID FROM planned p JOIN kept k ON k.SurveyRequestID = p.VisitID
  WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.VisitID = p.VisitID AND m.TypeID = p.TypeID))
SELECT a.source_file,
  count(l.TypeID) FILTER (WHERE l.TypeID BETWEEN 2 AND 7) AS messages,
  count(l.TypeID) FILTER (WHERE l.ReasonID = 3) AS skipped_age,
  count(l.TypeID) FILTER (WHERE l.ReasonID = 4) AS skipped_death,
  count(l.TypeID) FILTER (WHERE l.ReasonID = 8) AS skipped_optout,
  count(l.TypeID) FILTER (WHERE l.ReasonID IN (5, 6, 7)) AS skipped_contact,
  count(l.TypeID) FILTER (WHERE l.ReasonID = 10) AS skipped_stale
FROM accepted a LEFT JOIN led l ON l.source_file = a.source_file GROUP BY a.source_file"""

ERROR_EXPORT_SQL = f"""WITH {DECISIONS_CTE},
cand AS (
  SELECT s.source_file, s.VisitID, 0 AS TypeID, s.ReasonID, 0 AS Sent, CAST(NULL AS VARCHAR) AS Address,
    CAST(NULL AS VARCHAR) AS SurveyLink FROM suppressed s
  UNION ALL
  SELECT k.source_file, p.VisitID, p.TypeID, p.ReasonID, p.Sent, p.Address, p.SurveyLink
  FROM planned p JOIN kept k ON k.SurveyRequestID = p.VisitID)
SELECT * FROM cand c WHERE EXISTS (SELECT 1 FROM messages m WHERE m.VisitID = c.VisitID AND m.TypeID = c.TypeID
  AND (c.TypeID <> 0 OR m.ReasonID = c.ReasonID))"""
