"""Jobs around single patients: how their contacts changed, erasure on request,
and how often they were surveyed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions import oracle as o
from outreach.functions.contacts import clean_email_sql, email_ok_sql, phone_e164_sql
from outreach.functions.joins import bounded_broadcast
from outreach.functions.text import strip_ws_sql
from outreach.sources.intake import TYPED_INTAKE_CTE, parse_patient_id

# One row each for the usable phone and email of a row.
CONTACTS = (
    f"stack(2, 'phone', {phone_e164_sql('Phone')}, "
    f"'email', CASE WHEN {email_ok_sql('Email')} THEN {clean_email_sql('Email')} END) AS (contact, value)"
)


def contact_history(typed: DataFrame, patients: DataFrame) -> DataFrame:
    """Versions of each patient's phone and email over the practices' exports.

    Of several exports at one instant the last file's last request counts. A
    value that returns later starts a new version. ``is_stored`` tells whether
    the patient's stored contact has the same value, null for patients that
    aren't stored.
    """
    seen = typed.where(F.col("PatientID_n").isNotNull()).select(
        F.col("PatientID_n").alias("PatientID"), "as_of", "source_file", "SurveyRequestID", F.expr(CONTACTS))
    seen = seen.where(F.col("value").isNotNull()).groupBy("PatientID", "contact", "as_of").agg(
        F.max(F.struct("source_file", "SurveyRequestID", "value"))["value"].alias("value"))
    over = "OVER (PARTITION BY PatientID, contact ORDER BY as_of NULLS FIRST)"
    seen = seen.withColumn("changed", F.expr(f"CAST(NOT value <=> lag(value) {over} AS INT)"))
    versions = seen.withColumn("version", F.expr(f"sum(changed) {over}")).groupBy("PatientID", "contact", "version").agg(
        F.first("value").alias("value"), F.min("as_of").alias("valid_from"), F.count(F.lit(1)).alias("observations"))
    versions = versions.withColumn("valid_to", F.expr("lead(valid_from) OVER (PARTITION BY PatientID, contact ORDER BY version)"))
    known = patients.select("PatientID").distinct().withColumn("known", F.lit(True))
    stored = patients.select("PatientID", F.expr(CONTACTS)).distinct().withColumn("same", F.lit(True))
    return versions.join(known, "PatientID", "left").join(stored, ["PatientID", "contact", "value"], "left").select(
        "PatientID", "contact", "value", "valid_from", "valid_to", "observations",
        F.when(F.col("known"), F.coalesce("same", F.lit(False))).alias("is_stored"))


def erasure_keys(optout_events: DataFrame, visits: DataFrame) -> DataFrame:
    """Every patient who asked to be erased, with each of their visits (null
    for those without any)."""
    asked = optout_events.where((F.col("action") == "ERASE") & F.col("PatientID").isNotNull()).select("PatientID").distinct()
    return asked.join(visits.select("PatientID", "VisitID").distinct(), "PatientID", "left")


def erase_patients(keys: DataFrame, tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Erase the patients of ``keys`` and every row that refers to them.

    ``tables`` holds patients, visits, messages, survey_answers and
    intake_rows. An intake row belongs to its patient id or, without a usable
    one, to the visit it requests. Returns the number of rows removed per
    patient and table, and the tables without them.
    """
    patient = F.expr("concat('patient ', PatientID)")
    visit = F.expr("concat('visit ', VisitID)")
    owners = keys.select("PatientID", patient.alias("_owner")).union(keys.select("PatientID", visit)).where("_owner IS NOT NULL").distinct()
    intake_owner = F.coalesce(
        F.concat(F.lit("patient "), parse_patient_id("PatientID").cast("string")),
        F.expr(f"concat('visit ', {strip_ws_sql('SurveyRequestID')})"))
    of = {"patients": patient, "visits": patient, "messages": visit, "survey_answers": visit, "intake_rows": intake_owner}
    names = {"patients": "patients", "visits": "visits", "messages": "messages", "survey_answers": "answers", "intake_rows": "intake"}

    removed = keys.select("PatientID", F.lit(None).cast("string").alias("_table")).distinct()
    kept = {}
    for name, owner in of.items():
        rows = tables[name].withColumn("_owner", owner)
        kept[name] = rows.join(owners.select("_owner").distinct(), "_owner", "left_anti").drop("_owner")
        removed = removed.union(rows.select("_owner").join(owners, "_owner").select("PatientID", F.lit(name)))
    counts = removed.groupBy("PatientID").agg(*(F.count_if(F.col("_table") == name).alias(out) for name, out in names.items()))
    return counts, kept


def survey_fatigue(messages: DataFrame, visits: DataFrame, survey_answers: DataFrame) -> DataFrame:
    """Answer rate by the number of surveys the patient was sent in the 30 days
    before. A visit without a patient has no earlier sends."""
    sends = messages.where("Sent = 1 AND TypeID IN (2, 3) AND DTGSent IS NOT NULL").groupBy("VisitID").agg(F.min("DTGSent").alias("sent_at"))
    sends = sends.join(visits.groupBy("VisitID").agg(F.min("PatientID").alias("PatientID")), "VisitID")
    answered = survey_answers.select("VisitID").distinct().withColumn("answered", F.lit(1))
    sends = sends.join(answered, "VisitID", "left").withColumn("prior_sends", F.expr("""
        CAST(count(*) OVER (PARTITION BY PatientID, CASE WHEN PatientID IS NULL THEN VisitID END ORDER BY sent_at
             RANGE BETWEEN INTERVAL '30 00:00:00' DAY TO SECOND PRECEDING
             AND INTERVAL '0 00:00:00.000001' DAY TO SECOND PRECEDING) AS INT)"""))
    # Sends are first counted per patient, so that no task sees all patients of a value.
    each = sends.groupBy("prior_sends", "PatientID").agg(F.count(F.lit(1)).alias("sends"), F.count("answered").alias("answered"))
    return each.groupBy("prior_sends").agg(
        F.sum("sends").alias("sends"), F.count("PatientID").alias("patients"), F.sum("answered").alias("answered"),
    ).withColumn("rate", F.col("answered") / F.col("sends"))


def reminder_candidates(messages: DataFrame, visits: DataFrame, visit_practices: DataFrame, practices: DataFrame,
                        survey_answers: DataFrame, as_of: datetime, delay: timedelta) -> DataFrame:
    """Visits whose initial message has waited at least ``delay`` for an answer
    and that have no follow-up yet, per channel, whatever their plan."""
    sent = "Sent = 1 AND DTGSent IS NOT NULL AND TypeID"
    ledger = messages.where("TypeID BETWEEN 2 AND 5").groupBy("VisitID").agg(
        F.expr(f"min(DTGSent) FILTER (WHERE {sent} = 2)").alias("sms"),
        F.expr(f"min(DTGSent) FILTER (WHERE {sent} = 3)").alias("email"),
        F.max("TypeID").alias("last_type"))
    waiting = ledger.where("last_type <= 3").join(visits.select("VisitID"), "VisitID", "left_semi")
    waiting = waiting.join(survey_answers.select("VisitID"), "VisitID", "left_anti")
    waiting = waiting.select("VisitID", F.expr("stack(2, 'SMS', sms, 'EMAIL', email) AS (channel, sent_at)"))
    now = F.lit(as_of).cast("timestamp_ntz")
    waiting = waiting.where(F.col("sent_at") <= F.lit(as_of - delay).cast("timestamp_ntz"))
    practice = visit_practices.groupBy("VisitID").agg(F.min("practice_code").alias("practice_code"))
    plans = practices.groupBy("practice_code").agg(F.min("PlanID").alias("PlanID"))
    return waiting.join(practice, "VisitID", "left").join(bounded_broadcast(plans), "practice_code", "left").select(
        "VisitID", "channel", "practice_code", "PlanID", "sent_at", F.extract(F.lit("DAY"), now - F.col("sent_at")).cast("int").alias("days_waiting"))


# Reference SQL (DuckDB).
_VALUES = f"""SELECT {{key}}, 'phone' AS contact, {o.e164('Phone')} AS value FROM {{source}}
  UNION ALL SELECT {{key}}, 'email', CASE WHEN {o.email_ok('Email')} THEN lower({o.trim('Email')}) END FROM {{source}}"""
CONTACT_HISTORY_SQL = f"""WITH {TYPED_INTAKE_CTE},
seen AS (SELECT * FROM ({_VALUES.format(key='PatientID_n AS PatientID, as_of, source_file, SurveyRequestID', source='typed')})
  WHERE PatientID IS NOT NULL AND value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY PatientID, contact, as_of ORDER BY source_file DESC, SurveyRequestID DESC) = 1),
starts AS (SELECT *, value IS DISTINCT FROM lag(value) OVER w AS starts FROM seen WINDOW w AS (PARTITION BY PatientID, contact ORDER BY as_of)),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY PatientID, contact ORDER BY as_of) AS version FROM starts),
versions AS (SELECT PatientID, contact, version, min(value) AS value, min(as_of) AS valid_from, count(*) AS observations
  FROM numbered GROUP BY ALL),
stored AS ({_VALUES.format(key='PatientID', source='patients')})
SELECT PatientID, contact, value, valid_from, lead(valid_from) OVER (PARTITION BY PatientID, contact ORDER BY version) AS valid_to, observations,
  CASE WHEN PatientID IN (SELECT PatientID FROM patients WHERE PatientID IS NOT NULL)
       THEN EXISTS (SELECT 1 FROM stored s WHERE s.PatientID = v.PatientID AND s.contact = v.contact AND s.value = v.value) END AS is_stored
FROM versions v"""

ERASE_PATIENTS_SQL = f"""WITH asked AS (SELECT DISTINCT PatientID FROM optout_events WHERE action = 'ERASE' AND PatientID IS NOT NULL),
own AS (SELECT DISTINCT PatientID, VisitID FROM visits),
raw AS (SELECT CASE WHEN regexp_full_match({o.trim('PatientID')}, '[0-9]+') AND TRY_CAST({o.trim('PatientID')} AS BIGINT) > 0
  THEN TRY_CAST({o.trim('PatientID')} AS BIGINT) END AS id, {o.trim('SurveyRequestID')} AS request FROM intake_rows),
p AS (SELECT PatientID, count(*) AS n FROM patients GROUP BY 1),
v AS (SELECT PatientID, count(*) AS n FROM visits GROUP BY 1),
m AS (SELECT own.PatientID, count(*) AS n FROM messages JOIN own USING (VisitID) GROUP BY 1),
s AS (SELECT own.PatientID, count(*) AS n FROM survey_answers JOIN own USING (VisitID) GROUP BY 1),
i AS (SELECT PatientID, count(*) AS n FROM (SELECT id AS PatientID FROM raw WHERE id IS NOT NULL
  UNION ALL SELECT own.PatientID FROM raw JOIN own ON raw.request = own.VisitID WHERE raw.id IS NULL) GROUP BY 1)
SELECT a.PatientID, coalesce(p.n, 0) AS patients, coalesce(v.n, 0) AS visits, coalesce(m.n, 0) AS messages, coalesce(s.n, 0) AS answers,
  coalesce(i.n, 0) AS intake
FROM asked a LEFT JOIN p USING (PatientID) LEFT JOIN v USING (PatientID) LEFT JOIN m USING (PatientID) LEFT JOIN s USING (PatientID)
  LEFT JOIN i USING (PatientID)"""

SURVEY_FATIGUE_SQL = """WITH sends AS (
  SELECT VisitID, v.PatientID, min(DTGSent) AS sent_at FROM messages m
  JOIN (SELECT VisitID, min(PatientID) AS PatientID FROM visits GROUP BY 1) v USING (VisitID)
  WHERE Sent = 1 AND TypeID IN (2, 3) AND DTGSent IS NOT NULL GROUP BY ALL),
counted AS (SELECT a.VisitID, a.PatientID, count(b.VisitID) AS prior_sends FROM sends a LEFT JOIN sends b
  ON a.PatientID = b.PatientID AND b.sent_at < a.sent_at AND b.sent_at >= a.sent_at - INTERVAL 720 HOUR GROUP BY ALL)
SELECT CAST(prior_sends AS INT) AS prior_sends, count(*) AS sends, count(DISTINCT PatientID) AS patients,
  count(*) FILTER (WHERE VisitID IN (SELECT VisitID FROM survey_answers WHERE VisitID IS NOT NULL)) AS answered, answered / sends AS rate
FROM counted GROUP BY 1"""


def reminder_candidates_sql(as_of: datetime, delay: timedelta) -> str:
    return f"""WITH first AS (
  SELECT VisitID, CASE TypeID WHEN 2 THEN 'SMS' ELSE 'EMAIL' END AS channel, min(DTGSent) AS sent_at
  FROM messages WHERE Sent = 1 AND TypeID IN (2, 3) AND DTGSent IS NOT NULL GROUP BY ALL)
SELECT VisitID, channel, p.practice_code, PlanID, sent_at,
  CAST(floor(epoch(TIMESTAMP '{as_of}' - sent_at) / 86400) AS INT) AS days_waiting
FROM first LEFT JOIN (SELECT VisitID, min(practice_code) AS practice_code FROM visit_practices GROUP BY 1) p USING (VisitID)
  LEFT JOIN (SELECT practice_code, min(PlanID) AS PlanID FROM practices GROUP BY 1) q ON p.practice_code = q.practice_code
WHERE sent_at <= TIMESTAMP '{as_of - delay}' AND VisitID IN (SELECT VisitID FROM visits)
  AND NOT EXISTS (SELECT 1 FROM survey_answers a WHERE a.VisitID = first.VisitID)
  AND NOT EXISTS (SELECT 1 FROM messages m WHERE m.VisitID = first.VisitID AND m.TypeID IN (4, 5))"""
