"""Eligibility flags over typed intake rows: who may be surveyed, on which channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions import oracle as o
from outreach.functions.contacts import clean_email, email_ok, phone_e164, phone_status
from outreach.functions.dates import utc_midnight
from outreach.functions.text import clean
from outreach.sources.intake import TYPED_INTAKE_CTE
from outreach.plans.intake import DECISIONS_CTE, STALE_AFTER, TEXT_PLANS, IntakeBatch, with_line_type

KEY = ["source_file", "SurveyRequestID"]


def under_age(batch: IntakeBatch) -> DataFrame:
    """Rows whose parsed age is below the practice's minimum age (strict)."""
    t = batch.typed.where(F.col("practice_code").isNotNull() & F.col("Age_n").isNotNull())
    return t.where(F.col("Age_n") < F.col("age_min")).select(*KEY, F.col("Age_n").alias("age"), "age_min")


def deceased(batch: IntakeBatch) -> DataFrame:
    """Rows whose patient is deceased by the row's own date or the stored patient."""
    stored = batch.t.patients.select(F.col("PatientID").alias("PatientID_n"), F.col("Death").alias("_death"))
    t = batch.typed.join(stored, "PatientID_n", "left")
    flagged = t.where(F.col("DateOfDeath_d").isNotNull() | F.col("_death").isNotNull())
    return flagged.select(
        *KEY,
        F.coalesce("DateOfDeath_d", "_death").alias("death_date"),
        F.col("DateOfDeath_d").isNotNull().alias("from_row"),
    )


def opted_out(batch: IntakeBatch) -> DataFrame:
    """Rows whose stored patient has opted out; unknown patients never are."""
    stored = batch.t.patients.where(F.col("OptOut") == 1).select(F.col("PatientID").alias("PatientID_n"))
    return batch.typed.join(stored, "PatientID_n", "left_semi").select(*KEY, F.col("PatientID_n").alias("PatientID"))


def is_stale(as_of: str, service_date: str) -> F.Column:
    """Arrival more than 30 days (as a time interval) after midnight UTC of the service date."""
    return F.col(as_of) > utc_midnight(service_date) + F.expr(STALE_AFTER)


def stale_visit(batch: IntakeBatch) -> DataFrame:
    """Rows served more than 30 days before their file arrived."""
    t = batch.typed.where(F.col("DateOfService_d").isNotNull())
    flagged = t.where(is_stale("as_of", "DateOfService_d"))
    days = F.floor(
        (F.unix_seconds(F.col("as_of")) - F.unix_seconds(utc_midnight("DateOfService_d"))) / F.lit(86400)
    )
    return flagged.select(*KEY, F.col("DateOfService_d").alias("DateOfService"), "as_of",
                          days.cast("int").alias("days_old"))


def before_go_live(batch: IntakeBatch) -> DataFrame:
    """Rows served before their practice started automated outreach."""
    t = batch.typed.where(F.col("practice_code").isNotNull() & F.col("DateOfService_d").isNotNull())
    return t.where(F.col("DateOfService_d") < F.col("go_live")).select(
        *KEY, F.col("DateOfService_d").alias("DateOfService"), "go_live"
    )


def typed_contacts(batch: IntakeBatch) -> DataFrame:
    """Effective contacts for every typed row: the stored patient's values
    when stored, even if blank, else the row's own normalised values."""
    stored = batch.t.patients.select(
        F.col("PatientID").alias("PatientID_n"), F.lit(True).alias("_stored"),
        F.col("Phone").alias("_sp"), F.col("PhoneType").alias("_spt"), F.col("Email").alias("_se"),
    )
    t = batch.typed.join(stored, "PatientID_n", "left")
    status = phone_status("Phone")
    t = t.withColumn("_rp", F.when(status == "ok", phone_e164("Phone")).when(status == "impossible", clean("Phone")))
    t = with_line_type(t, "_rp", "_rpt", batch.t.line_prefixes)
    t = with_line_type(t, "_sp", "_spc", batch.t.line_prefixes)
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    phone = F.when(is_stored, clean("_sp")).otherwise(F.col("_rp"))
    stored_type = F.coalesce("_spt", F.when(clean("_sp").isNotNull(), F.col("_spc")))
    line_type = F.when(is_stored, stored_type).otherwise(F.col("_rpt"))
    email = F.when(is_stored, clean_email("_se")).otherwise(clean_email("Email"))
    return t.select("*", phone.alias("c_phone"), line_type.cast("int").alias("c_line_type"), email.alias("c_email"))


def channel_reasons(phone: str, line_type: str, email: str) -> tuple[F.Column, F.Column]:
    """(phone_reason, email_reason): 5 blank phone, 7 impossible phone or
    landline; 6 blank or malformed email."""
    phone_reason = F.when(F.col(phone).isNull(), F.lit(5)).when(
        phone_e164(phone).isNull() | (F.coalesce(F.col(line_type), F.lit(-1)) == 2), F.lit(7)
    )
    email_reason = F.when(~email_ok(email), F.lit(6))
    return phone_reason, email_reason


def contact_suppression(batch: IntakeBatch) -> DataFrame:
    """Per typed row, which channels its effective contact data blocks."""
    t = typed_contacts(batch)
    phone_reason, email_reason = channel_reasons("c_phone", "c_line_type", "c_email")
    return t.select(*KEY, phone_reason.alias("phone_reason"), email_reason.alias("email_reason"))


def landline(batch: IntakeBatch) -> DataFrame:
    """Rows of texting practices whose effective phone is a landline."""
    t = typed_contacts(batch).where(F.col("PlanID").isin(*TEXT_PLANS))
    return t.where(F.col("c_line_type") == 2).select(
        *KEY, F.col("c_phone").alias("phone"), F.col("c_line_type").alias("line_type")
    )


def suppression_ledger(batch: IntakeBatch) -> DataFrame:
    """One row per (kept visit, failed rule), before ledger de-duplication."""
    return batch.suppressions.select("VisitID", F.col("ReasonID").cast("int"), "source_file")


def survey_links(batch: IntakeBatch) -> DataFrame:
    """Survey link per typed row with a resolvable provider."""
    from outreach.operators.validate import resolve_providers

    resolved = resolve_providers(batch.typed, batch.t.providers).where(F.col("ProviderID").isNotNull())
    urls = batch.t.providers.select("ProviderID", "SurveyURL")
    t = batch.typed.join(resolved.select("ServicingProvider", "ProviderID"), "ServicingProvider").join(
        urls, "ProviderID"
    )
    return t.select(
        *KEY, "ProviderID",
        F.concat(F.col("SurveyURL"), F.lit("?id="), F.col("SurveyRequestID")).alias("SurveyLink"),
    )


# Reference SQL (DuckDB) for the flags over typed intake rows.
UNDER_AGE_SQL = f"""WITH {TYPED_INTAKE_CTE}
SELECT source_file, SurveyRequestID, Age_n AS age, age_min FROM typed
WHERE practice_code IS NOT NULL AND Age_n IS NOT NULL AND Age_n < age_min"""

STALE_VISIT_SQL = f"""WITH {TYPED_INTAKE_CTE}
SELECT source_file, SurveyRequestID, DateOfService_d AS DateOfService, as_of,
  CAST(floor(epoch(as_of - CAST(DateOfService_d AS TIMESTAMP)) / 86400) AS INT) AS days_old FROM typed
WHERE DateOfService_d IS NOT NULL AND as_of > CAST(DateOfService_d AS TIMESTAMP) + INTERVAL 30 DAY"""

BEFORE_GO_LIVE_SQL = f"""WITH {TYPED_INTAKE_CTE}
SELECT source_file, SurveyRequestID, DateOfService_d AS DateOfService, go_live FROM typed
WHERE practice_code IS NOT NULL AND DateOfService_d IS NOT NULL AND DateOfService_d < go_live"""

DECEASED_SQL = f"""WITH {TYPED_INTAKE_CTE}
SELECT t.source_file, t.SurveyRequestID, coalesce(t.DateOfDeath_d, p.Death) AS death_date,
  t.DateOfDeath_d IS NOT NULL AS from_row
FROM typed t LEFT JOIN patients p ON t.PatientID_n = p.PatientID
WHERE t.DateOfDeath_d IS NOT NULL OR p.Death IS NOT NULL"""

OPTED_OUT_SQL = f"""WITH {TYPED_INTAKE_CTE}
SELECT t.source_file, t.SurveyRequestID, t.PatientID_n AS PatientID
FROM typed t JOIN patients p ON t.PatientID_n = p.PatientID WHERE p.OptOut = 1"""

POSTING_LAG_BY_PRACTICE_SQL = f"""WITH {TYPED_INTAKE_CTE}
SELECT practice_code, count(*) AS rows, count(*) FILTER (WHERE PostDate_d - DateOfService_d < 0) AS negative_lag,
  avg(PostDate_d - DateOfService_d) AS mean_lag, CAST(max(PostDate_d - DateOfService_d) AS INT) AS max_lag
FROM typed WHERE practice_code IS NOT NULL AND DateOfService_d IS NOT NULL AND PostDate_d IS NOT NULL
GROUP BY practice_code"""

SUPPRESSION_LEDGER_SQL = f"""WITH {DECISIONS_CTE}
SELECT VisitID, ReasonID, source_file FROM suppressed"""

# Reference SQL (DuckDB): effective contacts of every typed row (stored
# patient, else the row's own values), as the CTE typed_contacts.
TYPED_CONTACTS_CTE = f"""{DECISIONS_CTE},
row_phones AS (SELECT {o.e164('Phone')} AS e FROM typed UNION SELECT {o.e164('Phone')} FROM patients),
row_lt AS (SELECT a.e, coalesce(arg_max(lp.line_type, length(lp.prefix)), 1) AS line_type
           FROM row_phones a LEFT JOIN line_prefixes lp ON starts_with(a.e, lp.prefix) WHERE a.e IS NOT NULL
           GROUP BY a.e),
typed_contacts AS (
  SELECT t.*,
    CASE WHEN p.PatientID IS NOT NULL THEN CASE WHEN {o.blank('p.Phone')} THEN NULL ELSE {o.trim('p.Phone')} END
         WHEN {o.blank('t.Phone')} THEN NULL
         ELSE coalesce({o.e164('t.Phone')}, {o.trim('t.Phone')}) END AS c_phone,
    CASE WHEN p.PatientID IS NOT NULL THEN coalesce(p.PhoneType, CASE WHEN {o.blank('p.Phone')} THEN NULL
           WHEN {o.e164('p.Phone')} IS NULL THEN 0 ELSE ls.line_type END)
         WHEN {o.blank('t.Phone')} THEN NULL
         WHEN {o.e164('t.Phone')} IS NULL THEN 0 ELSE lr.line_type END AS c_line_type,
    CASE WHEN p.PatientID IS NOT NULL THEN CASE WHEN {o.blank('p.Email')} THEN NULL ELSE lower({o.trim('p.Email')}) END
         WHEN {o.blank('t.Email')} THEN NULL ELSE lower({o.trim('t.Email')}) END AS c_email
  FROM typed t LEFT JOIN patients p ON p.PatientID = t.PatientID_n
  LEFT JOIN row_lt ls ON ls.e = {o.e164('p.Phone')} LEFT JOIN row_lt lr ON lr.e = {o.e164('t.Phone')})"""

CONTACT_SUPPRESSION_SQL = f"""WITH {TYPED_CONTACTS_CTE}
SELECT source_file, SurveyRequestID,
  CASE WHEN c_phone IS NULL THEN 5 WHEN {o.e164('c_phone')} IS NULL OR coalesce(c_line_type, -1) = 2 THEN 7 END
    AS phone_reason,
  CASE WHEN NOT {o.email_ok('c_email')} THEN 6 END AS email_reason
FROM typed_contacts"""

LANDLINE_SQL = f"""WITH {TYPED_CONTACTS_CTE}
SELECT source_file, SurveyRequestID, c_phone AS phone, c_line_type AS line_type
FROM typed_contacts WHERE PlanID IN (1, 3, 4, 5) AND c_line_type = 2"""

SURVEY_LINKS_SQL = f"""WITH {DECISIONS_CTE}
SELECT t.source_file, t.SurveyRequestID, s.ProviderID, pr.SurveyURL || '?id=' || t.SurveyRequestID AS SurveyLink
FROM typed t JOIN sp_ids s ON s.name = t.ServicingProvider JOIN providers pr ON pr.ProviderID = s.ProviderID"""
