"""Runnable jobs: each takes a session and the folder of stored tables and
returns its result as a DataFrame.

Jobs that change a table write the new version to a fresh folder under the
session's shared checkpoint folder (``spark.checkpoint.dir``) and return what
they wrote, read back; the input tables are never overwritten. Fixed run
parameters (practice, report dates) are keyword arguments with defaults.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions.ids import dense_ids, max_or_zero
from outreach.operators import analytics, eligibility, entities, events, ledger, normalize, patients, reports, validate
from outreach.plans.intake import (
    LEDGER_COLUMNS, PATIENT_COLUMNS, VISIT_COLUMNS, IntakeBatch, IntakeOptions, natural_message_key,
)
from outreach.schemas import TABLE_SCHEMAS
from outreach.session import materialize, work_dir
from outreach.sources import notices as notice_ops
from outreach.sources.intake import READ_INTAKE_COLUMNS, csv_layouts, read_intake_csv
from outreach.sources.sinks import write_csv, write_table
from outreach.sources.tables import Tables, table_path

REPORT_DAY = date(2024, 7, 1)
REPORT_TIME = datetime(2024, 7, 1, 0, 0, 0)
STATE_TIME = datetime(2024, 4, 1, 0, 0, 0)
MODEL_SPLIT = datetime(2024, 5, 1, 0, 0, 0)
REMINDER_DELAY = timedelta(days=3)


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _batch(spark: SparkSession, folder: str, **options) -> IntakeBatch:
    return IntakeBatch(_tables(spark, folder), IntakeOptions(**options))


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.parquet(path)


def _appended(spark: SparkSession, t: Tables, rows: DataFrame, path: str) -> DataFrame:
    """Write new ledger rows in full, numbered after the stored ones, and
    return them with the columns of ``rows``."""
    rows = materialize(rows.withColumn("natural_key", natural_message_key()), "new-messages")
    ids = dense_ids(rows, "natural_key", max_or_zero(t.messages, "MessageID"), "MessageID")
    full = rows.join(ids, "natural_key")
    for c in LEDGER_COLUMNS:
        if c not in full.columns:
            full = full.withColumn(c, F.lit(None).cast(TABLE_SCHEMAS["messages"][c].dataType))
    return _written(spark, full.select(*LEDGER_COLUMNS), path).select(*(c for c in rows.columns if c != "natural_key"))


# ---- files and intake ------------------------------------------------------

def route_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every notified file with its route (new, history, resend, error)."""
    return notice_ops.route_files(_tables(spark, folder).file_notices)


def extension_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Every notified file's last extension and whether it is allowed."""
    files = notice_ops.route_files(_tables(spark, folder).file_notices)
    return notice_ops.extension_gate(files).select("bucket", "object_key", "ext", "allowed")


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Output file names and segment name of every notified file."""
    t = _tables(spark, folder)
    return notice_ops.file_manifest(notice_ops.route_files(t.file_notices), t.practices)


def read_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Typed intake: one row per file and request id."""
    return _batch(spark, folder).typed.select(*READ_INTAKE_COLUMNS)


def practice_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Intake files whose rows do not all carry their practice code."""
    t = _tables(spark, folder)
    return validate.practice_gate(t.intake_rows, t.practices).drop("rows")


def required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined intake rows with every failed rule; the full rows are written."""
    t = _tables(spark, folder)
    q = validate.required_fields(t.intake_rows, t.providers)
    out = _written(spark, q, work_dir(spark, "quarantine"))
    return out.select("source_file", "SurveyRequestID", "PatientID", "copies", "reasons")


def file_disposition(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every notified file, processed or error with the cause; the
    audit table is written."""
    b = _batch(spark, folder)
    rows = b.t.intake_rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("_rows"))
    bad = validate.required_fields(b.t.intake_rows, b.t.providers).groupBy("source_file").agg(
        F.sum("copies").alias("_bad")
    )
    f = b.files.join(rows, "source_file", "left").join(bad, "source_file", "left")
    out = f.select(
        "bucket", "object_key",
        F.when(F.col("cause").isNull(), F.lit("processed")).otherwise(F.lit("error")).alias("destination"),
        "cause",
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"),
        F.when(F.col("cause").isNull(), F.coalesce("_bad", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("quarantined"),
    )
    return _written(spark, out, work_dir(spark, "dispositions"))


# ---- normalisation ---------------------------------------------------------

def normalize_patient_names(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_patient_names(_tables(spark, folder).intake_rows)


def normalize_provider_names(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_provider_names(_tables(spark, folder).intake_rows)


def normalize_locations(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_locations(_tables(spark, folder).intake_rows)


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_dates(_tables(spark, folder).intake_rows)


def normalize_phones(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_phones(_tables(spark, folder).intake_rows)


def classify_phone_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return normalize.classify_phone_lines(t.intake_rows, t.line_prefixes)


def normalize_answers(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_answers(_tables(spark, folder).survey_answers)


def resolve_providers(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return validate.resolve_providers(t.intake_rows, t.providers)


def survey_links(spark: SparkSession, folder: str) -> DataFrame:
    return eligibility.survey_links(_batch(spark, folder))


def reason_comments(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ledger.reason_comments(t.messages, t.visit_practices, t.practices)


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    return entities.assign_ids(_batch(spark, folder))


# ---- eligibility -----------------------------------------------------------

def under_age(spark: SparkSession, folder: str) -> DataFrame:
    return eligibility.under_age(_batch(spark, folder))


def deceased(spark: SparkSession, folder: str) -> DataFrame:
    return eligibility.deceased(_batch(spark, folder))


def opted_out(spark: SparkSession, folder: str) -> DataFrame:
    return eligibility.opted_out(_batch(spark, folder))


def stale_visit(spark: SparkSession, folder: str) -> DataFrame:
    return eligibility.stale_visit(_batch(spark, folder))


def before_go_live(spark: SparkSession, folder: str) -> DataFrame:
    return eligibility.before_go_live(_batch(spark, folder))


def landline(spark: SparkSession, folder: str) -> DataFrame:
    return eligibility.landline(_batch(spark, folder))


def contact_suppression(spark: SparkSession, folder: str) -> DataFrame:
    return eligibility.contact_suppression(_batch(spark, folder))


def suppression_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return eligibility.suppression_ledger(_batch(spark, folder))


# ---- entities --------------------------------------------------------------

def lookup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return entities.lookup_by_key(_batch(spark, folder))


def keys_exist(spark: SparkSession, folder: str) -> DataFrame:
    return entities.keys_exist(_batch(spark, folder))


def new_patients(spark: SparkSession, folder: str) -> DataFrame:
    """New patients, appended to the run's patients output."""
    rows = entities.new_patients(_batch(spark, folder))
    return _written(spark, rows, work_dir(spark, "patients"))


def enrich_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return entities.enrich_contacts(_batch(spark, folder))


def new_locations(spark: SparkSession, folder: str) -> DataFrame:
    rows = entities.new_locations(_batch(spark, folder))
    return _written(spark, rows, work_dir(spark, "locations"))


def new_visits(spark: SparkSession, folder: str) -> DataFrame:
    rows = entities.new_visits(_batch(spark, folder))
    return _written(spark, rows, work_dir(spark, "visits"))


def ambiguous_provider_names(spark: SparkSession, folder: str) -> DataFrame:
    return entities.ambiguous_provider_names(_tables(spark, folder).providers)


def bare_location_matches(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return entities.bare_location_matches(t.intake_rows, t.locations)


def intake_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return entities.intake_conflicts(_tables(spark, folder).intake_rows)


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    return entities.load_counts(_batch(spark, folder))


# ---- ledger ----------------------------------------------------------------

def plan_sms(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.plan_sms(_batch(spark, folder))


def plan_email(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.plan_email(_batch(spark, folder))


def plan_both(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.plan_both(_batch(spark, folder))


def dedup_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.dedup_by_reason(_batch(spark, folder))


def dedup_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.dedup_by_type(_batch(spark, folder))


def error_export(spark: SparkSession, folder: str) -> DataFrame:
    """Refused duplicates per intake file, also written as one headed CSV
    folder per file under error/<bucket>/, named <stem>-errors.csv."""
    b = _batch(spark, folder)
    refused = ledger.error_export(b)
    out = work_dir(spark, "errors")
    rows = _written(spark, refused, os.path.join(out, "rows"))
    named = rows.withColumn("errors_name", F.concat(notice_ops.stem_of(F.col("source_file")), F.lit("-errors.csv"))).withColumn(
        "bucket", F.substring_index("source_file", "/", 1))
    write_csv(named, os.path.join(out, "error"), partition_by=["bucket", "errors_name"])
    return rows


def skip_counters(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.skip_counters(_batch(spark, folder))


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows for history files; new entities and the rows are written."""
    b = ledger.history_batch(_tables(spark, folder))
    out = work_dir(spark, "history")
    write_table(b.new_patients.select(*PATIENT_COLUMNS), os.path.join(out, "patients"))
    write_table(b.new_locations.select("LocationID", "LocationName"), os.path.join(out, "locations"))
    write_table(b.new_visits.select(*VISIT_COLUMNS), os.path.join(out, "visits"))
    return _appended(spark, b.t, ledger.history_backfill(b), os.path.join(out, "messages"))


def resend_messages(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return _appended(spark, t, ledger.resend_messages(t), work_dir(spark, "resend"))


def followup_schedule(spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME, delay_days: int = 3) -> DataFrame:
    t = _tables(spark, folder)
    rows = ledger.followup_schedule(t, as_of, delay_days)
    names = rows.columns
    return _appended(spark, t, rows.withColumn("Updated", F.lit(as_of).cast("timestamp_ntz")), work_dir(spark, "followups")).select(*names)


def advance_status(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after delivery acknowledgements, written to a new location."""
    t = _tables(spark, folder)
    acks = t.delivery_events.dropDuplicates(["event_id"])
    return _written(spark, ledger.advance_status(t.messages, acks), work_dir(spark, "messages"))


def patch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Pending messages of opted-out patients withdrawn by a field patch."""
    t = _tables(spark, folder)
    return _written(spark, ledger.withdraw_opted_out(t.messages, t.visits, t.patients), work_dir(spark, "messages"))


def delete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Erase requests: outcomes, with the remaining patients written."""
    t = _tables(spark, folder)
    outcome, remaining = ledger.delete_rows(t.patients, t.visits, t.optout_events)
    write_table(remaining, work_dir(spark, "patients"))
    return outcome


def erase_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patients erased on request with all rows that refer to them: rows
    removed per table, with the remaining tables written."""
    t = _tables(spark, folder)
    names = ("patients", "visits", "messages", "survey_answers", "intake_rows")
    keys = materialize(patients.erasure_keys(t.optout_events, t.visits), "erasure-keys")
    counts, kept = patients.erase_patients(keys, {name: getattr(t, name) for name in names})
    out = work_dir(spark, "erased")
    for name, rows in kept.items():
        write_table(rows, table_path(out, name))
    return counts


def delivery_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Current delivery state per message; the ledger with these reasons is written."""
    t = _tables(spark, folder)
    out = work_dir(spark, "delivery")
    states = _written(spark, events.delivery_outcomes(t.messages, t.delivery_events), os.path.join(out, "states"))
    write_table(events.ledger_with_outcomes(t.messages, states), os.path.join(out, "messages"))
    return states


def message_state_as_of(spark: SparkSession, folder: str, at: datetime = STATE_TIME) -> DataFrame:
    t = _tables(spark, folder)
    return events.message_state_as_of(t.messages, t.delivery_events, at)


def apply_opt_outs(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    deciding = events.deciding_opt_events(t.optout_events)
    return _written(spark, events.apply_opt_outs(t.patients, deciding), work_dir(spark, "patients"))


def load_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses table and visits with first response time, both written."""
    t = _tables(spark, folder)
    responses, visits = events.load_responses(t.survey_answers, t.visits)
    out = work_dir(spark, "responses")
    result = _written(spark, responses, os.path.join(out, "responses"))
    write_table(visits, os.path.join(out, "visits"))
    return result


def sent_after_opt_out(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return events.sent_after_opt_out(t.messages, t.visits, t.optout_events)


# ---- views and hand-off ----------------------------------------------------

def _view_tables(t: Tables):
    return t.messages, t.visits, t.patients, t.providers, t.locations


def view_pending(spark: SparkSession, folder: str) -> DataFrame:
    return reports.view_pending(*_view_tables(_tables(spark, folder)))


def view_sent(spark: SparkSession, folder: str) -> DataFrame:
    return reports.view_sent(*_view_tables(_tables(spark, folder)))


def view_not_sent(spark: SparkSession, folder: str) -> DataFrame:
    return reports.view_not_sent(*_view_tables(_tables(spark, folder)))


def view_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.view_report(t.messages, t.visits)


def _recipients(t: Tables) -> DataFrame:
    return reports.recipients(reports.view_pending(*_view_tables(t)), t.visit_practices, t.practices)


def build_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Recipient rows for the delivery service from the pending view, in the
    service's 15-column import layout (dotted attribute names). Each row names
    the practice of its visit, null when unknown."""
    return reports.build_segment(_recipients(_tables(spark, folder)), F.col("practice_code"))


def campaign_manifest(spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME) -> DataFrame:
    """Hand over the pending messages: a segment per practice, a list of
    recipients without a known practice, and then a campaign per segment."""
    t = _tables(spark, folder)
    out = work_dir(spark, "campaign")
    segment = materialize(reports.build_segment(_recipients(t), F.col("practice_code"), keep=("practice_code",)), "recipients")
    write_csv(segment.where("practice_code IS NOT NULL"), os.path.join(out, "segment"), partition_by=["practice_code"])
    write_csv(segment.where("practice_code IS NULL").drop("practice_code"), os.path.join(out, "without_practice"))
    return _written(spark, reports.campaign_manifest(segment, t.practices, as_of), os.path.join(out, "manifest"))


CAMPAIGN_MANIFEST_SQL = reports.campaign_manifest_sql(REPORT_TIME)


def client_report(spark: SparkSession, folder: str, report_day: date = REPORT_DAY) -> DataFrame:
    """Report CSV of unreported ledger rows, then visits stamped as reported."""
    t = _tables(spark, folder)
    out = work_dir(spark, "client_report")
    report = reports.view_report(t.messages, t.visits)
    write_csv(report, os.path.join(out, "report"))
    return _written(spark, reports.stamp_reported(t.visits, t.messages, report_day), os.path.join(out, "visits"))


def contact_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each patient's phone and email changed from export to export."""
    return patients.contact_history(_batch(spark, folder).typed, _tables(spark, folder).patients)


def reminder_candidates(spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME,
                        delay: timedelta = REMINDER_DELAY) -> DataFrame:
    """Visits whose initial message has had no answer for ``delay``."""
    t = _tables(spark, folder)
    return patients.reminder_candidates(
        t.messages, t.visits, t.visit_practices, t.practices, t.survey_answers, as_of, delay)


REMINDER_CANDIDATES_SQL = patients.reminder_candidates_sql(REPORT_TIME, REMINDER_DELAY)


# ---- analytics -------------------------------------------------------------

def answer_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analytics.answer_distribution(t.survey_answers, t.visits)


def contact_quality(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.contact_quality(_tables(spark, folder).intake_rows)


def survey_fatigue(spark: SparkSession, folder: str) -> DataFrame:
    """Answer rate by how often the patient was surveyed just before."""
    t = _tables(spark, folder)
    return patients.survey_fatigue(t.messages, t.visits, t.survey_answers)


def unmessaged_visits(spark: SparkSession, folder: str, as_of: date = REPORT_DAY) -> DataFrame:
    t = _tables(spark, folder)
    return analytics.unmessaged_visits(t.visits, t.messages, as_of)


def shared_contact_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.shared_contact_clusters(_tables(spark, folder).patients)


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_patients(_tables(spark, folder).visits)


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analytics.approx_latency_quantiles(t.messages, t.survey_answers, t.visits)


def approx_top_providers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_top_providers(_tables(spark, folder).visits)


def response_propensity(spark: SparkSession, folder: str, split_at: datetime = MODEL_SPLIT) -> DataFrame:
    t = _tables(spark, folder)
    return analytics.response_propensity(t.messages, t.visits, t.patients, t.locations, t.survey_answers, split_at)


def outreach_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analytics.outreach_funnel(t.visits, t.messages, t.survey_answers)


def suppression_by_location(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analytics.suppression_by_location(t.messages, t.visits)


def response_rate_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analytics.response_rate_by_provider(t.visits, t.messages, t.survey_answers)


def provider_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analytics.provider_scores(t.survey_answers, t.visits)


def score_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analytics.score_rollup(t.survey_answers, t.visits)


def daily_send_volume(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_send_volume(_tables(spark, folder).messages)


def response_latency(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analytics.response_latency(t.messages, t.survey_answers)


def posting_lag_by_practice(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.posting_lag_by_practice(_batch(spark, folder).typed)


def top_frequent_patients(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_frequent_patients(_tables(spark, folder).visits)


def top_locations(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analytics.top_locations(t.visits, t.locations)


def response_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.response_sessions(_tables(spark, folder).survey_answers)


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the stored tables' declared constraints, written."""
    t = _tables(spark, folder)
    frames = {name: getattr(t, name) for name in ("patients", "visits", "messages", "providers", "locations")}
    return _written(spark, validate.constraint_audit(frames), work_dir(spark, "violations"))



def process_intake(spark: SparkSession, folder: str) -> DataFrame:
    """The whole intake run with all outputs written; returns the new ledger rows."""
    from outreach.plans.intake_run import run_intake

    result = run_intake(_tables(spark, folder), work_dir(spark, "intake"))
    return result.ledger.select(
        "MessageID", "VisitID", "TypeID", "ReasonID", "Sent", "Updated", "DTGSent", "Address", "SurveyLink",
        "Comments",
    )


def segment_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Recipients of one intake run with the file and segment each belongs to."""
    from outreach.plans.intake_run import run_intake

    recipients = run_intake(_tables(spark, folder), work_dir(spark, "intake")).recipients
    return recipients.select("source_file", "segment_name", *(F.col(f"`{c}`").alias(c.split(".")[-1]) for c in reports.SEGMENT_COLUMNS))


def csv_intake_run(spark: SparkSession, folder: str, csv_folder: str, source_file: Column) -> DataFrame:
    """The intake run over the CSV files under ``csv_folder`` instead of the
    stored intake rows. Writes the stored tables as the next run needs them
    and a report of files that lack columns; returns the whole new ledger.
    ``source_file`` gives bucket and key of a file from column ``path``."""
    from outreach.plans.intake_run import run_intake, tables_after

    out = work_dir(spark, "csv_intake")
    layouts = materialize(csv_layouts(spark, csv_folder), "csv-layouts")
    write_table(layouts.where(F.size("missing") > 0), os.path.join(out, "incomplete_files"))
    rows = materialize(read_intake_csv(spark, csv_folder, layouts, source_file), "csv-rows")
    t = _tables(spark, folder).replace(intake_rows=rows)
    for name, table in tables_after(t, run_intake(t, os.path.join(out, "run"))).items():
        write_table(table, table_path(os.path.join(out, "tables"), name))
    return spark.read.parquet(table_path(os.path.join(out, "tables"), "messages"))
