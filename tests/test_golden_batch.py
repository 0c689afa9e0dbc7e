import os
import re
import tempfile

from pyspark.sql import functions as F

from outreach.operators import eligibility
from outreach.plans.intake import IntakeBatch, IntakeOptions
from tests.golden import EXPECTED, ROWS, golden_tables, request_id


def ledger_by_visit(df):
    out = {}
    for r in df.select("VisitID", "TypeID", "ReasonID").collect():
        out.setdefault(r.VisitID, set()).add((r.TypeID, r.ReasonID))
    return out


def test_golden_ledger_rows(spark):
    batch = IntakeBatch(golden_tables(spark))
    assert ledger_by_visit(batch.new_ledger) == EXPECTED
    ids = sorted(r.MessageID for r in batch.new_ledger.collect())
    assert ids == list(range(1, 15))


def test_golden_links_contacts_and_entities(spark):
    batch = IntakeBatch(golden_tables(spark))
    rows = {(r.VisitID, r.TypeID): r for r in batch.new_ledger.collect()}
    assert rows[(request_id(1), 2)].SurveyLink == "https://example.com/q?id=" + request_id(1)
    assert rows[(request_id(1), 2)].Address == "+12125553001"
    assert rows[(request_id(9), 3)].Address == "old@example.com"
    assert rows[(request_id(6), 3)].SurveyLink == "https://example.com/d?id=" + request_id(6)
    assert str(rows[(request_id(1), 2)].Updated) == "2022-03-20 08:30:00"
    assert batch.new_patients.count() == 7
    names = {r.PatientID: (r.PatientLast, r.PatientFirst, r.PatientMiddle) for r in batch.new_patients.collect()}
    assert names[701] == ("TESTER", "NUMBER", "B")
    assert names[702] == ("TESTER", "NUMBER", "C")
    locations = {r.location_key: r.LocationID for r in batch.new_locations.collect()}
    assert locations == {"44": 44, "test bus": 45}
    visits = {r.VisitID: r.LocationID for r in batch.new_visits.collect()}
    assert len(visits) == 9 and visits[request_id(9)] == 45 and visits[request_id(6)] == 44
    reasons = {r.SurveyRequestID: r.reasons for r in batch.quarantined.collect()}
    assert reasons == {request_id(10): ["blank_PatientName"], request_id(11): ["unknown_provider"]}


def test_rows_move_once_until_one_per_request_id_is_kept(spark):
    kept = IntakeBatch(golden_tables(spark), IntakeOptions(materialize=False)).kept
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*SurveyRequestID", plan)) == 1


def test_a_stored_line_type_counts_without_a_phone(spark):
    tables = golden_tables(spark)
    blank = tables.patients.withColumn("Phone", F.lit(" ")).withColumn("PhoneType", F.lit(2))
    found = eligibility.landline(IntakeBatch(tables.replace(patients=blank))).collect()
    assert {(r.SurveyRequestID, r.phone, r.line_type) for r in found} == {
        (request_id(6), "+13035553006", 2), (request_id(8), None, 2), (request_id(9), None, 2)}


def test_golden_fallback_sends_email_only_when_texting_is_blocked(spark):
    batch = IntakeBatch(golden_tables(spark), IntakeOptions(fallback=True))
    pending = batch.new_ledger.where(F.col("ReasonID") == 1).select("VisitID", "TypeID").collect()
    assert sorted((r.VisitID[-2:], r.TypeID) for r in pending) == [("01", 2), ("04", 3), ("06", 3), ("09", 2)]


def test_practice_mismatch_rejects_the_whole_file(spark):
    rows = list(ROWS)
    rows[2] = tuple("demo" if i == 1 else v for i, v in enumerate(rows[2]))
    batch = IntakeBatch(golden_tables(spark, rows))
    assert batch.new_ledger.count() == 0
    assert batch.files.select("cause").first().cause == "practice"
