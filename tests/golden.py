"""A small hand-checked intake batch. Every name, number and address here is
made up for the test; phones use the 555 exchange and mail hosts example.com."""

from __future__ import annotations

import datetime as dt

from outreach.schemas import TABLE_SCHEMAS
from outreach.sources.tables import Tables

BUCKET = "demo-bucket"
KEY = "input/golden-batch.csv"
SOURCE = f"{BUCKET}/{KEY}"
AS_OF = "2022-03-20T08:30:00.000Z"

HEADER = ("SurveyRequestID,PracticeName,PatientID,PatientName,Age,Phone,Email,DateOfService,ProviderTitle,"
          "ServicingProvider,LocationName,PostDate,DateOfDeath,SurveyLink")

def visit(number: int, **changes: str | None) -> tuple:
    """A row that every rule accepts, but for ``changes``."""
    row = dict.fromkeys(HEADER.split(","))
    row |= {
        "SurveyRequestID": request_id(number), "PracticeName": "DEMO", "PatientID": str(700 + number),
        "PatientName": f"TESTER, NUMBER {'ABCDEFGHIJKL'[number]}", "Age": "33", "Phone": f"212-555-{3000 + number}",
        "Email": f"tester{number}@example.com", "DateOfService": "3/10/2022", "ProviderTitle": "DO",
        "ServicingProvider": "QUILL, ROBIN", "LocationName": "(1) TEST HOUSE", "PostDate": "3/11/2022",
    }
    return tuple((row | changes).values())


def request_id(number: int) -> str:
    return f"20220310{number:010d}"


# Rows of one intake file, in the layout without UUID and VisitNumber. Each
# but the first breaks one rule or uses one exception.
ROWS = [
    visit(1),
    visit(2, Age="9"),
    visit(3, DateOfDeath="03/12/2022"),
    visit(4, Phone=None),
    visit(5, Phone="555-3005", Email=None),
    visit(6, Phone="303.555.3006", ServicingProvider="DEL MAR, TONI K", LocationName="(44) TEST ANNEX"),
    visit(7, DateOfService="1/4/2022"),
    visit(8),
    visit(9, LocationName="TEST BUS"),
    visit(10, PatientName=None),
    visit(11, ServicingProvider="STRANGER, A"),
    visit(1),
    visit(0, SurveyRequestID=" "),
]

# Expected ledger rows per request id: (TypeID, ReasonID).
EXPECTED = {
    request_id(1): {(2, 1), (3, 1)},
    request_id(2): {(0, 3)},
    request_id(3): {(0, 4)},
    request_id(4): {(0, 5), (3, 1)},
    request_id(5): {(0, 6), (0, 7)},
    request_id(6): {(0, 7), (3, 1)},
    request_id(7): {(0, 10)},
    request_id(8): {(0, 8)},
    request_id(9): {(2, 1), (3, 1)},
}

COLUMNS = HEADER.split(",")


def intake_frame(spark, rows=ROWS, source=SOURCE):
    data = []
    for r in rows:
        d = dict(zip(COLUMNS, r))
        data.append(tuple([source] + [d.get(c) for c in TABLE_SCHEMAS["intake_rows"].fieldNames()[1:]]))
    return spark.createDataFrame(data, TABLE_SCHEMAS["intake_rows"])


def golden_tables(spark, rows=ROWS, plan=3) -> Tables:
    s = TABLE_SCHEMAS
    notices = spark.createDataFrame(
        [(1, dt.datetime(2022, 3, 20, 8, 30, 5), [(AS_OF, "ObjectCreated:Put", ((BUCKET,), (KEY, 100)))])],
        s["file_notices"],
    )
    practices = spark.createDataFrame(
        [("DEMO", "DEMO PRACTICE", BUCKET, plan, 18, dt.date(2021, 1, 1), "tpl-sms", "tpl-email")], s["practices"]
    )
    prefixes = spark.createDataFrame([("+1303", 2)], s["line_prefixes"])
    providers = spark.createDataFrame([
        (1, "Provider", "Provider", "General", "", "", "https://example.com/gp"),
        (2, "DO", "Quill", "Robin", None, None, "https://example.com/q"),
        (3, None, "Del Mar", "Toni", None, None, "https://example.com/d"),
    ], s["providers"])
    locations = spark.createDataFrame([(1, "TEST HOUSE", None, None, None, None)], s["locations"])
    t0 = dt.datetime(2021, 1, 1)
    patients = spark.createDataFrame([
        (708, t0, None, "TESTER", "NUMBER", "I", 33, None, "+12125553008", 1, "tester8@example.com", 1),
        (709, t0, None, "TESTER", "NUMBER", "J", 33, None, "+12125553999", 1, "old@example.com", 0),
    ], s["patients"])
    empty = {name: spark.createDataFrame([], s[name]) for name in
             ("visits", "messages", "survey_answers", "optout_events", "delivery_events")}
    return Tables(spark, "", intake_rows=intake_frame(spark, rows), file_notices=notices, practices=practices,
                  line_prefixes=prefixes, providers=providers, locations=locations, patients=patients, **empty)
