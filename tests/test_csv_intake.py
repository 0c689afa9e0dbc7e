"""Intake from CSV files. All rows are made up for the test."""

import datetime as dt
import os
import re
import tempfile

from pyspark.sql import functions as F

from outreach.operators import ledger
from outreach.plans.intake import PATIENT_COLUMNS
from outreach.schemas import INTAKE_COLUMNS, TABLE_SCHEMAS
from outreach.sources.intake import csv_layouts, read_intake_csv
from tests.golden import golden_tables

FILES = {
    "full.csv": '﻿SurveyRequestID,UUID,PatientName,Age\n1,u1,"TESTER, ""A""\nB", 30 \n2,,,""\n',
    "short.csv": '"Age","SurveyRequestID"\n41,SurveyRequestID\n',
    "unknown.csv": "Ref,Age\nx,50\n",
    "empty.csv": "",
}


def test_each_file_is_read_by_its_own_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    layouts = csv_layouts(spark, folder)
    missing = {os.path.basename(r.path): r.missing for r in layouts.collect()}
    assert set(missing) == set(FILES) and len(missing["empty.csv"]) == len(INTAKE_COLUMNS) - 2
    assert "SurveyRequestID" in missing["unknown.csv"] and "SurveyRequestID" not in missing["short.csv"]
    rows = read_intake_csv(spark, folder, layouts, F.substring_index("path", "/", -1))
    got = {(r.source_file, r.SurveyRequestID, r.UUID, r.PatientName, r.Age) for r in rows.collect()}
    assert got == {
        ("full.csv", "1", "u1", 'TESTER, "A"\nB', " 30 "), ("full.csv", "2", None, None, None),
        ("short.csv", "SurveyRequestID", None, None, "41"), ("unknown.csv", None, None, None, "50"),
    }


def test_only_files_with_line_breaks_in_values_are_read_whole(spark):
    """A large file without line breaks in values spreads over many tasks."""
    folder = tempfile.mkdtemp(prefix="csv-split-")
    with open(os.path.join(folder, "plain.csv"), "w", encoding="utf-8") as f:
        f.write("SurveyRequestID,PatientName\n" + "".join(f'{i},"TESTER, {i}"\n' for i in range(20_000)))
    with open(os.path.join(folder, "broken.csv"), "w", encoding="utf-8") as f:
        f.write("PatientName,SurveyRequestID\n" + "".join(f'"TESTER,\n{i}",b{i}\n' for i in range(5_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        layouts = csv_layouts(spark, folder)
        assert {os.path.basename(r.path): r.line_break for r in layouts.collect()} == {"plain.csv": False, "broken.csv": True}
        rows = read_intake_csv(spark, folder, layouts, F.substring_index("path", "/", -1))
        found = rows.withColumn("task", F.spark_partition_id()).groupBy("source_file").agg(
            F.countDistinct("task"), F.countDistinct("SurveyRequestID", "PatientName"), F.count("*")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r[0]: r[2:] for r in found} == {"plain.csv": (20_000, 20_000), "broken.csv": (5_000, 5_000)}
    tasks = {r[0]: r[1] for r in found}
    assert tasks["broken.csv"] == 1 and tasks["plain.csv"] > 4


def test_a_patch_changes_only_the_supplied_fields(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "z")], "id int, name string, note string")
    patches = spark.createDataFrame([(1, None, "new", ["name"]), (3, None, None, ["note"]), (9, "q", "q", ["name"])],
                                    "id int, name string, note string, supplied array<string>")
    assert sorted(map(tuple, ledger.patch_rows(rows, patches, "id", "supplied").collect()), key=lambda r: r[0]) == [
        (1, None, "x"), (2, "b", "y"), (3, "c", None)]


def test_withdrawing_patches_each_message_once(spark):
    tables = golden_tables(spark)
    message = {"MessageID": 1, "TypeID": 2, "VisitID": "v", "ReasonID": 1, "Address": "+12125553008"}
    visit = {"VisitID": "v", "PatientID": 708}
    frame = lambda name, rows: spark.createDataFrame([tuple(r.get(c) for c in TABLE_SCHEMAS[name].names) for r in rows], TABLE_SCHEMAS[name])
    got = ledger.withdraw_opted_out(frame("messages", [message]), frame("visits", [visit, visit]), tables.patients.select(*PATIENT_COLUMNS)).collect()
    assert [(r.MessageID, r.ReasonID, r.Address) for r in got] == [(1, 8, None)]


def practice_tables(spark):
    """Three practices, one visit without a practice and one whose practice isn't configured."""
    config = [(f"P{i}", f"PRACTICE {i}", f"b{i}", 3, 10 + i, dt.date(2021, 1, 1), f"sms{i}", f"email{i}") for i in (1, 2, 3)]
    links = [("v1", "P1"), ("v2", "P2"), ("v3", "P2"), ("v5", "P9")]
    return spark.createDataFrame(links, "VisitID string, practice_code string"), spark.createDataFrame(config, TABLE_SCHEMAS["practices"])


def test_reason_comments_name_the_minimum_age_of_the_visits_practice(spark):
    rows = [(i, f"v{i}", 3, None) for i in range(1, 6)] + [(6, "v1", 1, dt.datetime(2024, 5, 6, 7, 8, 9, 123456)), (7, "v1", 99, None)]
    messages = spark.createDataFrame(rows, "MessageID long, VisitID string, ReasonID int, Updated timestamp_ntz")
    comments = {r.MessageID: r.Comments for r in ledger.reason_comments(messages, *practice_tables(spark)).collect()}
    assert {i: re.findall("[0-9]+", comments[i]) for i in range(1, 6)} == {1: ["11"], 2: ["12"], 3: ["12"], 4: ["0"], 5: ["0"]}
    assert "2024-05-06 07:08:09" in comments[6] and comments[7] is None
