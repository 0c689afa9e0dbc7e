"""Row-level rules on small, made-up values, including odd ones."""

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from outreach.functions.contacts import email_ok, phone_e164, phone_status
from outreach.functions.dates import parse_intake_date
from outreach.functions.text import fold_name, name_match_key, split_person_name
from outreach.operators.normalize import canonical_answer, location_parts


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_person_names(spark):
    df = one_col(spark, ["ALDER,  LEE", "BIRCH, J ALEX", "NOCOMMA", "VAN DORN, KIM H", " , X", "A,", None,
                         "LAST,\tFIRST  MID  DLE"])
    parts = split_person_name("v")
    got = {r.v: (r.last, r.first, r.middle, r.valid) for r in df.select(
        "v", *[c.alias(k) for k, c in parts.items()]).collect()}
    assert got["ALDER,  LEE"] == ("ALDER", "LEE", None, True)
    assert got["BIRCH, J ALEX"] == ("BIRCH", "J", "ALEX", True)
    assert got["NOCOMMA"] == (None, None, None, False)
    assert got["VAN DORN, KIM H"] == ("VAN DORN", "KIM", "H", True)
    assert got[" , X"][3] is False
    assert got["A,"][3] is False
    assert got[None] == (None, None, None, False)
    assert got["LAST,\tFIRST  MID  DLE"] == ("LAST", "FIRST", "MID DLE", True)


def test_names_match_without_accents_in_any_script(spark):
    """Made-up names with accents, the same decomposed, and without accents."""
    pairs = [("Παπαδόπουλος", "παπαδοπουλος"), ("Ёлкин Андрей", "елкин андреи"), ("Nguyễn Thị Ưu", "nguyen thi uu"), ("Šťastný", "stastny")]
    names = [(unicodedata.normalize(form, name), plain) for name, plain in pairs for form in ("NFC", "NFD")]
    rows = spark.createDataFrame(names, "v string, plain string").select(fold_name("v").alias("k"), "plain").collect()
    assert [r.k for r in rows] == [r.plain for r in rows]


def test_name_keys_ignore_case_accents_and_spacing(spark):
    df = spark.createDataFrame([("NÚÑEZA", "JOSÉ"), ("nunezA", " Jose "), ("", "X")], "l string, f string")
    keys = [r.k for r in df.select(name_match_key("l", "f").alias("k")).collect()]
    assert keys == ["nuneza|jose", "nuneza|jose", None]
    decomposed = one_col(spark, ["José"]).select(fold_name("v").alias("k")).first().k
    assert decomposed == "jose"


def test_phones(spark):
    df = one_col(spark, ["(202)5550101", "202-555-0101", "+1 202 555 0101", "12025550101", "202555010", "N/A",
                         "  ", None, "22025550101"])
    got = {r.v: (r.e, r.s) for r in df.select("v", phone_e164("v").alias("e"), phone_status("v").alias("s")).collect()}
    for v in ["(202)5550101", "202-555-0101", "+1 202 555 0101", "12025550101"]:
        assert got[v] == ("+12025550101", "ok")
    assert got["202555010"] == (None, "impossible")
    assert got["N/A"] == (None, "impossible")
    assert got["  "] == (None, "blank")
    assert got[None] == (None, "blank")
    assert got["22025550101"] == (None, "impossible")


def test_emails(spark):
    df = one_col(spark, [" A@Example.COM ", "x at y", "x@", "@y.com", "a@b", "a@.com", "a b@c.com", "a@b.c", None,
                         "a@@b.com"])
    got = {r.v: r.ok for r in df.select("v", email_ok("v").alias("ok")).collect()}
    assert got == {" A@Example.COM ": True, "x at y": False, "x@": False, "@y.com": False, "a@b": False,
                   "a@.com": False, "a b@c.com": False, "a@b.c": True, None: False, "a@@b.com": False}


def test_dates(spark):
    df = one_col(spark, ["6/1/2021", " 06/05/2021 ", "2021-6-1", "2/30/2024", "6/1/21", "", "abc", "2/29/2024"])
    got = {r.v: r.d for r in df.select("v", parse_intake_date("v").alias("d")).collect()}
    assert got["6/1/2021"] == dt.date(2021, 6, 1)
    assert got[" 06/05/2021 "] == dt.date(2021, 6, 5)
    assert got["2021-6-1"] == dt.date(2021, 6, 1)
    assert got["2/29/2024"] == dt.date(2024, 2, 29)
    for bad in ["2/30/2024", "6/1/21", "", "abc"]:
        assert got[bad] is None


def test_locations(spark):
    df = one_col(spark, ["(1)  MAIN CAMPUS ", "MOBILE  UNIT", "(12)", "( 3) X", "  "])
    parts = location_parts("v")
    got = {r.v: (r.i, r.n) for r in df.select("v", parts["location_id"].alias("i"),
                                              parts["location_name"].alias("n")).collect()}
    assert got["(1)  MAIN CAMPUS "] == (1, "MAIN CAMPUS")
    assert got["MOBILE  UNIT"] == (None, "MOBILE UNIT")
    assert got["(12)"] == (12, None)
    assert got["( 3) X"] == (None, "( 3) X")
    assert got["  "] == (None, None)


def test_answers(spark):
    df = one_col(spark, [" very good ", "VERY GOOD", "Very  Good", "N/A", "", "Poor"])
    parts = canonical_answer("v")
    got = {r.v: (r.c, r.s) for r in df.select("v", parts["canonical"].alias("c"),
                                              parts["label_score"].alias("s")).collect()}
    assert got[" very good "] == ("Very Good", 4) == got["VERY GOOD"] == got["Very  Good"]
    assert got["N/A"] == (None, None) and got[""] == (None, None)
    assert got["Poor"] == ("Poor", 1)


def test_utc_conversions_do_not_depend_on_session_zone(spark):
    from outreach.functions.dates import utc_wall_clock

    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 1, 58, 4),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        inst = df.select(F.to_timestamp(F.lit("2024-01-07 01:58:04+00:00")).alias("t"))
        assert str(inst.select(utc_wall_clock("t").alias("u")).first().u) == "2024-01-07 01:58:04"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
