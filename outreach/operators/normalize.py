"""Normalisation jobs: each maps the distinct raw values of one intake or
answer column to clean values. Working on distinct values keeps the work
proportional to the variety of the data, and partial aggregation removes
repeats before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.contacts import phone_e164, phone_status
from outreach.functions.dates import parse_intake_date
from outreach.functions import oracle as o
from outreach.functions.joins import longest_prefix
from outreach.functions.sql import Expr, case
from outreach.functions.text import (
    collapse_ws_sql,
    fold_case_space,
    fold_case_space_sql,
    name_match_key_sql,
    person_name_sql,
    split_person_name,
    strip_ws_sql,
)

# Canonical answer labels and their scores, best first.
ANSWER_LABELS = [("Excellent", 5), ("Very Good", 4), ("Good", 3), ("Fair", 2), ("Poor", 1)]


def normalize_patient_names(intake_rows: DataFrame) -> DataFrame:
    """Split each distinct PatientName into last, first and middle names."""
    names = intake_rows.select("PatientName").where(F.col("PatientName").isNotNull()).distinct()
    parts = split_person_name("PatientName")
    return names.select("PatientName", parts["last"].alias("last"), parts["first"].alias("first"),
                        parts["middle"].alias("middle"), parts["valid"].alias("valid"))


def provider_name_parts(c: str) -> dict[str, F.Column]:
    parts = person_name_sql(c)
    parts["match_key"] = name_match_key_sql(parts["last"], parts["first"])
    return {k: F.expr(v) for k, v in parts.items()}


def normalize_provider_names(intake_rows: DataFrame) -> DataFrame:
    """Split each distinct ServicingProvider and build its match key
    (folded last name '|' folded first name)."""
    names = intake_rows.select("ServicingProvider").where(F.col("ServicingProvider").isNotNull()).distinct()
    parts = provider_name_parts("ServicingProvider")
    return names.select("ServicingProvider", parts["last"].alias("last"), parts["first"].alias("first"),
                        parts["middle"].alias("middle"), parts["match_key"].alias("match_key"))


def location_parts_sql(c: str) -> dict[str, Expr]:
    """``(12) NAME`` gives id 12 and name NAME; a bare label keeps a null id."""
    label = strip_ws_sql(c)
    numbered = rf"({label} RLIKE r'^\([0-9]+\)')"
    loc_id = Expr(rf"CASE WHEN {numbered} THEN try_cast(regexp_extract({label}, r'^\(([0-9]+)\)', 1) AS BIGINT) END")
    rest = Expr(rf"CASE WHEN {numbered} THEN regexp_extract({label}, r'(?s)^\([0-9]+\)(.*)$', 1) ELSE {label} END")
    name = collapse_ws_sql(rest)
    return {"location_id": loc_id, "location_name": Expr(f"CASE WHEN length({name}) > 0 THEN {name} END")}


def location_parts(c: str) -> dict[str, F.Column]:
    return {k: F.expr(v) for k, v in location_parts_sql(c).items()}


def normalize_locations(intake_rows: DataFrame) -> DataFrame:
    """Split each distinct LocationName into a numeric id and a name."""
    labels = intake_rows.select("LocationName").where(F.col("LocationName").isNotNull()).distinct()
    parts = location_parts("LocationName")
    return labels.select("LocationName", parts["location_id"].alias("location_id"),
                         parts["location_name"].alias("location_name"))


def normalize_dates(intake_rows: DataFrame) -> DataFrame:
    """Parse each distinct date text found in the three intake date columns."""
    values = (
        intake_rows.select(F.explode(F.array("DateOfService", "PostDate", "DateOfDeath")).alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return values.select("value", parse_intake_date("value").alias("parsed"))


def normalize_phones(intake_rows: DataFrame) -> DataFrame:
    """Each distinct Phone (null included) with its +1 form and status."""
    phones = intake_rows.select("Phone").distinct()
    return phones.select("Phone", phone_e164("Phone").alias("e164"), phone_status("Phone").alias("status"))


def phone_line_types(phones: DataFrame, e164_col: str, line_prefixes: DataFrame) -> DataFrame:
    """Line type of each distinct number by its longest listed prefix; numbers
    matching no prefix are mobile (1)."""
    best = longest_prefix(phones, e164_col, line_prefixes, "prefix", ["line_type"])
    return best.select(
        F.col(e164_col),
        F.col("prefix").alias("matched_prefix"),
        F.coalesce(F.col("line_type"), F.lit(1)).alias("line_type"),
    )


def classify_phone_lines(intake_rows: DataFrame, line_prefixes: DataFrame) -> DataFrame:
    """Line type for every distinct possible intake phone number."""
    e164 = intake_rows.select(phone_e164("Phone").alias("e164"))
    return phone_line_types(e164, "e164", line_prefixes)


def canonical_answer(c: str) -> dict[str, F.Column]:
    """The canonical label and score of a raw answer text, ignoring case and spacing."""
    fold = fold_case_space_sql(c)
    label = case(Expr(fold), [(text.lower(), text) for text, _ in ANSWER_LABELS])
    score = case(Expr(fold), [(text.lower(), value) for text, value in ANSWER_LABELS])
    return {"canonical": F.expr(label), "label_score": F.expr(score)}


def normalize_answers(survey_answers: DataFrame) -> DataFrame:
    """Each distinct Answer text with its canonical label and score."""
    answers = survey_answers.select("Answer").where(F.col("Answer").isNotNull()).distinct()
    parts = canonical_answer("Answer")
    return answers.select("Answer", parts["canonical"].alias("canonical"),
                          parts["label_score"].cast("int").alias("label_score"))


# Reference SQL (DuckDB) for the normalisation jobs.
NORMALIZE_PHONES_SQL = f"""SELECT Phone, {o.e164('Phone')} AS e164,
  CASE WHEN {o.blank('Phone')} THEN 'blank' WHEN {o.e164('Phone')} IS NOT NULL THEN 'ok' ELSE 'impossible' END AS status
FROM (SELECT DISTINCT Phone FROM intake_rows)"""

NORMALIZE_DATES_SQL = f"""SELECT value, {o.intake_date('value')} AS parsed
FROM (SELECT DISTINCT value FROM (SELECT unnest([DateOfService, PostDate, DateOfDeath]) AS value FROM intake_rows)
      WHERE value IS NOT NULL)"""

NORMALIZE_LOCATIONS_SQL = f"""WITH t AS (
  SELECT LocationName, {o.trim('LocationName')} AS x FROM (SELECT DISTINCT LocationName FROM intake_rows
  WHERE LocationName IS NOT NULL)),
p AS (SELECT LocationName, x, regexp_matches(x, '^\\([0-9]+\\)') AS numbered FROM t),
q AS (SELECT LocationName,
        CASE WHEN numbered THEN TRY_CAST(regexp_extract(x, '^\\(([0-9]+)\\)', 1) AS BIGINT) END AS location_id,
        regexp_replace({o.trim("CASE WHEN numbered THEN regexp_extract(x, '(?s)^\\([0-9]+\\)(.*)$', 1) ELSE x END")},
                       '\\s+', ' ', 'g') AS nm FROM p)
SELECT LocationName, location_id, CASE WHEN length(nm) > 0 THEN nm END AS location_name FROM q"""

PERSON_NAME_CTE = f"""s AS (SELECT name, strpos(name, ',') AS pos FROM names),
t AS (SELECT name, pos > 0 AS has_comma,
        CASE WHEN pos > 0 THEN {o.trim('substr(name, 1, pos - 1)')} END AS l,
        CASE WHEN pos > 0 THEN string_split_regex({o.trim('substr(name, pos + 1)')}, '\\s+') END AS toks FROM s),
u AS (SELECT name, has_comma, l AS last, CASE WHEN has_comma THEN toks[1] END AS first,
        CASE WHEN has_comma AND len(toks) > 1 THEN array_to_string(toks[2:], ' ') END AS middle FROM t),
parts AS (SELECT name, last, first, middle,
  coalesce(has_comma AND length(last) > 0 AND length(first) > 0 AND length(last) <= 255 AND length(first) <= 255
           AND coalesce(length(middle), 0) <= 255, false) AS valid FROM u)"""

NORMALIZE_PATIENT_NAMES_SQL = f"""WITH names AS (SELECT DISTINCT PatientName AS name FROM intake_rows
  WHERE PatientName IS NOT NULL), {PERSON_NAME_CTE}
SELECT name AS PatientName, last, first, middle, valid FROM parts"""

NORMALIZE_PROVIDER_NAMES_SQL = f"""WITH names AS (SELECT DISTINCT ServicingProvider AS name FROM intake_rows
  WHERE ServicingProvider IS NOT NULL), {PERSON_NAME_CTE}
SELECT name AS ServicingProvider, last, first, middle,
  CASE WHEN length({o.fold_name('last')}) > 0 AND length({o.fold_name('first')}) > 0
       THEN {o.fold_name('last')} || '|' || {o.fold_name('first')} END AS match_key FROM parts"""

NORMALIZE_ANSWERS_SQL = f"""WITH f AS (SELECT Answer, {o.fold('Answer')} AS fold
  FROM (SELECT DISTINCT Answer FROM survey_answers WHERE Answer IS NOT NULL))
SELECT Answer,
  CASE fold WHEN 'excellent' THEN 'Excellent' WHEN 'very good' THEN 'Very Good' WHEN 'good' THEN 'Good'
            WHEN 'fair' THEN 'Fair' WHEN 'poor' THEN 'Poor' END AS canonical,
  CASE fold WHEN 'excellent' THEN 5 WHEN 'very good' THEN 4 WHEN 'good' THEN 3 WHEN 'fair' THEN 2
            WHEN 'poor' THEN 1 END AS label_score
FROM f"""

CLASSIFY_PHONE_LINES_SQL = f"""WITH p AS (SELECT DISTINCT {o.e164('Phone')} AS e164 FROM intake_rows),
m AS (SELECT p.e164, lp.prefix, lp.line_type,
             row_number() OVER (PARTITION BY p.e164 ORDER BY length(lp.prefix) DESC) AS rn
      FROM p JOIN line_prefixes lp ON starts_with(p.e164, lp.prefix))
SELECT p.e164, m.prefix AS matched_prefix, coalesce(m.line_type, 1) AS line_type
FROM p LEFT JOIN m ON p.e164 = m.e164 AND m.rn = 1 WHERE p.e164 IS NOT NULL"""
