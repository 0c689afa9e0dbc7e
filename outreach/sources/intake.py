"""Intake: read CSV exports (binding columns by name across layouts) and type them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions import oracle as o
from outreach.functions.dates import parse_intake_date
from outreach.functions.joins import bounded_broadcast
from outreach.functions.oracle import ROUTED_FILES_CTE
from outreach.functions.text import strip_ws, strip_ws_sql
from outreach.schemas import INTAKE_COLUMNS
from outreach.sources.notices import practice_by_bucket, route_files

# Raw columns after the request id, in table order; they order the versions
# of one request id within a file.
VERSION_COLUMNS = [c for c in INTAKE_COLUMNS if c != "SurveyRequestID"]


# Columns that some practices' exports leave out.
OPTIONAL_COLUMNS = ("UUID", "VisitNumber")


def csv_layouts(spark: SparkSession, path: str) -> DataFrame:
    """The layout of every CSV file under ``path``: its column ``names`` in
    order, the required columns it is ``missing`` (all of them if the file is
    empty), and whether some value has a ``line_break`` in it, which shows in a
    line with an odd number of quotes."""
    text = spark.read.option("recursiveFileLookup", True).text(path)
    files = spark.createDataFrame([(x.replace("file:///", "file:/", 1),) for x in text.inputFiles()], "path string")  # scans skip empty files
    lines = text.select(
        F.col("_metadata.file_path").alias("path"), "value", (F.col("_metadata.file_block_start") == 0).alias("top"), F.monotonically_increasing_id().alias("line"))
    found = lines.groupBy("path").agg(
        F.min_by("value", F.when(F.col("top"), F.col("line"))).alias("header"),
        F.max(F.expr("""(length(value) - length(replace(value, '"'))) % 2 = 1""")).alias("line_break"))
    required = F.array(*(F.lit(c) for c in INTAKE_COLUMNS if c not in OPTIONAL_COLUMNS))
    names = F.expr(r"""if(header IS NULL, cast(array() AS array<string>),
        transform(split(header, ','), x -> regexp_replace(x, '^[\\uFEFF\\s"]+|[\\s"]+$', '')))""")
    return files.join(found, "path", "left").select(
        "path", names.alias("names"), F.coalesce("line_break", F.lit(False)).alias("line_break")
    ).withColumn("missing", F.array_except(required, "names"))


def read_intake_csv(spark: SparkSession, path: str, layouts: DataFrame, source_file: Column) -> DataFrame:
    """Read the intake CSV files under ``path`` into the shape of ``intake_rows``.

    Files differ in their columns and column order, so cells are read by
    position and then looked up by the file's own header in ``layouts`` (from
    :func:`csv_layouts`). Missing columns and empty fields are null. A file
    without required columns is read like any other; the row checks then
    refuse it. ``source_file`` names a row's file from column ``path``.

    Files are split into many tasks, but for those with line breaks inside
    values, which must be read from their start.
    """
    width = layouts.agg(F.max(F.size("names"))).first()[0] or 1
    cells = [f"_c{i}" for i in range(width)]
    whole = [r["path"] for r in layouts.where("line_break").select("path").collect()]
    name = F.col("_metadata.file_path")

    def read(line_breaks: bool, own: Column) -> DataFrame:
        options = {"header": True, "multiLine": line_breaks, "escape": '"', "recursiveFileLookup": True}
        rows = spark.read.schema(", ".join(f"{c} string" for c in cells)).options(**options).csv(path)
        return rows.where(own).select(name.alias("path"), F.array(*cells).alias("cells"))

    rows = read(False, ~name.isin(whole)).unionByName(read(True, name.isin(whole))) if whole else read(False, F.lit(True))
    rows = rows.join(bounded_broadcast(layouts.select("path", "names")), "path")
    values = [F.expr(f"nullif(get(cells, int(array_position(names, '{c}')) - 1), '')").alias(c) for c in INTAKE_COLUMNS]
    return rows.select(source_file.alias("source_file"), *values)


def notified_files(notices: DataFrame) -> DataFrame:
    """Routed files with ``source_file`` = bucket/key and their arrival time."""
    files = route_files(notices)
    return files.withColumn("source_file", F.concat_ws("/", "bucket", "object_key")).withColumnRenamed(
        "first_event_time", "as_of"
    )


def parse_patient_id(c: str) -> F.Column:
    """Trimmed id as bigint when it is only digits and above 0, else null."""
    v = strip_ws_sql(c)
    n = f"(CASE WHEN {v} RLIKE '^[0-9]+$' THEN try_cast({v} AS BIGINT) END)"
    return F.expr(f"CASE WHEN {n} > 0 THEN {n} END")


def parse_age(c: str) -> F.Column:
    """Trimmed age as int when it is digits with an optional leading '-'."""
    v = strip_ws_sql(c)
    return F.expr(f"CASE WHEN {v} RLIKE '^-?[0-9]+$' THEN try_cast({v} AS INT) END")


def read_intake(intake_rows: DataFrame, notices: DataFrame, practices: DataFrame, by_id: bool = False) -> DataFrame:
    """Type the raw intake: one row per (source_file, SurveyRequestID).

    Only rows of notified files count. The request id is trimmed and rows
    without one are left out. Where a file holds several versions of one id,
    the smallest by the remaining raw columns (table order, nulls first) is
    kept; ``min`` over a struct lets partial aggregation shrink repeats before
    the shuffle. The result keeps the raw columns and adds the parsed ids,
    age and dates, the file's route, arrival time and practice settings, and how
    many raw rows of the file carry the id (``raw_rows``).

    ``by_id`` brings the rows of a request id together from all files, so that
    later steps per request id needn't move them again. Repeats then shrink
    after the move only.
    """
    files = bounded_broadcast(notified_files(notices).select("source_file", "bucket", "object_key", "route", "as_of"))
    rows = intake_rows.withColumn("SurveyRequestID", strip_ws("SurveyRequestID")).where(
        F.col("SurveyRequestID").isNotNull() & (F.col("SurveyRequestID") != "")
    )
    rows = rows.join(files.select("source_file"), "source_file", "left_semi")
    if by_id:
        rows = rows.repartition("SurveyRequestID")
    picked = rows.groupBy("source_file", "SurveyRequestID").agg(
        F.min(F.struct(*VERSION_COLUMNS)).alias("v"), F.count(F.lit(1)).alias("raw_rows")
    )
    typed = picked.select("source_file", "SurveyRequestID", "v.*", "raw_rows")
    typed = typed.join(files, "source_file")
    practice = practice_by_bucket(practices).select(
        "bucket", "practice_code", "PlanID", "age_min", "go_live", "template_sms", "template_email"
    )
    typed = typed.join(bounded_broadcast(practice), "bucket", "left")
    return typed.select(
        "source_file", "bucket", "object_key", "route", "as_of",
        "practice_code", "PlanID", "age_min", "go_live",
        "SurveyRequestID", *VERSION_COLUMNS,
        parse_patient_id("PatientID").alias("PatientID_n"),
        parse_age("Age").alias("Age_n"),
        parse_intake_date("DateOfService").alias("DateOfService_d"),
        parse_intake_date("PostDate").alias("PostDate_d"),
        parse_intake_date("DateOfDeath").alias("DateOfDeath_d"),
        "raw_rows",
    )


READ_INTAKE_COLUMNS = [
    "source_file", "SurveyRequestID", "PatientID_n", "Age_n", "DateOfService_d", "PostDate_d",
    "DateOfDeath_d", "practice_code", "as_of",
]


# Reference SQL (DuckDB): typed intake rows, as a reusable CTE and as the query.
TYPED_INTAKE_CTE = f"""{ROUTED_FILES_CTE},
raw AS (
  SELECT i.source_file, {o.trim('i.SurveyRequestID')} AS SurveyRequestID, {', '.join('i.' + c for c in VERSION_COLUMNS)}
  FROM intake_rows i WHERE i.source_file IN (SELECT source_file FROM files) AND NOT {o.blank('i.SurveyRequestID')}),
picked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, SurveyRequestID
    ORDER BY {', '.join(c + ' NULLS FIRST' for c in VERSION_COLUMNS)}) AS rn FROM raw) WHERE rn = 1),
practice AS (
  SELECT bucket, arg_min(practice_code, practice_code) AS practice_code, arg_min(PlanID, practice_code) AS PlanID,
         arg_min(age_min, practice_code) AS age_min, arg_min(go_live, practice_code) AS go_live
  FROM practices GROUP BY bucket),
typed AS (
  SELECT p.*, f.route, f.first_event_time AS as_of, pr.practice_code, pr.PlanID, pr.age_min, pr.go_live,
    CASE WHEN regexp_full_match({o.trim('p.PatientID')}, '[0-9]+') AND TRY_CAST({o.trim('p.PatientID')} AS BIGINT) > 0
         THEN TRY_CAST({o.trim('p.PatientID')} AS BIGINT) END AS PatientID_n,
    CASE WHEN regexp_full_match({o.trim('p.Age')}, '-?[0-9]+') THEN TRY_CAST({o.trim('p.Age')} AS INT) END AS Age_n,
    {o.intake_date('p.DateOfService')} AS DateOfService_d, {o.intake_date('p.PostDate')} AS PostDate_d,
    {o.intake_date('p.DateOfDeath')} AS DateOfDeath_d
  FROM picked p JOIN files f ON p.source_file = f.source_file LEFT JOIN practice pr ON f.bucket = pr.bucket)"""

READ_INTAKE_SQL = f"""WITH {TYPED_INTAKE_CTE}
SELECT source_file, SurveyRequestID, PatientID_n, Age_n, DateOfService_d, PostDate_d, DateOfDeath_d, practice_code,
  as_of FROM typed"""
