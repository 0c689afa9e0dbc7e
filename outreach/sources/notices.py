"""Storage notices: which files arrived, how to route them, what to call their outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.dates import parse_event_time, utc_wall_clock
from outreach.functions.joins import bounded_broadcast
from outreach.functions.oracle import ROUTED_FILES_CTE

DEFAULT_EXTENSIONS: tuple[str, ...] = (".csv",)

# Key prefixes and the route each one selects; prefixes are case-sensitive.
ROUTE_PREFIXES = (("input/", "new"), ("history/", "history"), ("resend/", "resend"))


def notice_records(notices: DataFrame) -> DataFrame:
    """One row per record of every notice: bucket, key and event time."""
    rec = notices.select("notice_id", "received_at", F.explode("Records").alias("r"))
    return rec.select(
        "notice_id",
        "received_at",
        F.col("r.s3.bucket.name").alias("bucket"),
        F.col("r.s3.object.key").alias("object_key"),
        parse_event_time("r.eventTime").alias("event_time"),
        F.col("r.eventName").alias("event_name"),
    )


def route_of(key: str | F.Column) -> F.Column:
    k = F.col(key) if isinstance(key, str) else key
    expr = None
    for prefix, route in ROUTE_PREFIXES:
        cond = k.startswith(prefix)
        expr = F.when(cond, F.lit(route)) if expr is None else expr.when(cond, F.lit(route))
    return expr.otherwise(F.lit("error"))


def route_files(notices: DataFrame) -> DataFrame:
    """Classify every notified file by key prefix: new, history, resend or error.

    One row per (bucket, object_key) with the number of records naming it and
    the earliest event time, which serves as the file's arrival time (as_of).
    """
    recs = notice_records(notices).where(F.col("bucket").isNotNull() & F.col("object_key").isNotNull())
    files = recs.groupBy("bucket", "object_key").agg(
        F.count(F.lit(1)).alias("notices"),
        F.min("event_time").alias("first_event_time"),
    )
    return files.select("bucket", "object_key", route_of("object_key").alias("route"), "notices",
                        "first_event_time")


def file_name(key: str | F.Column) -> F.Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.substring_index(k, "/", -1)


def extension_of(key: str | F.Column) -> F.Column:
    """The file name from its last '.' on, or '' when it has no dot."""
    return F.regexp_extract(file_name(key), r"(\.[^.]*)$", 1)


def stem_of(key: str | F.Column) -> F.Column:
    """The file name without its last extension."""
    return F.regexp_replace(file_name(key), r"\.[^.]*$", "")


def extension_gate(files: DataFrame, allowed: Sequence[str] = DEFAULT_EXTENSIONS) -> DataFrame:
    """Add ``ext`` and ``allowed``: the last extension must be one of
    ``allowed`` exactly (case-sensitive)."""
    ext = extension_of("object_key")
    return files.withColumn("ext", ext).withColumn("allowed", ext.isin(list(allowed)))


def file_manifest(files: DataFrame, practices: DataFrame) -> DataFrame:
    """Output names for every notified file and its segment name
    ``<practice>-yyyy-MM-dd_HHmm`` (UTC), null when the bucket has no practice."""
    stem = stem_of("object_key")
    p = practice_by_bucket(practices).select("bucket", "practice_code")
    out = files.join(bounded_broadcast(p), "bucket", "left")
    return out.select(
        "bucket",
        "object_key",
        stem.alias("stem"),
        F.concat(stem, F.lit("-errors.csv")).alias("errors_name"),
        F.concat(stem, F.lit("-error.csv")).alias("error_name"),
        F.concat(stem, F.lit("-segment.csv")).alias("segment_file"),
        F.concat(stem, F.lit("-processed.csv")).alias("processed_name"),
        F.concat(stem, F.lit("-report.csv")).alias("report_name"),
        "practice_code",
        F.concat(
            F.col("practice_code"),
            F.lit("-"),
            F.date_format(utc_wall_clock("first_event_time"), "yyyy-MM-dd_HHmm"),
        ).alias("segment_name"),
    )


def practice_by_bucket(practices: DataFrame) -> DataFrame:
    """One practice per bucket (the smallest practice_code if a bucket were
    listed twice), so lookups by bucket never multiply rows. The practices
    table is configuration with one row per practice."""
    best = practices.where(F.col("bucket").isNotNull()).groupBy("bucket").agg(
        F.min(F.struct(*[F.col(c) for c in practices.columns])).alias("p")
    )
    return best.select("p.*")


# Reference SQL (DuckDB) for the notice jobs, over the tables as views.
ROUTE_FILES_SQL = f"""WITH {ROUTED_FILES_CTE}
SELECT bucket, object_key, route, notices, first_event_time FROM files"""

EXTENSION_GATE_SQL = f"""WITH {ROUTED_FILES_CTE},
named AS (SELECT bucket, object_key, regexp_extract(object_key, '[^/]*$') AS name FROM files)
SELECT bucket, object_key, coalesce(regexp_extract(name, '(\\.[^.]*)$', 1), '') AS ext,
       coalesce(regexp_extract(name, '(\\.[^.]*)$', 1), '') = '.csv' AS allowed
FROM named"""

FILE_MANIFEST_SQL = f"""WITH {ROUTED_FILES_CTE},
named AS (SELECT *, regexp_extract(object_key, '[^/]*$') AS name FROM files),
stems AS (SELECT *, regexp_replace(name, '\\.[^.]*$', '') AS stem FROM named),
practice AS (SELECT bucket, min(practice_code) AS practice_code FROM practices GROUP BY bucket)
SELECT s.bucket, s.object_key, stem, stem || '-errors.csv' AS errors_name, stem || '-error.csv' AS error_name,
       stem || '-segment.csv' AS segment_file, stem || '-processed.csv' AS processed_name,
       stem || '-report.csv' AS report_name, p.practice_code,
       p.practice_code || '-' || strftime(s.first_event_time, '%Y-%m-%d_%H%M') AS segment_name
FROM stems s LEFT JOIN practice p ON s.bucket = p.bucket"""
