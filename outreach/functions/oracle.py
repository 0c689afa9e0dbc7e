"""SQL text fragments for the reference SQL that states, in DuckDB's
dialect, what some jobs return. Tests run those statements over the same
tables and compare them with the Spark jobs."""

from __future__ import annotations


def trim(x: str) -> str:
    """Leading and trailing white space removed."""
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def blank(x: str) -> str:
    return f"({x} IS NULL OR {trim(x)} = '')"


def fold(x: str) -> str:
    """Trimmed, white space collapsed, lower-cased."""
    return rf"lower(regexp_replace({trim(x)}, '\s+', ' ', 'g'))"


def fold_name(x: str) -> str:
    """As :func:`fold`, accents removed."""
    return rf"lower(regexp_replace({trim(f'strip_accents({x})')}, '\s+', ' ', 'g'))"


def digits(x: str) -> str:
    d = f"regexp_replace(coalesce({x}, ''), '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({d}) = 11 AND starts_with({d}, '1') THEN substr({d}, 2) ELSE {d} END)"


def e164(x: str) -> str:
    return f"(CASE WHEN length({digits(x)}) = 10 THEN '+1' || {digits(x)} END)"


def email_ok(x: str) -> str:
    return rf"coalesce(NOT {blank(x)} AND regexp_full_match(lower({trim(x)}), '[^@\s]+@[^@\s]+\.[^@\s]+'), false)"


def intake_date(x: str) -> str:
    t = trim(x)
    return (
        rf"(CASE WHEN regexp_full_match({t}, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN try_strptime({t}, '%m/%d/%Y')::DATE "
        rf"WHEN regexp_full_match({t}, '\d{{4}}-\d{{1,2}}-\d{{1,2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE END)"
    )


def utc(x: str) -> str:
    """A zoned timestamp as its naive UTC wall-clock time."""
    return f"({x} AT TIME ZONE 'UTC')"


# Notified files: one row per (bucket, key) with route and first event time.
ROUTED_FILES_CTE = r"""
recs AS (
  SELECT r.s3.bucket.name AS bucket, r.s3."object"."key" AS object_key,
         strptime(r.eventTime, '%Y-%m-%dT%H:%M:%S.%gZ') AS event_time
  FROM (SELECT unnest(Records) AS r FROM file_notices)
  WHERE r.s3.bucket.name IS NOT NULL AND r.s3."object"."key" IS NOT NULL
),
files AS (
  SELECT bucket, object_key,
         CASE WHEN starts_with(object_key, 'input/') THEN 'new'
              WHEN starts_with(object_key, 'history/') THEN 'history'
              WHEN starts_with(object_key, 'resend/') THEN 'resend' ELSE 'error' END AS route,
         count(*) AS notices, min(event_time) AS first_event_time,
         bucket || '/' || object_key AS source_file
  FROM recs GROUP BY bucket, object_key
)
"""


def person_name_cte(prefix: str, source: str) -> str:
    """CTEs splitting ``source``'s ``name`` column into ``{prefix}_parts``
    (name, last, first, middle, valid), as the name rule does."""
    p = prefix
    return rf"""{p}_s AS (SELECT name, strpos(name, ',') AS pos FROM {source}),
{p}_t AS (SELECT name, pos > 0 AS has_comma,
        CASE WHEN pos > 0 THEN {trim('substr(name, 1, pos - 1)')} END AS l,
        CASE WHEN pos > 0 THEN string_split_regex({trim('substr(name, pos + 1)')}, '\s+') END AS toks FROM {p}_s),
{p}_u AS (SELECT name, has_comma, l AS last, CASE WHEN has_comma THEN toks[1] END AS first,
        CASE WHEN has_comma AND len(toks) > 1 THEN array_to_string(toks[2:], ' ') END AS middle FROM {p}_t),
{p}_parts AS (SELECT name, last, first, middle,
  coalesce(has_comma AND length(last) > 0 AND length(first) > 0 AND length(last) <= 255 AND length(first) <= 255
           AND coalesce(length(middle), 0) <= 255, false) AS valid FROM {p}_u)"""
