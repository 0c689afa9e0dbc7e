"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from outreach.functions.sql import Expr, ref
from outreach.functions.text import strip_ws_sql


def intake_date_sql(c: str) -> Expr:
    """Parse ``M/d/yyyy`` or ``yyyy-M-d`` (one- or two-digit month and day,
    four-digit year). Anything else, or a day that does not exist, is null."""
    v = strip_ws_sql(c)
    return Expr(
        rf"CASE WHEN {v} RLIKE r'^\d{{1,2}}/\d{{1,2}}/\d{{4}}$' THEN try_to_date({v}, 'M/d/yyyy') "
        rf"WHEN {v} RLIKE r'^\d{{4}}-\d{{1,2}}-\d{{1,2}}$' THEN try_to_date({v}, 'yyyy-M-d') END"
    )


def parse_intake_date(c: str) -> Column:
    return F.expr(intake_date_sql(c))


def parse_event_time(c: str) -> Column:
    """Parse an ISO-8601 UTC instant such as ``2024-01-07T01:58:04.732Z``."""
    r = ref(c)
    return F.expr(
        f"coalesce(try_to_timestamp({r}, \"yyyy-MM-dd'T'HH:mm:ss.SSSXXX\"), "
        f"try_to_timestamp({r}, \"yyyy-MM-dd'T'HH:mm:ssXXX\"))"
    )


def utc_wall_clock_sql(c: str) -> Expr:
    """An instant (TIMESTAMP) as its UTC wall-clock time (TIMESTAMP_NTZ),
    whatever the session time zone."""
    return Expr(f"convert_timezone(current_timezone(), 'UTC', CAST({ref(c)} AS TIMESTAMP_NTZ))")


def utc_wall_clock(c: str) -> Column:
    return F.expr(utc_wall_clock_sql(c))


def utc_instant_sql(c: str) -> Expr:
    """A UTC wall-clock time (TIMESTAMP_NTZ) as an instant (TIMESTAMP)."""
    return Expr(f"CAST(convert_timezone('UTC', current_timezone(), {ref(c)}) AS TIMESTAMP)")


def utc_instant(c: str) -> Column:
    return F.expr(utc_instant_sql(c))


def utc_midnight_sql(d: str) -> Expr:
    """Midnight UTC at the start of a date, as an instant."""
    return utc_instant_sql(Expr(f"CAST({ref(d)} AS TIMESTAMP_NTZ)"))


def utc_midnight(d: str) -> Column:
    return F.expr(utc_midnight_sql(d))
