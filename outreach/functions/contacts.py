"""Phone and email rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from outreach.functions.sql import Expr, ref
from outreach.functions.text import is_blank_sql, strip_ws_sql

EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def phone_digits_sql(c: str) -> Expr:
    """The decimal digits of a phone, without a leading country code 1 when
    there are eleven of them."""
    d = f"regexp_replace({ref(c)}, '[^0-9]', '')"
    return Expr(f"CASE WHEN length({d}) = 11 AND startswith({d}, '1') THEN substr({d}, 2) ELSE {d} END")


def phone_e164_sql(c: str) -> Expr:
    """``+1`` and ten digits, or null when the number is impossible."""
    d = phone_digits_sql(c)
    return Expr(f"CASE WHEN length({d}) = 10 THEN concat('+1', {d}) END")


def phone_status_sql(c: str) -> Expr:
    """'blank', 'ok' or 'impossible'."""
    return Expr(
        f"CASE WHEN {is_blank_sql(c)} THEN 'blank' WHEN {phone_e164_sql(c)} IS NOT NULL THEN 'ok' "
        f"ELSE 'impossible' END"
    )


def clean_email_sql(c: str) -> Expr:
    """Trimmed, lower-cased email, null when blank (malformed values kept)."""
    return Expr(f"CASE WHEN {is_blank_sql(c)} THEN NULL ELSE lower({strip_ws_sql(c)}) END")


def email_ok_sql(c: str) -> Expr:
    """Well formed after trimming and lower-casing: one '@', no white space,
    a non-empty local part and a dot with text on both sides after '@'."""
    return Expr(f"coalesce(NOT {is_blank_sql(c)} AND lower({strip_ws_sql(c)}) RLIKE r'{EMAIL_PATTERN}', FALSE)")


def phone_e164(c: str) -> Column:
    return F.expr(phone_e164_sql(c))


def phone_status(c: str) -> Column:
    return F.expr(phone_status_sql(c))


def clean_email(c: str) -> Column:
    return F.expr(clean_email_sql(c))


def email_ok(c: str) -> Column:
    return F.expr(email_ok_sql(c))
