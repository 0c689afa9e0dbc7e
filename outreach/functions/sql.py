"""Building column expressions as SQL text.

Each column function called from Python is a round trip to the JVM, so a
rule made of dozens of small calls is slow to build. The helpers in this
package compose SQL expression text instead and turn it into a column with a
single ``F.expr`` call. The expressions are the same built-in functions
either way and run inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


class Expr(str):
    """SQL expression text (as opposed to a column name)."""


def ref(c: str) -> str:
    """SQL text for a column name (``a`` or ``s.field``) or an :class:`Expr`."""
    if isinstance(c, Expr):
        return f"({c})"
    return ".".join(f"`{part}`" for part in c.split("."))


def lit(value) -> str:
    """SQL literal for a Python string, number, bool or None."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def case(subject: str, pairs, default: str = "NULL") -> Expr:
    """``CASE subject WHEN k THEN v ... ELSE default END`` with literal keys and values."""
    arms = " ".join(f"WHEN {lit(k)} THEN {lit(v)}" for k, v in pairs)
    return Expr(f"CASE {ref(subject)} {arms} ELSE {default} END")


def col(e: str) -> Column:
    """The column for an expression text or a column name."""
    return F.expr(e) if isinstance(e, Expr) else F.expr(ref(e))
