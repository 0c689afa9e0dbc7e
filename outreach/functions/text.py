"""Text clean-up: blanks, white space, case and accent folding, name splitting.

Each rule has a ``*_sql`` form that returns SQL text for composing larger
rules, and a column form built with one ``F.expr`` call.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from outreach.functions.sql import Expr, lit, ref


def strip_ws_sql(c: str) -> Expr:
    """Remove leading and trailing white space (tabs and newlines too)."""
    return Expr(f"btrim({ref(c)}, ' \t\n\x0b\x0c\r')")


def is_blank_sql(c: str) -> Expr:
    """True when the value is null or empty after trimming."""
    return Expr(f"({ref(c)} IS NULL OR {strip_ws_sql(c)} = '')")


def clean_sql(c: str) -> Expr:
    """The trimmed value, or null when blank."""
    return Expr(f"CASE WHEN {is_blank_sql(c)} THEN NULL ELSE {strip_ws_sql(c)} END")


def collapse_ws_sql(c: str) -> Expr:
    """Trim and collapse runs of white space to one space."""
    return Expr(rf"regexp_replace({strip_ws_sql(c)}, r'\s+', ' ')")


def fold_case_space_sql(c: str) -> Expr:
    """Trim, collapse white space and lower-case: the match key for labels."""
    return Expr(f"lower({collapse_ws_sql(c)})")


def _accent_table() -> tuple[str, str]:
    """Pairs (accented letter, base letter) from all of Unicode: every character
    whose canonical decomposition is one character plus combining marks."""
    src, dst = [], []
    for ch in map(chr, range(0x80, sys.maxunicode + 1)):
        if unicodedata.decomposition(ch):
            base = [x for x in unicodedata.normalize("NFD", ch) if not unicodedata.category(x).startswith("M")]
            if len(base) == 1 and base[0] != ch:
                src.append(ch)
                dst.append(base[0])
    return "".join(src), "".join(dst)


_ACCENT_SRC, _ACCENT_DST = _accent_table()


def strip_accents_sql(c: str) -> Expr:
    """Drop accents: precomposed letters map to their base letter and
    combining marks left in decomposed text are removed. Text of one byte per
    character has none."""
    plain = rf"regexp_replace(translate({ref(c)}, {lit(_ACCENT_SRC)}, {lit(_ACCENT_DST)}), r'\p{{M}}+', '')"
    return Expr(f"if(octet_length({ref(c)}) = length({ref(c)}), {ref(c)}, {plain})")


def fold_name_sql(c: str) -> Expr:
    """Case-, accent- and spacing-insensitive key for person names."""
    return Expr(f"lower({collapse_ws_sql(strip_accents_sql(c))})")


def person_name_sql(c: str) -> dict[str, Expr]:
    """Split ``LAST, FIRST [MIDDLE ...]``.

    last is the trimmed text before the first comma; the rest is split on
    runs of white space into the first name and the middle names (joined by
    single spaces, null when there are none). Without a comma all three are
    null. ``valid`` requires a comma, non-empty last and first names and no
    part over 255 characters.
    """
    raw = ref(c)
    has_comma = f"({raw} IS NOT NULL AND instr({raw}, ',') > 0)"
    rest = strip_ws_sql(Expr(f"substr({raw}, instr({raw}, ',') + 1)"))
    tokens = rf"split({rest}, r'\s+')"
    last = Expr(f"CASE WHEN {has_comma} THEN {strip_ws_sql(Expr(f'substring_index({raw}, {lit(',')}, 1)'))} END")
    first = Expr(f"CASE WHEN {has_comma} THEN get({tokens}, 0) END")
    middle = Expr(
        f"CASE WHEN {has_comma} AND size({tokens}) > 1 "
        f"THEN array_join(slice({tokens}, 2, size({tokens}) - 1), ' ') END"
    )
    valid = Expr(
        f"coalesce({has_comma} AND length({last}) > 0 AND length({first}) > 0 AND length({last}) <= 255 "
        f"AND length({first}) <= 255 AND coalesce(length({middle}), 0) <= 255, FALSE)"
    )
    return {"last": last, "first": first, "middle": middle, "valid": valid}


def name_match_key_sql(last: str, first: str) -> Expr:
    """``fold(last)|fold(first)``, null when either part is empty."""
    fl, ff = fold_name_sql(last), fold_name_sql(first)
    return Expr(f"CASE WHEN length({fl}) > 0 AND length({ff}) > 0 THEN concat({fl}, '|', {ff}) END")


def strip_ws(c: str) -> Column:
    return F.expr(strip_ws_sql(c))


def is_blank(c: str) -> Column:
    return F.expr(is_blank_sql(c))


def clean(c: str) -> Column:
    return F.expr(clean_sql(c))


def collapse_ws(c: str) -> Column:
    return F.expr(collapse_ws_sql(c))


def fold_case_space(c: str) -> Column:
    return F.expr(fold_case_space_sql(c))


def strip_accents(c: str) -> Column:
    return F.expr(strip_accents_sql(c))


def fold_name(c: str) -> Column:
    return F.expr(fold_name_sql(c))


def split_person_name(c: str) -> dict[str, Column]:
    return {k: F.expr(v) for k, v in person_name_sql(c).items()}


def name_match_key(last: str, first: str) -> Column:
    return F.expr(name_match_key_sql(last, first))
