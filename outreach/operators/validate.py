"""File- and row-level validation: the practice check, required fields and
the stored tables' declared constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions import oracle as o
from outreach.functions.dates import intake_date_sql
from outreach.functions.joins import bounded_broadcast, lookup_join
from outreach.functions.sql import Expr, ref
from outreach.functions.text import fold_name, is_blank_sql, person_name_sql, strip_ws_sql
from outreach.sources.notices import practice_by_bucket

REQUIRED_FIELDS = [
    "SurveyRequestID", "PatientID", "PatientName", "ServicingProvider", "DateOfService", "PostDate",
    "LocationName",
]


def practice_gate(intake_rows: DataFrame, practices: DataFrame) -> DataFrame:
    """Per intake file: its practice (by bucket, the text before the first
    '/'), the rows whose PracticeName lacks the practice code (case-sensitive
    substring; null fails), whether the whole file is rejected and how many
    rows it has."""
    practice = practice_by_bucket(practices).select("bucket", "practice_code")
    rows = intake_rows.select("source_file", "PracticeName").withColumn(
        "bucket", F.substring_index("source_file", "/", 1)
    )
    rows = rows.join(bounded_broadcast(practice), "bucket", "left")
    ok = F.coalesce(F.col("PracticeName").contains(F.col("practice_code")), F.lit(False))
    per_file = rows.groupBy("source_file").agg(
        F.first("practice_code", ignorenulls=True).alias("practice_code"),
        F.sum(F.when(~ok, 1).otherwise(0)).cast("bigint").alias("bad_rows"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_file.withColumn(
        "rejected", (F.col("bad_rows") > 0) | F.col("practice_code").isNull()
    ).select("source_file", "practice_code", "bad_rows", "rejected", "rows")


def provider_keys(providers: DataFrame) -> DataFrame:
    """One row per provider name key: the lowest ProviderID and how many
    providers share the key."""
    from outreach.functions.text import name_match_key

    keyed = providers.select(
        name_match_key("ProviderLast", "ProviderFirst").alias("match_key"), "ProviderID"
    ).where(F.col("match_key").isNotNull())
    return keyed.groupBy("match_key").agg(
        F.min("ProviderID").alias("ProviderID"),
        F.count(F.lit(1)).cast("int").alias("candidates"),
        F.sort_array(F.collect_list("ProviderID")).alias("provider_ids"),
    )


def resolve_providers(names: DataFrame, providers: DataFrame, name_col: str = "ServicingProvider") -> DataFrame:
    """Match each distinct raw provider name to the lowest ProviderID sharing
    its first+last name key; null when none does."""
    distinct = names.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    return with_provider(distinct, providers, name_col, spread_by=name_col)


def with_provider(rows: DataFrame, providers: DataFrame, name_col: str, spread_by: str) -> DataFrame:
    """Add the lowest ``ProviderID`` that shares the first+last name key of
    ``name_col``, null when none does, and how many ``candidates`` share it."""
    parts = person_name_sql(name_col)
    keyed = rows.withColumns({"_last": F.expr(parts["last"]), "_first": F.expr(parts["first"])})
    keyed = keyed.withColumns({"_last": fold_name("_last"), "_first": fold_name("_first")})  # each part is folded once
    keyed = keyed.withColumn("_key", F.expr("CASE WHEN length(_last) > 0 AND length(_first) > 0 THEN concat(_last, '|', _first) END")).drop("_last", "_first")
    keys = provider_keys(providers).select(F.col("match_key").alias("_key"), "ProviderID", "candidates")
    out = lookup_join(keyed, keys, "_key", spread_by).drop("_key")
    return out.withColumn("candidates", F.coalesce("candidates", F.lit(0)).cast("int"))


RULE_FIELDS = REQUIRED_FIELDS + ["Age", "DateOfDeath"]


def quarantine_rules_sql(provider_id: str = "_provider_id") -> Expr:
    """Array of the rules a raw intake row fails, sorted.

    Rules: blank required fields (a PatientID of zeros counts as blank), a
    non-numeric PatientID, an unsplittable PatientName, an Age that is not an
    integer from 0 to 127, unparseable dates and an unknown provider. The
    fields are expected trimmed in ``_t_<field>`` columns (see
    :func:`with_quarantine_reasons`), which keeps the generated code small.
    """

    def t(field: str) -> str:
        return ref(f"_t_{field}")

    def blank(field: str) -> str:
        return f"({t(field)} IS NULL OR {t(field)} = '')"

    pid_blank = f"({blank('PatientID')} OR {t('PatientID')} RLIKE '^0+$')"
    age_n = f"(CASE WHEN {t('Age')} RLIKE '^-?[0-9]+$' THEN try_cast({t('Age')} AS INT) END)"
    rules = {f"blank_{field}": pid_blank if field == "PatientID" else blank(field) for field in REQUIRED_FIELDS}
    rules |= {
        "bad_PatientID": f"NOT {pid_blank} AND (NOT {t('PatientID')} RLIKE '^[0-9]+$' "
                         f"OR try_cast({t('PatientID')} AS BIGINT) IS NULL)",
        "bad_PatientName": f"NOT {blank('PatientName')} AND NOT _name_valid",
        "bad_Age": f"coalesce({age_n} < 0 OR {age_n} > 127, TRUE)",
        "unknown_provider": f"NOT {blank('ServicingProvider')} AND {ref(provider_id)} IS NULL",
    }
    for field in ("DateOfService", "PostDate", "DateOfDeath"):
        rules[f"bad_{field}"] = f"NOT {blank(field)} AND {intake_date_sql(Expr(t(field)))} IS NULL"
    failed = ", ".join(f"CASE WHEN {rules[name]} THEN '{name}' END" for name in sorted(rules))
    return Expr(f"array_except(array({failed}), array(CAST(NULL AS STRING)))")  # compiled, unlike array_compact


def with_quarantine_reasons(rows: DataFrame, providers: DataFrame) -> DataFrame:
    """Add ``ProviderID`` (resolved by name) and ``reasons``: every rule the
    raw row fails, sorted; empty when none."""
    out = with_provider(rows, providers, "ServicingProvider", "SurveyRequestID").drop("candidates")
    out = out.withColumnRenamed("ProviderID", "_provider_id")
    trimmed = [F.expr(strip_ws_sql(c)).alias(f"_t_{c}") for c in RULE_FIELDS]
    out = out.select("*", *trimmed, F.expr(person_name_sql("PatientName")["valid"]).alias("_name_valid"))
    out = out.withColumn("reasons", F.expr(quarantine_rules_sql()))
    return out.drop(*[f"_t_{c}" for c in RULE_FIELDS], "_name_valid").withColumnRenamed("_provider_id", "ProviderID")


def required_fields(intake_rows: DataFrame, providers: DataFrame) -> DataFrame:
    """Quarantine list: one row per distinct raw intake row failing at least
    one rule, with the number of identical copies and the failed rules."""
    raw_cols = intake_rows.columns
    grouped = intake_rows.groupBy(*raw_cols).agg(F.count(F.lit(1)).alias("copies"))
    checked = with_quarantine_reasons(grouped, providers)
    return checked.where(F.size("reasons") > 0).select(*raw_cols, "copies", "reasons")


# Declared constraints of the stored tables: primary key, required columns,
# maximum text lengths and code ranges.
CONSTRAINTS = {
    "patients": {
        "pk": "PatientID",
        "not_null": ["PatientID", "Imported", "PatientLast", "PatientFirst", "Age"],
        "length": {"PatientLast": 255, "PatientFirst": 255, "PatientMiddle": 255, "Phone": 20, "Email": 100},
        "range": {"OptOut": (0, 1), "PhoneType": (0, 2)},
    },
    "visits": {
        "pk": "VisitID",
        "not_null": ["VisitID", "PatientID", "ProviderID", "LocationID", "DateOfService", "DatePosted"],
        "length": {"VisitID": 50, "VisitNumber": 255, "UUID": 32, "Comments": 255},
        "range": {},
    },
    "messages": {
        "pk": "MessageID",
        "not_null": ["MessageID", "TypeID", "Updated", "VisitID", "ReasonID"],
        "length": {"VisitID": 50, "SurveyLink": 255, "Address": 255, "Comments": 255},
        "range": {"Sent": (0, 1), "TypeID": (0, 7), "ReasonID": (1, 15)},
    },
    "providers": {
        "pk": "ProviderID",
        "not_null": ["ProviderID", "ProviderLast", "ProviderFirst", "SurveyURL"],
        "length": {"Title": 8, "ProviderLast": 255, "ProviderFirst": 255, "ProviderMiddle": 255,
                   "ProviderEmail": 255, "SurveyURL": 255},
        "range": {},
    },
    "locations": {
        "pk": "LocationID",
        "not_null": ["LocationID", "LocationName"],
        "length": {"LocationName": 255, "Address": 255, "City": 100, "State": 50, "Country": 50},
        "range": {},
    },
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("visits", "PatientID", "patients", "PatientID"),
    ("visits", "ProviderID", "providers", "ProviderID"),
    ("visits", "LocationID", "locations", "LocationID"),
    ("messages", "VisitID", "visits", "VisitID"),
]


def _row_rules(table: str) -> str:
    """SQL for the (check, column) pairs that one row of ``table`` breaks."""
    spec = CONSTRAINTS[table]
    rules = [("not_null", c, f"{c} IS NULL") for c in spec["not_null"]]
    rules += [("length", c, f"length({c}) > {limit}") for c, limit in spec["length"].items()]
    rules += [("range", c, f"{c} NOT BETWEEN {low} AND {high}") for c, (low, high) in spec["range"].items()]
    found = ", ".join(f"if({broken}, struct('{check}' AS check_name, '{c}' AS column_name), NULL)" for check, c, broken in rules)
    return f"array_compact(array({found}))"


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violation: duplicate keys, nulls in required columns,
    over-long text, codes out of range and foreign keys without a parent.

    Each table is read once for all checks of single rows and its foreign
    keys, and once more to count its own keys. Only keys and broken rules
    enter the joins with parents.
    """
    parts = []
    for table, spec in CONSTRAINTS.items():
        pk, name = spec["pk"], F.lit(table).alias("table_name")
        keys = tables[table].where(F.col(pk).isNotNull()).groupBy(pk).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        parts.append(keys.select(name, F.lit("pk").alias("check_name"), F.lit(pk).alias("column_name"),
                                 F.col(pk).cast("string").alias("key_value")))
        links = [(column, parent, key) for child, column, parent, key in FOREIGN_KEYS if child == table]
        rows = tables[table].select(F.col(pk).cast("string").alias("key_value"), *(c for c, _, _ in links),
                                    F.expr(_row_rules(table)).alias("broken"))
        for column, parent, key in links:
            known = tables[parent].select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct()
            rows = rows.join(bounded_broadcast(known.withColumn("known", F.lit(True))), column, "left")
            rows = rows.withColumn("broken", F.expr(
                f"if({column} IS NOT NULL AND known IS NULL,"
                f" array_append(broken, struct('fk' AS check_name, '{column}' AS column_name)), broken)")).drop("known")
        parts.append(rows.select("key_value", F.inline("broken")).select(name, "check_name", "column_name", "key_value"))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB).
PRACTICE_GATE_SQL = """WITH p AS (SELECT bucket, min(practice_code) AS practice_code FROM practices GROUP BY bucket),
r AS (SELECT i.source_file, p.practice_code,
        coalesce(contains(i.PracticeName, p.practice_code), false) AS ok
      FROM intake_rows i LEFT JOIN p ON split_part(i.source_file, '/', 1) = p.bucket)
SELECT source_file, any_value(practice_code) AS practice_code, count(*) FILTER (WHERE NOT ok) AS bad_rows,
  count(*) FILTER (WHERE NOT ok) > 0 OR any_value(practice_code) IS NULL AS rejected
FROM r GROUP BY source_file"""

_PROVIDER_KEYS = f"""keys AS (
  SELECT {o.fold_name('ProviderLast')} || '|' || {o.fold_name('ProviderFirst')} AS match_key, ProviderID
  FROM providers WHERE length({o.fold_name('ProviderLast')}) > 0 AND length({o.fold_name('ProviderFirst')}) > 0)"""

AMBIGUOUS_PROVIDER_NAMES_SQL = f"""WITH {_PROVIDER_KEYS}
SELECT match_key, list_sort(list(ProviderID)) AS provider_ids, CAST(count(*) AS INT) AS n
FROM keys GROUP BY match_key HAVING count(*) > 1"""

CONSTRAINT_AUDIT_SQL = """
SELECT 'patients', 'pk', 'PatientID', CAST(PatientID AS VARCHAR) FROM patients WHERE PatientID IS NOT NULL
  GROUP BY PatientID HAVING count(*) > 1
UNION ALL SELECT 'visits', 'pk', 'VisitID', VisitID FROM visits WHERE VisitID IS NOT NULL GROUP BY VisitID HAVING count(*) > 1
UNION ALL SELECT 'messages', 'pk', 'MessageID', CAST(MessageID AS VARCHAR) FROM messages WHERE MessageID IS NOT NULL
  GROUP BY MessageID HAVING count(*) > 1
UNION ALL SELECT 'providers', 'pk', 'ProviderID', CAST(ProviderID AS VARCHAR) FROM providers WHERE ProviderID IS NOT NULL
  GROUP BY ProviderID HAVING count(*) > 1
UNION ALL SELECT 'locations', 'pk', 'LocationID', CAST(LocationID AS VARCHAR) FROM locations WHERE LocationID IS NOT NULL
  GROUP BY LocationID HAVING count(*) > 1
""" + "".join(
    f"UNION ALL SELECT '{t}', 'not_null', '{c}', CAST({spec['pk']} AS VARCHAR) FROM {t} WHERE {c} IS NULL\n"
    for t, spec in CONSTRAINTS.items() for c in spec["not_null"]
) + "".join(
    f"UNION ALL SELECT '{t}', 'length', '{c}', CAST({spec['pk']} AS VARCHAR) FROM {t} WHERE length({c}) > {n}\n"
    for t, spec in CONSTRAINTS.items() for c, n in spec["length"].items()
) + "".join(
    f"UNION ALL SELECT '{t}', 'range', '{c}', CAST({spec['pk']} AS VARCHAR) FROM {t} "
    f"WHERE {c} IS NOT NULL AND ({c} < {lo} OR {c} > {hi})\n"
    for t, spec in CONSTRAINTS.items() for c, (lo, hi) in spec["range"].items()
) + "".join(
    f"UNION ALL SELECT '{child}', 'fk', '{cc}', CAST(x.{CONSTRAINTS[child]['pk']} AS VARCHAR) FROM {child} x "
    f"WHERE x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} y WHERE y.{pc} = x.{cc})\n"
    for child, cc, parent, pc in FOREIGN_KEYS
)


def _resolve_sql(names: str) -> str:
    """CTEs resolving the ``name`` column of ``names`` to ``resolved``
    (name, ProviderID, candidates)."""
    key = f"{o.fold_name('s.last')} || '|' || {o.fold_name('s.first')}"
    return f"""{o.person_name_cte('sp', names)}, {_PROVIDER_KEYS},
kk AS (SELECT match_key, min(ProviderID) AS ProviderID, count(*) AS n FROM keys GROUP BY match_key),
resolved AS (
  SELECT s.name, kk.ProviderID, CAST(coalesce(kk.n, 0) AS INT) AS candidates FROM sp_parts s LEFT JOIN kk
  ON kk.match_key = CASE WHEN length({o.fold_name('s.last')}) > 0 AND length({o.fold_name('s.first')}) > 0
                         THEN {key} END)"""


RESOLVE_PROVIDERS_SQL = f"""WITH names AS (
  SELECT DISTINCT ServicingProvider AS name FROM intake_rows WHERE ServicingProvider IS NOT NULL),
{_resolve_sql('names')}
SELECT name AS ServicingProvider, ProviderID, candidates FROM resolved"""


def _required_fields_sql() -> str:
    def t(field: str) -> str:
        return o.trim(f"g.{field}")

    def blank(field: str) -> str:
        return f"(g.{field} IS NULL OR {t(field)} = '')"

    pid_blank = f"({blank('PatientID')} OR regexp_full_match({t('PatientID')}, '0+'))"
    age_n = f"(CASE WHEN regexp_full_match({t('Age')}, '-?[0-9]+') THEN TRY_CAST({t('Age')} AS INT) END)"
    rules = [f"CASE WHEN {pid_blank if f == 'PatientID' else blank(f)} THEN 'blank_{f}' END" for f in REQUIRED_FIELDS]
    rules += [
        f"CASE WHEN NOT {pid_blank} AND NOT regexp_full_match({t('PatientID')}, '[0-9]+') THEN 'bad_PatientID' END",
        f"CASE WHEN NOT {blank('PatientName')} AND NOT coalesce(n.valid, false) THEN 'bad_PatientName' END",
        f"CASE WHEN coalesce({age_n} < 0 OR {age_n} > 127, true) THEN 'bad_Age' END",
    ]
    rules += [f"CASE WHEN NOT {blank(f)} AND {o.intake_date('g.' + f)} IS NULL THEN 'bad_{f}' END"
              for f in ("DateOfService", "PostDate", "DateOfDeath")]
    rules.append(f"CASE WHEN NOT {blank('ServicingProvider')} AND r.ProviderID IS NULL THEN 'unknown_provider' END")
    return f"""WITH g AS (SELECT *, count(*) AS copies FROM intake_rows GROUP BY ALL),
names AS (SELECT DISTINCT ServicingProvider AS name FROM intake_rows WHERE ServicingProvider IS NOT NULL),
{_resolve_sql('names')},
pn_src AS (SELECT DISTINCT PatientName AS name FROM intake_rows WHERE PatientName IS NOT NULL),
{o.person_name_cte('pn', 'pn_src')},
checked AS (
  SELECT g.source_file, g.SurveyRequestID, g.PatientID, g.copies,
    list_sort(list_filter([{', '.join(rules)}], lambda x: x IS NOT NULL)) AS reasons
  FROM g LEFT JOIN resolved r ON r.name = g.ServicingProvider LEFT JOIN pn_parts n ON n.name = g.PatientName)
SELECT * FROM checked WHERE len(reasons) > 0"""


# Reference SQL (DuckDB): the quarantine list of raw intake rows.
REQUIRED_FIELDS_SQL = _required_fields_sql()

FILE_DISPOSITION_SQL = f"""WITH {o.ROUTED_FILES_CTE},
gate AS ({PRACTICE_GATE_SQL}),
bad AS (SELECT source_file, sum(copies) AS n FROM ({REQUIRED_FIELDS_SQL}) GROUP BY source_file),
counted AS (SELECT source_file, count(*) AS n FROM intake_rows GROUP BY source_file),
caused AS (
  SELECT f.bucket, f.object_key, f.source_file,
    CASE WHEN f.route = 'error' THEN 'unknown_prefix'
         WHEN coalesce(regexp_extract(regexp_extract(f.object_key, '[^/]*$'), '(\\.[^.]*)$', 1), '') <> '.csv'
           THEN 'bad_extension'
         WHEN NOT EXISTS (SELECT 1 FROM practices p WHERE p.bucket = f.bucket) THEN 'unknown_practice'
         WHEN coalesce(g.rejected, false) THEN 'practice' END AS cause
  FROM files f LEFT JOIN gate g ON g.source_file = f.source_file)
SELECT c.bucket, c.object_key, CASE WHEN c.cause IS NULL THEN 'processed' ELSE 'error' END AS destination, c.cause,
  coalesce(r.n, 0) AS rows, CASE WHEN c.cause IS NULL THEN coalesce(b.n, 0) ELSE 0 END AS quarantined
FROM caused c LEFT JOIN counted r ON r.source_file = c.source_file LEFT JOIN bad b ON b.source_file = c.source_file"""
