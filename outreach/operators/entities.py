"""Entity resolution and loading: patients, providers, locations, visits, keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions import oracle as o
from outreach.functions.text import fold_case_space
from outreach.operators.normalize import location_parts
from outreach.operators.validate import provider_keys
from outreach.plans.intake import DECISIONS_CTE, PATIENT_COLUMNS, VISIT_COLUMNS, IntakeBatch
from outreach.schemas import INTAKE_COLUMNS
from outreach.sources.intake import TYPED_INTAKE_CTE


def new_patients(batch: IntakeBatch) -> DataFrame:
    return batch.new_patients.select(*PATIENT_COLUMNS)


def enrich_contacts(batch: IntakeBatch) -> DataFrame:
    """Effective contacts per kept row, stored values winning."""
    c = batch.contacts
    return c.select(
        "SurveyRequestID", F.col("PatientID_n").alias("PatientID"), "stored",
        F.col("c_phone").alias("phone"), F.col("c_line_type").alias("line_type"),
        F.col("c_email").alias("email"), F.col("c_opt_out").alias("opt_out"),
    )


def new_visits(batch: IntakeBatch) -> DataFrame:
    return batch.new_visits.select(*VISIT_COLUMNS)


def new_locations(batch: IntakeBatch) -> DataFrame:
    return batch.new_locations.select("location_key", "numbered", "LocationName", "LocationID")


def keys_exist(batch: IntakeBatch) -> DataFrame:
    """Whether each request id and patient id named by the typed intake is stored."""
    visits = batch.t.visits.select(F.col("VisitID").alias("key_value"), F.lit(True).alias("_hit"))
    patients = batch.t.patients.select(F.col("PatientID").cast("string").alias("key_value"), F.lit(True).alias("_hit"))
    v = batch.typed.select(F.col("SurveyRequestID").alias("key_value")).distinct().join(visits, "key_value", "left")
    p = (
        batch.typed.where(F.col("PatientID_n").isNotNull())
        .select(F.col("PatientID_n").cast("string").alias("key_value")).distinct()
        .join(patients, "key_value", "left")
    )
    exists = F.coalesce(F.col("_hit"), F.lit(False)).alias("exists")
    return v.select(F.lit("visit").alias("kind"), "key_value", exists).unionByName(
        p.select(F.lit("patient").alias("kind"), "key_value", exists)
    )


def lookup_by_key(batch: IntakeBatch) -> DataFrame:
    """Bulk fetch of the stored patient for every patient id of the intake."""
    keys = batch.typed.where(F.col("PatientID_n").isNotNull()).select(F.col("PatientID_n").alias("PatientID")).distinct()
    stored = batch.t.patients.select("PatientID", F.lit(True).alias("_hit"), "PatientLast", "Phone", "Email", "OptOut")
    out = keys.join(stored, "PatientID", "left")
    return out.select("PatientID", F.coalesce("_hit", F.lit(False)).alias("found"), "PatientLast", "Phone", "Email",
                      "OptOut")


def ambiguous_provider_names(providers: DataFrame) -> DataFrame:
    """Provider name keys shared by two or more providers."""
    keys = provider_keys(providers)
    return keys.where(F.col("candidates") > 1).select(
        "match_key", "provider_ids", F.col("candidates").cast("int").alias("n")
    )


def bare_location_matches(intake_rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Bare (un-numbered) intake location labels matched to stored locations by folded name."""
    parts = location_parts("LocationName")
    rows = intake_rows.where(F.col("LocationName").isNotNull()).select(
        parts["location_id"].alias("_id"), parts["location_name"].alias("_name")
    )
    bare = rows.where(F.col("_id").isNull() & F.col("_name").isNotNull()).select(
        fold_case_space("_name").alias("folded_name")
    )
    counts = bare.groupBy("folded_name").agg(F.count(F.lit(1)).alias("rows"))
    stored = locations.select(fold_case_space("LocationName").alias("folded_name"), "LocationID").groupBy(
        "folded_name"
    ).agg(F.min("LocationID").alias("LocationID"))
    return counts.join(stored, "folded_name", "left").select("folded_name", "LocationID", "rows")


def intake_conflicts(intake_rows: DataFrame) -> DataFrame:
    """Request ids delivered in more than one version (all columns but the file)."""
    from outreach.functions.text import is_blank, strip_ws
    from outreach.schemas import INTAKE_COLUMNS

    rows = intake_rows.where(~is_blank("SurveyRequestID")).withColumn("_id", strip_ws("SurveyRequestID"))
    per_version = rows.groupBy("_id", *INTAKE_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    versions = per_version.groupBy("_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_rows").alias("rows")
    )
    files = rows.select("_id", "source_file").distinct().groupBy("_id").agg(F.count(F.lit(1)).alias("files"))
    out = versions.where(F.col("versions") > 1).join(files, "_id")
    return out.select(F.col("_id").alias("SurveyRequestID"), "versions", "files", F.col("rows").cast("bigint"))


def assign_ids(batch: IntakeBatch) -> DataFrame:
    """The ids given to new ledger rows and new bare-name locations."""
    msgs = batch.new_ledger.select(
        F.lit("message").alias("entity"),
        F.concat_ws("|", "VisitID", F.col("TypeID").cast("string"), F.col("ReasonID").cast("string")).alias("natural_key"),
        F.col("MessageID").alias("new_id"),
    )
    locs = batch.new_locations.where(~F.col("numbered")).select(
        F.lit("location").alias("entity"), F.col("LocationName").alias("natural_key"),
        F.col("LocationID").alias("new_id"),
    )
    return msgs.unionByName(locs)


def load_counts(batch: IntakeBatch) -> DataFrame:
    """Patients, locations and visits loaded, per intake file that introduced them."""
    parts = [
        batch.new_patients.select("source_file", F.lit("patients").alias("entity")),
        batch.new_locations.select("source_file", F.lit("locations").alias("entity")),
        batch.new_visits.select("source_file", F.lit("visits").alias("entity")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("source_file", "entity").agg(F.count(F.lit(1)).alias("loaded"))


# Reference SQL (DuckDB).
KEYS_EXIST_SQL = f"""WITH {TYPED_INTAKE_CTE}
SELECT 'visit' AS kind, k AS key_value, k IN (SELECT VisitID FROM visits) AS "exists"
FROM (SELECT DISTINCT SurveyRequestID AS k FROM typed)
UNION ALL
SELECT 'patient', CAST(k AS VARCHAR), k IN (SELECT PatientID FROM patients)
FROM (SELECT DISTINCT PatientID_n AS k FROM typed WHERE PatientID_n IS NOT NULL)"""

LOOKUP_BY_KEY_SQL = f"""WITH {TYPED_INTAKE_CTE}
SELECT k.PatientID, p.PatientID IS NOT NULL AS found, p.PatientLast, p.Phone, p.Email, p.OptOut
FROM (SELECT DISTINCT PatientID_n AS PatientID FROM typed WHERE PatientID_n IS NOT NULL) k
LEFT JOIN patients p ON k.PatientID = p.PatientID"""

BARE_LOCATION_MATCHES_SQL = f"""WITH t AS (SELECT {o.trim('LocationName')} AS x FROM intake_rows WHERE LocationName IS NOT NULL),
bare AS (SELECT {o.fold('x')} AS folded_name FROM t WHERE NOT regexp_matches(x, '^\\([0-9]+\\)') AND length(x) > 0),
c AS (SELECT folded_name, count(*) AS rows FROM bare GROUP BY folded_name),
s AS (SELECT {o.fold('LocationName')} AS folded_name, min(LocationID) AS LocationID FROM locations GROUP BY 1)
SELECT c.folded_name, s.LocationID, c.rows FROM c LEFT JOIN s ON c.folded_name = s.folded_name"""

INTAKE_CONFLICTS_SQL = f"""WITH r AS (SELECT *, {o.trim('SurveyRequestID')} AS id FROM intake_rows
  WHERE NOT {o.blank('SurveyRequestID')})
SELECT id AS SurveyRequestID,
  count(DISTINCT ({', '.join(INTAKE_COLUMNS)})) AS versions, count(DISTINCT source_file) AS files, count(*) AS rows
FROM r GROUP BY id HAVING count(DISTINCT ({', '.join(INTAKE_COLUMNS)})) > 1"""

ENRICH_CONTACTS_SQL = f"""WITH {DECISIONS_CTE}
SELECT SurveyRequestID, PatientID_n AS PatientID, stored, c_phone AS phone, c_line_type AS line_type,
  c_email AS email, c_opt_out AS opt_out FROM contacts"""

# Reference SQL (DuckDB): a patient row per unstored patient id, from its
# first kept row.
NEW_PATIENTS_SQL = f"""WITH {DECISIONS_CTE},
first_rows AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT k.*, row_number() OVER (PARTITION BY PatientID_n ORDER BY as_of, source_file, SurveyRequestID) AS r
    FROM kept k WHERE PatientID_n IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.PatientID = k.PatientID_n)) WHERE r = 1)
SELECT f.PatientID_n AS PatientID, CAST(f.as_of AS TIMESTAMP) AS Imported, CAST(NULL AS TIMESTAMP) AS Updated,
  n.last AS PatientLast, n.first AS PatientFirst, n.middle AS PatientMiddle, f.Age_n AS Age, f.DateOfDeath_d AS Death,
  v.phone AS Phone, v.line_type AS PhoneType, v.email AS Email, 0 AS OptOut
FROM first_rows f LEFT JOIN pn_parts n ON n.name = f.PatientName LEFT JOIN newv v ON v.PatientID_n = f.PatientID_n"""

# Reference SQL (DuckDB): the locations the kept rows introduce (ids of new
# bare-name locations left out), with the file that first named each, as the
# CTEs numbered_new and bare_new.
NEW_LOCATIONS_CTE = f"""loc_t AS (SELECT LocationName, {o.trim('LocationName')} AS x FROM (SELECT DISTINCT LocationName FROM kept)),
loc_q AS (
  SELECT LocationName,
    CASE WHEN regexp_matches(x, '^\\([0-9]+\\)') THEN TRY_CAST(regexp_extract(x, '^\\(([0-9]+)\\)', 1) AS BIGINT) END
      AS location_id,
    regexp_replace({o.trim("CASE WHEN regexp_matches(x, '^\\([0-9]+\\)') THEN regexp_extract(x, '(?s)^\\([0-9]+\\)(.*)$', 1) ELSE x END")},
                   '\\s+', ' ', 'g') AS nm FROM loc_t),
labels AS (
  SELECT k.source_file, k.as_of, q.location_id, CASE WHEN length(q.nm) > 0 THEN q.nm END AS location_name
  FROM kept k JOIN loc_q q ON q.LocationName = k.LocationName),
numbered_new AS (
  SELECT location_id, arg_min(location_name, (as_of, location_name IS NULL, coalesce(location_name, ''))) AS name,
    arg_min(source_file, (as_of, source_file)) AS source_file
  FROM labels l WHERE location_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM locations s WHERE s.LocationID = l.location_id)
  GROUP BY location_id),
known_folds AS (
  SELECT {o.fold('LocationName')} AS f FROM locations UNION SELECT {o.fold('name')} FROM numbered_new),
bare_new AS (
  SELECT {o.fold('location_name')} AS f,
    arg_min(location_name, (as_of, location_name)) AS name, arg_min(source_file, (as_of, source_file)) AS source_file
  FROM labels l WHERE location_id IS NULL AND location_name IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM known_folds k WHERE k.f = {o.fold('l.location_name')})
  GROUP BY 1)"""

LOAD_COUNTS_SQL = f"""WITH {DECISIONS_CTE}, {NEW_LOCATIONS_CTE},
first_rows AS (
  SELECT PatientID_n, arg_min(source_file, (as_of, source_file, SurveyRequestID)) AS source_file
  FROM kept k WHERE PatientID_n IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.PatientID = k.PatientID_n) GROUP BY PatientID_n),
loads AS (
  SELECT source_file, 'patients' AS entity FROM first_rows
  UNION ALL SELECT source_file, 'locations' FROM numbered_new
  UNION ALL SELECT source_file, 'locations' FROM bare_new
  UNION ALL SELECT source_file, 'visits' FROM kept k
    WHERE NOT EXISTS (SELECT 1 FROM visits v WHERE v.VisitID = k.SurveyRequestID))
SELECT source_file, entity, count(*) AS loaded FROM loads GROUP BY source_file, entity"""

# Reference SQL (DuckDB) for new locations and visits. The ids of created
# bare-name locations are any gapless run after NEW_LOCATION_ID_BASE_SQL, so
# here they are null: in new locations, and in the visits that use them.
NEW_LOCATIONS_SQL = f"""WITH {DECISIONS_CTE}, {NEW_LOCATIONS_CTE}
SELECT CAST(location_id AS VARCHAR) AS location_key, true AS numbered, name AS LocationName, location_id AS LocationID
FROM numbered_new
UNION ALL
SELECT f, false, name, CAST(NULL AS BIGINT) FROM bare_new"""

NEW_LOCATION_ID_BASE_SQL = f"""WITH {DECISIONS_CTE}, {NEW_LOCATIONS_CTE}
SELECT greatest(coalesce((SELECT max(LocationID) FROM locations), 0),
                coalesce((SELECT max(location_id) FROM labels), 0)) AS base"""

NEW_VISITS_SQL = f"""WITH {DECISIONS_CTE}, {NEW_LOCATIONS_CTE},
stored_folds AS (SELECT {o.fold('LocationName')} AS f, min(LocationID) AS id FROM locations GROUP BY 1),
numbered_folds AS (SELECT {o.fold('name')} AS f, min(location_id) AS id FROM numbered_new GROUP BY 1),
kl AS (SELECT k.*, q.location_id, {o.fold("CASE WHEN length(q.nm) > 0 THEN q.nm END")} AS f
       FROM kept k JOIN loc_q q ON q.LocationName = k.LocationName)
SELECT k.SurveyRequestID AS VisitID, CAST(k.as_of AS TIMESTAMP) AS Updated, k.PatientID_n AS PatientID, k.ProviderID,
  coalesce(k.location_id, sf.id, nf.id) AS LocationID, k.DateOfService_d AS DateOfService, k.PostDate_d AS DatePosted,
  CASE WHEN {o.blank('k.VisitNumber')} THEN NULL ELSE {o.trim('k.VisitNumber')} END AS VisitNumber,
  CASE WHEN {o.blank('k.UUID')} THEN NULL ELSE {o.trim('k.UUID')} END AS UUID,
  CAST(NULL AS TIMESTAMP) AS Responded, CAST(NULL AS DATE) AS Reported, CAST(NULL AS VARCHAR) AS Comments
FROM kl k LEFT JOIN stored_folds sf ON sf.f = k.f LEFT JOIN numbered_folds nf ON nf.f = k.f
WHERE NOT EXISTS (SELECT 1 FROM visits v WHERE v.VisitID = k.SurveyRequestID)"""
