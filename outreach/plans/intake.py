"""The intake batch: from notified files to loaded entities and new ledger rows.

:class:`IntakeBatch` declares every stage as a lazy DataFrame, so each report
or sink asks only for the stage it needs and Catalyst plans the rest away.

Stages, in order:

1. ``files``: notified files with route, arrival time (``as_of``), extension
   check, practice and practice check.
2. ``typed``: one typed row per (file, request id), see
   :func:`outreach.sources.intake.read_intake`.
3. ``checked``: typed rows of accepted files with their quarantine reasons.
4. ``kept``: one row per request id among the valid rows: earliest ``as_of``,
   then smallest ``source_file``. Processing files one after another in that
   order gives the same rows, which is what lets the streaming job reuse this
   batch plan per micro-batch.
5. ``new_patients``, ``contacts``: patients to load and effective contacts
   (stored values win over the intake's).
6. ``decisions``: suppression reasons and planned channels per kept row.
7. ``candidates`` then ``new_ledger`` / ``refused``: ledger rows before and
   after de-duplication against the stored ledger.
8. ``new_locations``, ``new_visits``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions.contacts import clean_email, email_ok, phone_digits_sql, phone_e164
from outreach.functions.dates import utc_midnight, utc_wall_clock, utc_wall_clock_sql
from outreach.functions.ids import dense_ids, max_or_zero, with_dense_ids
from outreach.functions.joins import bounded_broadcast, lookup_join, with_longest_prefix
from outreach.functions.sql import Expr, case, ref
from outreach.functions.text import clean, fold_case_space, fold_case_space_sql, split_person_name
from outreach.operators.normalize import location_parts, location_parts_sql
from outreach.operators.validate import practice_gate, with_quarantine_reasons
from outreach.schemas import R_ARCHIVE, R_DECEASED, R_OPTED_OUT, R_UNDER_AGE
from outreach.sources.intake import notified_files, read_intake
from outreach.sources.notices import extension_gate, practice_by_bucket
from outreach.session import materialize
from outreach.sources.tables import Tables

TEXT_PLANS = (1, 3, 4, 5)
EMAIL_PLANS = (2, 3)
SMS_ONLY_PLANS = (1, 4, 5)
STALE_AFTER = "INTERVAL 30 DAYS"

# What later stages need of a kept row besides its id, arrival and file.
KEPT_COLUMNS = [
    "PatientID_n", "ProviderID", "Age_n", "DateOfService_d", "PostDate_d", "DateOfDeath_d", "PatientName", "Phone",
    "Email", "LocationName", "VisitNumber", "UUID", "PlanID", "age_min", "go_live",
]
CONTACT_COLUMNS = [
    "SurveyRequestID", "source_file", "as_of", "PatientID_n", "ProviderID", "Age_n", "DateOfService_d", "DateOfDeath_d",
    "PlanID", "age_min", "held",
]


@dataclass(frozen=True)
class IntakeOptions:
    """Run parameters.

    routes: which file routes this batch processes ('new' for intake).
    allowed_extensions: accepted last extensions, case-sensitive.
    fallback: on the combined plan, send the email only when texting is blocked.
    stale_reason: reason recorded for visits older than 30 days (10 archive,
    or 11 too old).
    buckets: hash buckets used to number new ids; each bucket is numbered in
    one task, so more buckets keep those tasks small on large runs.
    materialize: checkpoint the stages several outputs reuse.
    id_floor: lowest MessageID base, for runs that must number above ids
    written elsewhere.
    """

    routes: tuple[str, ...] = ("new",)
    allowed_extensions: tuple[str, ...] = (".csv",)
    fallback: bool = False
    stale_reason: int = R_ARCHIVE
    buckets: int = 512
    materialize: bool = True
    id_floor: int = 0


# Sentences for ledger reasons; {age} and {at} are filled in per row.
REASON_SENTENCES = [
    (1, "Queued for sending on {at}."),
    (2, "Campaign created by the delivery service."),
    (3, "No message: the patient is younger than the minimum age of {age}."),
    (4, "No message: the patient is deceased."),
    (5, "No text message: no phone number is known."),
    (6, "No email: the address is blank or malformed."),
    (7, "No text message: the phone number is impossible or a landline."),
    (8, "No message: the patient opted out of messaging."),
    (9, "Imported into a recipient segment."),
    (10, "No message: the visit is archived (too old or before go-live)."),
    (11, "No message: the service date is more than 30 days back."),
    (12, "Recipient segment created."),
    (13, "The delivery service reported a failure."),
    (14, "Campaign creation failed."),
    (15, "Campaign created."),
]


def reason_comment_sql(reason: str, age_min: str, at: str) -> Expr:
    """A sentence explaining a ledger reason. The under-age sentence names the
    practice's minimum age and the pending sentence the decision time."""
    template = case(reason, REASON_SENTENCES)
    at_text = f"coalesce(date_format({ref(at)}, 'yyyy-MM-dd HH:mm:ss'), '')"
    age_text = f"coalesce(CAST({ref(age_min)} AS STRING), '')"
    return Expr(f"replace(replace({template}, '{{age}}', {age_text}), '{{at}}', {at_text})")


def reason_comment(reason: str, age_min: str, at: str) -> F.Column:
    return F.expr(reason_comment_sql(reason, age_min, at))


def with_e164_line_type(df: DataFrame, e164_col: str, blank_col: str, out_col: str,
                        line_prefixes: DataFrame, spread_by: str = "PatientID") -> DataFrame:
    """Add ``out_col``: null when ``blank_col`` is true, 0 when ``e164_col``
    is null (impossible number), else the listed prefix type (1 unlisted)."""
    out = with_longest_prefix(df, e164_col, line_prefixes, "prefix", "line_type", "_lt", spread_by)
    listed = F.coalesce("_lt", F.lit(1))
    lt = F.when(F.col(blank_col), F.lit(None)).when(F.col(e164_col).isNull(), F.lit(0)).otherwise(listed)
    return out.withColumn(out_col, lt.cast("int")).drop("_lt")


def with_line_type(df: DataFrame, phone_col: str, out_col: str, line_prefixes: DataFrame,
                   spread_by: str = "SurveyRequestID") -> DataFrame:
    """Add the line type of ``phone_col``: the listed prefix type for a
    possible number, 0 for an impossible one, null for a blank one.

    The digits are computed once into a column and the +1 form is derived
    from it, so expressions stay small when the optimizer inlines them into
    later filters and joins."""
    tmp = df.withColumn("_digits", F.expr(phone_digits_sql(phone_col))).withColumn(
        "_blank", clean(phone_col).isNull()
    )
    tmp = tmp.withColumn("_e164", F.expr("CASE WHEN length(_digits) = 10 THEN concat('+1', _digits) END"))
    out = with_e164_line_type(tmp, "_e164", "_blank", out_col, line_prefixes, spread_by)
    return out.drop("_digits", "_e164", "_blank")


class IntakeBatch:
    """Lazy stages of one intake run over the files named by the notices."""

    def __init__(self, tables: Tables, options: IntakeOptions | None = None,
                 kept_before: DataFrame | None = None, files_before: DataFrame | None = None):
        """``kept_before`` (SurveyRequestID) and ``files_before`` (source_file)
        name request ids and files that earlier runs already took; they are
        skipped, which is how a stream of runs equals one run over all files."""
        self.t = tables
        self.o = options or IntakeOptions()
        self.kept_before = kept_before
        self.files_before = files_before

    def _materialize(self, df: DataFrame) -> DataFrame:
        """Stages that several outputs reuse are written once to the shared
        checkpoint folder and read back, which also cuts their lineage."""
        if not self.o.materialize:
            return df
        return materialize(df, "intake-stage")

    # ---- files and rows -------------------------------------------------
    @cached_property
    def gate(self) -> DataFrame:
        return practice_gate(self.t.intake_rows, self.t.practices)

    @cached_property
    def files(self) -> DataFrame:
        """Every notified file with route, extension check, practice check,
        number of rows and the first applicable refusal cause."""
        files = extension_gate(notified_files(self.t.file_notices), self.o.allowed_extensions)
        practice = practice_by_bucket(self.t.practices).select("bucket", "practice_code")
        files = files.join(bounded_broadcast(practice), "bucket", "left")
        gate = self.gate.select("source_file", F.col("rejected").alias("_gate_rejected"), "rows")
        files = files.join(gate, "source_file", "left")
        cause = (
            F.when(F.col("route") == "error", F.lit("unknown_prefix"))
            .when(~F.col("allowed"), F.lit("bad_extension"))
            .when(F.col("practice_code").isNull(), F.lit("unknown_practice"))
            .when(F.coalesce(F.col("_gate_rejected"), F.lit(False)), F.lit("practice"))
        )
        files = files.withColumn("cause", cause).withColumn("rows", F.coalesce("rows", F.lit(0)))
        return self._materialize(files.drop("_gate_rejected"))

    @cached_property
    def accepted_files(self) -> DataFrame:
        files = self.files.where(F.col("route").isin(list(self.o.routes)) & F.col("cause").isNull())
        if self.files_before is not None:
            files = files.join(self.files_before.select("source_file"), "source_file", "left_anti")
        return files

    @cached_property
    def typed(self) -> DataFrame:
        return read_intake(self.t.intake_rows, self.t.file_notices, self.t.practices)

    @cached_property
    def checked(self) -> DataFrame:
        accepted = bounded_broadcast(self.accepted_files.select("source_file"))
        rows = self.t.intake_rows.join(accepted, "source_file", "left_semi")
        return with_quarantine_reasons(read_intake(rows, self.t.file_notices, self.t.practices, by_id=True), self.t.providers)

    @cached_property
    def settled(self) -> DataFrame:
        """Checked rows with ``taken``, true for the one valid row per request id
        that is kept (earliest arrival, then smallest file), and with what is
        stored of the id. The rows of an id are together already, so that only
        ids and ledger keys move."""
        order = Window.partitionBy("SurveyRequestID").orderBy(F.size("reasons") > 0, "as_of", "source_file")
        rows = self.checked.withColumn("taken", (F.row_number().over(order) == 1) & (F.size("reasons") == 0))
        if self.kept_before is not None:
            before = self.kept_before.select("SurveyRequestID").distinct().withColumn("_before", F.lit(True))
            rows = rows.join(before, "SurveyRequestID", "left").withColumn("taken", F.expr("taken AND _before IS NULL")).drop("_before")
        return rows.join(self.known_visits, "SurveyRequestID", "left")

    def write_shared_stages(self) -> None:
        """Write the checked rows once, the kept ones among them. A run with all
        its outputs reads them many times; a single report needn't pay for that."""
        self.settled = self.checked = self._materialize(self.settled)
        self.kept = self._taken

    @cached_property
    def quarantined(self) -> DataFrame:
        return self.checked.where(F.size("reasons") > 0)

    @cached_property
    def unnamed(self) -> DataFrame:
        """Rows of accepted files without a request id, with all reasons.
        Typing leaves them out, as nothing tells their versions apart."""
        rows = self.t.intake_rows.where(F.coalesce(clean("SurveyRequestID"), F.lit("")) == "")
        rows = rows.join(self.accepted_files.select("source_file"), "source_file", "left_semi")
        return with_quarantine_reasons(self._materialize(rows), self.t.providers)

    @property
    def _taken(self) -> DataFrame:
        return self.settled.where("taken").select("SurveyRequestID", "as_of", "source_file", *KEPT_COLUMNS, "held", "visit_stored")

    @cached_property
    def kept(self) -> DataFrame:
        """One valid row per request id: earliest arrival, then smallest file."""
        return self._materialize(self._taken)

    @cached_property
    def known_visits(self) -> DataFrame:
        """Per request id what is stored of it: ``visit_stored`` and the ledger
        keys ``held``, (type, -1) for real messages and (0, reason) for
        suppressions. A visit has few distinct keys."""
        held = with_dedup_key(self.t.messages).select("VisitID", F.struct("TypeID", "_dkey").alias("h"), F.lit(False).alias("v"))
        visits = self.t.visits.select("VisitID", F.lit(None).cast(held.schema["h"].dataType).alias("h"), F.lit(True).alias("v"))
        return held.union(visits).groupBy(F.col("VisitID").alias("SurveyRequestID")).agg(
            F.collect_set("h").alias("held"), F.max("v").alias("visit_stored"))

    @cached_property
    def superseded(self) -> DataFrame:
        """Raw rows of accepted files that another version stands for: how many
        (``rows``) per file and request id. With the kept and the quarantined
        rows they add up to all rows of these files."""
        rows = self.settled.select("source_file", "SurveyRequestID", F.expr("raw_rows - if(taken OR size(reasons) > 0, 1, 0) AS rows"))
        return rows.where("rows > 0")

    # ---- patients and contacts -----------------------------------------
    @cached_property
    def new_patients(self) -> DataFrame:
        """Patients named by kept rows and not stored, built from each
        patient's first kept row (earliest as_of, source_file, request id)."""
        stored = self.t.patients.select(F.col("PatientID").alias("PatientID_n"))
        rows = self.kept.where(F.col("PatientID_n").isNotNull()).join(stored, "PatientID_n", "left_anti")
        first = rows.groupBy("PatientID_n").agg(F.min(F.struct(
            "as_of", "source_file", "SurveyRequestID", "PatientName", "Age_n", "DateOfDeath_d", "Phone", "Email",
        )).alias("f"))
        first = first.select(F.col("PatientID_n").alias("PatientID"), "f.*")
        names = split_person_name("PatientName")
        first = first.withColumn("_digits", F.expr(phone_digits_sql("Phone"))).withColumn(
            "_raw_phone", clean("Phone")
        )
        phone = F.expr(
            "CASE WHEN _raw_phone IS NULL THEN NULL WHEN length(_digits) = 10 THEN concat('+1', _digits) "
            "ELSE _raw_phone END"
        )
        first = first.withColumn("_blank", F.col("_raw_phone").isNull()).withColumn(
            "_e164", F.expr("CASE WHEN _raw_phone IS NOT NULL AND length(_digits) = 10 THEN concat('+1', _digits) END")
        )
        first = with_e164_line_type(first, "_e164", "_blank", "PhoneType", self.t.line_prefixes)
        out = first.select(
            "PatientID", "source_file", "as_of",
            utc_wall_clock("as_of").alias("Imported"),
            F.lit(None).cast("timestamp_ntz").alias("Updated"),
            names["last"].alias("PatientLast"),
            names["first"].alias("PatientFirst"),
            names["middle"].alias("PatientMiddle"),
            F.col("Age_n").alias("Age"),
            F.col("DateOfDeath_d").alias("Death"),
            phone.alias("Phone"),
            clean_email("Email").alias("Email"),
            F.lit(0).alias("OptOut"),
            "PhoneType",
        )
        return out.select(
            "PatientID", "Imported", "Updated", "PatientLast", "PatientFirst", "PatientMiddle", "Age", "Death",
            "Phone", "PhoneType", "Email", "OptOut", "source_file", "as_of",
        )

    @cached_property
    def contacts(self) -> DataFrame:
        """Effective phone, line type, email and opt-out per kept row. For a
        stored patient the stored values win; otherwise the new patient's."""
        stored = self.t.patients.select(
            F.col("PatientID").alias("PatientID_n"),
            F.lit(True).alias("_stored"),
            F.col("Phone").alias("_sp"), F.col("PhoneType").alias("_spt"),
            F.col("Email").alias("_se"), F.col("OptOut").alias("_so"), F.col("Death").alias("stored_death"),
        )
        fresh = self.new_patients.select(
            F.col("PatientID").alias("PatientID_n"), F.col("Phone").alias("_np"),
            F.col("PhoneType").alias("_npt"), F.col("Email").alias("_ne"),
        )
        kept = self.kept.select(*CONTACT_COLUMNS)
        k = kept.join(stored, "PatientID_n", "left").join(fresh, "PatientID_n", "left")
        k = with_line_type(k, "_sp", "_sclass", self.t.line_prefixes)
        is_stored = F.coalesce(F.col("_stored"), F.lit(False))
        phone = F.when(is_stored, clean("_sp")).otherwise(clean("_np"))
        stored_type = F.coalesce("_spt", F.when(clean("_sp").isNotNull(), F.col("_sclass")))
        line_type = F.when(is_stored, stored_type).otherwise(F.col("_npt"))
        email = F.when(is_stored, clean_email("_se")).otherwise(clean("_ne"))
        opt_out = F.when(is_stored, F.coalesce("_so", F.lit(0))).otherwise(F.lit(0))
        return k.select(
            *CONTACT_COLUMNS,
            is_stored.alias("stored"),
            phone.alias("c_phone"),
            line_type.cast("int").alias("c_line_type"),
            email.alias("c_email"),
            opt_out.cast("int").alias("c_opt_out"),
            "stored_death",
        )

    # ---- decisions ------------------------------------------------------
    @cached_property
    def decisions(self) -> DataFrame:
        """Per kept row: the rules it fails and the channels it may use."""
        c = self.contacts
        stale = F.col("as_of") > utc_midnight("DateOfService_d") + F.expr(STALE_AFTER)
        under_age = F.coalesce(F.col("Age_n") < F.col("age_min"), F.lit(False))
        deceased = F.col("DateOfDeath_d").isNotNull() | F.col("stored_death").isNotNull()
        opted_out = F.col("c_opt_out") == 1
        phone_reason = F.when(F.col("c_phone").isNull(), F.lit(5)).when(
            phone_e164("c_phone").isNull() | (F.coalesce(F.col("c_line_type"), F.lit(-1)) == 2), F.lit(7)
        )
        email_reason = F.when(~email_ok("c_email"), F.lit(6))
        texts = F.col("PlanID").isin(*TEXT_PLANS)
        emails = F.col("PlanID").isin(*EMAIL_PLANS)
        out = c.select(
            "*",
            under_age.alias("r_under_age"),
            deceased.alias("r_deceased"),
            opted_out.alias("r_opted_out"),
            F.coalesce(stale, F.lit(False)).alias("r_stale"),
            phone_reason.alias("phone_reason"),
            email_reason.alias("email_reason"),
        )
        blocked = F.col("r_under_age") | F.col("r_deceased") | F.col("r_opted_out") | F.col("r_stale")
        reasons = F.array_compact(F.array(
            F.when(F.col("r_under_age"), F.lit(R_UNDER_AGE)),
            F.when(F.col("r_deceased"), F.lit(R_DECEASED)),
            F.when(F.col("r_opted_out"), F.lit(R_OPTED_OUT)),
            F.when(F.col("r_stale"), F.lit(self.o.stale_reason)),
            F.when(texts, F.col("phone_reason")),
            F.when(emails, F.col("email_reason")),
        ))
        sms_open = ~blocked & F.col("phone_reason").isNull()
        email_open = ~blocked & F.col("email_reason").isNull()
        plan = F.col("PlanID")
        want_sms = (plan.isin(*SMS_ONLY_PLANS) | (plan == 3)) & sms_open
        if self.o.fallback:
            want_email = ((plan == 2) & email_open) | ((plan == 3) & email_open & ~sms_open)
        else:
            want_email = plan.isin(*EMAIL_PLANS) & email_open
        providers = self.t.providers.select("ProviderID", "SurveyURL")
        out = lookup_join(out, providers, "ProviderID", "SurveyRequestID")
        return self._materialize(out.select(
            "*",
            F.array_distinct(reasons).alias("suppression_reasons"),
            F.coalesce(want_sms, F.lit(False)).alias("send_sms"),
            F.coalesce(want_email, F.lit(False)).alias("send_email"),
            F.concat(F.col("SurveyURL"), F.lit("?id="), F.col("SurveyRequestID")).alias("survey_link"),
        ))

    @cached_property
    def suppressions(self) -> DataFrame:
        d = self.decisions
        return d.select(
            F.col("SurveyRequestID").alias("VisitID"),
            F.explode("suppression_reasons").alias("ReasonID"),
            "source_file",
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """Ledger rows each kept row asks for; ``is_held`` where the stored
        ledger has the row already."""
        d = self.decisions
        null_s = F.lit(None).cast("string")
        items = F.array_compact(F.concat(
            F.transform(
                "suppression_reasons",
                lambda r: F.struct(F.lit(0).alias("TypeID"), r.alias("ReasonID"),
                                   null_s.alias("Address"), null_s.alias("SurveyLink")),
            ),
            F.array(
                F.when(F.col("send_sms"), F.struct(F.lit(2).alias("TypeID"), F.lit(1).alias("ReasonID"),
                                                   phone_e164("c_phone").alias("Address"),
                                                   F.col("survey_link").alias("SurveyLink"))),
                F.when(F.col("send_email"), F.struct(F.lit(3).alias("TypeID"), F.lit(1).alias("ReasonID"),
                                                     F.col("c_email").alias("Address"),
                                                     F.col("survey_link").alias("SurveyLink"))),
            ),
        ))
        rows = d.select(
            F.col("SurveyRequestID").alias("VisitID"), "source_file", "as_of", "age_min", "PlanID", "held",
            F.explode(items).alias("m"),
        )
        rows = with_dedup_key(rows.select("VisitID", "m.TypeID", "m.ReasonID", F.lit(0).alias("Sent"), "m.Address",
                                          "m.SurveyLink", "source_file", "as_of", "age_min", "PlanID", "held"))
        is_held = F.expr("coalesce(exists(held, h -> h.TypeID = TypeID AND h._dkey = _dkey), false)")
        return rows.withColumn("is_held", is_held).drop("held", "_dkey")

    @cached_property
    def refused(self) -> DataFrame:
        return self.candidates.where("is_held").drop("is_held")

    @cached_property
    def fresh_ledger(self) -> DataFrame:
        return self.candidates.where("NOT is_held").drop("is_held")

    @cached_property
    def new_ledger(self) -> DataFrame:
        """New ledger rows with ids above the stored maximum."""
        base = max(max_or_zero(self.t.messages, "MessageID"), self.o.id_floor)
        out = with_dense_ids(self.fresh_ledger, natural_message_key(), base, "MessageID", self.o.buckets)
        at = utc_wall_clock("as_of")
        return out.select(
            "MessageID", "VisitID", "TypeID", "ReasonID", "Sent",
            at.alias("Updated"), at.alias("DTGSent"), "Address", "SurveyLink",
            reason_comment("ReasonID", "age_min", Expr(utc_wall_clock_sql("as_of"))).alias("Comments"),
            "source_file",
        )

    # ---- locations and visits ------------------------------------------
    @cached_property
    def labels(self) -> DataFrame:
        parts = location_parts("LocationName")
        return self.kept.select(
            "SurveyRequestID", "source_file", "as_of",
            parts["location_id"].alias("location_id"), parts["location_name"].alias("location_name"),
        ).withColumn("fold", fold_case_space("location_name"))

    @cached_property
    def new_locations(self) -> DataFrame:
        """Locations named by kept rows and not stored: numbered labels by id,
        bare names by folded name. Bare-name ids follow the stored maximum."""
        stored = self.t.locations.select("LocationID", "LocationName")
        labels = self.labels
        # The name is that of the earliest label; the loading file is the
        # earliest file naming the location.
        first_key = F.struct("as_of", F.col("location_name").isNull(), "location_name", "source_file")
        first_file = F.struct("as_of", "source_file")
        numbered = labels.where(F.col("location_id").isNotNull())
        new_numbered = (
            numbered.join(stored.select(F.col("LocationID").alias("location_id")), "location_id", "left_anti")
            .groupBy("location_id")
            .agg(F.min(first_key).alias("f"), F.min(first_file).alias("src"))
            .select(
                F.col("location_id").cast("string").alias("location_key"),
                F.lit(True).alias("numbered"),
                F.col("f.location_name").alias("LocationName"),
                F.col("location_id").alias("LocationID"),
                F.col("src.source_file").alias("source_file"),
                F.col("f.as_of").alias("as_of"),
                fold_case_space("f.location_name").alias("fold"),
            )
        )
        known_folds = stored.select(fold_case_space("LocationName").alias("fold")).unionByName(
            new_numbered.select("fold")
        ).where(F.col("fold").isNotNull())
        bare = labels.where(F.col("location_id").isNull() & F.col("fold").isNotNull())
        new_bare = (
            bare.join(known_folds, "fold", "left_anti")
            .groupBy("fold")
            .agg(F.min(first_key).alias("f"), F.min(first_file).alias("src"))
        )
        base = max(
            max_or_zero(stored, "LocationID"),
            max_or_zero(numbered, "location_id"),
        )
        ids = dense_ids(new_bare.select("fold"), "fold", base, "LocationID", self.o.buckets)
        new_bare = new_bare.join(ids, "fold").select(
            F.col("fold").alias("location_key"),
            F.lit(False).alias("numbered"),
            F.col("f.location_name").alias("LocationName"),
            "LocationID",
            F.col("src.source_file").alias("source_file"),
            F.col("f.as_of").alias("as_of"),
            "fold",
        )
        return new_numbered.unionByName(new_bare)

    @cached_property
    def location_of_fold(self) -> DataFrame:
        """Folded bare name -> LocationID: a stored match (smallest id), else a
        new numbered location, else the created bare-name location."""
        stored = self.t.locations.select(fold_case_space("LocationName").alias("fold"), "LocationID")
        stored = stored.groupBy("fold").agg(F.min("LocationID").alias("_sid"))
        new = self.new_locations.groupBy("fold").agg(
            F.min(F.when(F.col("numbered"), F.col("LocationID"))).alias("_nid"),
            F.min(F.when(~F.col("numbered"), F.col("LocationID"))).alias("_bid"),
        )
        both = stored.join(new, "fold", "full")
        return both.select("fold", F.coalesce("_sid", "_nid", "_bid").alias("LocationID"))

    @cached_property
    def new_visits(self) -> DataFrame:
        """Visits for kept request ids not stored yet. Only rows whose location
        has no number look it up by name."""
        parts = location_parts_sql("LocationName")
        named = self.kept.where("visit_stored IS NOT TRUE").withColumn("_lid", F.expr(parts["location_id"]))
        bare = named.where(F.col("_lid").isNull()).withColumn("fold", F.expr(fold_case_space_sql(parts["location_name"])))
        found = lookup_join(bare, self.location_of_fold, "fold", "SurveyRequestID")
        rows = named.where(F.col("_lid").isNotNull()).withColumn("LocationID", F.col("_lid")).unionByName(found.drop("fold"))
        return rows.select(
            F.col("SurveyRequestID").alias("VisitID"),
            utc_wall_clock("as_of").alias("Updated"),
            F.col("PatientID_n").alias("PatientID"),
            "ProviderID",
            "LocationID",
            F.col("DateOfService_d").alias("DateOfService"),
            F.col("PostDate_d").alias("DatePosted"),
            clean("VisitNumber").alias("VisitNumber"),
            clean("UUID").alias("UUID"),
            F.lit(None).cast("timestamp_ntz").alias("Responded"),
            F.lit(None).cast("date").alias("Reported"),
            F.lit(None).cast("string").alias("Comments"),
            "source_file",
        )


def with_dedup_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_dkey", F.when(F.col("TypeID") == 0, F.col("ReasonID")).otherwise(F.lit(-1)))


def dedup_keys(messages: DataFrame) -> DataFrame:
    return with_dedup_key(messages.select("VisitID", "TypeID", "ReasonID")).select(
        "VisitID", "TypeID", "_dkey"
    ).distinct()


def natural_message_key() -> F.Column:
    return F.concat_ws("|", F.col("VisitID"), F.col("TypeID").cast("string"), F.col("ReasonID").cast("string"))


LEDGER_COLUMNS = [
    "MessageID", "VisitID", "TypeID", "ReasonID", "Sent", "Updated", "DTGSent", "Address", "SurveyLink", "Comments",
]
PATIENT_COLUMNS = [
    "PatientID", "Imported", "Updated", "PatientLast", "PatientFirst", "PatientMiddle", "Age", "Death", "Phone",
    "PhoneType", "Email", "OptOut",
]
VISIT_COLUMNS = [
    "VisitID", "Updated", "PatientID", "ProviderID", "LocationID", "DateOfService", "DatePosted", "VisitNumber",
    "UUID", "Responded", "Reported", "Comments",
]
MESSAGE_COLUMNS = [
    "MessageID", "TypeID", "Updated", "DTGSent", "VisitID", "Sent", "ReasonID", "SurveyLink", "Address", "Comments",
]



def _decision_cte(route: str = "new") -> str:
    from outreach.functions import oracle as o
    from outreach.sources.intake import TYPED_INTAKE_CTE

    sp_key = f"{o.fold_name('s.last')} || '|' || {o.fold_name('s.first')}"
    return f"""{TYPED_INTAKE_CTE},
gate AS (
  SELECT source_file, bool_or(NOT ok) OR any_value(practice_code) IS NULL AS rejected
  FROM (SELECT i.source_file, p.practice_code, coalesce(contains(i.PracticeName, p.practice_code), false) AS ok
        FROM intake_rows i LEFT JOIN practice p ON split_part(i.source_file, '/', 1) = p.bucket)
  GROUP BY source_file),
accepted AS (
  SELECT f.source_file FROM files f JOIN practice p ON f.bucket = p.bucket JOIN gate g ON g.source_file = f.source_file
  WHERE f.route = '{route}' AND NOT g.rejected
    AND coalesce(regexp_extract(regexp_extract(f.object_key, '[^/]*$'), '(\\.[^.]*)$', 1), '') = '.csv'),
pkeys AS (
  SELECT {o.fold_name('ProviderLast')} || '|' || {o.fold_name('ProviderFirst')} AS k, min(ProviderID) AS ProviderID
  FROM providers WHERE length({o.fold_name('ProviderLast')}) > 0 AND length({o.fold_name('ProviderFirst')}) > 0
  GROUP BY 1),
sp_src AS (SELECT DISTINCT ServicingProvider AS name FROM typed WHERE ServicingProvider IS NOT NULL),
{o.person_name_cte('sp', 'sp_src')},
sp_ids AS (SELECT s.name, k.ProviderID FROM sp_parts s LEFT JOIN pkeys k
  ON k.k = CASE WHEN length({o.fold_name('s.last')}) > 0 AND length({o.fold_name('s.first')}) > 0
               THEN {sp_key} END),
pn_src AS (SELECT DISTINCT PatientName AS name FROM typed WHERE PatientName IS NOT NULL),
{o.person_name_cte('pn', 'pn_src')},
checked AS (
  SELECT t.*, s.ProviderID,
    NOT ({o.blank('t.PatientID')} OR regexp_full_match({o.trim('t.PatientID')}, '0+'))
    AND regexp_full_match({o.trim('t.PatientID')}, '[0-9]+') AND TRY_CAST({o.trim('t.PatientID')} AS BIGINT) IS NOT NULL
    AND NOT {o.blank('t.PatientName')} AND coalesce(n.valid, false)
    AND NOT {o.blank('t.ServicingProvider')} AND s.ProviderID IS NOT NULL
    AND NOT {o.blank('t.LocationName')}
    AND NOT {o.blank('t.DateOfService')} AND t.DateOfService_d IS NOT NULL
    AND NOT {o.blank('t.PostDate')} AND t.PostDate_d IS NOT NULL
    AND ({o.blank('t.DateOfDeath')} OR t.DateOfDeath_d IS NOT NULL)
    AND coalesce(regexp_full_match({o.trim('t.Age')}, '-?[0-9]+') AND TRY_CAST({o.trim('t.Age')} AS INT) BETWEEN 0 AND 127,
                 false) AS valid
  FROM typed t LEFT JOIN sp_ids s ON s.name = t.ServicingProvider LEFT JOIN pn_parts n ON n.name = t.PatientName
  WHERE t.source_file IN (SELECT source_file FROM accepted)),
kept AS (
  SELECT * EXCLUDE (r) FROM (SELECT c.*, row_number() OVER (PARTITION BY SurveyRequestID ORDER BY as_of, source_file) AS r
                              FROM checked c WHERE valid) WHERE r = 1),
newp AS (
  SELECT PatientID_n, Phone, Email FROM (
    SELECT k.*, row_number() OVER (PARTITION BY PatientID_n ORDER BY as_of, source_file, SurveyRequestID) AS r
    FROM kept k WHERE PatientID_n IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.PatientID = k.PatientID_n)) WHERE r = 1),
phones AS (SELECT {o.e164('Phone')} AS e FROM newp UNION SELECT {o.e164('Phone')} FROM patients),
lt AS (SELECT a.e, coalesce(arg_max(lp.line_type, length(lp.prefix)), 1) AS line_type
       FROM phones a LEFT JOIN line_prefixes lp ON starts_with(a.e, lp.prefix) WHERE a.e IS NOT NULL GROUP BY a.e),
newv AS (
  SELECT n.PatientID_n,
    CASE WHEN {o.blank('n.Phone')} THEN NULL WHEN {o.e164('n.Phone')} IS NOT NULL THEN {o.e164('n.Phone')}
         ELSE {o.trim('n.Phone')} END AS phone,
    CASE WHEN {o.blank('n.Phone')} THEN NULL WHEN {o.e164('n.Phone')} IS NULL THEN 0 ELSE l.line_type END AS line_type,
    CASE WHEN {o.blank('n.Email')} THEN NULL ELSE lower({o.trim('n.Email')}) END AS email
  FROM newp n LEFT JOIN lt l ON l.e = {o.e164('n.Phone')}),
contacts AS (
  SELECT k.*, p.PatientID IS NOT NULL AS stored,
    CASE WHEN p.PatientID IS NOT NULL THEN CASE WHEN {o.blank('p.Phone')} THEN NULL ELSE {o.trim('p.Phone')} END
         ELSE v.phone END AS c_phone,
    CASE WHEN p.PatientID IS NOT NULL THEN coalesce(p.PhoneType, CASE WHEN {o.blank('p.Phone')} THEN NULL
           WHEN {o.e164('p.Phone')} IS NULL THEN 0 ELSE ls.line_type END)
         ELSE v.line_type END AS c_line_type,
    CASE WHEN p.PatientID IS NOT NULL THEN CASE WHEN {o.blank('p.Email')} THEN NULL ELSE lower({o.trim('p.Email')}) END
         ELSE v.email END AS c_email,
    CASE WHEN p.PatientID IS NOT NULL THEN coalesce(p.OptOut, 0) ELSE 0 END AS c_opt_out,
    p.Death AS stored_death
  FROM kept k LEFT JOIN patients p ON k.PatientID_n = p.PatientID LEFT JOIN newv v ON v.PatientID_n = k.PatientID_n
  LEFT JOIN lt ls ON ls.e = {o.e164('p.Phone')}),
decided AS (
  SELECT c.*, pr.SurveyURL || '?id=' || c.SurveyRequestID AS link,
    coalesce(c.Age_n < c.age_min, false) AS r3,
    c.DateOfDeath_d IS NOT NULL OR c.stored_death IS NOT NULL AS r4,
    c.c_opt_out = 1 AS r8,
    coalesce(c.as_of > CAST(c.DateOfService_d AS TIMESTAMP) + INTERVAL 30 DAY, false) AS r10,
    CASE WHEN c.c_phone IS NULL THEN 5 WHEN {o.e164('c.c_phone')} IS NULL OR coalesce(c.c_line_type, -1) = 2 THEN 7 END
      AS phone_reason,
    CASE WHEN NOT {o.email_ok('c.c_email')} THEN 6 END AS email_reason
  FROM contacts c LEFT JOIN providers pr ON pr.ProviderID = c.ProviderID),
suppressed AS (
  SELECT SurveyRequestID AS VisitID, source_file, unnest(list_filter([
    CASE WHEN r3 THEN 3 END, CASE WHEN r4 THEN 4 END, CASE WHEN r8 THEN 8 END, CASE WHEN r10 THEN 10 END,
    CASE WHEN PlanID IN (1, 3, 4, 5) THEN phone_reason END, CASE WHEN PlanID IN (2, 3) THEN email_reason END],
    lambda x: x IS NOT NULL)) AS ReasonID FROM decided),
planned AS (
  SELECT SurveyRequestID AS VisitID, PlanID, 2 AS TypeID, 1 AS ReasonID, 0 AS Sent, {o.e164('c_phone')} AS Address,
         link AS SurveyLink
  FROM decided WHERE PlanID IN (1, 3, 4, 5) AND NOT (r3 OR r4 OR r8 OR r10) AND phone_reason IS NULL
  UNION ALL
  SELECT SurveyRequestID, PlanID, 3, 1, 0, c_email, link
  FROM decided WHERE PlanID IN (2, 3) AND NOT (r3 OR r4 OR r8 OR r10) AND email_reason IS NULL)"""


# Reference SQL (DuckDB): kept rows, effective contacts, suppression reasons
# and planned messages of the intake, as CTEs named kept, contacts, decided,
# suppressed and planned.
DECISIONS_CTE = _decision_cte()
HISTORY_DECISIONS_CTE = _decision_cte("history")
RESEND_DECISIONS_CTE = _decision_cte("resend")
