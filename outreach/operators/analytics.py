"""Outreach analytics over the stored tables and the answer feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions import oracle as o
from outreach.functions.contacts import email_ok, phone_status
from outreach.functions.text import is_blank, strip_ws
from outreach.operators.events import latest_answers
from outreach.operators.normalize import canonical_answer

REAL = (2, 7)


def _sent_rows(messages: DataFrame) -> DataFrame:
    return messages.where((F.col("Sent") == 1) & F.col("TypeID").between(*REAL))


def daily_send_volume(messages: DataFrame) -> DataFrame:
    """Messages sent per day and channel."""
    m = _sent_rows(messages).where(F.col("DTGSent").isNotNull())
    m = m.select(
        F.to_date("DTGSent").alias("day"),
        F.when(F.col("TypeID").isin(3, 5, 7), F.lit("EMAIL")).otherwise(F.lit("SMS")).alias("channel"),
        "VisitID",
    )
    return m.groupBy("day", "channel").agg(F.count(F.lit(1)).alias("messages"),
                                           F.count_distinct("VisitID").alias("visits"))


def visit_status(visits: DataFrame, messages: DataFrame, survey_answers: DataFrame) -> DataFrame:
    """Per stored visit: whether it has ledger rows, was sent, is pending,
    was only suppressed, and was answered. One aggregate per visit, so the
    ledger is shuffled once."""
    per_visit = messages.groupBy("VisitID").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(((F.col("Sent") == 1) & F.col("TypeID").between(*REAL)).cast("int")).alias("_sent"),
        F.max(((F.col("ReasonID") == 1) & F.col("TypeID").between(*REAL)).cast("int")).alias("_pending"),
        F.min((F.col("TypeID") == 0).cast("int")).alias("_all_zero"),
    )
    answered = survey_answers.select("VisitID").distinct().withColumn("_answered", F.lit(1))
    v = visits.join(per_visit, "VisitID", "left").join(answered, "VisitID", "left")
    sent = F.coalesce(F.col("_sent"), F.lit(0)) == 1
    return v.select(
        "*",
        F.col("_rows").isNull().alias("no_messages"),
        sent.alias("is_sent"),
        (~sent & (F.coalesce(F.col("_pending"), F.lit(0)) == 1)).alias("is_pending"),
        (F.coalesce(F.col("_all_zero"), F.lit(0)) == 1).alias("is_suppressed"),
        F.col("_answered").isNotNull().alias("is_answered"),
    )


def outreach_funnel(visits: DataFrame, messages: DataFrame, survey_answers: DataFrame) -> DataFrame:
    """Per location and service month: visits and how many were never
    handled, suppressed, pending, sent and answered."""
    s = visit_status(visits, messages, survey_answers).withColumn("month", F.trunc("DateOfService", "month"))
    return s.groupBy("LocationID", "month").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if("no_messages").alias("no_messages"),
        F.count_if("is_sent").alias("sent"),
        F.count_if("is_pending").alias("pending"),
        F.count_if("is_suppressed").alias("suppressed"),
        F.count_if("is_answered").alias("responded"),
    )


def suppression_by_location(messages: DataFrame, visits: DataFrame) -> DataFrame:
    """Suppressed ledger rows and visits per location and reason, with their
    share of the location's visits."""
    v = visits.select("VisitID", "LocationID")
    rows = messages.where(F.col("TypeID") == 0).select("VisitID", "ReasonID").join(v, "VisitID")
    counts = rows.groupBy("LocationID", "ReasonID").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("VisitID").alias("visits")
    )
    per_loc = v.groupBy("LocationID").agg(F.count(F.lit(1)).alias("_loc_visits"))
    out = counts.join(per_loc, "LocationID")
    return out.select("LocationID", "ReasonID", "rows", "visits",
                      (F.col("visits") / F.col("_loc_visits")).alias("share"))


def response_rate_by_provider(visits: DataFrame, messages: DataFrame, survey_answers: DataFrame) -> DataFrame:
    """Per provider, the share of visits with a sent survey that were answered."""
    sent = _sent_rows(messages).select("VisitID").distinct()
    answered = survey_answers.select("VisitID").distinct().withColumn("_a", F.lit(1))
    v = visits.select("VisitID", "ProviderID").join(sent, "VisitID", "left_semi").join(answered, "VisitID", "left")
    out = v.groupBy("ProviderID").agg(F.count(F.lit(1)).alias("sent_visits"),
                                      F.count("_a").alias("responded"))
    return out.withColumn("rate", F.col("responded") / F.col("sent_visits"))


def scored_answers(survey_answers: DataFrame, visits: DataFrame) -> DataFrame:
    known = survey_answers.join(visits.select("VisitID"), "VisitID", "left_semi")
    return latest_answers(known).where(F.col("Score").isNotNull())


def provider_scores(survey_answers: DataFrame, visits: DataFrame) -> DataFrame:
    """Scored answers per provider and service month: count, visits, mean."""
    a = scored_answers(survey_answers, visits).join(
        visits.select("VisitID", "ProviderID", "DateOfService"), "VisitID"
    )
    a = a.withColumn("month", F.trunc("DateOfService", "month"))
    return a.groupBy("ProviderID", "month").agg(
        F.count(F.lit(1)).alias("answers"), F.count_distinct("VisitID").alias("visits"),
        F.avg("Score").alias("mean_score"),
    )


def score_rollup(survey_answers: DataFrame, visits: DataFrame) -> DataFrame:
    """Scored answers rolled up by (survey, question), by survey and overall."""
    a = scored_answers(survey_answers, visits)
    r = a.rollup("SurveyID", "QuestionID").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("answers"), F.avg("Score").alias("mean_score")
    )
    level = F.when(F.col("_g") == 0, F.lit("question")).when(F.col("_g") == 1, F.lit("survey")).otherwise(F.lit("all"))
    return r.select(level.alias("level"), "SurveyID", "QuestionID", "answers", "mean_score")


def answer_distribution(survey_answers: DataFrame, visits: DataFrame) -> DataFrame:
    """Per question, how answers spread over the canonical labels."""
    known = survey_answers.join(visits.select("VisitID"), "VisitID", "left_semi")
    a = latest_answers(known).withColumn("canonical", canonical_answer("Answer")["canonical"])
    a = a.where(F.col("canonical").isNotNull())
    counts = a.groupBy("QuestionID", "canonical").agg(F.count(F.lit(1)).alias("answers"))
    total = F.sum("answers").over(Window.partitionBy("QuestionID"))
    return counts.withColumn("share", F.col("answers") / total)


def first_sends(messages: DataFrame) -> DataFrame:
    """Per visit the earliest initial message sent (SMS wins ties)."""
    m = messages.where((F.col("Sent") == 1) & F.col("TypeID").isin(2, 3) & F.col("DTGSent").isNotNull())
    first = m.groupBy("VisitID").agg(F.min(F.struct("DTGSent", "TypeID", "MessageID")).alias("f"))
    return first.select(
        "VisitID", F.col("f.DTGSent").alias("sent_at"), F.col("f.MessageID").alias("MessageID"),
        F.when(F.col("f.TypeID") == 2, F.lit("SMS")).otherwise(F.lit("EMAIL")).alias("channel"),
    )


def latencies(messages: DataFrame, survey_answers: DataFrame) -> DataFrame:
    """Hours from each visit's first initial message to its first answer at
    or after it."""
    s = first_sends(messages)
    a = survey_answers.where(F.col("DTG").isNotNull()).select("VisitID", "DTG")
    j = a.join(s, "VisitID").where(F.col("DTG") >= F.col("sent_at"))
    first = j.groupBy("VisitID", "channel", "sent_at").agg(F.min("DTG").alias("first_answer"))
    hours = (F.unix_micros(F.col("first_answer").cast("timestamp")) - F.unix_micros(F.col("sent_at").cast("timestamp"))) / F.lit(3.6e9)
    return first.select("VisitID", "channel", hours.alias("latency"))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                      accuracy: int = 10000) -> DataFrame:
    """Exact percentiles (linear interpolation at p x (n - 1)) per group,
    without gathering a group into one task.

    A quantile sketch first brackets each target rank between two values;
    only values inside the bracket are counted per distinct value and ranked,
    and the values below it are counted. The bracket holds about
    6 n / accuracy ranks, so the ranked part stays small as groups grow.
    Groups of at most 4 x accuracy rows are bracketed whole.
    Returns keys, n and one column ``p<int(100p)>`` per probability.
    """
    keys = list(keys)
    margin = 3.0 / accuracy
    small = 4 * accuracy
    lows = [max(0.0, p - margin) for p in probs]
    highs = [min(1.0, p + margin) for p in probs]
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, lows, accuracy).alias("_lo"),
        F.percentile_approx(value, highs, accuracy).alias("_hi"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    )
    targets = stats.select(
        *keys, "_n", "_min", "_max",
        F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "_p"),
        "_lo", "_hi",
    ).select(
        *keys, "_n", "_i", "_p",
        F.when(F.col("_n") <= small, F.col("_min")).otherwise(F.coalesce(F.get("_lo", F.col("_i")), F.col("_min")))
        .alias("_L"),
        F.when(F.col("_n") <= small, F.col("_max")).otherwise(F.coalesce(F.get("_hi", F.col("_i")), F.col("_max")))
        .alias("_U"),
    )
    pos = F.col("_p") * (F.col("_n") - 1)
    targets = targets.withColumn("_rlo", F.floor(pos)).withColumn("_rhi", F.ceil(pos)).withColumn(
        "_frac", pos - F.floor(pos)
    )
    j = df.select(*keys, F.col(value).alias("_v")).join(targets, keys)
    below = j.where(F.col("_v") < F.col("_L")).groupBy(*keys, "_i").agg(F.count(F.lit(1)).alias("_below"))
    inside = j.where(F.col("_v").between(F.col("_L"), F.col("_U"))).groupBy(*keys, "_i", "_v").agg(
        F.count(F.lit(1)).alias("_c")
    )
    w = Window.partitionBy(*keys, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("_cum", F.sum("_c").over(w))
    ranked = inside.join(targets.select(*keys, "_i", "_rlo", "_rhi", "_frac"), keys + ["_i"]).join(
        below, keys + ["_i"], "left"
    ).withColumn("_end", F.col("_cum") + F.coalesce(F.col("_below"), F.lit(0)))
    picked = ranked.groupBy(*keys, "_i").agg(
        F.min(F.when(F.col("_end") > F.col("_rlo"), F.col("_v"))).alias("_vlo"),
        F.min(F.when(F.col("_end") > F.col("_rhi"), F.col("_v"))).alias("_vhi"),
        F.first("_frac").alias("_frac"),
    )
    result = picked.select(
        *keys, "_i", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("_q")
    )
    wide = result.groupBy(*keys).agg(*[
        F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"p{int(round(p * 100))}") for i, p in enumerate(probs)
    ])
    return stats.select(*keys, F.col("_n").alias("n")).join(wide, keys, "left")


def response_latency(messages: DataFrame, survey_answers: DataFrame) -> DataFrame:
    """Per channel: answered visits and mean, median and 90th percentile hours
    from the first initial message to the first answer."""
    lat = latencies(messages, survey_answers)
    means = lat.groupBy("channel").agg(F.avg("latency").alias("mean_hours"))
    q = exact_percentiles(lat, ["channel"], "latency", [0.5, 0.9])
    return q.join(means, "channel").select(
        "channel", F.col("n").alias("visits"), "mean_hours", F.col("p50").alias("median_hours"),
        F.col("p90").alias("p90_hours"),
    )


def approx_latency_quantiles(messages: DataFrame, survey_answers: DataFrame, visits: DataFrame) -> DataFrame:
    """Per location, median and 90th percentile latency in hours.

    A bare quantile sketch returns observed values, which for a location with
    few answers can sit outside the interpolated quantile band; the bracketed
    exact computation is within any rank tolerance and stays distributed.
    """
    lat = latencies(messages, survey_answers).join(visits.select("VisitID", "LocationID"), "VisitID")
    q = exact_percentiles(lat, ["LocationID"], "latency", [0.5, 0.9])
    return q.select("LocationID", "n", F.col("p50").alias("p50_hours"), F.col("p90").alias("p90_hours"))


def approx_distinct_patients(visits: DataFrame) -> DataFrame:
    """Per location: HyperLogLog++ estimate of distinct patients (1% standard
    error) and the exact visit count."""
    return visits.groupBy("LocationID").agg(
        F.approx_count_distinct("PatientID", 0.01).cast("double").alias("approx_patients"),
        F.count(F.lit(1)).alias("visits"),
    )


def approx_top_providers(visits: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Providers holding at least ``threshold`` of all visits. Counting per
    provider is a map-side-combined aggregate, so the shares are exact."""
    counts = visits.groupBy("ProviderID").agg(F.count(F.lit(1)).alias("_c"))
    total = visits.agg(F.count(F.lit(1)).alias("_t"))
    t = total.first()["_t"] or 0
    return counts.select("ProviderID", (F.col("_c") / F.lit(max(t, 1))).alias("est_share")).where(
        F.col("est_share") >= threshold
    )


def top_frequent_patients(visits: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` patients with most stored visits (ties by PatientID)."""
    counts = visits.groupBy("PatientID").agg(F.count(F.lit(1)).alias("visits"))
    top = counts.orderBy(F.col("visits").desc(), F.col("PatientID")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("visits").desc(), "PatientID")).cast("int"))


def top_locations(visits: DataFrame, locations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` locations with most stored visits, with their names."""
    counts = visits.groupBy("LocationID").agg(F.count(F.lit(1)).alias("visits"))
    top = counts.orderBy(F.col("visits").desc(), F.col("LocationID")).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("visits").desc(), "LocationID")).cast("int"))
    names = locations.groupBy("LocationID").agg(F.min("LocationName").alias("LocationName"))
    return top.join(names, "LocationID", "left").select("LocationID", "LocationName", "visits", "rank")


def unmessaged_visits(visits: DataFrame, messages: DataFrame, as_of: date) -> DataFrame:
    """Stored visits without any ledger row, and days waited until ``as_of``."""
    v = visits.join(messages.select("VisitID"), "VisitID", "left_anti")
    return v.select("VisitID", "DateOfService", "LocationID",
                    F.datediff(F.lit(as_of), F.col("DateOfService")).cast("int").alias("days_waiting"))


def posting_lag_by_practice(typed: DataFrame) -> DataFrame:
    """Per practice, days from service to posting over typed intake rows."""
    t = typed.where(F.col("practice_code").isNotNull() & F.col("DateOfService_d").isNotNull()
                    & F.col("PostDate_d").isNotNull())
    lag = F.datediff("PostDate_d", "DateOfService_d")
    return t.select("practice_code", lag.alias("lag")).groupBy("practice_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") < 0).alias("negative_lag"),
        F.avg("lag").alias("mean_lag"),
        F.max("lag").cast("int").alias("max_lag"),
    )


def contact_quality(intake_rows: DataFrame) -> DataFrame:
    """Per intake file: rows with blank or unusable phones and emails."""
    status = phone_status("Phone")
    e_blank = is_blank("Email")
    return intake_rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(status == "blank").alias("phone_blank"),
        F.count_if(status == "impossible").alias("phone_impossible"),
        F.count_if(e_blank).alias("email_blank"),
        F.count_if(~e_blank & ~email_ok("Email")).alias("email_malformed"),
    )


def response_sessions(survey_answers: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Answering sessions per visit, split by more than ``gap_minutes`` of silence."""
    a = survey_answers.where(F.col("DTG").isNotNull()).distinct()
    w = Window.partitionBy("VisitID").orderBy("DTG")
    prev = F.lag("DTG").over(w)
    gap = F.col("DTG") > prev + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    a = a.withColumn("_new", F.when(prev.isNull() | gap, 1).otherwise(0))
    a = a.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return a.groupBy("VisitID", "_session").agg(
        F.min("DTG").alias("session_start"), F.max("DTG").alias("session_end"),
        F.count(F.lit(1)).alias("answers"), F.count_distinct("QuestionID").alias("questions"),
    ).drop("_session")


def shared_contact_clusters(patients: DataFrame) -> DataFrame:
    """Connected components of patients linked by a shared phone (digits) or
    email (trimmed, lower-cased).

    Patients link to contact keys, never to each other, so a contact shared
    by many patients costs one row per patient rather than one per pair.
    Labels start as the PatientID and each round takes the smallest label
    across shared contacts, then jumps to the label's own label, which halves
    long chains. Rounds run until nothing changes; each round's labels are
    written to the shared checkpoint folder and read back to cut the lineage.
    """
    from outreach.session import materialize

    digits = F.regexp_replace(F.col("Phone"), r"[^0-9]", "")
    email = F.lower(strip_ws("Email"))
    keys = F.array_compact(F.array(
        F.when(F.length(digits) > 0, F.concat(F.lit("p:"), digits)),
        F.when(F.length(email) > 0, F.concat(F.lit("e:"), email)),
    ))
    links = patients.select("PatientID", F.explode(keys).alias("ckey")).distinct()
    shared = links.groupBy("ckey").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("ckey")
    edges = materialize(links.join(shared, "ckey", "left_semi"), "contact-edges")  # other contacts link nobody
    labels = edges.select("PatientID").distinct().withColumn("label", F.col("PatientID"))
    while True:
        by_contact = edges.join(labels, "PatientID").groupBy("ckey").agg(F.min("label").alias("_cl"))
        step = edges.join(by_contact, "ckey").groupBy("PatientID").agg(F.min("_cl").alias("label"))
        hop = step.join(step.select(F.col("PatientID").alias("label"), F.col("label").alias("_ll")), "label", "left")
        new = materialize(hop.select("PatientID", F.least("label", F.coalesce("_ll", "label")).alias("label")),
                          "contact-labels")
        changed = new.join(labels.withColumnRenamed("label", "_old"), "PatientID").where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = labels.join(sizes.where(F.col("cluster_size") >= 2), "label")
    return out.select("PatientID", F.col("label").alias("cluster_id"), "cluster_size")


def response_propensity(messages: DataFrame, visits: DataFrame, patients: DataFrame, locations: DataFrame,
                        survey_answers: DataFrame, split_at: datetime) -> DataFrame:
    """Train a logistic regression on sends before ``split_at`` (label: the
    visit was answered) and score the sends on or after it.

    Features come only from the ledger, visits, patients and locations:
    channel, patient age band, location, provider, weekday and hour of the
    send, and days from service to send. Answers are used only as labels of
    the training sends.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    sends = first_sends(messages)
    v = visits.select("VisitID", "PatientID", "LocationID", "ProviderID", "DateOfService")
    p = patients.select("PatientID", "Age")
    data = sends.join(v, "VisitID", "left").join(p, "PatientID", "left")
    data = data.select(
        "MessageID", "VisitID", "sent_at", "channel",
        F.coalesce(F.floor(F.col("Age") / 10).cast("string"), F.lit("unknown")).alias("age_band"),
        F.coalesce(F.col("LocationID").cast("string"), F.lit("unknown")).alias("location"),
        F.coalesce(F.col("ProviderID").cast("string"), F.lit("unknown")).alias("provider"),
        F.dayofweek("sent_at").cast("string").alias("weekday"),
        F.hour("sent_at").cast("string").alias("hour"),
        F.coalesce(F.datediff(F.to_date("sent_at"), F.col("DateOfService")), F.lit(0)).cast("double").alias("wait_days"),
    )
    split = F.lit(split_at).cast("timestamp_ntz")
    train = data.where(F.col("sent_at") < split)
    score = data.where(F.col("sent_at") >= split)
    answered = survey_answers.select("VisitID").distinct().withColumn("label", F.lit(1.0))
    train = train.join(answered, "VisitID", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))
    cats = ["channel", "age_band", "location", "provider", "weekday", "hour"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep", stringOrderType="alphabetAsc")
                for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["wait_days"], outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0)
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train)
    scored = model.transform(score)
    return scored.select("MessageID", "VisitID", vector_to_array("probability")[1].alias("probability"))



# Reference SQL (DuckDB) for the analytics over stored tables.
DAILY_SEND_VOLUME_SQL = """SELECT CAST(DTGSent AS DATE) AS day,
  CASE WHEN TypeID IN (3, 5, 7) THEN 'EMAIL' ELSE 'SMS' END AS channel, count(*) AS messages,
  count(DISTINCT VisitID) AS visits
FROM messages WHERE Sent = 1 AND TypeID BETWEEN 2 AND 7 AND DTGSent IS NOT NULL GROUP BY ALL"""

OUTREACH_FUNNEL_SQL = """WITH pm AS (
  SELECT VisitID, max(CASE WHEN Sent = 1 AND TypeID BETWEEN 2 AND 7 THEN 1 ELSE 0 END) AS sent,
         max(CASE WHEN ReasonID = 1 AND TypeID BETWEEN 2 AND 7 THEN 1 ELSE 0 END) AS pending,
         min(CASE WHEN TypeID = 0 THEN 1 ELSE 0 END) AS all_zero
  FROM messages GROUP BY VisitID),
ans AS (SELECT DISTINCT VisitID FROM survey_answers)
SELECT v.LocationID, date_trunc('month', v.DateOfService)::DATE AS month, count(*) AS visits,
  count(*) FILTER (WHERE pm.VisitID IS NULL) AS no_messages,
  count(*) FILTER (WHERE pm.sent = 1) AS sent,
  count(*) FILTER (WHERE coalesce(pm.sent, 0) = 0 AND pm.pending = 1) AS pending,
  count(*) FILTER (WHERE pm.all_zero = 1) AS suppressed,
  count(*) FILTER (WHERE ans.VisitID IS NOT NULL) AS responded
FROM visits v LEFT JOIN pm ON v.VisitID = pm.VisitID LEFT JOIN ans ON v.VisitID = ans.VisitID GROUP BY ALL"""

SUPPRESSION_BY_LOCATION_SQL = """WITH loc AS (SELECT LocationID, count(*) AS n FROM visits GROUP BY LocationID)
SELECT v.LocationID, m.ReasonID, count(*) AS rows, count(DISTINCT m.VisitID) AS visits,
  count(DISTINCT m.VisitID) / any_value(loc.n) AS share
FROM messages m JOIN visits v ON m.VisitID = v.VisitID JOIN loc ON v.LocationID = loc.LocationID
WHERE m.TypeID = 0 GROUP BY v.LocationID, m.ReasonID"""

RESPONSE_RATE_BY_PROVIDER_SQL = """WITH sent AS (SELECT DISTINCT VisitID FROM messages WHERE Sent = 1 AND TypeID BETWEEN 2 AND 7),
ans AS (SELECT DISTINCT VisitID FROM survey_answers)
SELECT v.ProviderID, count(*) AS sent_visits, count(ans.VisitID) AS responded,
  count(ans.VisitID) / count(*) AS rate
FROM visits v JOIN sent ON v.VisitID = sent.VisitID LEFT JOIN ans ON v.VisitID = ans.VisitID GROUP BY v.ProviderID"""

TOP_FREQUENT_PATIENTS_SQL = """SELECT PatientID, visits, CAST(row_number() OVER (ORDER BY visits DESC, PatientID) AS INT) AS rank
FROM (SELECT PatientID, count(*) AS visits FROM visits GROUP BY PatientID) ORDER BY visits DESC, PatientID LIMIT 100"""

TOP_LOCATIONS_SQL = """WITH c AS (SELECT LocationID, count(*) AS visits FROM visits GROUP BY LocationID
                    ORDER BY visits DESC, LocationID LIMIT 10),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY visits DESC, LocationID) AS INT) AS rank FROM c)
SELECT r.LocationID, n.LocationName, r.visits, r.rank
FROM r LEFT JOIN (SELECT LocationID, min(LocationName) AS LocationName FROM locations GROUP BY LocationID) n
  ON r.LocationID = n.LocationID"""

UNMESSAGED_VISITS_SQL = """SELECT VisitID, DateOfService, LocationID,
  CAST(DATE '2024-07-01' - DateOfService AS INT) AS days_waiting
FROM visits v WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.VisitID = v.VisitID)"""

# The answer per (visit, question) that the answer feed settles on, over known visits.
LATEST_ANSWERS_CTE = """latest AS (
  SELECT * FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.VisitID, a.QuestionID
      ORDER BY a.DTG DESC NULLS LAST, a.AnswerID DESC NULLS LAST, a.Answer DESC NULLS LAST,
               a.Score DESC NULLS LAST, a.SurveyID DESC NULLS LAST, a.Question DESC NULLS LAST) AS rn
    FROM survey_answers a WHERE a.VisitID IN (SELECT VisitID FROM visits)) WHERE rn = 1)"""

PROVIDER_SCORES_SQL = f"""WITH {LATEST_ANSWERS_CTE}
SELECT v.ProviderID, date_trunc('month', v.DateOfService)::DATE AS month, count(*) AS answers,
  count(DISTINCT l.VisitID) AS visits, avg(l.Score) AS mean_score
FROM latest l JOIN visits v ON l.VisitID = v.VisitID WHERE l.Score IS NOT NULL GROUP BY ALL"""

SCORE_ROLLUP_SQL = f"""WITH {LATEST_ANSWERS_CTE}, s AS (SELECT * FROM latest WHERE Score IS NOT NULL)
SELECT 'question' AS level, SurveyID, QuestionID, count(*) AS answers, avg(Score) AS mean_score FROM s GROUP BY SurveyID, QuestionID
UNION ALL SELECT 'survey', SurveyID, NULL, count(*), avg(Score) FROM s GROUP BY SurveyID
UNION ALL SELECT 'all', NULL, NULL, count(*), avg(Score) FROM s"""

ANSWER_DISTRIBUTION_SQL = f"""WITH {LATEST_ANSWERS_CTE},
c AS (SELECT QuestionID, CASE {o.fold('Answer')} WHEN 'excellent' THEN 'Excellent' WHEN 'very good' THEN 'Very Good'
        WHEN 'good' THEN 'Good' WHEN 'fair' THEN 'Fair' WHEN 'poor' THEN 'Poor' END AS canonical FROM latest)
SELECT QuestionID, canonical, count(*) AS answers, count(*) / sum(count(*)) OVER (PARTITION BY QuestionID) AS share
FROM c WHERE canonical IS NOT NULL GROUP BY QuestionID, canonical"""

_LATENCY_CTE = """firsts AS (
  SELECT VisitID, arg_min(TypeID, (DTGSent, TypeID)) AS TypeID, min(DTGSent) AS sent_at
  FROM messages WHERE Sent = 1 AND TypeID IN (2, 3) AND DTGSent IS NOT NULL GROUP BY VisitID),
lat AS (
  SELECT f.VisitID, CASE WHEN f.TypeID = 2 THEN 'SMS' ELSE 'EMAIL' END AS channel,
         (epoch_us(min(a.DTG)) - epoch_us(f.sent_at)) / 3.6e9 AS latency
  FROM firsts f JOIN survey_answers a ON a.VisitID = f.VisitID AND a.DTG IS NOT NULL AND a.DTG >= f.sent_at
  GROUP BY f.VisitID, f.TypeID, f.sent_at)"""

RESPONSE_LATENCY_SQL = f"""WITH {_LATENCY_CTE}
SELECT channel, count(*) AS visits, avg(latency) AS mean_hours, quantile_cont(latency, 0.5) AS median_hours,
  quantile_cont(latency, 0.9) AS p90_hours FROM lat GROUP BY channel"""

RESPONSE_SESSIONS_SQL = """WITH a AS (SELECT DISTINCT * FROM survey_answers WHERE DTG IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(DTG) OVER w IS NULL OR DTG > lag(DTG) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM a WINDOW w AS (PARTITION BY VisitID ORDER BY DTG)),
s AS (SELECT *, sum(new) OVER (PARTITION BY VisitID ORDER BY DTG ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT VisitID, min(DTG) AS session_start, max(DTG) AS session_end, count(*) AS answers,
  count(DISTINCT QuestionID) AS questions FROM s GROUP BY VisitID, session"""

CONTACT_QUALITY_SQL = f"""SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE {o.blank('Phone')}) AS phone_blank,
  count(*) FILTER (WHERE NOT {o.blank('Phone')} AND {o.e164('Phone')} IS NULL) AS phone_impossible,
  count(*) FILTER (WHERE {o.blank('Email')}) AS email_blank,
  count(*) FILTER (WHERE NOT {o.blank('Email')} AND NOT {o.email_ok('Email')}) AS email_malformed
FROM intake_rows GROUP BY source_file"""
