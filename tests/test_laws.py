"""Queries without an exact reference: checked against brute force, stated
error bounds, id laws and held-out accuracy."""

import os
import re

import numpy as np
import pyarrow.parquet as pq
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from outreach.operators import analytics
from outreach.plans import jobs
from tests.compare import duck


def test_shared_contact_clusters_match_union_find(spark, small_dir):
    pats = pq.read_table(os.path.join(small_dir, "patients.parquet"), columns=["PatientID", "Phone", "Email"]).to_pylist()
    parent = {p["PatientID"]: p["PatientID"] for p in pats}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for p in pats:
        keys = []
        digits = re.sub(r"[^0-9]", "", p["Phone"] or "")
        if digits:
            keys.append("p:" + digits)
        email = (p["Email"] or "").strip().lower()
        if email:
            keys.append("e:" + email)
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(p["PatientID"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = p["PatientID"]
    groups = {}
    for pid in parent:
        groups.setdefault(find(pid), []).append(pid)
    expected = {pid: (min(g), len(g)) for g in groups.values() if len(g) > 1 for pid in g}
    got = {r.PatientID: (r.cluster_id, r.cluster_size) for r in jobs.shared_contact_clusters(spark, small_dir).collect()}
    assert got == expected


def test_approx_distinct_patients_within_five_percent(spark, small_dir):
    exact = dict(duck(small_dir).execute(
        "SELECT LocationID, count(DISTINCT PatientID) FROM visits GROUP BY LocationID").fetchall())
    for r in jobs.approx_distinct_patients(spark, small_dir).collect():
        assert abs(r.approx_patients - exact[r.LocationID]) <= 0.05 * exact[r.LocationID]


def test_approx_top_providers_bounds(spark, small_dir):
    shares = dict(duck(small_dir).execute(
        "SELECT ProviderID, count(*) / (SELECT count(*) FROM visits) FROM visits GROUP BY ProviderID").fetchall())
    got = {r.ProviderID: r.est_share for r in jobs.approx_top_providers(spark, small_dir).collect()}
    for pid, share in shares.items():
        if share >= 0.01:
            assert pid in got
        if share < 0.009:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - shares[pid]) <= 0.001


def test_approx_latency_quantiles_within_rank_bounds(spark, small_dir):
    lat = analytics.latencies(spark.read.parquet(os.path.join(small_dir, "messages.parquet")),
                              spark.read.parquet(os.path.join(small_dir, "survey_answers.parquet")))
    lat = lat.join(spark.read.parquet(os.path.join(small_dir, "visits.parquet")).select("VisitID", "LocationID"),
                   "VisitID")
    values = {}
    for r in lat.collect():
        values.setdefault(r.LocationID, []).append(r.latency)
    for r in jobs.approx_latency_quantiles(spark, small_dir).collect():
        v = np.array(values[r.LocationID])
        assert r.n == len(v)
        for p, est in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            lo = np.quantile(v, max(0.0, p - 0.01))
            hi = np.quantile(v, min(1.0, p + 0.01))
            assert lo - 1e-9 <= est <= hi + 1e-9


def test_assign_ids_laws(spark, small_dir):
    first = {(r.entity, r.natural_key): r.new_id for r in jobs.assign_ids(spark, small_dir).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        second = {(r.entity, r.natural_key): r.new_id for r in jobs.assign_ids(spark, small_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert first == second
    con = duck(small_dir)
    base = {"message": con.execute("SELECT coalesce(max(MessageID), 0) FROM messages").fetchone()[0]}
    ids = {}
    for (entity, _), new_id in first.items():
        ids.setdefault(entity, []).append(new_id)
    msgs = sorted(ids["message"])
    assert msgs == list(range(base["message"] + 1, base["message"] + 1 + len(msgs)))
    if "location" in ids:
        locs = sorted(ids["location"])
        assert locs == list(range(locs[0], locs[0] + len(locs)))


def test_response_propensity_ranks_answered_sends_higher(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = jobs.response_propensity(spark, folder)
    answered = spark.read.parquet(os.path.join(folder, "survey_answers.parquet")).select("VisitID").distinct()
    labelled = scored.join(answered.withColumn("label", F.lit(1.0)), "VisitID", "left").withColumn(
        "label", F.coalesce("label", F.lit(0.0)))
    assert all(0.0 <= r.probability <= 1.0 for r in scored.select("probability").collect())
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.60
