import numpy as np
from pyspark.sql import functions as F

from outreach.functions.ids import dense_ids, with_dense_ids
from outreach.functions.joins import lookup_join, longest_prefix, with_longest_prefix
from outreach.operators import analytics
from outreach.operators.analytics import exact_percentiles
from outreach.operators.validate import with_quarantine_reasons
from outreach.plans.intake import with_line_type
from outreach.schemas import INTAKE_COLUMNS


def test_exact_percentiles_match_numpy_on_small_and_large_groups(spark):
    rng = np.random.default_rng(7)
    rows = [("a", float(x)) for x in rng.exponential(5.0, 3000)]
    rows += [("b", float(x)) for x in rng.integers(0, 5, 900)]
    rows += [("c", 1.5)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: (r.n, r.p50, r.p90) for r in exact_percentiles(df, ["g"], "v", [0.5, 0.9], accuracy=50).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g])
        assert got[g][0] == len(vals)
        assert abs(got[g][1] - np.percentile(vals, 50)) < 1e-9
        assert abs(got[g][2] - np.percentile(vals, 90)) < 1e-9


def test_dense_ids_are_gapless_and_independent_of_partitioning(spark):
    keys = spark.createDataFrame([(f"k{i}",) for i in range(500)] + [("k7",), (None,)], "k string")
    one = {r.k: r.new_id for r in dense_ids(keys.repartition(1), "k", 40, buckets=7).collect()}
    many = {r.k: r.new_id for r in dense_ids(keys.repartition(9), "k", 40, buckets=7).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(41, 541))


def test_longest_prefix_prefers_the_most_specific(spark):
    values = spark.createDataFrame([("+12145551234",), ("+12149990000",), ("+19990000000",)], "e string")
    prefixes = spark.createDataFrame([("+1214", 1), ("+12145551", 2)], "prefix string, line_type int")
    got = {r.e: (r.prefix, r.line_type) for r in longest_prefix(values, "e", prefixes, "prefix", ["line_type"]).collect()}
    assert got == {"+12145551234": ("+12145551", 2), "+12149990000": ("+1214", 1), "+19990000000": (None, None)}
    assert F is not None


def test_a_heavy_key_is_looked_up_by_many_tasks(spark):
    """Half of all rows share one name; beyond the broadcast limit they spread."""
    rows = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, 'main', if(id % 3 = 0, null, concat('n', id))) AS name")
    table = spark.createDataFrame([("main", 1), ("n1", 2), ("n5", 3)], "name string, place int")
    expected = {(1, 10_000), (2, 1), (3, 1), (None, 9_998)}
    for limit in (10, 2):
        found = lookup_join(rows, table, "name", "id", max_rows=limit)
        assert set(map(tuple, found.groupBy("place").count().collect())) == expected
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in lookup_join(rows, table, "name", "id", max_rows=2).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(sizes) == 4 and max(sizes) < 8_000


def _plan(df, spark):
    """The plan when no table is small enough to be broadcast by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rows_without_a_phone_are_not_brought_together(spark):
    """Most rows here have no phone; a join by phone would put them in one task."""
    rows = spark.range(1000).selectExpr("cast(id AS string) AS SurveyRequestID", "if(id < 2, '(214) 555-1234', if(id = 2, '12', null)) AS Phone")
    prefixes = spark.createDataFrame([("+1214", 0), ("+1214555", 2)], "prefix string, line_type int")
    typed = with_line_type(rows, "Phone", "type", prefixes)
    assert set(map(tuple, typed.groupBy("type").count().collect())) == {(2, 2), (0, 1), (None, 997)}
    assert "hashpartitioning" not in _plan(typed, spark)


def test_longest_prefix_is_the_same_for_short_and_long_lists(spark):
    rows = spark.createDataFrame([(1, "+12145551234"), (2, "+12149990000"), (3, "+19990000000"), (4, None)], "id int, e string")
    prefixes = spark.createDataFrame([("+1214", 1), ("+12145551", 2), (None, 3)], "prefix string, line_type int")
    for limit in (10, 1):
        found = with_longest_prefix(rows, "e", prefixes, "prefix", "line_type", "t", "id", max_prefixes=limit)
        assert {r.id: r.t for r in found.collect()} == {1: 2, 2: 1, 3: None, 4: None}


def test_rows_get_the_ids_of_their_keys(spark):
    rows = spark.range(300).selectExpr("concat('k', id) AS k", "id AS other")
    expected = {r.k: r.n for r in dense_ids(rows, "k", 5, "n", buckets=7).collect()}
    assert {r.k: r.n for r in with_dense_ids(rows, "k", 5, "n", buckets=7).collect()} == expected
    assert sorted(expected.values()) == list(range(6, 306))


def test_row_checks_leave_the_rows_where_they_are(spark):
    """The providers go to the rows, not the other way round."""
    row = {c: None for c in INTAKE_COLUMNS} | {"SurveyRequestID": "1", "ServicingProvider": "STONE, ANN"}  # made up for the test
    rows = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row))
    providers = spark.createDataFrame([(7, "Stone", "Ann")], "ProviderID long, ProviderLast string, ProviderFirst string")
    checked = with_quarantine_reasons(rows, providers)
    assert checked.first()["ProviderID"] == 7
    joins = [line for line in _plan(checked, spark).splitlines() if "Join" in line]
    assert "BroadcastHashJoin" in joins[0]


def test_contacts_of_one_patient_take_no_part_in_clustering(spark, monkeypatch):
    from outreach import session

    written = {}
    keep = session.materialize
    monkeypatch.setattr(session, "materialize", lambda df, name: written.setdefault(name, keep(df, name)) if name == "contact-edges" else keep(df, name))
    patients = spark.createDataFrame([(1, "555-1", "a@x.example"), (2, "5551", "b@x.example"), (3, "5553", None)], "PatientID long, Phone string, Email string")
    got = set(map(tuple, analytics.shared_contact_clusters(patients).collect()))
    assert got == {(1, 1, 2), (2, 1, 2)}
    assert written["contact-edges"].count() == 2


def test_row_checks_are_compiled(spark):
    """A step without generated code evaluates every rule again for each use."""
    rows = spark.createDataFrame([], ", ".join(f"{c} string" for c in INTAKE_COLUMNS))
    providers = spark.createDataFrame([], "ProviderID long, ProviderLast string, ProviderFirst string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = with_quarantine_reasons(rows, providers)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    steps = [line for line in plan.splitlines() if "Project [" in line and "array_except" in line]
    assert steps and all("*(" in line.split("Project")[0] for line in steps)


def test_a_built_key_is_numbered_without_being_moved(spark):
    rows = spark.range(300).selectExpr("concat('k', id) AS k", "id % 3 AS t")
    key = F.concat_ws("|", "k", "t")
    expected = {r.key: r.n for r in dense_ids(rows.select(key.alias("key")), "key", 5, "n", buckets=7).collect()}
    numbered = with_dense_ids(rows, key, 5, "n", buckets=7)
    assert {f"{r.k}|{r.t}": r.n for r in numbered.collect()} == expected
    moved = next(line for line in _plan(numbered, spark).split("Exchange hashpartitioning(_bucket")[1].splitlines() if "Project" in line)
    assert numbered.columns == ["k", "t", "n"] and "_key" not in moved
