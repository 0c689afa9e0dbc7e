"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from outreach.operators import  entities, events, ledger, normalize, patients
from outreach.plans import jobs
from tests.compare import duck, same_rows


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def test_new_locations_match_reference_sql_and_number_created_ones_after_the_base(spark, small_dir, con):
    locations = jobs.new_locations(spark, small_dir).collect()
    rows = [(r.location_key, r.numbered, r.LocationName, r.LocationID if r.numbered else None) for r in locations]
    ok, msg = same_rows(rows, con.execute(entities.NEW_LOCATIONS_SQL).fetchall())
    assert ok, msg
    base = con.execute(entities.NEW_LOCATION_ID_BASE_SQL).fetchone()[0]
    created = sorted(r.LocationID for r in locations if not r.numbered)
    assert created == list(range(base + 1, base + 1 + len(created)))


def test_new_visits_match_reference_sql_apart_from_created_location_ids(spark, small_dir, con):
    created = {r.LocationID for r in jobs.new_locations(spark, small_dir).collect() if not r.numbered}
    visits = jobs.new_visits(spark, small_dir).collect()
    rows = [tuple(None if k == "LocationID" and v in created else v for k, v in r.asDict().items()) for r in visits]
    ok, msg = same_rows(rows, con.execute(entities.NEW_VISITS_SQL).fetchall())
    assert ok, msg
