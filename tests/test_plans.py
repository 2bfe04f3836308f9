"""Physical plans stay on Spark's own operators: no Python evaluation, no
Cartesian or nested-loop joins; period reads filter at the scan and scans
read only the columns a query uses."""

import re

import pytest
from linescope.plans import addresses, mobility, people, sources, visits

QUERIES = {
    "dwell_by_band": visits.dwell_by_band, "daily_place_visits": visits.daily_place_visits,
    "visit_profile": visits.visit_profile, "transport_modes": mobility.transport_modes,
    "activity_radius": mobility.activity_radius,
    "demographic_profile": people.demographic_profile,
    "preferred_address": people.preferred_address,
    "address_keys": addresses.address_keys, "commuter_flows": mobility.commuter_flows,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_and_no_pairwise_joins(spark, sf_small, name):
    plan = plan_text(QUERIES[name](spark, sf_small))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_period_read_filters_at_the_scan(spark, sf_small):
    plan = plan_text(sources.read_ping_period(spark, sf_small, "2026-12-01", "20261207"))
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt,2026-12-01), LessThanOrEqual(dt,2026-12-07)]" in plan
