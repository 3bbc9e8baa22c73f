"""Tests for physical plan properties that matter on a cluster but go unnoticed in local runs."""

import re

import pytest

from stopwise.plans import forecasts, traffic
from tests.compare import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(set_options):
    set_options({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    "job",
    [
        traffic.chronic_congestion,
        forecasts.forecast_error_correlation,
        forecasts.blend_weight_search,
    ],
)
def test_plan_has_no_python_udfs_or_non_equi_joins(spark, medium_dir, job):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop", get_physical_plan(job(spark, medium_dir))
    )


def test_key_filters_are_pushed_down_and_timestamps_parsed_once(spark, medium_dir):
    plan = get_physical_plan(traffic.approx_freeflow_congestion(spark, medium_dir))
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert all(
        f"IsNotNull({name})" in pushed_filters
        for name in ("no_do", "segment_id", "stop_sequence")
    )
    assert plan.count("RLIKE") == 1
