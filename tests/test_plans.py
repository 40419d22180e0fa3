"""Plan checks: no row-at-a-time Python, no unpartitioned window over a fact table, pushed filters."""

import re
import uuid

import pytest

from mothcast.plans import jobs
from mothcast.sources.tables import publish_tables
from tests.conftest import data_dir

FACT_QUERIES = ["trap_pressure", "risk_labels", "trap_pressure_per_trap", "worst_trap_per_day", "capture_lags",
                "weather_capture_asof", "phenology_daily", "life_stage_means", "trailing_weather_means",
                "leading_weather_means", "last_trap_captures", "last_station_readings", "training_set",
                "station_payload_ingest", "forecast_payload_ingest", "weather_gap_report"]


def _plan(spark, name):
    return getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_QUERIES)
def test_no_python_udf_and_partitioned_windows(spark, name):
    plan = _plan(spark, name)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


@pytest.mark.parametrize("name", ["phenology_daily", "trailing_weather_means", "life_stage_means"])
def test_station_windows_share_one_sort(spark, name):
    assert len(re.findall(r"\bSort \[", _plan(spark, name))) == 1


def test_training_averages_each_week_once(spark):
    plan = jobs.training_set(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"avg\(t_min#\d+\) windowspecdefinition", plan)) == 1


def test_date_filter_reaches_the_scan(spark):
    plan = _plan(spark, "captures_by_municipality")
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(day", plan)
    plan = _plan(spark, "phenology_daily")
    assert "ReadSchema: struct<station_id:bigint,day:date,t_max:double,t_min:double>" in plan


@pytest.mark.parametrize("name, weather, captures", [("training_set", 1, 2), ("legacy_training_set", 1, 2),
                                                     ("trap_pressure", 0, 1), ("trap_pressure_per_trap", 0, 1),
                                                     ("serving_features", 1, 1), ("capture_lags", 0, 1)])
def test_feature_tables_read_their_sources_few_times(spark, name, weather, captures):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[station_id#\d+L?,day", plan)) == weather
    assert len(re.findall(r"Relation \[capture_id#", plan)) <= captures


def test_station_windows_over_bucketed_weather_move_no_rows(spark):
    folder, database = data_dir("sf0.001"), f"orchard_{uuid.uuid4().hex}"
    publish_tables(spark, folder, database, buckets=4)
    for name in ("phenology_daily", "trailing_weather_means", "leading_weather_means", "life_stage_means"):
        out = getattr(jobs, name)(spark, f"catalog:{database}")
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "Window" in plan and "Exchange" not in plan, plan
        assert sorted(map(str, out.collect())) == sorted(map(str, getattr(jobs, name)(spark, folder).collect()))


def test_a_day_filter_is_pushed_below_the_removal_of_repeats(spark):
    for name in ("feature_standardisation", "serving_features"):
        assert re.search(r"PushedFilters: \[[^\]]*\(day,", _plan(spark, name))
