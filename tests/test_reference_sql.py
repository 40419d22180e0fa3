"""Every job with a reference SQL file returns the same rows as DuckDB on the same tables."""

import os

import duckdb
import pytest

from mothcast.plans import jobs, reference_sql
from tests.conftest import data_dir
from tests.helpers import frames_equal

TABLES = ["stations", "municipalities", "station_distances", "traps", "captures", "weather", "forecasts",
          "predictions", "station_payloads", "forecast_payloads"]

# Result keys used to align rows; queries with repeated keys use every column.
KEYS = {
    "trap_pressure": ["capture_id"], "trap_pressure_per_trap": ["capture_id"], "risk_labels": ["capture_id"],
    "worst_trap_per_day": ["municipality_id", "day"], "capture_lags": ["municipality_id", "day"],
    "label_lags": ["municipality_id", "day"], "weather_capture_asof": ["municipality_id", "day"],
    "municipality_weather": ["municipality_id", "day"],
    "mean_captures_by_municipality_day": ["municipality_id", "day"], "last_trap_captures": ["trap_id", "rank"],
    "lowest_risk_ranking": ["rank"], "forecast_outlook": ["municipality_id"],
    "weather_range": ["station_id", "day"], "trap_captures_range": ["capture_id"],
    "captures_by_municipality": ["capture_id"], "municipality_forecast": ["municipality_id", "day"],
    "capture_trap_lookup": ["capture_id"], "trap_directory": ["trap_id"],
    "reference_station_report": ["municipality_id"], "latest_station_readings": ["station_id"],
    "station_date_bounds": ["station_id"], "scoring_day": ["day"], "monitored_municipalities": ["municipality_id"],
    "daily_degree_days": ["station_id", "day"], "degree_days_triangle": ["station_id", "day"],
    "phenology_daily": ["station_id", "day"], "generation_start_days": ["station_id", "year", "generation"],
    "trailing_weather_means": ["station_id", "day"], "leading_weather_means": ["station_id", "day"],
    "life_stage_means": ["station_id", "day"], "recent_climate_summary": ["municipality_id"],
    "last_station_readings": ["station_id", "rank"], "weather_gap_report": ["station_id", "gap_start"],
    "stale_station_report": ["station_id"], "nearest_stations": ["municipality_id", "rank"],
    "generation_flights": ["municipality_id", "year", "generation"],
    "feature_standardisation": ["station_id"], "reference_station_repair": ["municipality_id"],
    "station_distance_audit": ["municipality_id", "station_id"], "capture_double_entries": ["trap_id", "day", "moths"],
}

ORDERED = {"trap_directory"}


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_job_matches_reference_sql(spark, sf, name):
    folder = data_dir(sf)
    con = _duck(folder)
    expected = con.execute(reference_sql.QUERIES[name]).df()
    got = getattr(jobs, name)(spark, folder).toPandas()
    expected = expected[list(got.columns)] if set(got.columns) == set(expected.columns) else expected
    if name in ORDERED:
        assert got["trap_id"].tolist() == expected["trap_id"].tolist()
    keys = KEYS.get(name, list(got.columns))
    frames_equal(got, expected, keys, rel=1e-7, abs_=1e-7)
