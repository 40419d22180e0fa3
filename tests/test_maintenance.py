import datetime
import os

from mothcast import schemas
from mothcast.plans import jobs
from mothcast.sources.tables import read_table
from tests.conftest import data_dir

D = datetime.date


def _weather(spark, rows):
    full = [(s, d) + (float(v),) + (None,) * 12 for s, d, v in rows]
    return spark.createDataFrame(full, schemas.WEATHER)


def test_incremental_load_in_place_is_idempotent(spark, scratch_dir):
    folder = data_dir("sf0.001")
    target = os.path.join(scratch_dir, "weather")
    read_table(spark, folder, "weather").write.parquet(target)
    before = spark.read.parquet(target).count()
    first = jobs.incremental_weather_load(spark, folder, weather_path=target).count()
    second = jobs.incremental_weather_load(spark, folder, weather_path=target).count()
    expected = jobs.incremental_weather_load(spark, folder).count()
    assert first == second == expected >= before


def test_rewrite_in_place_reads_and_overwrites_same_table(spark, scratch_dir):
    folder = data_dir("sf0.001")
    target = os.path.join(scratch_dir, "weather")
    read_table(spark, folder, "weather").write.parquet(target)
    first = jobs.weather_range_refresh(spark, folder, weather_path=target).count()
    assert first == jobs.weather_range_refresh(spark, folder).count()
    again = jobs.weather_range_refresh(spark, folder, weather_path=target).count()
    assert again == first


def test_forecast_replace_keeps_failed_municipalities(spark):
    folder = data_dir("sf0.01")
    stored = read_table(spark, folder, "forecasts")
    out = jobs.forecast_replace(spark, folder)
    new = jobs.forecast_payload_ingest(spark, folder)
    untouched = stored.join(new.select("municipality_id").distinct(), "municipality_id", "left_anti")
    assert out.join(untouched, list(untouched.columns), "left_anti").join(
        new.select("municipality_id").distinct(), "municipality_id", "left_anti").count() == 0
    assert out.count() == untouched.count() + new.count()
    assert out.groupBy("municipality_id", "day").count().where("count > 1").count() == 0
