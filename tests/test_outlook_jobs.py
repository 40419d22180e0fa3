import bisect
import datetime
import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from mothcast import schemas
from mothcast.operators import captures as cap
from mothcast.operators.gap_filling import complete_temperatures
from mothcast.operators.generation_outlook import next_generation
from mothcast.operators.outcomes import prediction_outcomes
from mothcast.operators.weather import phenology
from mothcast.sources.tables import Tables, weather_days
from tests.conftest import data_dir

DAY = datetime.timedelta(days=1)


def kilometres(a, b):
    p, q = math.radians(a.lat), math.radians(b.lat)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b.lon - a.lon) / 2) ** 2
    return 2 * 6371 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def completed(weather, stations):
    stored = {(r.station_id, r.day): r for r in weather}
    placed = {s.station_id: s for s in stations if None not in (s.lat, s.lon, s.altitude)}
    near = {i: sorted((j for j in placed if j != i), key=lambda j: (kilometres(s, placed[j]), j)) for i, s in placed.items()}
    found = {}
    for station in {s for s, _ in stored}:
        days = [d for s, d in stored if s == station]
        day = min(days)
        while day <= max(days):
            values, n = [], 0
            for m in ("t_max", "t_mean", "t_min"):
                value = getattr(stored.get((station, day)), m, None)
                if value is None:
                    giver = next((j for j in near.get(station, []) if getattr(stored.get((j, day)), m, None) is not None), None)
                    if giver is not None:
                        value = getattr(stored[giver, day], m) + 0.0065 * (placed[giver].altitude - placed[station].altitude)
                        n += 1
                values.append(value)
            found[station, day] = (*values, n)
            day += DAY
    return found


def same_rows(result, expected):
    got = {(r.station_id, r.day): tuple(r)[2:] for r in result.collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        for a, b in zip(got[key], values):
            assert a == b or math.isclose(a, b, abs_tol=1e-9), (key, got[key], values)


def test_completed_temperatures_match_brute_force(spark):
    t = Tables(spark, data_dir("sf0.01"))
    weather = weather_days(t.weather)
    expected = completed(weather.select("station_id", "day", "t_max", "t_mean", "t_min").collect(), t.stations.collect())
    assert any(v[-1] for v in expected.values())
    same_rows(complete_temperatures(weather, t.stations), expected)


def test_completed_temperatures_search_beyond_the_first_neighbours(spark):
    """Only the farthest of 20 stations has the value; one station has no altitude, and one day no value at all."""
    day = datetime.date(2024, 5, 1)
    stations = spark.createDataFrame([(i, "s", None if i == 3 else 10.0 * i, 40.0, float(i)) for i in range(20)], schemas.STATIONS)
    rows = [(i, day + n * DAY, 20.0 if i in (3, 19) and n == 0 else None, 1.0, None) for i in range(20) for n in range(2)]
    weather = spark.createDataFrame(rows, "station_id long, day date, t_max double, t_mean double, t_min double")
    result = complete_temperatures(weather, stations)
    same_rows(result, completed(weather.collect(), stations.collect()))
    first = result.where("station_id = 0").orderBy("day").collect()
    assert [(r.t_max, r.n_estimated) for r in first] == [(20.0 + 0.0065 * 190, 1), (None, 0)]
    assert complete_temperatures(weather.limit(0), stations).count() == 0


def test_next_generation_matches_brute_force(spark):
    t = Tables(spark, data_dir("sf0.01"))
    heat = defaultdict(dict)
    for r in phenology(weather_days(t.weather)).select("station_id", "day", "dd10", "acc10", "generation").collect():
        heat[r.station_id][r.day] = r
    as_weather = t.forecasts.where("t_max is not null and t_min is not null").select(
        F.col("municipality_id").alias("station_id"), "day", "t_max", "t_min")
    forecast = {(r.station_id, r.day): r.dd10 for r in phenology(as_weather).collect()}
    expected = {}
    for m in t.municipalities.collect():
        season = [d for d in heat.get(m.station_id, {}) if d.year == 2024]
        if not season:
            continue
        last = heat[m.station_id][max(season)]
        total, day, due = last.acc10, last.day, 1000 + 6000 * last.generation
        while total < due and day < datetime.date(2024, 12, 31):
            day += DAY
            usual = [r.dd10 for d, r in heat[m.station_id].items() if d.year < 2024 and (d.month, d.day) == (day.month, day.day)]
            total += forecast.get((m.municipality_id, day), sum(usual) // len(usual) if usual else 0)
        expected[m.municipality_id] = (last.day, last.acc10 / 10, last.generation + 1, day if total >= due else None)
    found = next_generation(weather_days(t.weather), t.municipalities, t.forecasts, F.lit(2024))
    assert {r.municipality_id: tuple(r)[1:] for r in found.collect()} == expected and expected


def test_outcomes_match_brute_force(spark):
    t = Tables(spark, data_dir("sf0.01"))
    series = defaultdict(list)
    for r in cap.capture_series(t.captures, t.traps).collect():
        series[r.municipality_id].append((r.day, r.label))
    for rows in series.values():
        rows.sort()
    days = defaultdict(list)
    for p in t.predictions.collect():
        rows = series.get(p.municipality_id, [])
        end = bisect.bisect_right(rows, (p.day, 2))
        if p.probability is None or end == 0 or rows[end - 1][0] < p.day - 7 * DAY or len(rows) - end < 3:
            continue
        days[p.day].append((int(p.risk == 1), rows[end - 1][1], p.probability))  # the day's highest label is its last
    found = {r.day: r for r in prediction_outcomes(t.predictions, t.captures, t.traps).collect()}
    assert found.keys() == days.keys() and days
    for day, judged in days.items():
        pairs = [(risk, label) for risk, label, _ in judged]
        assert tuple(found[day])[1:6] == (len(judged), *[pairs.count(k) for k in ((1, 1), (1, 0), (0, 1), (0, 0))])
        assert math.isclose(found[day].brier, sum((p - label) ** 2 for _, label, p in judged) / len(judged))
