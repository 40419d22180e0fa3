"""Named jobs over a folder of tables.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a DataFrame;
nothing is collected. ``tables_dir`` is a folder or ``catalog:<database>``. Jobs that change a table return the table after the change and,
given an output path, commit it with :mod:`mothcast.sources.snapshots`, which also reads it.

Defaults that depend on "today" are taken from the data: the run day is the landing day
of the newest station responses, and the scoring day is the latest capture day.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mothcast.operators import captures as cap
from mothcast.operators import maintenance as mt
from mothcast.operators import reports as rp
from mothcast.operators import weather as wx
from mothcast.operators.asof import asof_join
from mothcast.operators.bulletin import grower_bulletin as write_bulletin
from mothcast.operators.flights import generation_flights as match_flights
from mothcast.operators.gap_filling import complete_temperatures
from mothcast.operators.generation_outlook import next_generation
from mothcast.operators.outcomes import prediction_outcomes as judge_predictions
from mothcast.operators.sampling import oversample, rebalance
from mothcast.operators.scaling import standardise
from mothcast.plans import backfill
from mothcast.plans import features as ft
from mothcast.plans import model as risk_model
from mothcast.plans import model_checks
from mothcast.plans import prediction as pr
from mothcast.sources import sinks, snapshots
from mothcast.sources.forecast_payloads import ingest_forecast_payloads
from mothcast.sources.station_payloads import ingest_station_payloads
from mothcast.sources.tables import Tables, day_lit, weather_days

HISTORY_START = "2005-01-01"


def _day(value) -> Column:
    return value if isinstance(value, Column) else day_lit(value)


def landing_day(t: Tables) -> Column:
    """The run day: the day the newest station responses landed."""
    d = t.station_payloads.agg(F.max(F.to_date("requested_at")).alias("d")).first()["d"]
    return day_lit(d)


def _run_day(t: Tables, run_day) -> Column:
    return landing_day(t) if run_day is None else _day(run_day)


# ---------------------------------------------------------------- capture series

def trap_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly pressure of every capture row in its municipality's interleaved series."""
    t = Tables(spark, tables_dir)
    return cap.capture_series(t.captures, t.traps).select(
        "capture_id", "municipality_id", "trap_id", "day", "moths", "pressure")


def trap_pressure_per_trap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly pressure within each trap's own series."""
    t = Tables(spark, tables_dir)
    return cap.trap_pressure_per_trap(t.captures, t.traps)


def risk_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pressure and risk label of every capture row."""
    t = Tables(spark, tables_dir)
    return cap.capture_series(t.captures, t.traps).select("capture_id", "municipality_id", "day", "pressure", "label")


def worst_trap_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per municipality and capture day, the highest label, pressure and count."""
    t = Tables(spark, tables_dir)
    return cap.worst_trap_per_day(t.captures, t.traps).select(
        "municipality_id", "day", "year", "label", "pressure", "moths")


def capture_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each municipality's last six capture days, the current one included."""
    t = Tables(spark, tables_dir)
    return cap.capture_lags(cap.largest_per_day(t.captures, t.traps))


def label_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk label 5 and 8 capture days back (legacy feature)."""
    t = Tables(spark, tables_dir)
    return cap.label_lags(cap.worst_trap_per_day(t.captures, t.traps))


def weather_capture_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every municipality weather day with its latest capture day at most 7 days earlier."""
    t = Tables(spark, tables_dir)
    left = wx.municipality_weather(weather_days(t.weather), t.municipalities).select("municipality_id", "day")
    right = cap.worst_trap_per_day(t.captures, t.traps)
    return asof_join(left, right, ["municipality_id"], tolerance_days=7,
                     columns=["label", "pressure", "moths"])


def mean_captures_by_municipality_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean non-null count and row count per municipality and day."""
    t = Tables(spark, tables_dir)
    return cap.mean_captures_by_day(t.captures, t.traps)


def last_trap_captures(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """Each trap's newest ``n`` captures."""
    return rp.last_trap_captures(Tables(spark, tables_dir).captures, n)


def scoring_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest capture day."""
    return cap.scoring_day(Tables(spark, tables_dir).captures)


def monitored_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities with at least one capture through one of their traps."""
    t = Tables(spark, tables_dir)
    return cap.monitored_municipalities(t.captures, t.traps)


# ---------------------------------------------------------------- reports

def lowest_risk_ranking(spark: SparkSession, tables_dir: str, day=None, n: int = 40) -> DataFrame:
    """The ``n`` lowest stored probabilities of ``day`` (default: the latest prediction day)."""
    p = Tables(spark, tables_dir).predictions
    if day is None:
        day = p.agg(F.max("day").alias("d")).first()["d"]
    return rp.lowest_risk(p, _day(day), n)


def forecast_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means of each municipality's stored forecast days."""
    return rp.forecast_outlook(Tables(spark, tables_dir).forecasts)


def weather_range(spark: SparkSession, tables_dir: str, first_day=None, last_day=None) -> DataFrame:
    """Stored weather rows in [first_day, last_day]; defaults: this season, 1 January to run day - 1."""
    t = Tables(spark, tables_dir)
    run = landing_day(t) if first_day is None or last_day is None else None
    a = F.make_date(F.year(F.date_sub(run, 1)), F.lit(1), F.lit(1)) if first_day is None else _day(first_day)
    b = F.date_sub(run, 1) if last_day is None else _day(last_day)
    return rp.weather_range(t.weather, a, b)


def trap_captures_range(spark: SparkSession, tables_dir: str, first_day="2024-05-01", last_day=None) -> DataFrame:
    """Captures dated in [first_day, last_day] (default last day: run day - 1)."""
    t = Tables(spark, tables_dir)
    b = F.date_sub(landing_day(t), 1) if last_day is None else _day(last_day)
    return rp.trap_captures_range(t.captures, _day(first_day), b)


def captures_by_municipality(spark: SparkSession, tables_dir: str, first_day="2019-01-01",
                             last_day=None) -> DataFrame:
    """Captures in the range with their trap's municipality."""
    t = Tables(spark, tables_dir)
    b = F.date_sub(landing_day(t), 1) if last_day is None else _day(last_day)
    return rp.captures_by_municipality(t.captures, t.traps, _day(first_day), b)


def municipality_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored forecast rows with municipality names."""
    t = Tables(spark, tables_dir)
    return rp.municipality_forecast(t.forecasts, t.municipalities)


def capture_trap_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each capture with its trap's name and municipality."""
    t = Tables(spark, tables_dir)
    return rp.capture_trap_lookup(t.captures, t.traps)


def trap_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traps labelled 'municipality -  trap', sorted by label."""
    t = Tables(spark, tables_dir)
    return rp.trap_directory(t.traps, t.municipalities)


def reference_station_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities with their reference station and stored distance to it."""
    t = Tables(spark, tables_dir)
    return rp.reference_station_report(t.municipalities, t.stations, t.station_distances)


def latest_station_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's row on its latest stored day."""
    t = Tables(spark, tables_dir)
    out = wx.latest_readings(weather_days(t.weather), t.stations)
    return out.select("station_id", "name", "altitude", "day", *[c for c in mt.WEATHER_COLUMNS[2:]])


def station_date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last stored day and distinct day count per station."""
    return wx.date_bounds(Tables(spark, tables_dir).weather)


def last_station_readings(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """Each station's newest ``n`` rows."""
    return rp.last_station_readings(weather_days(Tables(spark, tables_dir).weather), n)


def weather_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-day runs inside each station's stored range."""
    return wx.gaps(Tables(spark, tables_dir).weather)


def stale_station_report(spark: SparkSession, tables_dir: str, run_day=None) -> DataFrame:
    """Stations whose weather stops before run day - 1, or that have none."""
    t = Tables(spark, tables_dir)
    return wx.stale_stations(t.weather, t.stations, _run_day(t, run_day))


def nearest_stations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each municipality's ``k`` nearest stations by great-circle distance."""
    t = Tables(spark, tables_dir)
    return rp.nearest_stations(t.municipalities, t.stations, k=k)


def station_distance_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored station distances against great-circle distances and current altitudes."""
    t = Tables(spark, tables_dir)
    return rp.station_distance_audit(t.station_distances, t.municipalities, t.stations)


def capture_double_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture sheets keyed more than once (same trap, day and count)."""
    return rp.capture_double_entries(Tables(spark, tables_dir).captures)


# ---------------------------------------------------------------- phenology and climate

def daily_degree_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily heat units per station and day."""
    return wx.phenology(weather_days(Tables(spark, tables_dir).weather)).select("station_id", "day", "dd")


def degree_days_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily heat units by the single-triangle method."""
    from mothcast.functions.phenology import degree_days
    w = weather_days(Tables(spark, tables_dir).weather)
    return w.select("station_id", "day",
                    (F.rint(degree_days(F.col("t_max"), F.col("t_min"), "triangle") * 10) / 10).alias("dd"))


def phenology_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree-days, yearly total, generation, active days, year and ISO week per station and day."""
    p = wx.phenology(weather_days(Tables(spark, tables_dir).weather))
    return p.select("station_id", "day", "year", "week", "dd", "acc_dd", "generation", "active_days")


def generation_start_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day of each generation per station and year."""
    return wx.generation_starts(wx.phenology(weather_days(Tables(spark, tables_dir).weather)))


def trailing_weather_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-row trailing means per station."""
    w = weather_days(Tables(spark, tables_dir).weather)
    out = wx.trailing_means(w)
    return out.select("station_id", "day", *[f"{m}_7" for m in wx.TRAILING_MEASURES])


def leading_weather_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-row leading means per station."""
    w = weather_days(Tables(spark, tables_dir).weather)
    return wx.leading_means(w).select("station_id", "day", *[f"{m}_p" for m in wx.TRAILING_MEASURES])


def life_stage_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means over the 28-7 and 64-29 day frames, degree-days masked to one generation."""
    p = wx.phenology(weather_days(Tables(spark, tables_dir).weather))
    return wx.life_stage_means(p).select("station_id", "day", *ft.LIFE_STAGE_ORDER)


def recent_climate_summary(spark: SparkSession, tables_dir: str, days: int = 22) -> DataFrame:
    """Summary of each reference station's last ``days`` calendar days."""
    t = Tables(spark, tables_dir)
    return wx.recent_summary(weather_days(t.weather), t.municipalities, days)


def municipality_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each municipality's reference-station series with its altitude."""
    t = Tables(spark, tables_dir)
    return wx.municipality_weather(weather_days(t.weather), t.municipalities)


def next_generation_forecast(spark: SparkSession, tables_dir: str, run_day=None) -> DataFrame:
    """The day on which each municipality's next moth generation is expected this year."""
    t = Tables(spark, tables_dir)
    return next_generation(weather_days(t.weather), t.municipalities, t.forecasts, F.year(_run_day(t, run_day)))


def generation_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many moths each generation brought to the traps, and at which accumulated heat they flew."""
    t = Tables(spark, tables_dir)
    return match_flights(weather_days(t.weather), t.municipalities, t.captures, t.traps)


def grower_bulletin(spark: SparkSession, tables_dir: str, run_day=None) -> DataFrame:
    """Each municipality's latest risk, since when it has lasted, last week's catches and the next moth generation."""
    t = Tables(spark, tables_dir)
    return write_bulletin(t.predictions, t.municipalities, t.captures, t.traps, next_generation_forecast(spark, tables_dir, run_day))


def complete_station_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's daily temperatures without gaps, missing ones estimated from the nearest station."""
    t = Tables(spark, tables_dir)
    return complete_temperatures(weather_days(t.weather), t.stations)


def feature_standardisation(spark: SparkSession, tables_dir: str, day="2024-07-01") -> DataFrame:
    """Z-scores (population deviation) of one day's station weather."""
    cols = ["t_max", "t_mean", "t_min", "rh_mean", "radiation", "wind_mean"]
    w = weather_days(Tables(spark, tables_dir).weather.where(F.col("day") == _day(day)))
    return standardise(w.select("station_id", *cols), cols, prefix="z_").select(
        "station_id", *[f"z_{c}" for c in cols])


# ---------------------------------------------------------------- ingestion and table changes

def _quarantine(rejected: DataFrame, path: str | None, table_path: str | None) -> None:
    """Keep rejected responses, each once, in ``path`` or else beside the table that the others go to."""
    path = path or (f"{table_path.rstrip('/')}.quarantine" if table_path else None)
    if path:
        snapshots.append_new(rejected, path, "request_id")


def station_payload_ingest(spark: SparkSession, tables_dir: str, batch_path: str | None = None,
                           quarantine_path: str | None = None) -> DataFrame:
    """Daily weather rows parsed from the landed station responses, written to ``batch_path`` if given."""
    ing = ingest_station_payloads(Tables(spark, tables_dir).station_payloads)
    _quarantine(ing.quarantine, quarantine_path, batch_path)
    if batch_path is None:
        return ing.daily
    snapshots.overwrite(ing.daily, batch_path)
    return snapshots.read(spark, batch_path)


def forecast_payload_ingest(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Daily forecast rows of each municipality's latest valid response."""
    ing = ingest_forecast_payloads(Tables(spark, tables_dir).forecast_payloads)
    _quarantine(ing.quarantine, quarantine_path, None)
    return ing.daily


def incremental_weather_load(spark: SparkSession, tables_dir: str, run_day=None, start_day=HISTORY_START,
                             weather_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """The weather table after appending each station's new days up to run day - 1.

    With ``weather_path`` the new rows are appended there. The batch is relative to the stored table, so a rerun, also
    after a stop, appends nothing twice and loses nothing.
    """
    t = Tables(spark, tables_dir)
    ing = ingest_station_payloads(t.station_payloads)
    stored = t.weather if weather_path is None else snapshots.read(spark, weather_path)
    run = _run_day(t, run_day)
    if weather_path is not None:
        batch = mt.new_weather_rows(stored, ing.daily, t.stations, run, _day(start_day))
        _quarantine(ing.quarantine, quarantine_path, weather_path)
        snapshots.append(batch, weather_path)
        return snapshots.read(spark, weather_path)
    return mt.incremental_load(stored, ing.daily, t.stations, run, _day(start_day))


def weather_range_refresh(spark: SparkSession, tables_dir: str, ranges: DataFrame | None = None,
                          weather_path: str | None = None) -> DataFrame:
    """The weather table with each repair range replaced by freshly parsed rows.

    ``ranges`` (station_id, first_day, last_day) defaults to the landed requests that
    re-fetch stored days. With ``weather_path`` the files there that hold such days are rewritten.
    """
    t = Tables(spark, tables_dir)
    stored = t.weather if weather_path is None else snapshots.read(spark, weather_path)
    if ranges is None:
        ranges = mt.repair_ranges(t.station_payloads, stored)
    daily = ingest_station_payloads(t.station_payloads).daily
    if weather_path is None:
        return mt.refresh_ranges(stored, daily, ranges)
    filled = sinks.materialise(mt.filled_ranges(daily, ranges), "ranges")
    snapshots.change(spark, weather_path, lambda rows: mt.in_ranges(rows, filled), lambda rows: mt.refresh_ranges(rows, daily, filled))
    return snapshots.read(spark, weather_path)


def weather_range_delete(spark: SparkSession, tables_dir: str, station_id=None, first_day=None, last_day=None,
                         weather_path: str | None = None) -> DataFrame:
    """The weather table without one station's rows in [first_day, last_day].

    Defaults remove the first 30 stored days of the station with the smallest id.
    """
    t = Tables(spark, tables_dir)
    stored = t.weather if weather_path is None else snapshots.read(spark, weather_path)
    if station_id is None:
        first = stored.groupBy("station_id").agg(F.min("day").alias("d")).orderBy("station_id").first()
        station_id, first_day = first["station_id"], first["d"]
        last_day = F.date_add(day_lit(first_day), 29)
    bounds = F.lit(station_id), _day(first_day), _day(last_day)
    if weather_path is None:
        return mt.delete_range(stored, *bounds)
    snapshots.change(spark, weather_path, lambda rows: rows.where(mt.of_range(*bounds)), lambda rows: mt.delete_range(rows, *bounds))
    return snapshots.read(spark, weather_path)


def forecast_replace(spark: SparkSession, tables_dir: str, forecasts_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """The forecast table with each municipality's rows replaced by its latest valid response."""
    t = Tables(spark, tables_dir)
    stored = t.forecasts if forecasts_path is None else snapshots.read(spark, forecasts_path)
    ing = ingest_forecast_payloads(t.forecast_payloads)
    if forecasts_path is None:
        return mt.replace_forecasts(stored, ing.daily)
    _quarantine(ing.quarantine, quarantine_path, forecasts_path)
    served = ing.daily.select("municipality_id").distinct()
    snapshots.change(spark, forecasts_path, lambda rows: rows.join(served, "municipality_id", "left_semi"),
                     lambda rows: mt.replace_forecasts(rows, ing.daily))
    return snapshots.read(spark, forecasts_path)


def capture_insert(spark: SparkSession, tables_dir: str, batch: DataFrame, captures_path: str | None = None) -> DataFrame:
    """The captures table with ``batch`` (trap_id, day, moths) added under new ids; ``captures_path`` gets only the new rows."""
    stored = Tables(spark, tables_dir).captures if captures_path is None else snapshots.read(spark, captures_path)
    new = mt.numbered_captures(stored, batch)
    if captures_path is None:
        return stored.select(*new.columns).unionByName(new)
    snapshots.append(new, captures_path)
    return snapshots.read(spark, captures_path)


def capture_delete(spark: SparkSession, tables_dir: str, ids: DataFrame, captures_path: str | None = None) -> DataFrame:
    """The captures table without the rows of ``ids`` (capture_id), also in the table at ``captures_path`` if given."""
    stored = Tables(spark, tables_dir).captures if captures_path is None else snapshots.read(spark, captures_path)
    if captures_path is None:
        return mt.delete_captures(stored, ids)
    snapshots.change(spark, captures_path, lambda rows: rows.join(ids, "capture_id", "left_semi"), lambda rows: mt.delete_captures(rows, ids))
    return snapshots.read(spark, captures_path)


def reference_station_repair(spark: SparkSession, tables_dir: str, since="2024-06-01",
                             municipalities_path: str | None = None) -> DataFrame:
    """The municipalities table with a working reference station wherever there is one, so that all get risk scores.

    A station works if it has weather from ``since`` on. With ``municipalities_path`` the table there is repaired.
    """
    t = Tables(spark, tables_dir)
    repair = lambda rows: mt.repair_reference_stations(rows, t.stations, t.station_distances, t.weather, _day(since))
    if municipalities_path is None:
        return repair(t.municipalities)
    stored = snapshots.read(spark, municipalities_path)
    moved = sinks.materialise(repair(stored).exceptAll(stored).select("municipality_id"), "repaired")
    if not moved.isEmpty():
        snapshots.change(spark, municipalities_path, lambda rows: rows.join(moved, "municipality_id", "left_semi"), repair)
    return snapshots.read(spark, municipalities_path)


def station_lookup(spark: SparkSession, tables_dir: str, station_ids: DataFrame | None = None) -> DataFrame:
    """The stations of ``station_ids`` (station_id), by default of all that responses have landed for."""
    t = Tables(spark, tables_dir)
    return rp.station_lookup(t.stations, t.station_payloads if station_ids is None else station_ids)


def capture_typing_slips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures about ten times as large as their trap's counts around them, for review."""
    return rp.capture_typing_slips(Tables(spark, tables_dir).captures)


# ---------------------------------------------------------------- training and prediction

def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """34-column training table."""
    t = Tables(spark, tables_dir)
    return ft.training_set(t.weather, t.municipalities, t.captures, t.traps)


def legacy_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """39-column legacy training table."""
    t = Tables(spark, tables_dir)
    return ft.legacy_training_set(t.weather, t.municipalities, t.captures, t.traps)


def _scoring_day(t: Tables) -> Column:
    return day_lit(cap.scoring_day(t.captures).first()["day"])


def serving_features(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """32-column serving rows for the scoring day (default: the latest capture day)."""
    t = Tables(spark, tables_dir)
    d = _scoring_day(t) if day is None else _day(day)
    return ft.serving_features(t.weather, t.municipalities, t.forecasts, t.captures, t.traps, d)


def _own_folder(spark: SparkSession, kind: str, tables_dir: str) -> str:
    """Folder of a ``kind`` of data for the tables in ``tables_dir``, under the session's checkpoint directory."""
    root = sinks.require_checkpoint_dir(spark)
    tag = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{kind}/{tag}"


def default_model_dir(spark: SparkSession, tables_dir: str) -> str:
    """Model folder for the tables in ``tables_dir``, under the session's checkpoint directory."""
    return _own_folder(spark, "models", tables_dir)


def model_training(spark: SparkSession, tables_dir: str, model_dir: str | None = None, run_day=None,
                   seed: int = 42) -> DataFrame:
    """Weekly refit; returns per-feature scaler statistics and importances."""
    t = Tables(spark, tables_dir)
    model_dir = model_dir or default_model_dir(spark, tables_dir)
    training = ft.training_set(t.weather, t.municipalities, t.captures, t.traps)
    return risk_model.train(training, _run_day(t, run_day), model_dir, seed=seed)


def model_evaluation(spark: SparkSession, tables_dir: str, cutoff=None, model_dir: str | None = None,
                     seed: int = 42) -> DataFrame:
    """Hold-out check of the risk model split by time.

    ``cutoff`` defaults to 1 January of the latest season in the training table, so the
    model is fitted on earlier seasons and scored on the latest one. The evaluation
    model is kept apart from the production model.
    """
    t = Tables(spark, tables_dir)
    training = ft.training_set(t.weather, t.municipalities, t.captures, t.traps)
    if cutoff is None:
        latest = training.agg(F.max("day").alias("d")).first()["d"]
        cutoff = f"{latest.year}-01-01"
    model_dir = model_dir or default_model_dir(spark, tables_dir) + "-evaluation"
    return risk_model.evaluate(training, _day(cutoff), model_dir, seed=seed)


def model_tuning(spark: SparkSession, tables_dir: str, last_day="2024-07-08", depths=model_checks.DEPTHS, seed: int = 42) -> DataFrame:
    """Which forest depth scores seasons best that it hasn't seen, from the training rows up to ``last_day``."""
    return model_checks.tune_depth(training_set(spark, tables_dir), _day(last_day), depths, seed=seed)


def risk_drivers(spark: SparkSession, tables_dir: str, cutoff="2024-01-01", last_day="2024-07-08", seed: int = 42) -> DataFrame:
    """Which groups of inputs the risk model relies on, for the rows from ``cutoff`` to ``last_day``."""
    return model_checks.input_losses(training_set(spark, tables_dir), _day(cutoff), _day(last_day), seed=seed)


def _ensure_model(spark: SparkSession, tables_dir: str, model_dir: str | None) -> str:
    model_dir = model_dir or default_model_dir(spark, tables_dir)
    if not risk_model.exists(spark, model_dir):
        model_training(spark, tables_dir, model_dir=model_dir)
    return model_dir


def model_scoring(spark: SparkSession, tables_dir: str, model_dir: str | None = None, day=None) -> DataFrame:
    """Positive-class probability of every serving row, with the stored scaler and forest."""
    model_dir = _ensure_model(spark, tables_dir, model_dir)
    forest, scaler = risk_model.load(spark, model_dir)
    rows = serving_features(spark, tables_dir, day)
    return risk_model.score(rows, forest, scaler).select("municipality_id", "day", "probability")


def daily_risk_prediction(spark: SparkSession, tables_dir: str, model_dir: str | None = None, day=None,
                          predictions_path: str | None = None, donors: DataFrame | None = None) -> DataFrame:
    """Probability, detection flag and risk class of every municipality on the scoring day.

    ``donors`` (municipality_id) limits the monitored municipalities that others are estimated from. With
    ``predictions_path`` the day's rows there are replaced by the new ones.
    """
    model_dir = _ensure_model(spark, tables_dir, model_dir)
    t = Tables(spark, tables_dir)
    d = _scoring_day(t) if day is None else _day(day)
    out = pr.predict_day(t.weather, t.municipalities, t.forecasts, t.captures, t.traps, model_dir, d, donors)
    return out if predictions_path is None else _store_predictions(out, d, predictions_path)


def _store_predictions(scores: DataFrame, day: Column, path: str) -> DataFrame:
    """Replace the rows of ``day`` in the predictions at ``path`` by ``scores``, which are returned.

    Every file holds one day, so those of other days stay as they are.
    """
    scores = sinks.materialise(scores, "predictions-batch")
    snapshots.change(scores.sparkSession, path, lambda rows: rows.where(F.col("day") == day),
                     lambda rows: mt.replace_predictions(rows, day, scores.drop("day")), split_by="day")
    return scores


def prediction_replace(spark: SparkSession, tables_dir: str, day, batch: DataFrame, predictions_path: str | None = None) -> DataFrame:
    """The predictions table with all rows of ``day`` replaced by ``batch`` (municipality_id, probability, detected, risk).

    With ``predictions_path`` the day is replaced in the table there. An empty batch leaves the day without rows.
    """
    if predictions_path is None:
        return mt.replace_predictions(Tables(spark, tables_dir).predictions, _day(day), batch)
    _store_predictions(batch, _day(day), predictions_path)
    return snapshots.read(spark, predictions_path)


def prediction_backfill(spark: SparkSession, tables_dir: str, first_day="2024-04-01", last_day="2024-07-14",
                        model_dir: str | None = None, predictions_path: str | None = None) -> DataFrame:
    """Risk scores of the capture days from ``first_day`` to ``last_day`` that have none yet, from what was known then.

    With ``predictions_path`` they are added to the table there, all at once. Only days without scores in it are scored, so
    it can be repeated, also after a stop.
    """
    t = Tables(spark, tables_dir)
    stored = t.predictions if predictions_path is None else snapshots.read(spark, predictions_path)
    days = backfill.missed_days(t.captures, stored, _day(first_day), _day(last_day))
    if not days:
        return spark.createDataFrame([], "municipality_id long, day date, probability double, detected int, risk int")
    scores = backfill.score_past_days(t.weather, t.municipalities, t.captures, t.traps, _ensure_model(spark, tables_dir, model_dir), days)
    if predictions_path is not None:
        scores = sinks.materialise(scores, "backfill")
        snapshots.append(scores, predictions_path, split_by="day")
    return scores


def daily_cycle(spark: SparkSession, tables_dir: str, store_dir: str | None = None, model_dir: str | None = None,
                run_day=None) -> DataFrame:
    """The morning run: load the landed weather and forecasts, then score every municipality from the updated tables.

    The tables weather, forecasts and predictions in ``store_dir`` are changed, and rejected responses are kept beside them.
    Where the store lacks one, it starts as a copy of that in ``tables_dir``; the other tables are only read. Each step
    commits its table as a whole, relative to what is stored, so the run can be repeated after a stop anywhere.
    Returns the scores of the latest capture day.
    """
    t = Tables(spark, tables_dir)
    store = (store_dir or _own_folder(spark, "stores", tables_dir)).rstrip("/")
    for name in ("weather", "forecasts", "predictions"):
        if not snapshots.exists(spark, f"{store}/{name}"):
            snapshots.overwrite(getattr(t, name), f"{store}/{name}", split_by="day" if name == "predictions" else None)
    model_dir = _ensure_model(spark, tables_dir, model_dir)
    weather = incremental_weather_load(spark, tables_dir, run_day, weather_path=f"{store}/weather")
    forecasts = forecast_replace(spark, tables_dir, forecasts_path=f"{store}/forecasts")
    day = _scoring_day(t)
    scores = pr.predict_day(weather, t.municipalities, forecasts, t.captures, t.traps, model_dir, day)
    return _store_predictions(scores, day, f"{store}/predictions")


def prediction_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, false alarms, misses and score error of the stored predictions, per day."""
    t = Tables(spark, tables_dir)
    return judge_predictions(t.predictions, t.captures, t.traps)


def approximate_climate_donors(spark: SparkSession, tables_dir: str, day=None, k: int = 3) -> DataFrame:
    """Approximate ``k`` closest monitored municipalities in climate.

    Every municipality is described by its latest serving row up to the scoring day,
    so the search covers all municipalities with weather this year.
    """
    t = Tables(spark, tables_dir)
    d = _scoring_day(t) if day is None else _day(day)
    rows = ft.serving_features(t.weather, t.municipalities, t.forecasts, t.captures, t.traps, d)
    donors = cap.monitored_municipalities(t.captures, t.traps)
    return pr.climate_donors(rows, donors, k=k, exact=False)


def minority_oversample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Training rows with synthetic minority rows up to 0.6 of the majority."""
    t = Tables(spark, tables_dir)
    # read several times below: written once, it is not built anew each time
    training = sinks.materialise(ft.training_set(t.weather, t.municipalities, t.captures, t.traps), "training")
    typed = training.select("municipality_id", "day", "label",
                            *[F.col(c).cast("double").alias(c) for c in ft.MODEL_FEATURES])
    return oversample(typed, "label", ["municipality_id", "day"], ft.MODEL_FEATURES, seed=seed)


def training_rebalance(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Training rows after oversampling to 0.6 and undersampling to 0.9."""
    t = Tables(spark, tables_dir)
    # read several times below: written once, it is not built anew each time
    training = sinks.materialise(ft.training_set(t.weather, t.municipalities, t.captures, t.traps), "training")
    typed = training.select("municipality_id", "day", "label",
                            *[F.col(c).cast("double").alias(c) for c in ft.MODEL_FEATURES])
    return rebalance(typed, "label", ["municipality_id", "day"], ft.MODEL_FEATURES, seed=seed)
