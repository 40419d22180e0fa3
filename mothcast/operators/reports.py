"""Relational reports over the stored tables: ranges, lookups and directories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mothcast.operators.weather import newest_rows


def weather_range(weather: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Stored weather rows with first_day <= day <= last_day, each (station, day) once.

    The date predicate is applied before the de-duplication so it reaches the scan.
    """
    return weather.where(F.col("day").between(first_day, last_day)).distinct()


def trap_captures_range(captures: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Captures dated in [first_day, last_day] as stored."""
    return captures.where(F.col("day").between(first_day, last_day))


def captures_by_municipality(captures: DataFrame, traps: DataFrame, first_day: Column,
                             last_day: Column) -> DataFrame:
    """Captures in the range whose trap has a municipality, with that municipality."""
    t = traps.where(F.col("municipality_id").isNotNull()).select("trap_id", "municipality_id")
    return trap_captures_range(captures, first_day, last_day).join(t, "trap_id").select(
        "municipality_id", "capture_id", "trap_id", "day", "moths")


def capture_trap_lookup(captures: DataFrame, traps: DataFrame) -> DataFrame:
    """Each capture with its trap's name and municipality (NULL when the trap is unknown)."""
    t = traps.select("trap_id", F.col("name").alias("trap_name"), "municipality_id")
    return captures.select("capture_id", "trap_id").join(t, "trap_id", "left").select(
        "capture_id", "trap_id", "trap_name", "municipality_id")


def municipality_forecast(forecasts: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Stored forecast rows with the municipality's name as stored."""
    m = municipalities.select("municipality_id", "name")
    return forecasts.join(m, "municipality_id", "left").select(
        "municipality_id", "name", "day", *[c for c in forecasts.columns if c not in ("municipality_id", "day")])


def forecast_outlook(forecasts: DataFrame) -> DataFrame:
    """Per municipality, the means of the stored forecast days (used as the next week's weather)."""
    return forecasts.groupBy("municipality_id").agg(
        F.avg("t_min").alias("t_min_p"), F.avg("t_max").alias("t_max_p"), F.avg("t_mean").alias("t_mean_p"),
        F.avg("rh_mean").alias("rh_mean_p"), F.avg("wind_mean").alias("wind_mean_p"))


# Separator between municipality and trap names in the trap directory label.
DIRECTORY_SEPARATOR = " -  "


def trap_directory(traps: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Every trap of a known municipality labelled 'municipality -  trap', sorted by label."""
    m = municipalities.select("municipality_id", F.col("name").alias("_m"))
    return traps.join(m, "municipality_id").select(
        "trap_id", F.concat(F.col("_m"), F.lit(DIRECTORY_SEPARATOR), F.col("name")).alias("label"),
        "municipality_id").orderBy(F.col("label").cast("binary"), "trap_id")


def reference_station_report(municipalities: DataFrame, stations: DataFrame,
                             distances: DataFrame) -> DataFrame:
    """Municipalities with their reference station, its stored distance and altitude difference."""
    m = municipalities.where(F.col("station_id").isNotNull()).select(
        "municipality_id", F.col("name").alias("municipality_name"),
        F.col("altitude").alias("municipality_altitude"), "station_id")
    s = stations.select("station_id", F.col("name").alias("station_name"), F.col("altitude").alias("station_altitude"))
    d = distances.select("municipality_id", "station_id", "distance_km", "altitude_diff").dropDuplicates(
        ["municipality_id", "station_id"])
    return m.join(s, "station_id").join(d, ["municipality_id", "station_id"]).select(
        "municipality_id", "municipality_name", "municipality_altitude", "station_id", "station_name",
        "station_altitude", "distance_km", "altitude_diff")


def last_trap_captures(captures: DataFrame, n: int = 30) -> DataFrame:
    """Each trap's newest ``n`` captures, rank 1 the newest (day, then id, descending)."""
    top = newest_rows(captures, "trap_id", n, [F.col("day").desc_nulls_last(), F.col("capture_id").desc()])
    return top.select("trap_id", F.col("rank").cast("int"), "capture_id", "day", "moths")


def last_station_readings(weather_days: DataFrame, n: int = 30) -> DataFrame:
    """Each station's newest ``n`` rows, rank 1 the newest."""
    top = newest_rows(weather_days, "station_id", n, [F.col("day").desc()])
    return top.select("station_id", F.col("rank").cast("int"), "day", "t_max", "t_mean", "t_min", "rh_mean", "rain")


def lowest_risk(predictions: DataFrame, day: Column, n: int = 40) -> DataFrame:
    """The ``n`` lowest stored probabilities of ``day``; ties by municipality id.

    ``orderBy().limit(n)`` plans as a TakeOrderedAndProject: every task keeps its own
    top ``n`` and only those reach the final merge.
    """
    top = predictions.where((F.col("day") == day) & F.col("probability").isNotNull()).select(
        "municipality_id", "probability").orderBy("probability", "municipality_id").limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("probability", "municipality_id")))
    return ranked.select(F.col("rank").cast("int"), "municipality_id", "probability")


def nearest_stations(municipalities: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """Each municipality's ``k`` nearest stations by great-circle distance."""
    from mothcast.operators.knn import nearest_on_earth

    m = municipalities.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "municipality_id", "lat", "lon", F.col("altitude").alias("_ma"))
    s = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "station_id", "lat", "lon", F.col("altitude").alias("_sa"))
    nn = nearest_on_earth(m, s, k=k)
    return nn.join(m.select("municipality_id", "_ma"), "municipality_id").join(
        s.select("station_id", "_sa"), "station_id").select(
        "municipality_id", F.col("rank").cast("int"), "station_id", "distance_km",
        (F.col("_ma") - F.col("_sa")).alias("altitude_diff"))


def haversine_distances(municipalities: DataFrame, stations: DataFrame, k: int = 6) -> DataFrame:
    """station_distances-shaped table of each municipality's ``k`` nearest stations."""
    return nearest_stations(municipalities, stations, k=k).select(
        "municipality_id", "station_id", "distance_km", "altitude_diff")



def station_distance_audit(distances: DataFrame, municipalities: DataFrame, stations: DataFrame) -> DataFrame:
    """Stored municipality-to-station pairs checked against coordinates and current altitudes.

    For each stored pair: the stored road distance, the great-circle distance, their
    ratio (road distance is never shorter than great-circle), the stored altitude
    difference and the one from the current altitudes, and whether they disagree by
    more than 1 m.
    """
    from mothcast.functions.geo import haversine_km

    m = municipalities.select("municipality_id", F.col("lat").alias("_mlat"), F.col("lon").alias("_mlon"),
                              F.col("altitude").alias("_malt"))
    s = stations.select("station_id", F.col("lat").alias("_slat"), F.col("lon").alias("_slon"),
                        F.col("altitude").alias("_salt"))
    d = distances.dropDuplicates(["municipality_id", "station_id"])
    j = d.join(m, "municipality_id", "left").join(s, "station_id", "left")
    gc = haversine_km(F.col("_mlat"), F.col("_mlon"), F.col("_slat"), F.col("_slon"))
    current = F.col("_malt") - F.col("_salt")
    return j.select(
        "municipality_id", "station_id", "distance_km", gc.alias("great_circle_km"),
        F.try_divide(F.col("distance_km"), gc).alias("road_ratio"),
        F.col("altitude_diff").alias("stored_altitude_diff"), current.alias("current_altitude_diff"),
        (F.abs(F.col("altitude_diff") - current) > 1).alias("altitude_mismatch"))


def capture_double_entries(captures: DataFrame) -> DataFrame:
    """Sheets keyed more than once: the same trap, day and count under several capture ids."""
    return captures.where(F.col("day").isNotNull() & F.col("moths").isNotNull()).groupBy(
        "trap_id", "day", "moths").agg(F.count(F.lit(1)).alias("n_entries"), F.min("capture_id").alias("first_id"),
                                       F.max("capture_id").alias("last_id")).where(F.col("n_entries") > 1)


def station_lookup(stations: DataFrame, station_ids: DataFrame) -> DataFrame:
    """Stations whose id is in ``station_ids`` (a one-column frame ``station_id``)."""
    return stations.join(station_ids.select("station_id").distinct(), "station_id", "left_semi")


def capture_typing_slips(captures: DataFrame) -> DataFrame:
    """Counts between 5 and 20 times the usual one, at least 10: probably a digit too many.

    The usual count is the mean of the trap's counts on the two capture days before and the two after, taken as 1 if it
    is lower. Counts of the same day are left out, so a sheet keyed twice does not hide a slip. The comparison is in whole
    numbers. Days are summed first, so the windows run over one row per trap and day.
    """
    counted = captures.where(F.col("day").isNotNull() & F.col("moths").isNotNull())
    days = counted.groupBy("trap_id", "day").agg(F.sum("moths").alias("s"), F.count(F.lit(1)).alias("n"))
    series = Window.partitionBy("trap_id").orderBy("day")
    around = lambda c: (F.coalesce(F.sum(c).over(series.rowsBetween(-2, -1)), F.lit(0))
                        + F.coalesce(F.sum(c).over(series.rowsBetween(1, 2)), F.lit(0)))
    usual = days.select("trap_id", "day", around("s").alias("total"), around("n").alias("counts")).where("counts > 0")
    level = F.greatest("total", "counts")
    return (counted.where("moths >= 10").join(usual, ["trap_id", "day"])
            .where((5 * level <= F.col("moths") * F.col("counts")) & (F.col("moths") * F.col("counts") <= 20 * level))
            .select("capture_id", "trap_id", "day", "moths", (F.col("total") / F.col("counts")).alias("usual")))
