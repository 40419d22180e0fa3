"""Missing station temperatures, estimated from the nearest station that has them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mothcast.operators.knn import nearest_on_earth
from mothcast.sources.sinks import require_checkpoint_dir

TEMPERATURES = ("t_max", "t_mean", "t_min")
#: Degrees Celsius that the air cools per metre of altitude.
LAPSE_RATE = 0.0065
#: Neighbours that a missing value is looked up at first, and the factor by which the search then widens.
NEIGHBOURS = 8


def _estimates(measured: DataFrame, stations: DataFrame) -> DataFrame:
    """station_id, day, measure and estimate of each null value of ``measured`` (station_id, day, measure, value).

    Each round asks only for values that no nearer station had, so stations are paired with distant ones only where the
    near ones were out on the same day. Values that no station has are left out before.
    """
    placed = stations.where("lat is not null and lon is not null and altitude is not null").select("station_id", "lat", "lon", "altitude")
    measured = measured.join(placed.select("station_id", "altitude"), "station_id")
    known = measured.where("value is not null").select(
        F.col("station_id").alias("other_id"), "day", "measure", "value", F.col("altitude").alias("other_altitude"))
    missing = (measured.where("value is null").drop("value")
               .join(known.select("day", "measure").distinct(), ["day", "measure"], "left_semi").checkpoint())
    total, reach, found = placed.count(), NEIGHBOURS, []
    others = placed.withColumnRenamed("station_id", "other_id")
    while True:
        asking = placed.join(missing.select("station_id").distinct(), "station_id", "left_semi")
        near = (nearest_on_earth(asking, others, min(reach, total) + 1, "station_id", "other_id")
                .where("station_id <> other_id").select("station_id", "other_id", "distance_km"))
        value = F.col("value") + F.lit(LAPSE_RATE) * (F.col("other_altitude") - F.col("altitude"))
        answered = (missing.join(near, "station_id").join(known, ["other_id", "day", "measure"])
                    .groupBy("station_id", "day", "measure")
                    .agg(F.min_by(value, F.struct("distance_km", "other_id")).alias("estimate")).checkpoint())
        found.append(answered)
        missing = missing.join(answered, ["station_id", "day", "measure"], "left_anti").checkpoint()
        if reach >= total or missing.isEmpty():
            break
        reach *= NEIGHBOURS
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def complete_temperatures(weather_days: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per station and calendar day from its first to its last stored one, with missing temperatures estimated.

    An estimate is the value of the nearest other station that stored this measure on that day, corrected for the
    difference in altitude; estimates are never used for others. Stations without coordinates or altitude keep their rows
    but neither give nor get estimates. n_estimated counts the estimated values of a row.
    """
    require_checkpoint_dir(weather_days.sparkSession)
    bounds = weather_days.groupBy("station_id").agg(F.min("day").alias("a"), F.max("day").alias("b"))
    calendar = bounds.select("station_id", F.explode(F.sequence("a", "b")).alias("day"))
    rows = calendar.join(weather_days.select("station_id", "day", *TEMPERATURES), ["station_id", "day"], "left").checkpoint()
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in TEMPERATURES]))
    estimates = _estimates(rows.select("station_id", "day", each.alias("m")).select("station_id", "day", "m.*"), stations)
    wide = estimates.groupBy("station_id", "day").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("estimate"))).alias(f"{m}_near") for m in TEMPERATURES])
    n = sum(F.col(f"{m}_near").isNotNull().cast("int") for m in TEMPERATURES)
    return rows.join(wide, ["station_id", "day"], "left").select(
        "station_id", "day", *[F.coalesce(m, f"{m}_near").alias(m) for m in TEMPERATURES], n.alias("n_estimated"))
