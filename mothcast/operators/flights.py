"""The generation model against the traps: what each moth generation brought and at which heat it flew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mothcast.operators.asof import asof_join
from mothcast.operators.weather import phenology

#: A year's heat total falls short where the station's first weather day is after this day of the year (31 January).
LATEST_START = 31


def generation_flights(weather_days: DataFrame, municipalities: DataFrame, captures: DataFrame, traps: DataFrame) -> DataFrame:
    """Per municipality, year and generation: captures, moths, first_day, first_acc_dd and half_acc_dd.

    A capture belongs to the generation and heat total of its municipality's reference station on the latest weather day of
    the capture's year, at most a week before. Captures without a count or such a day are left out, as are years in which the
    station starts too late. first_day and first_acc_dd are those of the first moths, half_acc_dd is the heat by which half of
    the moths were caught; all three are null where none was.
    """
    placed = (traps.where("municipality_id is not null").select("trap_id", "municipality_id")
              .join(municipalities.where("station_id is not null").select("municipality_id", "station_id"), "municipality_id"))
    # days are summed before anything else, so a trap that logs many counts a day weighs no more than others
    per_day = (captures.where("moths is not null").groupBy("trap_id", "day")
               .agg(F.count("*").alias("captures"), F.sum("moths").alias("moths"), F.max("moths").alias("largest"))
               .join(placed, "trap_id").groupBy("station_id", "municipality_id", "day", F.year("day").alias("year"))
               .agg(F.sum("captures").alias("captures"), F.sum("moths").alias("moths"), (F.max("largest") > 0).alias("flew")))
    start = F.min("day").over(Window.partitionBy("station_id", "year"))
    heat = phenology(weather_days).withColumn("start", start).where(F.dayofyear("start") <= LATEST_START)
    dated = asof_join(per_day, heat.select("station_id", "year", "day", "generation", "acc_dd"), ["station_id", "year"],
                      right_day="heat_day", columns=["generation", "acc_dd"]).where("heat_day is not null")
    flight = ["municipality_id", "year", "generation"]
    # the default frame takes days of equal heat together
    caught, total = F.sum("moths").over(Window.partitionBy(*flight).orderBy("acc_dd")), F.sum("moths").over(Window.partitionBy(*flight))
    half = dated.withColumn("half", (total > 0) & (2 * caught >= total))
    return half.groupBy(*flight).agg(
        F.sum("captures").alias("captures"), F.sum("moths").alias("moths"), F.min(F.when(F.col("flew"), F.col("day"))).alias("first_day"),
        F.min(F.when(F.col("flew"), F.col("acc_dd"))).alias("first_acc_dd"), F.min(F.when(F.col("half"), F.col("acc_dd"))).alias("half_acc_dd"))
