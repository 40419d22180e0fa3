"""When the next moth generation is due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mothcast.functions.phenology import FIRST_FLIGHT_DD, GENERATION_DD, degree_days
from mothcast.operators.weather import phenology


def next_generation(weather_days: DataFrame, municipalities: DataFrame, forecasts: DataFrame, year: Column) -> DataFrame:
    """Expected first day of each municipality's next generation in ``year``, null if it is not reached by 31 December.

    Heat goes on from the reference station's latest day of the year. Each later day adds the heat of the municipality's
    stored forecast or, without one, the station's mean for that calendar day in earlier years, cut to tenths. Totals are
    kept in whole tenths of a degree-day. Municipalities whose station has no weather in ``year`` have no row.
    """
    heat = phenology(weather_days)
    latest = F.max_by(F.struct("day", "acc10", "generation"), "day").alias("n")
    now = (heat.where(F.col("year") == year).groupBy("station_id").agg(latest)
           .select("station_id", F.col("n.day").alias("last_day"), "n.acc10", "n.generation"))
    date = [F.month("day").alias("month"), F.dayofmonth("day").alias("date")]
    usual = (heat.where(F.col("year") < year).groupBy("station_id", *date)
             .agg(F.floor(F.sum("dd10") / F.count("*")).alias("usual10")))
    end = F.make_date(year, F.lit(12), F.lit(31))
    ahead = (now.where(F.col("last_day") < end)
             .select("station_id", F.explode(F.sequence(F.date_add("last_day", 1), end)).alias("day")).select("*", *date)
             .join(usual, ["station_id", "month", "date"], "left").select("station_id", "day", "usual10"))
    forecast10 = F.rint(degree_days(F.col("t_max"), F.col("t_min")) * 10).cast("long")
    expected = (forecasts.where("t_max is not null and t_min is not null")
                .select("municipality_id", "day", forecast10.alias("forecast10")).dropDuplicates(["municipality_id", "day"]))
    served = municipalities.where("station_id is not null").select("municipality_id", "station_id").join(now, "station_id")
    so_far = Window.partitionBy("municipality_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    added = F.coalesce("forecast10", "usual10", F.lit(0))
    due = 10 * (FIRST_FLIGHT_DD + GENERATION_DD * F.col("generation"))
    reached = (served.join(ahead, "station_id").join(expected, ["municipality_id", "day"], "left")
               .withColumn("total10", F.col("acc10") + F.sum(added).over(so_far)).where(F.col("total10") >= due)
               .groupBy("municipality_id").agg(F.min("day").alias("expected_day")))
    return served.join(reached, "municipality_id", "left").select(
        "municipality_id", "last_day", (F.col("acc10") / 10.0).alias("acc_dd"),
        (F.col("generation") + 1).alias("next_generation"), "expected_day")
