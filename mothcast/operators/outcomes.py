"""Stored risk scores against what the traps showed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mothcast.operators.asof import asof_join
from mothcast.operators.captures import LABEL_AHEAD, capture_series


def prediction_outcomes(predictions: DataFrame, captures: DataFrame, traps: DataFrame) -> DataFrame:
    """Per prediction day: judged scores, hits, false alarms, misses, quiet ones, and the mean squared error (brier).

    A score is judged by the label of the municipality's latest capture day at most a week before, as in training. It is
    left out while fewer than three capture rows follow that day, since they can still change the label.
    """
    days = capture_series(captures, traps).groupBy("municipality_id", "day").agg(
        F.max("label").alias("outcome"), F.count("*").alias("n"))
    later = Window.partitionBy("municipality_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    settled = days.withColumn("following", F.sum("n").over(later)).select("municipality_id", "day", "outcome", "following")
    judged = asof_join(predictions.where("probability is not null"), settled, ["municipality_id"],
                       columns=["outcome", "following"]).where(F.col("following") >= LABEL_AHEAD)
    warned, came = F.coalesce(F.col("risk") == 1, F.lit(False)), F.col("outcome") == 1
    return judged.groupBy("day").agg(
        F.count("*").alias("judged"), F.count_if(warned & came).alias("hits"), F.count_if(warned & ~came).alias("false_alarms"),
        F.count_if(~warned & came).alias("misses"), F.count_if(~warned & ~came).alias("quiet"),
        F.avg(F.pow(F.col("probability") - F.col("outcome"), 2)).alias("brier"))
