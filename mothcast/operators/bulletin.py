"""What growers are told about their municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEK = 7


def latest_risk(predictions: DataFrame) -> DataFrame:
    """Each municipality's latest stored score: municipality_id, day, probability, risk and risk_since.

    risk_since is the first day of the unbroken series of stored rows with risk 1 that ends on ``day``; null without risk.
    """
    at_risk = F.coalesce(F.col("risk") == 1, F.lit(False))
    last_quiet = F.max(F.when(~at_risk, F.col("day"))).over(Window.partitionBy("municipality_id"))
    series = predictions.withColumn("unbroken", at_risk & (F.col("day") > F.coalesce(last_quiet, F.lit("0001-01-01").cast("date"))))
    return series.groupBy("municipality_id").agg(
        F.max_by(F.struct("day", "probability", "risk"), "day").alias("latest"),
        F.min(F.when(F.col("unbroken"), F.col("day"))).alias("risk_since")).select("municipality_id", "latest.*", "risk_since")


def week_catches(scores: DataFrame, captures: DataFrame, traps: DataFrame) -> DataFrame:
    """municipality_id and week_moths, the largest total of one of its traps in the week up to ``day`` of ``scores``.

    Missing counts add nothing. Municipalities without a capture in that week have no row.
    """
    span = scores.agg(F.date_sub(F.min("day"), WEEK - 1).alias("first"), F.max("day").alias("last")).first()
    # the weeks of all municipalities lie in these days, and the scan needs to read no others
    recent = captures.where(F.col("day").between(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date")))
    daily = recent.groupBy("trap_id", F.col("day").alias("caught")).agg(F.sum(F.coalesce("moths", F.lit(0))).alias("moths"))
    weekly = (daily.join(traps.select("trap_id", "municipality_id"), "trap_id").join(scores.select("municipality_id", "day"), "municipality_id")
              .where(F.col("caught").between(F.date_sub("day", WEEK - 1), F.col("day")))
              .groupBy("municipality_id", "trap_id").agg(F.sum("moths").alias("moths")))
    return weekly.groupBy("municipality_id").agg(F.max("moths").alias("week_moths"))


def grower_bulletin(predictions: DataFrame, municipalities: DataFrame, captures: DataFrame, traps: DataFrame, outlook: DataFrame) -> DataFrame:
    """One row per municipality with stored scores: its latest risk, last week's catches and the next moth generation.

    ``outlook`` is the result of :func:`mothcast.operators.generation_outlook.next_generation`.
    """
    scores = latest_risk(predictions)
    return (scores.join(municipalities.select("municipality_id", "name"), "municipality_id")
            .join(week_catches(scores, captures, traps), "municipality_id", "left")
            .join(outlook.select("municipality_id", "next_generation", "expected_day"), "municipality_id", "left")
            .select("municipality_id", "name", "day", "probability", "risk", "risk_since", "week_moths", "next_generation", "expected_day"))
