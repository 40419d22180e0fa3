"""As-of join with a bounded look-back.

Each left row (key, day) takes the right row of the same key with the latest day in
[day - tolerance, day]. Spark has no public as-of join, and a union-plus-window plan
would put every row of a key in one task. Because the look-back is bounded, each right
row can only match the days up to the next right day, ``tolerance`` days after it at most:
the right side, one row per key and day, is expanded to those days and equi-joined on
(key, day). The work is a plain join, spread by (key, day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], day: str = "day",
              tolerance_days: int = 7, right_day: str = "capture_day",
              columns: Sequence[str] | None = None) -> DataFrame:
    """Left join of ``left`` to the latest ``right`` row at most ``tolerance_days`` earlier.

    Adds ``right_day`` and the right ``columns``; all NULL when no right row qualifies.
    The right columns travel as one struct so a NULL value never inherits an older one.
    """
    keys = list(keys)
    cols = list(columns) if columns is not None else [c for c in right.columns if c not in keys + [day]]
    rows = right.where(F.col(day).isNotNull()).groupBy(*keys, day).agg(F.max(F.struct(F.col(day).alias(right_day), *cols)).alias("_r"))
    # a key's days are bounded by the calendar
    following = F.lead(day).over(Window.partitionBy(*keys).orderBy(day))
    rows = rows.withColumn("_until", F.least(F.date_add(day, tolerance_days), F.date_sub(following, 1)))
    best = rows.select(*keys, "_r", F.explode(F.sequence(day, "_until")).alias(day))
    joined = left.join(best, keys + [day], "left")
    return joined.select(*[F.col(c) for c in left.columns], F.col(f"_r.{right_day}").alias(right_day),
                         *[F.col(f"_r.{c}").alias(c) for c in cols])
