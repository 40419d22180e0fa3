"""Neighbouring rows of an ordered series, without holding a whole series in one task.

Row-offset windows (``lag`` and ``lead``) by series send every row of a series to one task. A trap that logs many counts a
day can hold a large share of all rows, so each series is cut into chunks, e.g. days:

1. A window by (series, chunk) gives every row its position in the chunk.
2. Rows near the ends of their chunks go to the window of the series, which so has a bounded number of rows per chunk. Rows
   of large chunks go to a window of their own chunk. Those near its ends are copied to both, and each row takes its
   neighbours from the window that has them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(df: DataFrame, series: Sequence[str], chunk: str, order: Sequence[str],
                    value: Column, before: int, after: int, prefix: str = "nb") -> DataFrame:
    """Attach the ``before`` preceding and ``after`` following rows' ``value``.

    Rows of one series are ordered by ``chunk`` then ``order`` (which must make the
    order total; no chunk is null). Adds ``{prefix}_prev_{j}`` for j = 1..before and ``{prefix}_next_{j}``
    for j = 1..after, NULL where the series has no such row, plus ``{prefix}`` holding
    the row's own value.
    """
    # rows with ``reach`` others on each side of them in their chunk need no other chunk
    reach = max(before, after)
    in_chunk = Window.partitionBy(*series, chunk)
    left, right = F.col("_left"), F.col("_all") - F.col("_left") - 1
    placed = (df.withColumn(prefix, value).withColumn("_left", F.row_number().over(in_chunk.orderBy(*order)) - 1)
              .withColumn("_all", F.count("*").over(in_chunk)))
    edge = (left < 2 * reach) | (right < 2 * reach)
    inner = (left >= reach) & (right >= reach)
    # null is the window of the series
    own, whole = F.col(chunk), F.lit(None).cast(df.schema[chunk].dataType)
    large = F.col("_all") > 4 * reach
    windows = F.when(~large, F.array(whole)).when(edge, F.array(whole, own)).otherwise(F.array(own))
    rows = placed.select("*", (large & inner).alias("_inner"), F.explode(windows).alias("_window")).drop("_left", "_all")
    w = Window.partitionBy(*series, "_window").orderBy(chunk, *order)
    found = rows.select("*", *[F.lag(prefix, j).over(w).alias(f"{prefix}_prev_{j}") for j in range(1, before + 1)],
                        *[F.lead(prefix, j).over(w).alias(f"{prefix}_next_{j}") for j in range(1, after + 1)])
    return found.where(F.col("_inner") == F.col("_window").isNotNull()).drop("_inner", "_window")
