"""Trap-count series: weekly pressure, risk labels, per-day maxima and capture lags.

Counts are keyed by hand on Monday, Wednesday and Friday, so three consecutive capture
rows stand for one week. Within a municipality the rows of all its traps interleave,
ordered by (day, trap_id, capture_id). Row-offset logic uses
:func:`mothcast.operators.neighbours.with_neighbours` with one chunk per day, so a hot
municipality or trap is spread over as many tasks as it has busy days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mothcast.operators.neighbours import with_neighbours

PRESSURE_ROWS = 3        # capture rows per week
PRESSURE_CAP = 3         # counts above this carry no more information
LABEL_AHEAD = 3          # rows after the current one that can raise the label
TASK_ROWS = 250_000      # captures per task where whole days are compared
ROW_COLUMNS = ["capture_id", "municipality_id", "trap_id", "day", "moths", "year"]
LAG_DAYS = 6             # capture days kept as lag features


def capture_rows(captures: DataFrame, traps: DataFrame) -> DataFrame:
    """Captures of traps with a municipality, dated, with a null count read as 0.

    Every capture_id is its own row, double-keyed sheets included.
    """
    t = traps.where(F.col("municipality_id").isNotNull()).select("trap_id", "municipality_id")
    return (
        captures.where(F.col("day").isNotNull())
        .join(t, "trap_id", "inner")
        .select("capture_id", "municipality_id", "trap_id", "day",
                F.coalesce(F.col("moths"), F.lit(0)).cast("long").alias("moths"),
                F.year("day").alias("year"))
    )


def _pressure(rows: dict[int, Column]) -> dict[int, Column]:
    """Pressure at each offset whose 3-back row is in ``rows`` (offset -> struct(m, y))."""
    out = {}
    for k in rows:
        if k - PRESSURE_ROWS not in rows:
            continue
        back = rows[k - PRESSURE_ROWS]
        total = rows[k]["m"] + rows[k - 1]["m"] + rows[k - 2]["m"]
        reset = back.isNull() | (back["y"] != rows[k]["y"])
        out[k] = F.when(rows[k].isNull(), F.lit(None)).when(reset, F.lit(0)).otherwise(
            F.least(F.lit(PRESSURE_CAP).cast("long"), total)).cast("int")
    return out


def _pressure_and_label(window: dict[int, Column]) -> tuple[Column, Column]:
    """Both of the row at offset 0, from ``window`` (offset -> struct(m, y))."""
    pressure = _pressure(window)
    flags = [F.when(pressure[k] > 2, 1).otherwise(0) for k in range(0, LABEL_AHEAD + 1)]
    return pressure[0], F.when(window[LABEL_AHEAD].isNull(), F.lit(0)).otherwise(F.greatest(*flags)).cast("int")


def capture_series(captures: DataFrame, traps: DataFrame) -> DataFrame:
    """Pressure and label of every capture row of the interleaved municipality series.

    pressure = min(3, this row's and the 2 previous rows' counts), 0 when the row 3
    back does not exist or lies in another calendar year. label = 1 when pressure > 2 on
    this row or one of the next 3 rows, 0 when fewer than 3 rows follow.
    Columns: capture_id, municipality_id, trap_id, day, year, moths, pressure, label.
    """
    return pressure_and_label(capture_rows(captures, traps))


def pressure_and_label(rows: DataFrame) -> DataFrame:
    """The columns of :func:`capture_series` for ``rows`` as :func:`capture_rows` gives them, followed by their other columns."""
    nb = with_neighbours(
        rows, ["municipality_id"], "day", ["trap_id", "capture_id"],
        F.struct(F.col("moths").alias("m"), F.col("year").alias("y")),
        before=PRESSURE_ROWS, after=LABEL_AHEAD,
    )
    window = {0: F.col("nb")}
    for j in range(1, PRESSURE_ROWS + 1):
        window[-j] = F.col(f"nb_prev_{j}")
    for j in range(1, LABEL_AHEAD + 1):
        window[j] = F.col(f"nb_next_{j}")
    pressure, label = _pressure_and_label(window)
    return nb.select("capture_id", "municipality_id", "trap_id", "day", "year", "moths",
                     pressure.alias("pressure"), label.alias("label"), *[c for c in rows.columns if c not in ROW_COLUMNS])


def trap_pressure_per_trap(captures: DataFrame, traps: DataFrame) -> DataFrame:
    """Weekly pressure within each trap's own series, ordered by (day, capture_id)."""
    rows = capture_rows(captures, traps)
    nb = with_neighbours(
        rows, ["trap_id"], "day", ["capture_id"],
        F.struct(F.col("moths").alias("m"), F.col("year").alias("y")),
        before=PRESSURE_ROWS, after=0,
    )
    window = {0: F.col("nb")}
    for j in range(1, PRESSURE_ROWS + 1):
        window[-j] = F.col(f"nb_prev_{j}")
    return nb.select("capture_id", "municipality_id", "trap_id", "day",
                     _pressure(window)[0].alias("pressure"))


def worst_trap_per_day(captures: DataFrame, traps: DataFrame) -> DataFrame:
    """Per (municipality, day): year and the maxima of label, pressure and count of :func:`capture_series`, each independently.

    Most rows of a busy day have every row that they depend on within the day, so their maxima are taken there. Only the first
    and last counts of a day go on to the series of its municipality, which is so bounded by the calendar.
    """
    ends = 2 * max(PRESSURE_ROWS, LABEL_AHEAD)
    # a task's memory is the same however many captures there are
    tasks = captures.count() // TASK_ROWS + 1
    key = ["municipality_id", "day"]
    in_day = Window.partitionBy(*key).orderBy("trap_id", "capture_id")
    rows = capture_rows(captures, traps).select(*key, "trap_id", "capture_id", "moths").repartition(tasks, *key).select(
        "*", (F.row_number().over(in_day) - 1).alias("left"), F.count("*").over(Window.partitionBy(*key)).alias("n"),
        F.sum("moths").over(in_day.rowsBetween(1 - PRESSURE_ROWS, 0)).alias("week"))
    rows = rows.withColumn("ahead", F.max("week").over(in_day.rowsBetween(0, LABEL_AHEAD)))
    left, right = F.col("left"), F.col("n") - F.col("left") - 1
    complete = (left >= PRESSURE_ROWS) & (right >= LABEL_AHEAD)
    first = [F.max(F.when(left == i, F.col("moths"))) for i in range(ends)]
    last = [F.max(F.when((left >= ends) & (right == i), F.col("moths"))) for i in reversed(range(ends))]
    days = rows.groupBy(*key).agg(F.max("moths").alias("moths"), F.max("n").alias("n"), F.max(F.when(complete, F.col("week"))).alias("week"),
                                  F.max(F.when(complete, F.col("ahead"))).alias("ahead"), F.array(*first, *last).alias("counts")).repartition(tasks, "municipality_id")

    series = Window.partitionBy("municipality_id").orderBy("day", "at")
    counts = days.select(*key, "moths", "n", "week", "ahead", F.posexplode("counts").alias("at", "m")).where("m is not null")
    own = F.struct("m", F.year("day").alias("y"))
    window = {j: F.lag(own, -j).over(series) if j else own for j in range(-PRESSURE_ROWS, LABEL_AHEAD + 1)}
    counts = counts.select("*", *[c.alias(f"row_{j + PRESSURE_ROWS}") for j, c in window.items()])
    pressure, label = _pressure_and_label({j: F.col(f"row_{j + PRESSURE_ROWS}") for j in window})
    # the others have their neighbours in the day only
    to_end = F.when(F.col("at") < ends, F.col("n") - 1 - F.col("at")).otherwise(2 * ends - 1 - F.col("at"))
    judged = (F.col("at") < PRESSURE_ROWS) | (to_end < LABEL_AHEAD)
    return counts.groupBy(*key).agg(
        F.year("day").alias("year"),
        F.greatest(F.max(F.when(judged, label)), F.max((F.col("ahead") > 2).cast("int"))).alias("label"),
        F.greatest(F.max(F.when(judged, pressure)), F.max(F.when(F.col("week") < PRESSURE_CAP, F.col("week")).when(F.col("week").isNotNull(), PRESSURE_CAP)).cast("int")).alias("pressure"),
        F.max("moths").alias("moths"))


def largest_per_day(captures: DataFrame, traps: DataFrame) -> DataFrame:
    """Per (municipality, day): the largest count. It needs no neighbouring rows, so it is one aggregation."""
    return capture_rows(captures, traps).groupBy("municipality_id", "day").agg(F.max("moths").alias("moths"))


def capture_lags(per_day: DataFrame, n: int = LAG_DAYS, absent=0, keep: Sequence[str] = ()) -> DataFrame:
    """lag_1 .. lag_n: the day's largest count and those of the n - 1 earlier capture days, after the columns ``keep``.

    The per-day series has one row per municipality and capture day, so its length is
    bounded by the calendar and a window by municipality is safe.
    """
    w = Window.partitionBy("municipality_id").orderBy("day")
    cols = [F.coalesce(F.lag("moths", i - 1).over(w), F.lit(absent).cast("long")).alias(f"lag_{i}")
            if absent is not None else F.lag("moths", i - 1).over(w).alias(f"lag_{i}")
            for i in range(1, n + 1)]
    return per_day.select("municipality_id", "day", *keep, *cols)


def label_lags(per_day: DataFrame, offsets=((5, 4), (8, 7)), keep: Sequence[str] = ()) -> DataFrame:
    """Legacy label lags: label_5 / label_8, 0 unless the guard day (4 / 7 back) is in the same year; after ``keep``."""
    w = Window.partitionBy("municipality_id").orderBy("day")
    cols = []
    for back, guard in offsets:
        guard_year = F.lag("year", guard).over(w)
        src = F.lag("label", back).over(w)
        ok = guard_year.isNotNull() & (guard_year == F.col("year")) & src.isNotNull()
        cols.append(F.when(ok, src).otherwise(F.lit(0)).cast("int").alias(f"label_{back}"))
    return per_day.select("municipality_id", "day", *keep, *cols)


def mean_captures_by_day(captures: DataFrame, traps: DataFrame) -> DataFrame:
    """Mean non-null count and row count per (municipality, day)."""
    t = traps.where(F.col("municipality_id").isNotNull()).select("trap_id", "municipality_id")
    return captures.join(t, "trap_id").groupBy("municipality_id", "day").agg(
        F.avg("moths").alias("mean_moths"), F.count(F.lit(1)).alias("n_rows"))


def monitored_municipalities(captures: DataFrame, traps: DataFrame) -> DataFrame:
    """Municipalities with at least one capture through one of their traps."""
    t = traps.where(F.col("municipality_id").isNotNull()).select("trap_id", "municipality_id")
    trapped = captures.select("trap_id").distinct()
    with_capture = t.join(trapped, "trap_id", "left_semi")
    return with_capture.select("municipality_id").distinct()


def scoring_day(captures: DataFrame) -> DataFrame:
    """One row: the latest dated capture (NULL if none)."""
    return captures.agg(F.max("day").alias("day"))
