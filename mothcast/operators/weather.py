"""Station weather series: phenology, climate windows and load checks.

All windows are per station ordered by day. A station's series has at most one row per
calendar day, so its length is bounded by the calendar, never by data volume. They share
one hash exchange on station_id and one sort, as every further sort would hold all rows
of a task once more.
Row frames count rows and range frames count calendar days; they differ wherever a day
is missing, and both are used on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mothcast.functions.numeric import exact, round_exact
from mothcast.functions.phenology import degree_days, generation, iso_week, legacy_generation

TRAILING_ROWS = 7
TRAILING_MEASURES = ["t_min", "t_max", "t_mean", "rh_mean", "radiation", "wind_mean"]

# Life-stage frames (days back from, days back to): pupal conditions and larval development.
LIFE_STAGE_FRAMES = {"7": (28, 7), "28": (64, 29)}
LEGACY_LIFE_STAGE_FRAMES = {"7": (21, 7), "21": (35, 22), "35": (49, 36), "49": (63, 50), "63": (77, 64)}


def _by_station() -> Window:
    """Each station's rows in the order that :func:`mothcast.sources.tables.weather_days` leaves them in."""
    return Window.partitionBy("station_id").orderBy("day")


def _over_days(aggregate: str, back_from: int, back_to: int) -> Column:
    """A SQL ``aggregate`` over the calendar days [day - back_from, day - back_to] of a station.

    Written as SQL, which counts a range in days of a date. The methods of Window want a number to order by, and so a sort.
    """
    return F.expr(f"{aggregate} over (partition by station_id order by day range between {back_from} preceding and {back_to} preceding)")


def _running_sums(df: DataFrame, sums: dict[str, Column], within: list[str]) -> DataFrame:
    """Adds running sums of the non-null longs ``sums`` that restart where a column of ``within`` changes."""
    upto = _by_station().rowsBetween(Window.unboundedPreceding, 0)
    same = F.lag(F.struct(*within)).over(_by_station()).eqNullSafe(F.struct(*within))
    df = df.select("*", same.alias("_same"), *[F.sum(value).over(upto).alias(f"_all_{name}") for name, value in sums.items()])
    for name, value in sums.items():
        before = F.last(F.when(~F.col("_same"), F.col(f"_all_{name}") - value), ignorenulls=True).over(upto)
        df = df.withColumn(name, F.col(f"_all_{name}") - before)
    return df.drop("_same", *[f"_all_{name}" for name in sums])


def phenology(weather_days: DataFrame, method: str = "default", legacy: bool = False) -> DataFrame:
    """Adds year, week, dd, acc_dd (+ acc10 in exact tenths), generation and active_days.

    dd is rounded half-even to 1 place and accumulated as integer tenths so generation
    boundaries are exact; the running total restarts each calendar year. active_days
    counts the rows with dd > 0 since the start of the (station, year, generation).
    """
    dd10 = F.rint(degree_days(F.col("t_max"), F.col("t_min"), method) * 10).cast("long")
    df = weather_days.withColumn("year", F.year("day")).withColumn("week", iso_week(F.col("day"))) \
        .withColumn("dd10", dd10)
    df = _running_sums(df, {"acc10": F.col("dd10")}, ["year"])
    gen = legacy_generation(F.col("acc10")) if legacy else generation(F.col("acc10"))
    df = df.withColumn("generation", gen)
    # heat never falls within a year, so a generation's rows follow one another
    df = _running_sums(df, {"active_days": F.when(F.col("dd10") > 0, 1).otherwise(0)}, ["year", "generation"])
    df = df.withColumn("active_days", F.col("active_days").cast("int"))
    return df.withColumn("dd", F.col("dd10") / 10.0).withColumn("acc_dd", F.col("acc10") / 10.0)


def generation_starts(pheno: DataFrame) -> DataFrame:
    """First day of each (station, year, generation) and its accumulated degree-days."""
    first = pheno.groupBy("station_id", "year", "generation").agg(
        F.min_by(F.struct("day", "acc_dd"), F.col("day")).alias("f"))
    return first.select("station_id", "year", "generation",
                        F.col("f.day").alias("first_day"), F.col("f.acc_dd").alias("acc_dd"))


def trailing_means(weather_days: DataFrame, measures=TRAILING_MEASURES, rows: int = TRAILING_ROWS,
                   suffix: str = "_7") -> DataFrame:
    """Mean of the non-null values over this row and the ``rows - 1`` before it; 0 if none."""
    w = _by_station().rowsBetween(-(rows - 1), 0)
    names = [f"{m}{suffix}" for m in measures]
    keep = [c for c in weather_days.columns if c not in names]
    return weather_days.select(
        *keep, *[F.coalesce(F.avg(m).over(w), F.lit(0.0)).alias(n) for m, n in zip(measures, names)])


def leading_means(weather_days: DataFrame, measures=TRAILING_MEASURES, rows: int = TRAILING_ROWS,
                  suffix: str = "_p") -> DataFrame:
    """Mean over this row and the next ``rows - 1``; 0 for the last ``rows - 1`` rows of a station."""
    trailing = _by_station().rowsBetween(-(rows - 1), 0)
    w = _by_station()
    tmp = weather_days.select("*", *[F.coalesce(F.avg(m).over(trailing), F.lit(0.0)).alias(f"_tr_{m}")
                                     for m in measures])
    return tmp.select(
        *weather_days.columns,
        *[F.coalesce(F.lead(f"_tr_{m}", rows - 1).over(w), F.lit(0.0)).alias(f"{m}{suffix}") for m in measures])


def weekly_means(weather_days: DataFrame, measures=TRAILING_MEASURES, rows: int = TRAILING_ROWS, suffix: str = "_p") -> DataFrame:
    """The ``measures`` replaced by their :func:`trailing_means`, and their :func:`leading_means` named with ``suffix``.

    A leading mean is the trailing mean of a later row, so the frames are averaged once for both.
    """
    trailing = trailing_means(weather_days, measures, rows, suffix="")
    return trailing.select("*", *[F.coalesce(F.lead(m, rows - 1).over(_by_station()), F.lit(0.0)).alias(f"{m}{suffix}") for m in measures])


def life_stage_means(pheno: DataFrame, frames=LIFE_STAGE_FRAMES) -> DataFrame:
    """Means over calendar frames [d - a, d - b] for each row (acc_dd masked to one generation).

    Adds acc_dd_F, t_mean_F, radiation_F, rh_mean_F for each frame suffix F. The frame
    is a range frame over calendar days, so missing days shrink it. In the acc_dd mean,
    rows whose generation differs from that of the row dated exactly d - b add 0 but
    still count in the divisor; with no row on d - b nothing is masked.

    The masked sum goes over a list of the frame's few rows, which lives only as long as the row at hand. A window by
    generation would need the rows in another order, and so two more sorts for each frame.
    """
    means = []
    for suffix, (a, b) in frames.items():
        means += [_over_days("collect_list(if(acc10 is null, null, struct(generation, acc10)))", a, b).alias(f"_heat_{suffix}"),
                  _over_days("first(if(acc10 is null, null, generation))", b, b).alias(f"_anchor_{suffix}"),
                  *[_over_days(f"avg({m})", a, b).alias(f"{m}_{suffix}") for m in ("t_mean", "radiation", "rh_mean")]]

    def masked_mean(suffix: str) -> Column:
        heat, anchor = F.col(f"_heat_{suffix}"), F.col(f"_anchor_{suffix}")
        total = F.aggregate(heat, F.lit(0).cast("long"), lambda total, row: total + F.when(
            anchor.isNull() | (row["generation"] == anchor), row["acc10"]).otherwise(0))
        return F.when(F.size(heat) > 0, total / (F.size(heat) * F.lit(10.0)))

    return pheno.select("*", *means).select(*pheno.columns, *[c for s in frames for c in (
        masked_mean(s).alias(f"acc_dd_{s}"), f"t_mean_{s}", f"radiation_{s}", f"rh_mean_{s}")])


def municipality_weather(weather_days: DataFrame, municipalities: DataFrame,
                         measures=("t_max", "t_mean", "t_min", "rh_mean", "rain", "radiation", "wind_mean")) -> DataFrame:
    """Each municipality's reference-station series with the municipality's altitude.

    A station serves many municipalities; the join fans each station row out to them.
    """
    m = municipalities.where(F.col("station_id").isNotNull()).select("municipality_id", "altitude", "station_id")
    return weather_days.join(m, "station_id").select(
        "municipality_id", "day", "altitude", "station_id", *measures)


def recent_summary(weather_days: DataFrame, municipalities: DataFrame, days: int = 22) -> DataFrame:
    """Per municipality: its station's last ``days`` calendar days up to its latest stored day."""
    last = weather_days.groupBy("station_id").agg(F.max("day").alias("last_day"))
    frame = weather_days.join(last, "station_id").where(
        (F.col("day") > F.date_sub("last_day", days)) & (F.col("day") <= F.col("last_day")))
    summary = frame.groupBy("station_id", "last_day").agg(
        round_exact(F.sum(exact(F.col("t_mean")) - 10), 2).alias("heat_sum"),
        round_exact(F.avg(exact(F.col("t_mean"))), 2).alias("t_mean"),
        round_exact(F.avg(exact(F.col("rh_mean"))), 2).alias("rh_mean"),
        round_exact(F.avg(exact(F.col("wind_mean"))), 2).alias("wind_mean"),
        round_exact(F.sum(exact(F.col("rain"))), 2).alias("rain_total"),
    )
    m = municipalities.where(F.col("station_id").isNotNull()).select("municipality_id", "station_id")
    return m.join(summary, "station_id").select(
        "municipality_id", "station_id", "last_day", "heat_sum", "t_mean", "rh_mean", "wind_mean", "rain_total")


def newest_rows(df: DataFrame, key: str, n: int, order: list[Column]) -> DataFrame:
    """Top ``n`` rows per ``key`` in ``order``, with ``rank`` 1 for the first.

    ``row_number() <= n`` becomes a WindowGroupLimit, so each task keeps at most ``n``
    rows per key before the shuffle and a hot key costs no more than a cold one.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def latest_readings(weather_days: DataFrame, stations: DataFrame) -> DataFrame:
    """Each station's row at its maximum day, with name and altitude (NULL if unknown)."""
    last = weather_days.groupBy("station_id").agg(F.max("day").alias("day"))
    rows = weather_days.join(last, ["station_id", "day"], "left_semi")
    s = stations.select("station_id", "name", "altitude")
    return rows.join(s, "station_id", "left")


def date_bounds(weather: DataFrame) -> DataFrame:
    """First and last stored day and distinct stored days per station."""
    return weather.groupBy("station_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_distinct("day").alias("n_days"))


def gaps(weather: DataFrame) -> DataFrame:
    """Maximal runs of missing calendar days strictly inside each station's stored range."""
    days = weather.select("station_id", "day").distinct()
    w = _by_station()
    nxt = days.withColumn("next_day", F.lead("day").over(w))
    g = nxt.where(F.datediff("next_day", "day") > 1)
    return g.select("station_id", F.date_add("day", 1).alias("gap_start"),
                    F.date_sub("next_day", 1).alias("gap_end"),
                    (F.datediff("next_day", "day") - 1).cast("int").alias("n_days"))


def stale_stations(weather: DataFrame, stations: DataFrame, run_day: Column) -> DataFrame:
    """Stations whose latest day is before ``run_day - 1`` or that have no rows."""
    last = weather.groupBy("station_id").agg(F.max("day").alias("last_day"))
    expected = F.date_sub(run_day, 1)
    s = stations.select("station_id").join(last, "station_id", "left")
    return s.where(F.col("last_day").isNull() | (F.col("last_day") < expected)).select(
        "station_id", "last_day", F.datediff(expected, F.col("last_day")).cast("int").alias("days_behind"))
