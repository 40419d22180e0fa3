"""Feature tables: the training set, the legacy training set and the serving rows.

Station features (phenology, trailing and leading means, life-stage frames) are built
once per station with windows partitioned by station, then joined to the
municipalities the station serves; trap features are built per municipality from the
capture series and attached with the bounded as-of join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mothcast.operators import captures as cap
from mothcast.operators import weather as wx
from mothcast.operators.asof import asof_join
from mothcast.operators.reports import forecast_outlook
from mothcast.sources.tables import weather_days

CLIMATE_MEANS = ["t_min", "t_max", "t_mean", "rh_mean", "wind_mean"]
LIFE_STAGE = ["acc_dd_7", "radiation_7", "rh_mean_7", "t_mean_7",
              "acc_dd_28", "t_mean_28", "radiation_28", "rh_mean_28"]
LAGS = [f"lag_{i}" for i in range(1, 7)]
LIFE_STAGE_ORDER = ["acc_dd_7", "t_mean_7", "radiation_7", "rh_mean_7",
                    "acc_dd_28", "t_mean_28", "radiation_28", "rh_mean_28"]

# The 29 model inputs, in order.
MODEL_FEATURES = (
    ["generation", "year", "acc_dd", "week", "active_days"]
    + CLIMATE_MEANS + [f"{c}_p" for c in CLIMATE_MEANS] + LIFE_STAGE + LAGS
)
# The 21 climate inputs used to find the closest monitored municipalities.
CLIMATE_FEATURES = ["acc_dd", "week", "active_days"] + CLIMATE_MEANS + [f"{c}_p" for c in CLIMATE_MEANS] + LIFE_STAGE

# Days for which a capture describes a municipality in training.
CAPTURE_AGE = 7

TRAINING_COLUMNS = (
    ["municipality_id", "altitude", "day", "year", "week", "generation", "active_days", "acc_dd",
     "pressure", "label"]
    + CLIMATE_MEANS + [f"{c}_p" for c in CLIMATE_MEANS] + LIFE_STAGE + LAGS
)
SERVING_COLUMNS = (
    ["municipality_id", "altitude", "day", "year", "generation", "week", "active_days", "acc_dd"]
    + CLIMATE_MEANS + [f"{c}_p" for c in CLIMATE_MEANS] + LIFE_STAGE + LAGS
)


def station_features(weather: DataFrame) -> DataFrame:
    """Phenology, 7-row trailing and leading means and life-stage means per station and day."""
    staged = wx.life_stage_means(wx.phenology(weather_days(weather)))
    # the trailing means take the names of the measures, so they come last
    return wx.weekly_means(staged, measures=CLIMATE_MEANS)


def trap_features(captures: DataFrame, traps: DataFrame) -> DataFrame:
    """Per (municipality, capture day): label, pressure and lags 1-6 of the largest count (absent = 0)."""
    per_day = cap.worst_trap_per_day(captures, traps)
    return cap.capture_lags(per_day, keep=["label", "pressure"])


def _monitored_days(stations: DataFrame, municipalities: DataFrame, captures: DataFrame, traps: DataFrame) -> DataFrame:
    """Rows of ``stations`` (station_id, day, ...) for each monitored municipality that they serve."""
    placed = municipalities.where(F.col("station_id").isNotNull()).select("municipality_id", "altitude", "station_id")
    return stations.join(placed.join(cap.monitored_municipalities(captures, traps), "municipality_id", "left_semi"), "station_id")


def training_set(weather: DataFrame, municipalities: DataFrame, captures: DataFrame,
                 traps: DataFrame) -> DataFrame:
    """34 columns per monitored municipality and weather day with a capture 0-7 days back."""
    left = _monitored_days(station_features(weather), municipalities, captures, traps)
    joined = asof_join(left, trap_features(captures, traps), ["municipality_id"], tolerance_days=CAPTURE_AGE, columns=["label", "pressure", *LAGS])
    return joined.where(F.col("label").isNotNull()).select(*TRAINING_COLUMNS)


LEGACY_MEANS = ["t_min", "t_max", "t_dusk", "rh_mean"]
LEGACY_FRAMES = list(wx.LEGACY_LIFE_STAGE_FRAMES)
LEGACY_COLUMNS = (
    ["municipality_id", "day", "year", "generation", "week", "active_days", "acc_dd", "pressure", "label"]
    + LEGACY_MEANS + [f"{c}_p" for c in LEGACY_MEANS]
    + [f"{m}_{s}" for s in LEGACY_FRAMES for m in ("acc_dd", "radiation", "rh_mean", "t_mean")]
    + ["label_5", "label_8"]
)


def legacy_training_set(weather: DataFrame, municipalities: DataFrame, captures: DataFrame,
                        traps: DataFrame) -> DataFrame:
    """The older 39-column table: generations of 600 degree-days from 0, the degree-days
    inside the generation, dusk temperature, five life-stage frames and label lags."""
    from mothcast.functions.phenology import dusk_temperature

    days = weather_days(weather).withColumn("t_dusk", dusk_temperature(F.col("t_max"), F.col("t_min")))
    pheno = wx.phenology(days, legacy=True).withColumn("acc10", F.pmod(F.col("acc10"), F.lit(6000))) \
        .withColumn("acc_dd", F.col("acc10") / 10.0)
    staged = wx.life_stage_means(pheno, frames=wx.LEGACY_LIFE_STAGE_FRAMES)
    st = wx.weekly_means(staged, measures=LEGACY_MEANS)
    left = _monitored_days(st, municipalities, captures, traps)
    per_day = cap.worst_trap_per_day(captures, traps)
    right = cap.label_lags(per_day, keep=["label", "pressure"])
    joined = asof_join(left, right, ["municipality_id"], tolerance_days=CAPTURE_AGE,
                       columns=["label", "pressure", "label_5", "label_8"])
    return joined.where(F.col("label").isNotNull()).select(*LEGACY_COLUMNS)


def serving_features(weather: DataFrame, municipalities: DataFrame, forecasts: DataFrame,
                     captures: DataFrame, traps: DataFrame, day: Column, capture_days: int = 30,
                     fill_missing_lags: bool = False) -> DataFrame:
    """One 32-column row per municipality for scoring day ``day``.

    Uses only this year's weather up to ``day`` (so trailing means and totals restart
    on 1 January), the latest weather row of each station up to ``day``, life-stage
    frames anchored on ``day`` itself, the stored forecast's means as the next week, and
    the captures of the last ``capture_days`` days for the lags. Without captures the
    lags are NULL, or 0 with ``fill_missing_lags``.
    """
    year_start = F.make_date(F.year(day), F.lit(1), F.lit(1))
    days = weather_days(weather.where((F.col("day") >= year_start) & (F.col("day") <= day)))
    pheno = wx.trailing_means(wx.phenology(days), measures=CLIMATE_MEANS, suffix="_now")

    # Life-stage frames anchored on the scoring day: [day - a, day - b] over this year's rows.
    station = Window.partitionBy("station_id")
    for suffix, (_, b) in wx.LIFE_STAGE_FRAMES.items():
        at_end = F.when(F.col("day") == F.date_sub(day, b), F.col("generation"))
        pheno = pheno.withColumn(f"_g{suffix}", F.max(at_end).over(station))
    latest = F.struct("day", "year", "generation", "week", "active_days", "acc_dd",
                      *[F.col(f"{c}_now").alias(c) for c in CLIMATE_MEANS])
    aggs = [F.max_by(latest, F.col("day")).alias("latest")]
    for suffix, (a, b) in wx.LIFE_STAGE_FRAMES.items():
        in_frame = F.col("day").between(F.date_sub(day, a), F.date_sub(day, b))
        same = F.col(f"_g{suffix}").isNull() | (F.col("generation") == F.col(f"_g{suffix}"))
        aggs.append(F.try_divide(F.sum(F.when(in_frame, F.when(same, F.col("acc10")).otherwise(0))),
                                 F.count(F.when(in_frame, 1)) * 10.0).alias(f"acc_dd_{suffix}"))
        aggs += [F.avg(F.when(in_frame, F.col(m))).alias(f"{m}_{suffix}") for m in ("t_mean", "radiation", "rh_mean")]
    st = pheno.groupBy("station_id").agg(*aggs).select("station_id", "latest.*", *LIFE_STAGE)

    muni = municipalities.where(F.col("station_id").isNotNull()).select("municipality_id", "altitude", "station_id")
    outlook = forecast_outlook(forecasts)
    rows = st.join(muni, "station_id").join(outlook, "municipality_id", "left")

    recent = captures.where(F.col("day").between(F.date_sub(day, capture_days), day))
    lags = cap.capture_lags(cap.largest_per_day(recent, traps), absent=None)
    out = asof_join(rows, lags, ["municipality_id"], tolerance_days=7, columns=LAGS)
    if fill_missing_lags:
        out = out.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in LAGS else F.col(c) for c in out.columns])
    return out.select(*SERVING_COLUMNS)
