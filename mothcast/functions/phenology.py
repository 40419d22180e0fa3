"""Codling-moth phenology: daily degree-days, accumulated heat and generations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Development thresholds of Cydia pomonella, in degrees Celsius.
LOWER_THRESHOLD = 10.1
UPPER_THRESHOLD = 34.4

# Accumulated degree-days before the first flight, and per generation.
FIRST_FLIGHT_DD = 100
GENERATION_DD = 600


def degree_days(t_max: Column, t_min: Column, method: str = "default",
                lower: float = LOWER_THRESHOLD, upper: float = UPPER_THRESHOLD) -> Column:
    """Daily heat units between ``lower`` and ``upper`` from the day's max and min.

    ``method="default"`` is the formula the risk model was trained with: where the day
    stays under the upper threshold it uses the mean-minus-threshold when the minimum
    is below the lower threshold and the triangle area otherwise. ``method="triangle"``
    is the textbook single-triangle method with those two cases the other way round.
    The first matching case wins and the result is floored at 0; a missing
    temperature gives 0. Where the formula would divide by ``max - min = 0`` the
    degenerate triangle is taken as its limit.
    """
    x, n = t_max, t_min
    lo, hi = F.lit(lower), F.lit(upper)
    span = x - n
    mean_excess = (x + n - 2 * lo) / 2
    triangle = F.try_divide((x - lo) * (x - lo), 2 * span)
    clipped = F.try_divide((x - lo) * (x - lo) - (x - hi) * (x - hi), 2 * span)
    cut_mean = (x + n - 2 * lo - F.try_divide((x - hi) * (x - hi), span)) / 2
    flat = span == 0

    if method == "default":
        inside_low = mean_excess
        inside_high = F.when(flat, x - lo).otherwise(triangle)
        above_low = cut_mean
        above_high = clipped
    elif method == "triangle":
        inside_low = F.when(flat, mean_excess).otherwise(triangle)
        inside_high = mean_excess
        above_low = F.when(flat, mean_excess).otherwise(clipped)
        above_high = F.when(flat, mean_excess).otherwise(cut_mean)
    else:
        raise ValueError(f"unknown degree-day method {method!r}")

    value = (
        F.when((x > hi) & (n > hi), hi - lo)
        .when((x < lo) & (n < lo), F.lit(0.0))
        .when((x <= hi) & (n < lo), inside_low)
        .when((x <= hi) & (n >= lo), inside_high)
        .when((x > hi) & (n < lo), above_low)
        .otherwise(above_high)
    )
    return F.when(x.isNull() | n.isNull(), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.coalesce(value, F.lit(0.0)))
    )


def generation(acc_tenths: Column) -> Column:
    """Moth generation from accumulated degree-days held in integer tenths.

    0 below the first-flight total, then one more every ``GENERATION_DD`` degree-days:
    99.9 gives 0, 100 and 699.9 give 1, 700 gives 2.
    """
    start = FIRST_FLIGHT_DD * 10
    step = GENERATION_DD * 10
    return F.when(acc_tenths >= start, F.floor((acc_tenths - start) / step) + 1).otherwise(0).cast("int")


def legacy_generation(acc_tenths: Column) -> Column:
    """Older generation count, ``floor(acc / 600) + 1``, used by the legacy training table."""
    return (F.floor(acc_tenths / (GENERATION_DD * 10)) + 1).cast("int")


def legacy_generation_progress(acc_tenths: Column) -> Column:
    """Degree-days accumulated inside the current legacy generation, ``acc mod 600``."""
    return F.pmod(acc_tenths, F.lit(GENERATION_DD * 10)) / 10.0


def dusk_temperature(t_max: Column, t_min: Column) -> Column:
    """Estimated temperature at dusk, when codling moths fly: ``min + 0.7 (max - min)``."""
    return t_min + F.lit(0.7) * (t_max - t_min)


def iso_week(day: Column) -> Column:
    """ISO-8601 week number (2021-01-01 is week 53)."""
    return F.weekofyear(day)
