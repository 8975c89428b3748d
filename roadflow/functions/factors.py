"""Traffic, weather and speed penalty factors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.functions.numbers import round_half_even

# Traffic factor: speed thresholds (km/h) first, then hourly-volume thresholds.
SPEED_STEPS = [(20.0, 1.50), (30.0, 1.30), (40.0, 1.15)]
VOLUME_STEPS = [(2000, 1.40), (1500, 1.25), (1000, 1.15)]
# Congestion level from the traffic factor.
CONGESTION_STEPS = [(1.40, "high"), (1.20, "medium")]
# Weather factor: snow, then precipitation, then wind (km/h).
SNOW_FACTOR, RAIN_FACTOR, WIND_FACTOR, WIND_LIMIT_KMH = 1.20, 1.10, 1.10, 50.0
# Speed factor: free-flow over measured speed, clamped to this range.
SPEED_FACTOR_MIN, SPEED_FACTOR_MAX = 1.0, 2.5


def traffic_factor(speed: Column, count: Column) -> Column:
    """Penalty from measured speed, else from the vehicle count; NULL fails a test."""
    expr = None
    for limit, factor in SPEED_STEPS:
        cond = speed.isNotNull() & (speed < F.lit(limit))
        expr = F.when(cond, F.lit(factor)) if expr is None else expr.when(cond, F.lit(factor))
    for limit, factor in VOLUME_STEPS:
        expr = expr.when(count >= F.lit(limit), F.lit(factor))
    return expr.otherwise(F.lit(1.0))


def congestion_level(factor: Column) -> Column:
    expr = None
    for limit, level in CONGESTION_STEPS:
        cond = factor >= F.lit(limit)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit("low"))


def weather_factor(snow: Column, precipitation: Column, wind: Column) -> Column:
    return (F.when(snow > F.lit(0.0), F.lit(SNOW_FACTOR))
            .when(precipitation > F.lit(0.0), F.lit(RAIN_FACTOR))
            .when(wind >= F.lit(WIND_LIMIT_KMH), F.lit(WIND_FACTOR))
            .otherwise(F.lit(1.0)))


def speed_factor(base_speed: Column, measured_speed: Column) -> Column:
    """Free-flow over measured speed in [1, 2.5], 3 places; 1.0 without both speeds."""
    ratio = F.try_divide(base_speed, measured_speed)
    clamped = F.least(F.greatest(ratio, F.lit(SPEED_FACTOR_MIN)), F.lit(SPEED_FACTOR_MAX))
    usable = measured_speed.isNotNull() & (measured_speed > 0) & base_speed.isNotNull()
    return F.when(usable, round_half_even(clamped, 3)).otherwise(F.lit(1.0))
