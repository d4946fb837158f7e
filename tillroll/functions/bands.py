"""Band labels used by the period analyses.

The thresholds are parameters; the defaults are the report's fixed bands.
NULL inputs fall through to the last label of each chain, as the reports
have always shown them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Holiday threshold and label pair.
HOLIDAY_FROM = 0.9
HOLIDAY, NON_HOLIDAY = "Holiday", "Non-Holiday"
# Rain threshold (precipitation strictly above it is rainy) and labels.
RAIN_ABOVE = 5.0
RAINY, DRY = "Rainy", "Dry"
# Temperature band edges: below the first is cold, up to the second inclusive moderate.
COLD_BELOW, HOT_ABOVE = 15.0, 30.0
COLD, MODERATE, HOT = "Cold", "Moderate", "Hot"
# Discount levels: exactly zero, below the high edge, everything else.
HIGH_DISCOUNT_FROM = 0.5
NO_DISCOUNT, LOW_DISCOUNT, HIGH_DISCOUNT = "No Discount", "Low Discount", "High Discount"


def day_type(holiday_flag: Column | str = "holiday_flag", threshold: float = HOLIDAY_FROM) -> Column:
    c = F.col(holiday_flag) if isinstance(holiday_flag, str) else holiday_flag
    return F.when(c >= F.lit(threshold), F.lit(HOLIDAY)).otherwise(F.lit(NON_HOLIDAY))


def weather(precpt: Column | str = "precpt", rain_above: float = RAIN_ABOVE) -> Column:
    c = F.col(precpt) if isinstance(precpt, str) else precpt
    return F.when(c > F.lit(rain_above), F.lit(RAINY)).otherwise(F.lit(DRY))


def temp_range(avg_temperature: Column | str = "avg_temperature", cold_below: float = COLD_BELOW,
               hot_above: float = HOT_ABOVE) -> Column:
    c = F.col(avg_temperature) if isinstance(avg_temperature, str) else avg_temperature
    return (F.when(c < F.lit(cold_below), F.lit(COLD))
            .when((c >= F.lit(cold_below)) & (c <= F.lit(hot_above)), F.lit(MODERATE))
            .otherwise(F.lit(HOT)))


def discount_level(discount: Column | str = "discount", high_from: float = HIGH_DISCOUNT_FROM) -> Column:
    c = F.col(discount) if isinstance(discount, str) else discount
    return (F.when(c == F.lit(0.0), F.lit(NO_DISCOUNT))
            .when(c < F.lit(high_from), F.lit(LOW_DISCOUNT))
            .otherwise(F.lit(HIGH_DISCOUNT)))
