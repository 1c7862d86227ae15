"""Hourly and daily energy from sparse sensor samples.

Each sample row carries one power channel, or the weather values, or the
price; the other columns are NULL.  Channel means are therefore taken
separately (``avg(a) + avg(b)``, never ``avg(a + b)``, which would be NULL on
every row).  Hours are local wall time in a given zone and returned as
``timestamp_ntz``, independent of the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.functions.timeutil import epoch_millis_to_ntz, local_wall_time, truncate_to_hour

#: A zone written as a fixed offset from UTC: ``+03:00``, ``-0530``, ``UTC``, ``Z``.
_FIXED_OFFSET = re.compile(r"[+-]\d{2}:?\d{2}|UTC|GMT|Z")


def hourly_energy(readings: DataFrame, zone: str = "+03:00") -> DataFrame:
    """Per local hour: mean temperature, produced and consumed energy in kWh, mean price.

    In a region zone, hours are grouped with their offset from UTC as well as
    their wall time, so the hour repeated when clocks go back stays two hours (two
    rows with the same ``Time``) instead of merging.  A fixed offset such as
    ``+03:00`` never repeats an hour and needs no such key.
    """
    utc = epoch_millis_to_ntz("Time")
    local = local_wall_time(utc, zone)
    keys = [truncate_to_hour(local).alias("Time")]
    if not _FIXED_OFFSET.fullmatch(zone):
        keys.append(F.timestamp_diff("SECOND", utc, local).alias("__offset"))
    return readings.groupBy(*keys).agg(
        F.avg("Temperature").alias("AvgTemperature"),
        (F.avg("SolarPower") / 1000).alias("ProducedEnergy"),
        ((F.avg("WaterCooling01Power") + F.avg("WaterCooling02Power") + F.avg("VentilationPower")) / 1000).alias(
            "ConsumedEnergy"
        ),
        F.avg("ElectricityPrice").alias("Price"),
    ).drop("__offset")


def daily_energy_cost(hourly: DataFrame) -> DataFrame:
    """Per local date (text ``yyyy-MM-dd``): mean temperature, summed energies and the net
    cost sum((consumed - produced) x price / 1000), each rounded to 2 places."""
    cost = (F.col("ConsumedEnergy") - F.col("ProducedEnergy")) * F.col("Price") / 1000
    return hourly.groupBy(F.to_date("Time").cast("string").alias("Date")).agg(
        F.round(F.avg("AvgTemperature"), 2).alias("Temperature"),
        F.round(F.sum("ProducedEnergy"), 2).alias("ProducedEnergy"),
        F.round(F.sum("ConsumedEnergy"), 2).alias("ConsumedEnergy"),
        F.round(F.sum(cost), 2).alias("DailyCost"),
    )


def total_energy_cost(daily: DataFrame) -> DataFrame:
    """Sum of the rounded daily costs."""
    return daily.agg(F.sum("DailyCost").alias("totalPrice"))
