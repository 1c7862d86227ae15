"""A gapless minute table from sparse sensor samples.

Samples are averaged per minute first, so everything after that depends on the
length of the period and not on the number of samples.  A minute without a sample
keeps the latest earlier value.  Values are carried within each UTC day by a window,
and from day to day through a summary of one row per day, so the table is never
sorted in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE, DAY = 60, 86_400

#: Columns that hold their last value, by the channels they add up.
CARRIED = {
    "temperature": ("Temperature",),
    "humidity": ("Humidity",),
    "wind_speed": ("WindSpeed",),
    "power_maintenance": ("WaterCooling01Power", "WaterCooling02Power", "VentilationPower"),
    "power_solar_panels": ("SolarPower",),
}
CHANNELS = [channel for channels in CARRIED.values() for channel in channels]


def _start(seconds: Column, step: int) -> Column:
    return seconds - F.pmod(seconds, F.lit(step))


def minute_means(readings: DataFrame) -> DataFrame:
    """Per UTC minute with rows: the mean of each channel, and the sum and number of price samples."""
    millis = F.col("Time").cast("long")
    time = ((millis - F.pmod(millis, F.lit(1000 * MINUTE))) / 1000).cast("long")
    return readings.groupBy(time.alias("time")).agg(
        *[F.avg(c).alias(c) for c in CHANNELS],
        F.sum("ElectricityPrice").alias("price_sum"),
        F.count("ElectricityPrice").alias("price_count"),
    )


def minute_series(readings: DataFrame) -> DataFrame:
    """One row per UTC minute from the first sample to the last, ``time`` being its start in epoch seconds.

    A channel without a sample in a minute keeps its latest earlier mean (NULL before the
    first).  ``power_maintenance`` adds three channels and is NULL while any of them is.
    ``electricity_price`` is the mean over the UTC hour's samples and isn't carried.
    """
    means = minute_means(readings).withColumn("day", _start(F.col("time"), DAY))
    by_day = means.groupBy("day").agg(
        F.min("time").alias("first"), F.max("time").alias("last"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("time"))).alias(c) for c in CHANNELS],
    )
    period = by_day.agg(F.min("first").alias("first"), F.max("last").alias("last"))
    days = period.where("first IS NOT NULL").select(
        "first", "last", F.explode(F.sequence(_start(F.col("first"), DAY), F.col("last"), F.lit(DAY))).alias("day")
    )
    # One row per day of the period, so this order needs no partition.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.join(by_day.drop("first", "last"), "day", "left").select(
        "day", "first", "last", *[F.last(c, ignorenulls=True).over(earlier).alias(f"{c}_before") for c in CHANNELS]
    )
    minutes = F.sequence(F.greatest("day", "first"), F.least(F.col("day") + DAY - MINUTE, "last"), F.lit(MINUTE))
    grid = known.withColumn("time", F.explode(minutes)).drop("first", "last")
    so_far = Window.partitionBy("day").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    hour = Window.partitionBy("day", _start(F.col("time"), 3600))

    def carried(channel: str) -> Column:
        return F.coalesce(F.last(channel, ignorenulls=True).over(so_far), F.col(f"{channel}_before"))

    return grid.join(means, ["day", "time"], "left").select(
        "time",
        *[reduce(add, map(carried, channels)).alias(name) for name, channels in CARRIED.items()],
        F.try_divide(F.sum("price_sum").over(hour), F.sum("price_count").over(hour)).alias("electricity_price"),
    ).select("time", "temperature", "humidity", "wind_speed", "power_maintenance", "power_solar_panels", "electricity_price")
