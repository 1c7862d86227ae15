"""Energy jobs over ``sensor_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.operators import energy, minutes
from corvid.plans.sqlutil import rounded
from corvid.sources.readers import read_table

ZONE = "+03:00"


def hourly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.hourly_energy(read_table(spark, data_dir, "sensor_readings"), ZONE)


def daily_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.daily_energy_cost(hourly_energy(spark, data_dir))


def total_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.total_energy_cost(daily_energy_cost(spark, data_dir))


def sensor_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gapless minute table that the classification and other modelling jobs start from."""
    return minutes.minute_series(read_table(spark, data_dir, "sensor_readings"))


_HOURLY = """hourly AS (
  SELECT date_trunc('hour', make_timestamp((Time + 3 * 3600 * 1000) * 1000)) AS Time,
         avg(Temperature) AS AvgTemperature,
         avg(SolarPower) / 1000 AS ProducedEnergy,
         (avg(WaterCooling01Power) + avg(WaterCooling02Power) + avg(VentilationPower)) / 1000 AS ConsumedEnergy,
         avg(ElectricityPrice) AS Price
  FROM sensor_readings GROUP BY 1
)"""

_DAILY = f"""daily AS (
  SELECT strftime(CAST(Time AS DATE), '%Y-%m-%d') AS Date,
         {rounded("avg(AvgTemperature)", 2)} AS Temperature,
         {rounded("sum(ProducedEnergy)", 2)} AS ProducedEnergy,
         {rounded("sum(ConsumedEnergy)", 2)} AS ConsumedEnergy,
         {rounded("sum((ConsumedEnergy - ProducedEnergy) * Price / 1000)", 2)} AS DailyCost
  FROM hourly GROUP BY CAST(Time AS DATE)
)"""

HOURLY_ENERGY_SQL = f"WITH {_HOURLY} SELECT * FROM hourly"

DAILY_ENERGY_COST_SQL = f"WITH {_HOURLY}, {_DAILY} SELECT * FROM daily"

TOTAL_ENERGY_COST_SQL = f"WITH {_HOURLY}, {_DAILY} SELECT sum(DailyCost) AS totalPrice FROM daily"

_CARRIED = ",\n".join(
    f"last_value({c} IGNORE NULLS) OVER (ORDER BY g.time ROWS UNBOUNDED PRECEDING) AS {c}" for c in minutes.CHANNELS
)

SENSOR_MINUTE_SERIES_SQL = f"""WITH r AS (SELECT *, (Time - ((Time % 60000) + 60000) % 60000) // 1000 AS t FROM sensor_readings),
m AS (SELECT t AS time, {", ".join(f"avg({c}) AS {c}" for c in minutes.CHANNELS)} FROM r GROUP BY t),
p AS (SELECT t // 3600 AS hour, avg(ElectricityPrice) AS electricity_price FROM r GROUP BY 1),
g AS (SELECT unnest(generate_series(min(t), max(t), 60)) AS time FROM r),
c AS (SELECT g.time, {_CARRIED} FROM g LEFT JOIN m ON m.time = g.time)
SELECT CAST(c.time AS BIGINT) AS time, Temperature AS temperature, Humidity AS humidity, WindSpeed AS wind_speed,
       WaterCooling01Power + WaterCooling02Power + VentilationPower AS power_maintenance,
       SolarPower AS power_solar_panels, electricity_price
FROM c LEFT JOIN p ON p.hour = c.time // 3600"""
