"""Results do not depend on the session time zone or on the number of partitions."""

from __future__ import annotations

import pytest

from corvid.operators import energy as en
from corvid.operators import football as fb
from corvid.plans import energy, ml
from corvid.sources.readers import read_table
from tests.compare import assert_same, rows_of_spark


@pytest.fixture
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "job,sql",
    [
        (energy.hourly_energy, energy.HOURLY_ENERGY_SQL),
        (energy.daily_energy_cost, energy.DAILY_ENERGY_COST_SQL),
        (ml.calendar_dataset, ml.CALENDAR_DATASET_SQL),
        (ml.cyclic_accuracy, ml.CYCLIC_ACCURACY_SQL),
    ],
)
def test_same_results_in_another_session_zone(new_york, sf001, job, sql):
    assert_same(job(new_york, sf001), sf001, sql)


def test_region_zone_keeps_local_wall_time(spark):
    # 2024-03-31 00:30 UTC is 02:30 EET; 01:30 UTC is 04:30 EEST (the clock jumps at 03:00).
    rows = [(1711845000000, 10.0), (1711848600000, 20.0)]
    df = spark.createDataFrame(rows, "Time long, Temperature double")
    for c in ["SolarPower", "WaterCooling01Power", "WaterCooling02Power", "VentilationPower", "ElectricityPrice"]:
        df = df.withColumn(c, df.Temperature * 0 + 1.0)
    hours = sorted(str(r.Time) for r in en.hourly_energy(df, "Europe/Helsinki").collect())
    assert hours == ["2024-03-31 02:00:00", "2024-03-31 04:00:00"]


def test_region_zone_keeps_the_repeated_autumn_hour_as_two_hours(spark):
    # 2023-10-29 00:30 UTC is 03:30 EEST; 01:30 UTC is 03:30 EET again (clocks go back at 04:00).
    rows = [(1698539400000, 10.0), (1698543000000, 20.0), (1698546600000, 30.0)]
    df = spark.createDataFrame(rows, "Time long, Temperature double")
    for c in ["SolarPower", "WaterCooling01Power", "WaterCooling02Power", "VentilationPower", "ElectricityPrice"]:
        df = df.withColumn(c, df.Temperature * 0 + 1.0)
    hours = sorted((str(r.Time), r.AvgTemperature) for r in en.hourly_energy(df, "Europe/Helsinki").collect())
    assert hours == [("2023-10-29 03:00:00", 10.0), ("2023-10-29 03:00:00", 20.0), ("2023-10-29 04:00:00", 30.0)]
    fixed = sorted((str(r.Time), r.AvgTemperature) for r in en.hourly_energy(df, "+03:00").collect())
    assert fixed == [("2023-10-29 03:00:00", 10.0), ("2023-10-29 04:00:00", 20.0), ("2023-10-29 05:00:00", 30.0)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_same_results_on_any_partitioning(spark, sf001, partitions):
    events = read_table(spark, sf001, "match_events").repartition(partitions)
    table = fb.league_table(fb.team_season_stats(fb.team_match_stats(fb.match_results(events))))
    base = fb.league_table(
        fb.team_season_stats(fb.team_match_stats(fb.match_results(read_table(spark, sf001, "match_events"))))
    )
    assert sorted(rows_of_spark(table)) == sorted(rows_of_spark(base))
