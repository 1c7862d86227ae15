"""Reports and rounded summaries on a few rows, made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from corvid.operators import energy, images
from corvid.operators import football as fb


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_best_teams_rank_by_rounded_points_per_game(spark):
    table = spark.createDataFrame(
        [
            # equal points per game to two places (2.33): the better position goes first
            ("Cup", "s1", 1, "Ash", 3, 2, 1, 0, 5, 1, 4, 7), ("Cup", "s1", 2, "Bay", 6, 4, 2, 0, 9, 3, 6, 14),
            ("Cup", "s1", 3, "Cod", 3, 2, 0, 1, 4, 4, 0, 6), ("Cup", "s2", 1, "Cod", 1, 1, 0, 0, 1, 0, 1, 3),
            ("Mug", "s1", 1, "Ash", 2, 0, 1, 1, 0, 2, -2, 1),
        ],
        "competition string, season string, Pos int, Team string, Pld int, W int, D int, L int, GF int, GA int, GD int, Pts int",
    )
    ratios = spark.createDataFrame([("Cup", "Ash", 81.5), ("Mug", "Bay", 70.0)], "competition string, team string, passSuccessRatio double")
    assert rows(fb.best_teams(table, ratios, "s1")) == [
        ("Ash", "Cup", 1, 3, 2, 1, 0, 5, 1, 4, 7, 2.33, 81.5),
        ("Ash", "Mug", 1, 2, 0, 1, 1, 0, 2, -2, 1, 0.5, None),
        ("Bay", "Cup", 2, 6, 4, 2, 0, 9, 3, 6, 14, 2.33, None),
    ]


def test_season_report_keeps_players_without_goals_or_names(spark):
    stints = spark.createDataFrame([(1, 0, 90), (1, 60, 94), (2, 0, 45), (9, 80, 93)], "playerId long, onFieldStart int, onFieldEnd int")
    totals = spark.createDataFrame([(1, -2)], "playerId long, plusMinus long")
    people = spark.createDataFrame([(1, "Ada", "Berg", "Forward"), (2, "Cy", "Dahl", "Defender"), (3, "Not", "Used", "Forward")],
                                   "playerId long, firstName string, lastName string, role string")
    assert rows(fb.player_season_report(stints, totals, people)) == [
        (1, "Ada Berg", "Forward", 2, 124, -2), (2, "Cy Dahl", "Defender", 1, 45, 0), (9, None, None, 1, 13, 0),
    ]


def test_daily_cost_prices_each_hour_before_it_sums(spark):
    hours = [
        (dt.datetime(2020, 5, 1, 0), 10.0, 0.0, 30.0, 50.0), (dt.datetime(2020, 5, 1, 23), 13.0, 40.0, 10.0, 100.0),
        (dt.datetime(2020, 5, 2, 0), None, 1.0, 2.0, None),
    ]
    hourly = spark.createDataFrame(hours, "Time timestamp_ntz, AvgTemperature double, ProducedEnergy double, ConsumedEnergy double, Price double")
    daily = energy.daily_energy_cost(hourly)
    # 30 kWh at 50 a MWh are bought, then 30 kWh at 100 are sold
    assert rows(daily) == [("2020-05-01", 11.5, 40.0, 40.0, -1.5), ("2020-05-02", None, 1.0, 2.0, None)]
    assert rows(energy.total_energy_cost(daily)) == [(-1.5,)]


def test_color_shares_merge_images_of_one_annotation(spark):
    histogram = [("i1", "Red", 3), ("i1", "None", 90), ("i2", "Red", 1), ("i2", "Blue", 4), ("i2", "Green", 3), ("i2", "Black", 1), ("i3", "None", 5)]
    counts = spark.createDataFrame(histogram, "origin string, color string, pixelCount long")
    named = spark.createDataFrame([("i1", "flag"), ("i2", "flag"), ("i3", "blank")], "origin string, annotation string")
    # 12 coloured pixels; Blue and Red tie at 4 and go by name
    assert rows(images.color_shares(images.ranked_colors(counts, named))) == [
        ("flag", "Blue", 4, 33.33), ("flag", "Green", 3, 25.0), ("flag", "Red", 4, 33.33),
    ]
