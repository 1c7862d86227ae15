"""Match and power forecasts and expected threat against plain versions, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.operators import forecasts, players
from corvid.sources.readers import read_table

EVENT = "eventId long, season string, event string, eventPlayerId long, tags array<string>, startPosition struct<x: int, y: int>, endPosition struct<x: int, y: int>"


def test_open_matches_of_each_season(spark):
    rng = random.Random(4)
    rows = [("L", s, h, a, rng.randrange(5), rng.randrange(3)) for s in ("1", "2") for h in "ABCD" for a in "ABCD" if h != a and rng.random() < 0.6]
    schema = "competition string, season string, homeTeam string, awayTeam string, homeTeamGoals long, awayTeamGoals long"
    got = {tuple(r)[1:4]: r for r in forecasts.match_forecasts(spark.createDataFrame(rows, schema)).collect()}
    played = {r[1:4] for r in rows}
    seen = {s: {t for r in rows if r[1] == s for t in r[2:4]} for s in "12"}
    assert got.keys() == {(s, h, a) for s in "12" for h in seen[s] for a in seen[s] if h != a} - played
    for r in got.values():
        pmf = [[math.exp(-e) * e**k / math.factorial(k) for k in range(60)] for e in (r["homeGoals"], r["awayGoals"])]
        assert r["homeWin"] == pytest.approx(sum(p * q for i, p in enumerate(pmf[0]) for q in pmf[1][:i]))
        assert r["draw"] == pytest.approx(sum(p * q for p, q in zip(*pmf)))
        assert r["homeWin"] + r["draw"] + r["awayWin"] == pytest.approx(1)
    complete = [r for r in rows if r[1] == "1"][:1] + [("L", "1", *reversed(rows[0][2:4]), 0, 0)]
    assert forecasts.match_forecasts(spark.createDataFrame(complete, schema)).count() == 0


def test_goal_rates_are_a_minimum():
    rng = np.random.default_rng(5)
    design, goals = rng.integers(-1, 2, (40, 6)).astype(float), rng.poisson(2, 40).astype(float)
    w = forecasts.goal_rates(design, goals)
    assert np.abs(design.T @ (np.exp(design @ w) - goals) + w).max() < 1e-9
    assert np.abs(forecasts.goal_rates(np.ones((3, 1)), np.array([900.0, 1000, 1100]))).max() > 6


def test_expected_threat_matches_repeated_sums(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        start, end = ((rng.choice([0, 30, 60, 90, 100]), rng.choice([0, 50, 100])) for _ in range(2))
        event = "Shot" if start[0] == 90 and rng.random() < 0.5 else "Pass"
        tags = rng.choice([["Accurate"], ["Accurate"], None]) if event == "Pass" else rng.choice([["Goal"], []])
        rows.append((i, "s", event, rng.choice([1, 2, None]), tags, start, end))
    odd = [(900, "s", "Pass", 1, ["Accurate"], (5, None), (9, 9)), (901, "s", "Pass", 1, ["Accurate"], (5, 5), (101, 9)), (902, "s", "Duel", 1, ["Goal"], (5, 5), (9, 9))]
    got = {r["playerId"]: r for r in players.expected_threat(spark.createDataFrame(rows + rows[:99] + odd, EVENT)).collect()}
    cell = lambda p: (min(15, 16 * p[0] // 100), min(11, 12 * p[1] // 100))
    threat = dict.fromkeys({cell(p) for r in rows for p in r[5:]}, 0.0)
    for _ in range(3000):
        sums = {c: [0.0, 0] for c in threat}
        for _, _, event, _, tags, start, end in rows:
            own = sums[cell(start)]
            own[1] += 1
            own[0] += "Goal" in (tags or []) if event == "Shot" else threat[cell(end)] if tags else 0
        new = {c: total / n if n else 0 for c, (total, n) in sums.items()}
        if max(abs(new[c] - threat[c]) for c in new) < 1e-14:
            break
        threat = new
    for player in (1, 2):
        own = [r for r in rows if r[2] == "Pass" and r[3] == player and r[4]]
        assert got[player]["passes"] == len(own)
        assert got[player]["threatAdded"] == pytest.approx(sum(threat[cell(r[6])] - threat[cell(r[5])] for r in own), abs=1e-9)
    assert len(got) == 2


def test_cells_without_a_way_to_goal_have_no_threat():
    moves = np.array([[0, 2.0, 0], [2.0, 0, 0], [1.0, 0, 0]])
    assert players.cell_threats(np.array([0, 0, 1.0]), moves, np.array([2.0, 2, 4])).tolist() == [0, 0, 0.25]


def test_power_forecast_beats_the_mean(spark):
    rows = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "minute_measurements")
    test = F.pmod(F.floor(F.col("time") / 86400), F.lit(5)) == 0
    got = forecasts.power_forecast(rows).cache()
    for target in forecasts.TARGETS:
        mean = rows.where(~test).agg(F.avg(target)).first()[0]
        own = got.where(F.col("target") == target)
        forecast, constant = own.agg(F.avg((F.col("actual") - F.col("predicted")) ** 2), F.avg((F.col("actual") - mean) ** 2)).first()
        assert own.count() == rows.where(test & F.col(target).isNotNull()).count()
        assert own.where("predicted IS NULL").isEmpty()
        assert math.sqrt(forecast) <= 0.7 * math.sqrt(constant), target
    unknown = forecasts.power_forecast(rows.where(test).limit(5))
    assert unknown.where("predicted IS NOT NULL").isEmpty()
