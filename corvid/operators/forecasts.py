"""Forecasts: matches still to be played, and a building's power from time and weather."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.functions.timeutil import epoch_seconds_to_ntz, local_wall_time
from corvid.operators.ml import WEATHER, day_holdout

FORECAST = (
    "competition string, season string, homeTeam string, awayTeam string, homeGoals double, awayGoals double, "
    "homeWin double, draw double, awayWin double"
)

# --------------------------------------------------------------------------- matches


def goal_rates(design: np.ndarray, goals: np.ndarray) -> np.ndarray:
    """Weights ``w`` that minimise ``sum(e - goals * ln(e)) + w @ w / 2`` with ``e = exp(design @ w)``, by damped Newton steps."""

    def cost(w: np.ndarray) -> float:
        return float(np.exp(np.minimum(design @ w, 500)).sum() - goals @ (design @ w) + w @ w / 2)

    w = np.zeros(design.shape[1])
    for _ in range(200):
        expected = np.exp(design @ w)
        gradient = design.T @ (expected - goals) + w
        step = np.linalg.solve((design.T * expected) @ design + np.eye(len(w)), gradient)
        size = 1.0
        while size > 1e-9 and cost(w - size * step) > cost(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-13:
            break
    return w


def outcome_chances(home: float, away: float) -> tuple[float, float, float]:
    """Chances of a home win, a draw and an away win, if both sides' goals are independent and Poisson-distributed."""
    most = int(max(home, away) + 12 * np.sqrt(max(home, away)) + 40)  # more goals have no measurable chance
    logs = np.concatenate([[0], np.cumsum(np.log(np.arange(1, most + 1)))])
    first, second = (np.exp(np.arange(most + 1) * np.log(e) - e - logs) for e in (home, away))
    draw = float(first @ second)
    home_win = float(first[1:] @ np.cumsum(second)[:-1])
    return home_win, draw, float(second[1:] @ np.cumsum(first)[:-1])


def _season_forecast(results: pd.DataFrame) -> pd.DataFrame:
    teams = sorted({*results["homeTeam"], *results["awayTeam"]})
    place, n = {t: i for i, t in enumerate(teams)}, len(teams)

    def sides(home: np.ndarray, away: np.ndarray) -> np.ndarray:
        """Two rows per match, home side first: level, home advantage, attack, defence."""
        rows = np.zeros((2, len(home), 2 + 2 * n))
        match = np.arange(len(home))
        rows[:, :, 0] = 1
        rows[0, :, 1] = 1
        for side, (own, other) in enumerate(((home, away), (away, home))):
            rows[side, match, 2 + own] = 1
            rows[side, match, 2 + n + other] = -1
        return rows.reshape(-1, 2 + 2 * n)

    home, away = (results[c].map(place).to_numpy() for c in ("homeTeam", "awayTeam"))
    goals = np.concatenate([results["homeTeamGoals"], results["awayTeamGoals"]]).astype(float)
    weights = goal_rates(sides(home, away), goals)
    played = {*zip(home.tolist(), away.tolist())}
    open_matches = [(i, j) for i in range(n) for j in range(n) if i != j and (i, j) not in played]
    pairs = np.array(open_matches, int).reshape(-1, 2)
    expected = np.exp(sides(pairs[:, 0], pairs[:, 1]) @ weights).reshape(2, -1).T
    names = results[["competition", "season"]].iloc[0].tolist()
    rows = [(*names, teams[i], teams[j], h, a, *outcome_chances(h, a)) for (i, j), (h, a) in zip(open_matches, expected.tolist())]
    return pd.DataFrame(rows, columns=[c.split()[0] for c in FORECAST.split(", ")])


def match_forecasts(results: DataFrame) -> DataFrame:
    """Expected goals and outcome chances of every match that a season still lacks.

    Each team has an attack and a defence.  A season's results are bounded by its teams (each
    hosts each other once), so every season is fitted in a task of its own.
    """
    return results.groupBy("competition", "season").applyInPandas(_season_forecast, FORECAST)


# --------------------------------------------------------------------------- power

TARGETS = ("power_tenants", "power_maintenance", "power_solar_panels")
#: Stands for a missing weather value, apart from all real ones, so that trees can tell it.
MISSING = -1_000.0


def known_ahead(measurements: DataFrame, zone: str) -> DataFrame:
    """``features`` from what is known before the time comes: the local calendar and a weather forecast."""
    local = local_wall_time(epoch_seconds_to_ntz("time"), zone)
    calendar = {
        "hour": F.hour(local) + F.minute(local) / 60, "weekday": F.weekday(local).cast("double"), "year_day": F.dayofyear(local).cast("double"),
    }
    weather = {f"{c}_known": F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(MISSING)) for c in WEATHER}
    names = [*calendar, *weather]
    return VectorAssembler(inputCols=names, outputCol="features").transform(measurements.withColumns(calendar | weather)).drop(*names)


def power_forecast(measurements: DataFrame, zone: str = "Europe/Helsinki", trees: int = 40, depth: int = 10) -> DataFrame:
    """Per target and held-out row: the ``actual`` and the ``predicted`` power in W.

    One forest per target learns from the other days.  Its rows hold nothing but time and
    weather.  Without a training row for a target, its predictions are NULL.
    """
    rows = known_ahead(measurements.select("time", *WEATHER, *TARGETS), zone).select("time", "features", *TARGETS)

    def forecast(target: str) -> DataFrame:
        known = rows.where(F.col(target).isNotNull())
        train, test = known.where(~day_holdout(known)), known.where(day_holdout(known))
        columns = F.lit(target).alias("target"), "time", F.col(target).alias("actual")
        if train.isEmpty():
            return test.select(*columns, F.lit(None).cast("double").alias("predicted"))
        forest = RandomForestRegressor(labelCol=target, numTrees=trees, maxDepth=depth, seed=3, predictionCol="predicted")
        return forest.fit(train).transform(test).select(*columns, "predicted")

    return reduce(DataFrame.unionByName, map(forecast, TARGETS))
