"""Player ratings from single events: finishing and the passing network."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.operators.football import distinct_events


def _tagged(tag: str) -> Column:
    return F.coalesce(F.array_contains("tags", tag), F.lit(False))


def placed_shots(events: DataFrame) -> DataFrame:
    """Shots with a known place: distance ``u`` from the goal line and ``v`` from its middle, and ``goal`` (0 or 1)."""
    place = F.col("startPosition")
    shots = events.where((F.col("event") == "Shot") & place["x"].isNotNull() & place["y"].isNotNull())
    return distinct_events(shots.select("eventId", "season", "eventPlayerId", "startPosition", "tags")).select(
        "season", "eventPlayerId",
        ((100 - place["x"]) / 100).alias("u"), (F.abs(place["y"] - 50) / 50).alias("v"), _tagged("Goal").cast("int").alias("goal"),
    )


def goal_probability(shots: DataFrame) -> Column:
    """The chance of a goal from ``u`` and ``v``: a logistic line fitted to all shots.

    It minimises the summed log loss plus half the squares of both slopes.  Spark's
    objective is a mean, so its penalty is divided by the number of shots.  Shots from the same place
    are fitted as one weighted row, which leaves a table the size of the pitch's grid.
    """
    places = shots.groupBy("u", "v", "goal").agg(F.count("*").cast("double").alias("shots"))
    total, goals = places.agg(F.sum("shots"), F.sum(F.col("shots") * F.col("goal"))).first()
    if not total or goals in (0, total):
        return F.lit(1.0 if goals else 0.0)
    line = LogisticRegression(
        labelCol="goal", weightCol="shots", regParam=1 / total, standardization=False, tol=1e-15, maxIter=1000
    ).fit(VectorAssembler(inputCols=["u", "v"], outputCol="features").transform(places))
    b, c = map(float, line.coefficients)
    return 1 / (1 + F.exp(-(line.intercept + b * F.col("u") + c * F.col("v"))))


def expected_goals(events: DataFrame) -> DataFrame:
    """Per season and player: shots, goals, and the goals expected from where the shots were taken."""
    shots = placed_shots(events)
    return shots.where("eventPlayerId IS NOT NULL").groupBy("season", F.col("eventPlayerId").alias("playerId")).agg(
        F.count("*").alias("shots"), F.sum("goal").cast("long").alias("goals"), F.sum(goal_probability(shots)).alias("expectedGoals")
    )


def passing_network(events: DataFrame) -> DataFrame:
    """Completed passes between every two players of a team over a season.

    The receiver is the player of the very next event of the same half, if that is
    another player of the same team.  A half bounds the rows that are put in order at once.
    """
    columns = ["eventId", "competition", "season", "matchId", "eventPeriod", "eventTime", "event", "eventTeam", "eventPlayerId", "tags"]
    order = Window.partitionBy("matchId", "eventPeriod").orderBy("eventTime", "eventId")
    followed = distinct_events(events.select(columns)).withColumns({
        "receiverId": F.lead("eventPlayerId").over(order), "nextTeam": F.lead("eventTeam").over(order)
    })
    received = followed.where(
        (F.col("event") == "Pass") & _tagged("Accurate")
        & (F.col("nextTeam") == F.col("eventTeam")) & (F.col("receiverId") != F.col("eventPlayerId"))
    )
    keys = ["competition", "season", F.col("eventTeam").alias("team"), F.col("eventPlayerId").alias("passerId"), "receiverId"]
    return received.groupBy(*keys).agg(F.count("*").alias("passes"))


#: Columns and rows of the grid that the pitch is cut into for expected threat.
GRID = 16, 12


def _cell(place: Column) -> Column:
    """The grid cell of a place; NULL if a coordinate is missing or off the pitch."""
    column, row = (F.least(F.lit(n - 1), F.floor(place[axis] * n / 100)).cast("int") for n, axis in zip(GRID, "xy"))
    inside = place["x"].between(0, 100) & place["y"].between(0, 100)
    return F.when(inside, column * GRID[1] + row)


def cell_threats(goals: np.ndarray, moves: np.ndarray, actions: np.ndarray) -> np.ndarray:
    """The chance that play from each cell ends in a goal: the smallest solution of ``threat = (goals + moves @ threat) / actions``.

    It is 0 in cells from which no goal can be reached.  The equations of the others have one solution.
    """
    reaches = goals > 0
    while (more := reaches | (moves[:, reaches].sum(1) > 0)).sum() > reaches.sum():
        reaches = more
    threat = np.zeros(len(goals))
    inner = np.ix_(reaches, reaches)
    threat[reaches] = np.linalg.solve(np.diag(actions[reaches]) - moves[inner], goals[reaches])
    return threat


def expected_threat(events: DataFrame) -> DataFrame:
    """Per season and player: completed passes, and how much they raised the chance of a goal.

    Only counts per pair of grid cells reach the driver, whatever the number of events.
    """
    used = distinct_events(
        events.where(F.col("event").isin("Pass", "Shot")).select("eventId", "season", "event", "eventPlayerId", "tags", "startPosition", "endPosition")
    ).withColumns({"start": _cell(F.col("startPosition")), "end": F.when(F.col("event") == "Pass", _cell(F.col("endPosition")))})
    used = used.where(F.col("start").isNotNull() & ((F.col("event") == "Shot") | F.col("end").isNotNull()))
    scored = F.count_if((F.col("event") == "Shot") & _tagged("Goal"))
    completed = (F.col("event") == "Pass") & _tagged("Accurate")
    counts = used.groupBy("start", "end").agg(F.count("*").alias("actions"), scored.alias("goals"), F.count_if(completed).alias("moves"))
    cells = GRID[0] * GRID[1]
    goals, moves, actions = np.zeros(cells), np.zeros((cells, cells)), np.zeros(cells)
    for r in counts.collect():
        actions[r["start"]] += r["actions"]
        goals[r["start"]] += r["goals"]
        if r["end"] is not None:
            moves[r["start"], r["end"]] = r["moves"]
    threat = F.array(*map(F.lit, cell_threats(goals, moves, actions).tolist()))
    passes = used.where(completed & F.col("eventPlayerId").isNotNull())
    return passes.groupBy("season", F.col("eventPlayerId").alias("playerId")).agg(
        F.count("*").alias("passes"), F.sum(F.get(threat, F.col("end")) - F.get(threat, F.col("start"))).alias("threatAdded")
    )
