"""Football jobs against their SQL statements, plus laws of league tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corvid.plans import football as jobs
from tests.compare import assert_same

CASES = [
    ("football_events_ingest", jobs.FOOTBALL_EVENTS_INGEST_SQL),
    ("goal_events", jobs.GOAL_EVENTS_SQL),
    ("team_match_goals", jobs.TEAM_MATCH_GOALS_SQL),
    ("match_results", jobs.MATCH_RESULTS_SQL),
    ("team_match_stats", jobs.TEAM_MATCH_STATS_SQL),
    ("team_season_stats", jobs.TEAM_SEASON_STATS_SQL),
    ("league_table", jobs.LEAGUE_TABLE_SQL),
    ("match_passes", jobs.MATCH_PASSES_SQL),
    ("pass_success_ratio", jobs.PASS_SUCCESS_RATIO_SQL),
    ("worst_passing_teams", jobs.WORST_PASSING_TEAMS_SQL),
    ("best_teams_points_per_game", jobs.BEST_TEAMS_POINTS_PER_GAME_SQL),
    ("match_lengths", jobs.MATCH_LENGTHS_SQL),
    ("starting_player_minutes", jobs.STARTING_PLAYER_MINUTES_SQL),
    ("substitute_player_minutes", jobs.SUBSTITUTE_PLAYER_MINUTES_SQL),
    ("player_stints", jobs.PLAYER_STINTS_SQL),
    ("player_stints_strict", jobs.PLAYER_STINTS_STRICT_SQL),
    ("player_season_minutes", jobs.PLAYER_SEASON_MINUTES_SQL),
    ("most_minutes_by_role", jobs.MOST_MINUTES_BY_ROLE_SQL),
    ("goal_timeline", jobs.GOAL_TIMELINE_SQL),
    ("last_stoppage_goal", jobs.LAST_STOPPAGE_GOAL_SQL),
    ("player_plus_minus", jobs.PLAYER_PLUS_MINUS_SQL),
    ("player_plus_minus_strict", jobs.PLAYER_PLUS_MINUS_STRICT_SQL),
    ("top_plus_minus_players", jobs.TOP_PLUS_MINUS_PLAYERS_SQL),
    ("player_season_report", jobs.PLAYER_SEASON_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, sql)


def test_league_laws(spark, sf001):
    stats = jobs.team_season_stats(spark, sf001)
    bad = stats.filter(F.col("games") != F.col("wins") + F.col("draws") + F.col("losses")).count()
    assert bad == 0
    per_league = stats.groupBy("competition", "season").agg(
        F.sum("wins").alias("w"), F.sum("losses").alias("l"),
        F.sum("goalsScored").alias("gf"), F.sum("goalsConceded").alias("ga"),
    )
    assert per_league.filter((F.col("w") != F.col("l")) | (F.col("gf") != F.col("ga"))).count() == 0
