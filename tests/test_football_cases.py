"""A hand-worked match for the minute and plus-minus boundary rules, in both modes,
and invariance of football results to repeated rows and partitioning."""

from __future__ import annotations

from corvid.operators import football as fb

EVENTS_DDL = (
    "eventId long, competition string, season string, matchId long, homeTeam string, awayTeam string, "
    "event string, eventTeam string, eventPlayerId long, eventPeriod string, eventTime double, tags array<string>"
)
SUB = "struct<playerIn:bigint,playerOut:bigint,minute:int>"
TEAM = f"struct<team:string,coachId:bigint,lineup:array<bigint>,bench:array<bigint>,substitution1:{SUB},substitution2:{SUB},substitution3:{SUB}>"
MATCHES_DDL = f"matchId long, homeTeamData {TEAM}, awayTeamData {TEAM}"
SEASON = "2017-2018"


def _events(spark):
    rows = [
        (1, "1H", 600.0, "H", "Shot", ["Goal"]),
        (2, "1H", 601.0, "V", "Save attempt", ["Goal"]),
        (3, "1H", 2790.0, "H", "Shot", ["Goal"]),
        (4, "2H", 900.0, "V", "Shot", ["Goal"]),
        (5, "2H", 2400.0, "V", "Pass", ["Own goal"]),
        (6, "2H", 2845.0, "H", "Pass", ["Accurate"]),
    ]
    full = [(i, "Cup", SEASON, 7, "H", "V", ev, team, None, per, t, tags) for i, per, t, team, ev, tags in rows]
    return spark.createDataFrame(full, EVENTS_DDL)


def _matches(spark):
    home = ("H", 1, [1, 2], [12, 13], (12, 2, 46), (13, 12, 80), None)
    away = ("V", 2, [21, 22], [32, 33], (32, 21, 45), (33, 22, 60), None)
    return spark.createDataFrame([(7, home, away)], MATCHES_DDL)


def _by_player(df, col):
    return {r.playerId: r[col] for r in df.collect()}


def test_score_and_length(spark):
    events = _events(spark)
    result = fb.match_results(events).first()
    assert (result.homeTeamGoals, result.awayTeamGoals) == (3, 1)
    assert fb.match_lengths(events, SEASON).first().matchLength == 93


def test_minutes_and_plus_minus_by_the_code_rule(spark):
    events, matches = _events(spark), _matches(spark)
    lengths = fb.match_lengths(events, SEASON)
    stints = fb.player_stints(matches, lengths)
    minutes = _by_player(fb.player_season_minutes(stints), "minutes")
    assert minutes == {1: 93, 2: 46, 12: 47, 13: 13, 21: 45, 22: 60, 32: 48, 33: 33}
    timeline = fb.goal_timeline(fb.goal_events(events), SEASON)
    pm = _by_player(fb.plus_minus(timeline, stints), "plusMinus")
    assert pm == {1: 2, 2: 2, 12: 1, 13: 1, 21: -2, 22: -1, 32: -1, 33: 0}


def test_minutes_and_plus_minus_by_the_strict_rule(spark):
    events, matches = _events(spark), _matches(spark)
    lengths = fb.match_lengths(events, SEASON)
    stints = fb.player_stints(matches, lengths, strict=True)
    minutes = _by_player(fb.player_season_minutes(stints), "minutes")
    assert minutes == {1: 93, 2: 46, 12: 34, 13: 13, 21: 45, 22: 60, 32: 48, 33: 33}
    taken_off = _by_player(stints, "takenOff")
    assert taken_off == {1: False, 2: True, 12: True, 13: False, 21: True, 22: True, 32: False, 33: False}
    timeline = fb.goal_timeline(fb.goal_events(events), SEASON)
    pm = _by_player(fb.plus_minus(timeline, stints, strict=True), "plusMinus")
    assert pm == {1: 2, 2: 2, 12: -1, 13: 1, 21: -1, 22: -2, 32: -1, 33: 0}


def test_strict_floor_and_late_substitution(spark):
    # A change after the estimated end: the code rule gives negative minutes, the strict rule zero.
    events = _events(spark)
    home = ("H", 1, [1], [12], (12, 1, 95), None, None)
    away = ("V", 2, [21], [], None, None, None)
    matches = spark.createDataFrame([(7, home, away)], MATCHES_DDL)
    lengths = fb.match_lengths(events, SEASON)
    loose = {r.playerId: (r.onFieldStart, r.onFieldEnd) for r in fb.player_stints(matches, lengths).collect()}
    strict = {r.playerId: (r.onFieldStart, r.onFieldEnd) for r in fb.player_stints(matches, lengths, True).collect()}
    assert loose[12] == (95, 93) and strict[12] == (95, 95)
    assert loose[1] == (0, 95) and strict[1] == (0, 95)
    subs = {r.playerId: r.minutes for r in fb.substitute_player_minutes(matches, lengths).collect()}
    assert subs == {12: -2}


def test_repeated_rows_and_partitioning_do_not_change_results(spark):
    events = _events(spark)
    doubled = events.unionByName(events).repartition(8)
    single = events.coalesce(1)
    want = sorted(fb.team_season_stats(fb.team_match_stats(fb.match_results(single))).collect())
    got = sorted(fb.team_season_stats(fb.team_match_stats(fb.match_results(doubled))).collect())
    assert got == want
    passes = {r.team: (r.totalPasses, r.successfulPasses) for r in fb.match_passes(doubled).collect()}
    assert passes == {"H": (1, 1), "V": (1, 0)}


def test_league_order_breaks_ties_by_goal_difference_then_goals(spark):
    stats = spark.createDataFrame(
        [
            ("L", SEASON, "B", 2, 1, 0, 1, 3, 3, 3),
            ("L", SEASON, "A", 2, 1, 0, 1, 3, 3, 3),
            ("L", SEASON, "C", 2, 1, 0, 1, 5, 4, 3),
            ("L", SEASON, "D", 2, 0, 2, 0, 0, 0, 2),
        ],
        "competition string, season string, team string, games long, wins long, draws long, losses long, "
        "goalsScored long, goalsConceded long, points long",
    )
    table = fb.league_table(stats).orderBy("Pos").collect()
    assert [(r.Pos, r.Team, r.GD) for r in table] == [(1, "C", "+1"), (2, "A", "+0"), (3, "B", "+0"), (4, "D", "+0")]
    assert table[0]["Pos"] == 1 and isinstance(table[0]["Pos"], int)
    assert fb.league_table(stats).schema["Pos"].dataType.simpleString() == "int"
