"""Football jobs over a folder holding ``match_events``, ``matches`` and ``players``.

Each job is ``job(spark, data_dir) -> DataFrame``.  The ``*_SQL`` constants
state the same results in DuckDB SQL over views named after the tables; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid import schemas
from corvid.operators import football as fb
from corvid.operators import forecasts, players
from corvid.plans.sqlutil import rounded
from corvid.session import table_path
from corvid.sources.readers import parquet_declared, read_table

SEASON = "2017-2018"
BEST_TEAMS_N = 2
PLUS_MINUS_ABOVE = 1


def events_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match events under the declared twelve-column schema, copies not yet removed."""
    return parquet_declared(spark, table_path(data_dir, "match_events"), schemas.MATCH_EVENTS)


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matches", ["matchId", "homeTeamData", "awayTeamData"])


def _players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "players", ["playerId", "firstName", "lastName", "birthArea", "role"])


def football_events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event once, read under the declared schema."""
    return fb.distinct_events(events_raw(spark, data_dir))


def goal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.goal_events(events_raw(spark, data_dir))


def team_match_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.team_match_goals(goal_events(spark, data_dir))


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.match_results(events_raw(spark, data_dir))


def team_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.team_match_stats(match_results(spark, data_dir))


def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.team_season_stats(team_match_stats(spark, data_dir))


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings of every competition and season, end to end from raw events."""
    return fb.league_table(team_season_stats(spark, data_dir))


def match_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.match_passes(events_raw(spark, data_dir))


def pass_success_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.pass_success_ratio(match_passes(spark, data_dir), SEASON)


def worst_passing_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.worst_passing_teams(pass_success_ratio(spark, data_dir))


def best_teams_points_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.best_teams(league_table(spark, data_dir), pass_success_ratio(spark, data_dir), SEASON, BEST_TEAMS_N)


def match_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.match_lengths(events_raw(spark, data_dir), SEASON)


def starting_player_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.starting_player_minutes(_matches(spark, data_dir), match_lengths(spark, data_dir))


def substitute_player_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.substitute_player_minutes(_matches(spark, data_dir), match_lengths(spark, data_dir))


def player_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.player_stints(_matches(spark, data_dir), match_lengths(spark, data_dir))


def player_stints_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.player_stints(_matches(spark, data_dir), match_lengths(spark, data_dir), strict=True)


def player_season_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.player_season_minutes(player_stints(spark, data_dir))


def most_minutes_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.most_minutes_by_role(player_season_minutes(spark, data_dir), _players(spark, data_dir))


def goal_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.goal_timeline(goal_events(spark, data_dir), SEASON)


def last_stoppage_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.last_stoppage_goal(goal_timeline(spark, data_dir))


def player_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.plus_minus(goal_timeline(spark, data_dir), player_stints(spark, data_dir))


def player_plus_minus_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.plus_minus(goal_timeline(spark, data_dir), player_stints_strict(spark, data_dir), strict=True)


def top_plus_minus_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.top_plus_minus(player_plus_minus(spark, data_dir), _players(spark, data_dir), PLUS_MINUS_ABOVE)


def player_season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.player_season_report(
        player_stints(spark, data_dir), player_plus_minus(spark, data_dir), _players(spark, data_dir)
    )


# --------------------------------------------------------------------------- DuckDB SQL


_round = rounded


_EVENTS = """ev AS (
  SELECT DISTINCT eventId, competition, season, matchId, homeTeam, awayTeam, event, eventTeam,
         eventPlayerId, eventPeriod, eventTime, tags
  FROM match_events
)"""

_GOALS = """goals AS (
  SELECT eventId, matchId, competition, season, homeTeam, awayTeam, eventTeam, eventPeriod, eventTime,
         coalesce(list_contains(tags, 'Own goal'), false) AS isOwnGoal,
         CASE WHEN coalesce(list_contains(tags, 'Own goal'), false)
              THEN CASE WHEN eventTeam = homeTeam THEN awayTeam ELSE homeTeam END
              ELSE eventTeam END AS scoringTeam
  FROM ev
  WHERE event IS NOT NULL AND event <> 'Save attempt'
    AND (coalesce(list_contains(tags, 'Goal'), false) OR coalesce(list_contains(tags, 'Own goal'), false))
)"""

_RESULTS = """results AS (
  SELECT m.matchId, m.competition, m.season, m.homeTeam, m.awayTeam,
         CAST(count(g.eventId) FILTER (WHERE g.scoringTeam = m.homeTeam) AS BIGINT) AS homeTeamGoals,
         CAST(count(g.eventId) FILTER (WHERE g.scoringTeam = m.awayTeam) AS BIGINT) AS awayTeamGoals
  FROM (SELECT DISTINCT matchId, competition, season, homeTeam, awayTeam FROM ev) m
  LEFT JOIN goals g ON g.matchId = m.matchId
  GROUP BY m.matchId, m.competition, m.season, m.homeTeam, m.awayTeam
)"""

_TEAM_MATCHES = """tm AS (
  SELECT matchId, competition, season, homeTeam AS team, homeTeamGoals AS goalsScored, awayTeamGoals AS goalsConceded FROM results
  UNION ALL
  SELECT matchId, competition, season, awayTeam, awayTeamGoals, homeTeamGoals FROM results
),
tms AS (
  SELECT matchId, competition, season, team, goalsScored, goalsConceded,
         CAST(goalsScored > goalsConceded AS INTEGER) AS win,
         CAST(goalsScored = goalsConceded AS INTEGER) AS draw,
         CAST(goalsScored < goalsConceded AS INTEGER) AS loss,
         CAST(CASE WHEN goalsScored > goalsConceded THEN 3 WHEN goalsScored = goalsConceded THEN 1 ELSE 0 END AS INTEGER) AS points
  FROM tm
)"""

_SEASON_STATS = """tss AS (
  SELECT competition, season, team, CAST(count(*) AS BIGINT) AS games,
         CAST(sum(win) AS BIGINT) AS wins, CAST(sum(draw) AS BIGINT) AS draws, CAST(sum(loss) AS BIGINT) AS losses,
         CAST(sum(goalsScored) AS BIGINT) AS goalsScored, CAST(sum(goalsConceded) AS BIGINT) AS goalsConceded,
         CAST(sum(points) AS BIGINT) AS points
  FROM tms GROUP BY competition, season, team
)"""

_LEAGUE = """lt AS (
  SELECT competition, season,
         CAST(row_number() OVER (PARTITION BY competition, season
              ORDER BY points DESC, goalsScored - goalsConceded DESC, goalsScored DESC, team ASC) AS INTEGER) AS Pos,
         team AS Team, games AS Pld, wins AS W, draws AS D, losses AS L, goalsScored AS GF, goalsConceded AS GA,
         CASE WHEN goalsScored >= goalsConceded THEN '+' ELSE '' END || CAST(goalsScored - goalsConceded AS VARCHAR) AS GD,
         points AS Pts
  FROM tss
)"""

_PASSES = f"""mp AS (
  SELECT matchId, competition, season, eventTeam AS team, CAST(count(*) AS BIGINT) AS totalPasses,
         CAST(count(*) FILTER (WHERE coalesce(list_contains(tags, 'Accurate'), false)) AS BIGINT) AS successfulPasses
  FROM ev WHERE event = 'Pass' GROUP BY matchId, competition, season, eventTeam
),
psr AS (
  SELECT competition, team,
         {_round("avg(100.0::DOUBLE * successfulPasses / totalPasses)", 2)} AS passSuccessRatio
  FROM mp WHERE season = '{SEASON}' GROUP BY competition, team
)"""

_LENGTHS = f"""ml AS (
  SELECT matchId, CAST(45 + ceil(max(eventTime) / 60) AS INTEGER) AS matchLength
  FROM match_events WHERE season = '{SEASON}' AND eventPeriod = '2H' GROUP BY matchId
)"""

_SHEETS = """sheets AS (
  SELECT m.matchId, ml.matchLength, m.homeTeamData AS d FROM matches m JOIN ml ON ml.matchId = m.matchId
  UNION ALL
  SELECT m.matchId, ml.matchLength, m.awayTeamData AS d FROM matches m JOIN ml ON ml.matchId = m.matchId
),
subs AS (
  SELECT matchId, matchLength, team, sub.playerIn AS playerIn, sub.playerOut AS playerOut, sub.minute AS minute
  FROM (SELECT matchId, matchLength, d.team AS team,
               unnest([d.substitution1, d.substitution2, d.substitution3]) AS sub FROM sheets)
  WHERE sub IS NOT NULL
),
starters AS (
  SELECT matchId, matchLength, d.team AS team, unnest(d.lineup) AS playerId FROM sheets
),
starter_stints AS (
  SELECT s.matchId, s.team, s.playerId, 0 AS onFieldStart,
         CAST(coalesce(min(x.minute), s.matchLength) AS INTEGER) AS onFieldEnd,
         min(x.minute) IS NOT NULL AS takenOff
  FROM starters s
  LEFT JOIN subs x ON x.matchId = s.matchId AND x.team = s.team AND x.playerOut = s.playerId
  GROUP BY s.matchId, s.team, s.playerId, s.matchLength
),
sub_stints AS (
  SELECT matchId, team, playerIn AS playerId, minute AS onFieldStart, matchLength AS onFieldEnd, false AS takenOff
  FROM subs WHERE playerIn IS NOT NULL
),
strict_sub_stints AS (
  SELECT a.matchId, a.team, a.playerIn AS playerId, a.minute AS onFieldStart,
         CAST(greatest(coalesce(min(b.minute), a.matchLength), a.minute) AS INTEGER) AS onFieldEnd,
         min(b.minute) IS NOT NULL AS takenOff
  FROM subs a
  LEFT JOIN subs b ON b.matchId = a.matchId AND b.team = a.team AND b.playerOut = a.playerIn AND b.minute >= a.minute
  WHERE a.playerIn IS NOT NULL
  GROUP BY a.matchId, a.team, a.playerIn, a.minute, a.matchLength
),
stints AS (SELECT * FROM starter_stints UNION ALL SELECT * FROM sub_stints),
strict_stints AS (SELECT * FROM starter_stints UNION ALL SELECT * FROM strict_sub_stints)"""

_TIMELINE = f"""tl AS (
  SELECT eventId, matchId, eventTeam, scoringTeam,
         eventTime / 60 + CASE WHEN eventPeriod = '2H' THEN 45 ELSE 0 END AS eventTimeInMinutes,
         (eventPeriod = '1H' AND eventTime > 2700) AS isFirstPeriodExtraTimeGoal,
         isOwnGoal
  FROM goals WHERE season = '{SEASON}'
),
lsg AS (
  SELECT matchId, max(eventTimeInMinutes) AS lastExtraTimeGoal FROM tl WHERE isFirstPeriodExtraTimeGoal GROUP BY matchId
)"""

_PLUS_MINUS = """pm AS (
  SELECT s.playerId, CAST(sum(CASE WHEN g.scoringTeam = s.team THEN 1 ELSE -1 END) AS BIGINT) AS plusMinus
  FROM stints s JOIN tl g ON g.matchId = s.matchId LEFT JOIN lsg l ON l.matchId = g.matchId
  WHERE (g.eventTimeInMinutes >= s.onFieldStart AND g.eventTimeInMinutes <= s.onFieldEnd)
     OR (g.isFirstPeriodExtraTimeGoal AND s.onFieldEnd >= 45 AND s.onFieldEnd <= l.lastExtraTimeGoal)
  GROUP BY s.playerId
)"""

_PLUS_MINUS_STRICT = """pms AS (
  SELECT s.playerId, CAST(sum(CASE WHEN g.scoringTeam = s.team THEN 1 ELSE -1 END) AS BIGINT) AS plusMinus
  FROM strict_stints s
  JOIN (SELECT matchId, scoringTeam,
               CASE WHEN isFirstPeriodExtraTimeGoal THEN 45.0 ELSE eventTimeInMinutes END AS t FROM tl) g
    ON g.matchId = s.matchId
  WHERE (s.onFieldStart <= g.t AND g.t < s.onFieldEnd) OR (NOT s.takenOff AND s.onFieldStart <= g.t)
  GROUP BY s.playerId
)"""

_SEASON_MINUTES = """psm AS (
  SELECT playerId, CAST(sum(onFieldEnd - onFieldStart) AS BIGINT) AS minutes FROM stints GROUP BY playerId
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


FOOTBALL_EVENTS_INGEST_SQL = _with(_EVENTS) + "SELECT * FROM ev"

GOAL_EVENTS_SQL = _with(_EVENTS, _GOALS) + "SELECT * FROM goals"

TEAM_MATCH_GOALS_SQL = _with(_EVENTS, _GOALS) + (
    "SELECT matchId, scoringTeam, CAST(count(*) AS BIGINT) AS goals FROM goals GROUP BY matchId, scoringTeam"
)

MATCH_RESULTS_SQL = _with(_EVENTS, _GOALS, _RESULTS) + "SELECT * FROM results"

TEAM_MATCH_STATS_SQL = _with(_EVENTS, _GOALS, _RESULTS, _TEAM_MATCHES) + "SELECT * FROM tms"

TEAM_SEASON_STATS_SQL = _with(_EVENTS, _GOALS, _RESULTS, _TEAM_MATCHES, _SEASON_STATS) + "SELECT * FROM tss"

LEAGUE_TABLE_SQL = _with(_EVENTS, _GOALS, _RESULTS, _TEAM_MATCHES, _SEASON_STATS, _LEAGUE) + "SELECT * FROM lt"

MATCH_PASSES_SQL = _with(_EVENTS, _PASSES) + "SELECT * FROM mp"

PASS_SUCCESS_RATIO_SQL = _with(_EVENTS, _PASSES) + "SELECT * FROM psr"

WORST_PASSING_TEAMS_SQL = _with(_EVENTS, _PASSES) + """SELECT competition, team, passSuccessRatio FROM (
  SELECT *, row_number() OVER (PARTITION BY competition ORDER BY passSuccessRatio, team) AS rn FROM psr
) WHERE rn = 1"""

BEST_TEAMS_POINTS_PER_GAME_SQL = _with(
    _EVENTS, _GOALS, _RESULTS, _TEAM_MATCHES, _SEASON_STATS, _LEAGUE, _PASSES
) + f"""SELECT Team, League, Pos, Pld, W, D, L, GF, GA, GD, Pts, Avg, PassRatio FROM (
  SELECT lt.Team, lt.competition AS League, lt.Pos, lt.Pld, lt.W, lt.D, lt.L, lt.GF, lt.GA, lt.GD, lt.Pts,
         {_round("lt.Pts / lt.Pld", 2)} AS Avg, psr.passSuccessRatio AS PassRatio,
         row_number() OVER (PARTITION BY lt.competition
                            ORDER BY {_round("lt.Pts / lt.Pld", 2)} DESC, lt.Pos ASC, lt.Team ASC) AS rn
  FROM lt LEFT JOIN psr ON psr.competition = lt.competition AND psr.team = lt.Team
  WHERE lt.season = '{SEASON}'
) WHERE rn <= {BEST_TEAMS_N}"""

MATCH_LENGTHS_SQL = _with(_LENGTHS) + "SELECT * FROM ml"

STARTING_PLAYER_MINUTES_SQL = _with(_LENGTHS, _SHEETS) + (
    "SELECT matchId, team, playerId, onFieldEnd AS minutes FROM starter_stints"
)

SUBSTITUTE_PLAYER_MINUTES_SQL = _with(_LENGTHS, _SHEETS) + (
    "SELECT matchId, team, playerId, CAST(onFieldEnd - onFieldStart AS INTEGER) AS minutes FROM sub_stints"
)

PLAYER_STINTS_SQL = _with(_LENGTHS, _SHEETS) + (
    "SELECT matchId, team, playerId, onFieldStart, onFieldEnd FROM stints"
)

PLAYER_STINTS_STRICT_SQL = _with(_LENGTHS, _SHEETS) + (
    "SELECT matchId, team, playerId, onFieldStart, onFieldEnd, takenOff FROM strict_stints"
)

PLAYER_SEASON_MINUTES_SQL = _with(_LENGTHS, _SHEETS, _SEASON_MINUTES) + "SELECT * FROM psm"

MOST_MINUTES_BY_ROLE_SQL = _with(_LENGTHS, _SHEETS, _SEASON_MINUTES) + """SELECT role, playerId, player, birthArea, minutes FROM (
  SELECT p.role, m.playerId, p.firstName || ' ' || p.lastName AS player, p.birthArea, m.minutes,
         row_number() OVER (PARTITION BY p.role ORDER BY m.minutes DESC, m.playerId ASC) AS rn
  FROM psm m JOIN players p ON p.playerId = m.playerId
) WHERE rn = 1"""

GOAL_TIMELINE_SQL = _with(_EVENTS, _GOALS, _TIMELINE) + "SELECT * FROM tl"

LAST_STOPPAGE_GOAL_SQL = _with(_EVENTS, _GOALS, _TIMELINE) + "SELECT * FROM lsg"

PLAYER_PLUS_MINUS_SQL = _with(_EVENTS, _GOALS, _TIMELINE, _LENGTHS, _SHEETS, _PLUS_MINUS) + "SELECT * FROM pm"

PLAYER_PLUS_MINUS_STRICT_SQL = _with(
    _EVENTS, _GOALS, _TIMELINE, _LENGTHS, _SHEETS, _PLUS_MINUS_STRICT
) + "SELECT * FROM pms"

TOP_PLUS_MINUS_PLAYERS_SQL = _with(_EVENTS, _GOALS, _TIMELINE, _LENGTHS, _SHEETS, _PLUS_MINUS) + f"""SELECT pm.playerId,
       p.firstName || ' ' || p.lastName AS player, p.birthArea, p.role, pm.plusMinus
FROM pm JOIN players p ON p.playerId = pm.playerId
WHERE pm.plusMinus > {PLUS_MINUS_ABOVE}
ORDER BY pm.plusMinus DESC, player ASC NULLS FIRST, pm.playerId"""

PLAYER_SEASON_REPORT_SQL = _with(_EVENTS, _GOALS, _TIMELINE, _LENGTHS, _SHEETS, _PLUS_MINUS) + """SELECT s.playerId,
       p.firstName || ' ' || p.lastName AS player, p.role,
       CAST(count(*) AS BIGINT) AS matches,
       CAST(sum(s.onFieldEnd - s.onFieldStart) AS BIGINT) AS minutes,
       CAST(coalesce(any_value(pm.plusMinus), 0) AS BIGINT) AS plusMinus
FROM stints s
LEFT JOIN players p ON p.playerId = s.playerId
LEFT JOIN pm ON pm.playerId = s.playerId
GROUP BY s.playerId, p.firstName, p.lastName, p.role"""


def player_expected_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finishing of every player: goals against the goals expected from where the shots were taken."""
    return players.expected_goals(read_table(spark, data_dir, "match_events"))


def passing_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who passes to whom: completed passes between two players of a team over a season."""
    return players.passing_network(read_table(spark, data_dir, "match_events"))


def player_expected_threat(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each player's passes raise the chance of a goal."""
    return players.expected_threat(read_table(spark, data_dir, "match_events"))


def match_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matches that each season still lacks, forecast from its results so far."""
    return forecasts.match_forecasts(match_results(spark, data_dir))


PASSING_NETWORK_SQL = f"""WITH {_EVENTS}, followed AS (
  SELECT *, lead(eventPlayerId) OVER half AS receiverId, lead(eventTeam) OVER half AS nextTeam FROM ev
  WINDOW half AS (PARTITION BY matchId, eventPeriod ORDER BY eventTime, eventId)
)
SELECT competition, season, eventTeam AS team, eventPlayerId AS passerId, receiverId, CAST(count(*) AS BIGINT) AS passes
FROM followed
WHERE event = 'Pass' AND coalesce(list_contains(tags, 'Accurate'), false) AND nextTeam = eventTeam AND receiverId <> eventPlayerId
GROUP BY ALL"""
