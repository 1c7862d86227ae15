"""Football analyses: scores, league tables, passing, minutes played and plus-minus.

Inputs are the raw event table (``matchId``, teams, ``event``, ``eventPeriod``,
``eventTime`` in seconds from the start of the half, ``tags``) and the match
table with nested line-ups and substitutions.

The event table may repeat an event row (same ``eventId``, identical values).
Counting jobs remove copies with ``distinct_events`` *after* their own filter,
so only the few rows a job counts (goals, passes) are shuffled by ``eventId``;
idempotent measures (``max`` of a time, the set of matches) need no de-duplication
at all.  Because copies are identical, filtering before or after removing them
gives the same rows.

Minutes are on the match clock: the first half runs 0-45, the second from 45.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.strings import full_name, signed_int_text
from corvid.operators.ranking import ordinal_position, top_n_per_group

MATCH_KEYS = ["matchId", "competition", "season", "homeTeam", "awayTeam"]


# --------------------------------------------------------------------------- events


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``eventId``.

    Rows sharing an ``eventId`` are identical copies, so a whole-row ``distinct``
    keeps exactly one per event.  It plans as a hash aggregate keyed by the row
    (removing copies map-side first), where keeping the first row per ``eventId``
    would need a sort-based aggregate over string and array buffers.
    """
    return events.distinct()


def _contains(tag: str) -> Column:
    """Tag membership; NULL tags (or a miss in an array holding NULLs) count as false."""
    return F.coalesce(F.array_contains(F.col("tags"), tag), F.lit(False))


def is_goal() -> Column:
    """A scorer's goal or an own goal; the keeper's ``Save attempt`` twin is not a goal."""
    return (
        F.col("event").isNotNull()
        & (F.col("event") != "Save attempt")
        & (_contains("Goal") | _contains("Own goal"))
    )


def goal_events(events: DataFrame) -> DataFrame:
    """One row per goal event with ``isOwnGoal`` and the credited ``scoringTeam``.

    An own goal is credited to the other team of the match.
    """
    own = _contains("Own goal")
    opponent = F.when(F.col("eventTeam") == F.col("homeTeam"), F.col("awayTeam")).otherwise(F.col("homeTeam"))
    goals = events.filter(is_goal()).select(
        "eventId", "matchId", "competition", "season", "homeTeam", "awayTeam", "eventTeam",
        "eventPeriod", "eventTime",
        own.alias("isOwnGoal"),
        F.when(own, opponent).otherwise(F.col("eventTeam")).alias("scoringTeam"),
    )
    return distinct_events(goals)


def team_match_goals(goals: DataFrame) -> DataFrame:
    """Goals per (match, scoring team); teams without a goal have no row."""
    return goals.groupBy("matchId", "scoringTeam").agg(F.count(F.lit(1)).alias("goals"))


def match_results(events: DataFrame) -> DataFrame:
    """Final score of every match that has events, 0-0 included.

    One pass over the events: each counts as its match and, for a goal, the goal's id
    and team.  Reducing these to distinct rows leaves one row per match and one per goal.
    """
    own = _contains("Own goal")
    opponent = F.when(F.col("eventTeam") == F.col("homeTeam"), F.col("awayTeam")).otherwise(F.col("homeTeam"))
    scored = events.select(
        *MATCH_KEYS,
        F.when(is_goal(), F.col("eventId")).alias("goalId"),
        F.when(is_goal(), F.when(own, opponent).otherwise(F.col("eventTeam"))).alias("scoringTeam"),
    ).distinct()
    return scored.groupBy(*MATCH_KEYS).agg(
        F.count_if(F.col("scoringTeam") == F.col("homeTeam")).alias("homeTeamGoals"),
        F.count_if(F.col("scoringTeam") == F.col("awayTeam")).alias("awayTeamGoals"),
    )


def team_match_stats(results: DataFrame) -> DataFrame:
    """Two lines per match, one per team: goals for and against, outcome and points
    (3 for a win, 1 for a draw)."""
    def side(team: str, scored: str, conceded: str) -> Column:
        return F.struct(
            F.col("matchId").alias("matchId"),
            F.col("competition").alias("competition"),
            F.col("season").alias("season"),
            F.col(team).alias("team"),
            F.col(scored).alias("goalsScored"),
            F.col(conceded).alias("goalsConceded"),
        )

    lines = results.select(
        F.inline(
            F.array(
                side("homeTeam", "homeTeamGoals", "awayTeamGoals"),
                side("awayTeam", "awayTeamGoals", "homeTeamGoals"),
            )
        )
    )
    gs, gc = F.col("goalsScored"), F.col("goalsConceded")
    return lines.select(
        "matchId", "competition", "season", "team", "goalsScored", "goalsConceded",
        (gs > gc).cast("int").alias("win"),
        (gs == gc).cast("int").alias("draw"),
        (gs < gc).cast("int").alias("loss"),
        F.when(gs > gc, 3).when(gs == gc, 1).otherwise(0).alias("points"),
    )


def team_season_stats(team_matches: DataFrame) -> DataFrame:
    """Season totals per (competition, season, team)."""
    return team_matches.groupBy("competition", "season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("win").cast("long").alias("wins"),
        F.sum("draw").cast("long").alias("draws"),
        F.sum("loss").cast("long").alias("losses"),
        F.sum("goalsScored").cast("long").alias("goalsScored"),
        F.sum("goalsConceded").cast("long").alias("goalsConceded"),
        F.sum("points").cast("long").alias("points"),
    )


def league_table(stats: DataFrame) -> DataFrame:
    """Standings per competition and season.

    Order: points, numeric goal difference, goals scored (all descending), then the
    team name.  ``Pos`` is the 1-based place; ``GD`` is the signed difference as text.
    """
    gd = F.col("goalsScored") - F.col("goalsConceded")
    ranked = ordinal_position(
        stats.withColumn("__gd", gd),
        ["competition", "season"],
        [F.desc("points"), F.desc("__gd"), F.desc("goalsScored"), F.asc("team")],
        name="__pos",
    )
    return ranked.select(
        "competition",
        "season",
        F.col("__pos").alias("Pos"),
        F.col("team").alias("Team"),
        F.col("games").alias("Pld"),
        F.col("wins").alias("W"),
        F.col("draws").alias("D"),
        F.col("losses").alias("L"),
        F.col("goalsScored").alias("GF"),
        F.col("goalsConceded").alias("GA"),
        signed_int_text("__gd").alias("GD"),
        F.col("points").alias("Pts"),
    )


# --------------------------------------------------------------------------- passing


def match_passes(events: DataFrame) -> DataFrame:
    """Passes and accurate passes per team and match (teams with at least one pass)."""
    passes = distinct_events(
        events.filter(F.col("event") == "Pass").select(
            "eventId", "matchId", "competition", "season", "eventTeam",
            _contains("Accurate").alias("accurate"),
        )
    )
    return passes.groupBy("matchId", "competition", "season", F.col("eventTeam").alias("team")).agg(
        F.count(F.lit(1)).alias("totalPasses"),
        F.count_if("accurate").alias("successfulPasses"),
    )


def pass_success_ratio(passes: DataFrame, season: str) -> DataFrame:
    """Mean over a team's matches of its pass success percentage, rounded to 2 places."""
    pct = F.lit(100.0) * F.col("successfulPasses") / F.col("totalPasses")
    return (
        passes.filter(F.col("season") == season)
        .groupBy("competition", "team")
        .agg(F.round(F.avg(pct), 2).alias("passSuccessRatio"))
    )


def worst_passing_teams(ratios: DataFrame) -> DataFrame:
    """The team with the lowest ratio in each competition; ties to the first name."""
    return top_n_per_group(
        ratios, ["competition"], [F.asc("passSuccessRatio"), F.asc("team")], 1
    ).select("competition", "team", "passSuccessRatio")


def best_teams(table: DataFrame, ratios: DataFrame, season: str, n: int = 2) -> DataFrame:
    """The ``n`` best teams of each league by points per game (``Avg``, 2 places);
    equal ``Avg`` goes to the better league position.  ``PassRatio`` is NULL for a
    team without passes."""
    season_table = table.filter(F.col("season") == season)
    r = ratios.select(
        F.col("competition").alias("__comp"), F.col("team").alias("__team"), F.col("passSuccessRatio").alias("PassRatio")
    )
    joined = season_table.join(
        r, (season_table["competition"] == r["__comp"]) & (season_table["Team"] == r["__team"]), "left"
    ).withColumn("Avg", F.round(F.col("Pts") / F.col("Pld"), 2))
    best = top_n_per_group(joined, ["competition"], [F.desc("Avg"), F.asc("Pos"), F.asc("Team")], n)
    return best.select(
        "Team", F.col("competition").alias("League"), "Pos", "Pld", "W", "D", "L", "GF", "GA", "GD", "Pts", "Avg", "PassRatio"
    )


# --------------------------------------------------------------------------- minutes played


def match_lengths(events: DataFrame, season: str) -> DataFrame:
    """45 + ceil(last second-half event time / 60) for each match of the season with a
    second-half event.  ``max`` ignores repeated rows, so no de-duplication is needed."""
    return (
        events.filter((F.col("season") == season) & (F.col("eventPeriod") == "2H"))
        .groupBy("matchId")
        .agg((F.lit(45) + F.ceil(F.max("eventTime") / 60)).cast("int").alias("matchLength"))
    )


#: Substitution slots per team sheet (``substitution1`` to ``substitution3``).
SUBSTITUTION_SLOTS = 3


def _team_sheets(matches: DataFrame, lengths: DataFrame) -> DataFrame:
    """One row per (match, team) with its line-up, its substitutions and the match length."""
    def sheet(side: str) -> Column:
        return F.struct(
            F.col(f"{side}.team").alias("team"),
            F.col(f"{side}.lineup").alias("lineup"),
            F.array(*[F.col(f"{side}.substitution{k}") for k in range(1, SUBSTITUTION_SLOTS + 1)]).alias("subs"),
        )

    played = matches.join(lengths, "matchId", "inner")
    return played.select("matchId", "matchLength", F.inline(F.array(sheet("homeTeamData"), sheet("awayTeamData"))))


def _earliest_exit(subs: Column, player: Column, not_before: Column | None = None) -> Column:
    """Minute of the earliest substitution in ``subs`` that takes ``player`` off.

    A sheet has three substitution slots, so this is a ``least`` over them (NULL
    slots and non-matching changes give NULL, which ``least`` skips).
    """
    minutes = []
    for slot in range(SUBSTITUTION_SLOTS):
        s = F.get(subs, slot)
        cond = s.isNotNull() & (s["playerOut"] == player)
        if not_before is not None:
            cond = cond & (s["minute"] >= not_before)
        minutes.append(F.when(cond, s["minute"]))
    return F.least(*minutes)


def _stint(player: Column, start: Column, end: Column, taken_off: Column, starter: bool) -> Column:
    return F.struct(
        player.alias("playerId"),
        start.cast("int").alias("onFieldStart"),
        end.cast("int").alias("onFieldEnd"),
        taken_off.alias("takenOff"),
        F.lit(starter).alias("starter"),
    )


def _sheet_stints(strict: bool) -> Column:
    """All stints of one team sheet as an array of structs, built in a single pass."""
    subs, length = F.col("subs"), F.col("matchLength")

    def starter(p: Column) -> Column:
        exit_minute = _earliest_exit(subs, p)
        return _stint(p, F.lit(0), F.coalesce(exit_minute, length), exit_minute.isNotNull(), True)

    def substitute(s: Column) -> Column:
        start = s["minute"]
        if strict:
            exit_minute = _earliest_exit(subs, s["playerIn"], not_before=start)
            end = F.greatest(F.coalesce(exit_minute, length), start)
            return _stint(s["playerIn"], start, end, exit_minute.isNotNull(), False)
        return _stint(s["playerIn"], start, length, F.lit(False), False)

    substitutes = F.transform(F.filter(subs, lambda s: s.isNotNull() & s["playerIn"].isNotNull()), substitute)
    starters = F.transform(F.col("lineup"), starter)
    return F.when(F.col("lineup").isNull(), substitutes).otherwise(F.concat(starters, substitutes))


def _all_stints(matches: DataFrame, lengths: DataFrame, strict: bool) -> DataFrame:
    sheets = _team_sheets(matches, lengths)
    return sheets.select("matchId", "team", F.inline(_sheet_stints(strict)))


def player_stints(matches: DataFrame, lengths: DataFrame, strict: bool = False) -> DataFrame:
    """On-field interval of every starter and substitute of the matches in ``lengths``.

    Default: a starter plays until the earliest substitution taking them off; a
    substitute plays from the change to the end of the match even if taken off
    again (and may get a negative length after the estimated end).
    ``strict``: a substitute also leaves when taken off, lengths are never
    negative, and ``takenOff`` tells whether the end came from a substitution.
    """
    stints = _all_stints(matches, lengths, strict)
    cols = ["matchId", "team", "playerId", "onFieldStart", "onFieldEnd"]
    return stints.select(*cols, "takenOff") if strict else stints.select(*cols)


def starting_player_minutes(matches: DataFrame, lengths: DataFrame) -> DataFrame:
    """Minutes of every starter: to the substitution taking them off, else the whole match."""
    return _all_stints(matches, lengths, strict=False).filter(F.col("starter")).select(
        "matchId", "team", "playerId", F.col("onFieldEnd").alias("minutes")
    )


def substitute_player_minutes(matches: DataFrame, lengths: DataFrame) -> DataFrame:
    """Minutes of every substitute counted to the end of the match."""
    return _all_stints(matches, lengths, strict=False).filter(~F.col("starter")).select(
        "matchId", "team", "playerId", (F.col("onFieldEnd") - F.col("onFieldStart")).alias("minutes")
    )


def player_season_minutes(stints: DataFrame) -> DataFrame:
    """Total minutes per player over all stints, across teams and leagues."""
    return stints.groupBy("playerId").agg(
        F.sum(F.col("onFieldEnd") - F.col("onFieldStart")).cast("long").alias("minutes")
    )


def most_minutes_by_role(minutes: DataFrame, players: DataFrame) -> DataFrame:
    """The player with the most minutes in each role; ties to the smaller ``playerId``."""
    joined = minutes.join(players, "playerId", "inner").select(
        "role", "playerId", full_name("firstName", "lastName").alias("player"), "birthArea", "minutes"
    )
    return top_n_per_group(joined, ["role"], [F.desc("minutes"), F.asc("playerId")], 1)


# --------------------------------------------------------------------------- plus-minus


def goal_timeline(goals: DataFrame, season: str) -> DataFrame:
    """Goals of the season on the match clock, flagging first-half stoppage-time goals."""
    second_half = F.col("eventPeriod") == "2H"
    minutes = F.col("eventTime") / 60 + F.when(second_half, F.lit(45.0)).otherwise(F.lit(0.0))
    return goals.filter(F.col("season") == season).select(
        "eventId", "matchId", "eventTeam", "scoringTeam",
        minutes.alias("eventTimeInMinutes"),
        ((F.col("eventPeriod") == "1H") & (F.col("eventTime") > 2700)).alias("isFirstPeriodExtraTimeGoal"),
        "isOwnGoal",
    )


def last_stoppage_goal(timeline: DataFrame) -> DataFrame:
    """Time of the last first-half stoppage-time goal of each match that had one."""
    return (
        timeline.filter(F.col("isFirstPeriodExtraTimeGoal"))
        .groupBy("matchId")
        .agg(F.max("eventTimeInMinutes").alias("lastExtraTimeGoal"))
    )


def _stint_goals(timeline: DataFrame, stints: DataFrame, strict: bool) -> DataFrame:
    """Pairs of (stint, goal) of the same match where the goal counts for the stint.

    An equi-join on ``matchId`` with the interval test as a residual condition; a
    match has a bounded number of stints and goals, so no key can blow up.
    """
    stoppage_time = F.when(F.col("isFirstPeriodExtraTimeGoal"), F.col("eventTimeInMinutes"))
    g = timeline.select(
        F.col("matchId").alias("gMatchId"), "scoringTeam", "eventTimeInMinutes", "isFirstPeriodExtraTimeGoal",
        F.max(stoppage_time).over(Window.partitionBy("matchId")).alias("lastExtraTimeGoal"),
    )
    start, end = stints["onFieldStart"], stints["onFieldEnd"]
    t = g["eventTimeInMinutes"]
    flagged = g["isFirstPeriodExtraTimeGoal"]
    if strict:
        t = F.when(flagged, F.lit(45.0)).otherwise(t)
        counts = ((start <= t) & (t < end)) | (~stints["takenOff"] & (start <= t))
    else:
        counts = ((start <= t) & (t <= end)) | (flagged & (end >= 45) & (end <= g["lastExtraTimeGoal"]))
    return stints.join(g, (stints["matchId"] == g["gMatchId"]) & counts, "inner")


def plus_minus(timeline: DataFrame, stints: DataFrame, strict: bool = False) -> DataFrame:
    """+1 per goal for and -1 per goal against while on the field, summed per player.

    Players who saw no counted goal have no row.  Default boundaries: a goal on a
    change minute counts for both players, and a first-half stoppage goal counts
    for anyone whose stint ends between minute 45 and that match's last such goal.
    ``strict``: changes happen at the start of their minute and stoppage goals are
    placed at minute 45.
    """
    pairs = _stint_goals(timeline, stints, strict)
    sign = F.when(F.col("scoringTeam") == F.col("team"), 1).otherwise(-1)
    return pairs.groupBy("playerId").agg(F.sum(sign).cast("long").alias("plusMinus"))


def top_plus_minus(totals: DataFrame, players: DataFrame, above: int) -> DataFrame:
    """Players with plus-minus strictly above ``above``, best first, then by name."""
    joined = totals.join(players, "playerId", "inner").filter(F.col("plusMinus") > above)
    return joined.select(
        "playerId", full_name("firstName", "lastName").alias("player"), "birthArea", "role", "plusMinus"
    ).orderBy(F.desc("plusMinus"), F.asc("player"), F.asc("playerId"))


def player_season_report(stints: DataFrame, totals: DataFrame, players: DataFrame) -> DataFrame:
    """One line per player who played: role, name, matches, minutes and plus-minus (0 if none)."""
    played = stints.groupBy("playerId").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col("onFieldEnd") - F.col("onFieldStart")).cast("long").alias("minutes"),
    )
    people = players.select("playerId", "role", full_name("firstName", "lastName").alias("player"))
    return (
        played.join(people, "playerId", "left")
        .join(totals, "playerId", "left")
        .select(
            "playerId", "player", "role", "matches", "minutes",
            F.coalesce(F.col("plusMinus"), F.lit(0).cast("long")).alias("plusMinus"),
        )
    )
