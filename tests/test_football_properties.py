"""Goal crediting, match results, stints and plus-minus (both boundary modes) against
brute-force Python versions, on random events, team sheets and goals."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from corvid.operators import football as fb

SUB = "struct<playerIn:bigint,playerOut:bigint,minute:int>"
TEAM = f"struct<team:string,lineup:array<bigint>,substitution1:{SUB},substitution2:{SUB},substitution3:{SUB}>"
MATCHES_DDL = f"matchId long, homeTeamData {TEAM}, awayTeamData {TEAM}"
GOALS_DDL = (
    "eventId long, matchId long, season string, eventTeam string, scoringTeam string, "
    "eventPeriod string, eventTime double, isOwnGoal boolean"
)
SEASON = "2017-2018"
# The same player ids play in every match, so season sums add up across matches.
LINEUP = {"home": [1, 2, 3], "away": [11, 12, 13]}
BENCH = {"home": [4, 5, 6], "away": [14, 15, 16]}


@st.composite
def team_sheet(draw, side: str):
    subs, on_field, minutes = [], list(LINEUP[side]), [10, 45, 46, 50, 90]
    for slot in range(3):
        kind = draw(st.sampled_from(["change", "change", "empty", "no player in"]))
        if kind == "empty":
            subs.append(None)
            continue
        # Earlier change minutes come back often, and so does the latest player on,
        # so substitutes are taken off in the very minute they came on.
        minute = draw(st.one_of(st.integers(1, 100), st.sampled_from(minutes)))
        minutes.append(minute)
        player_out = draw(st.one_of(st.sampled_from(on_field), st.just(on_field[-1])))
        player_in = None if kind == "no player in" else BENCH[side][slot]
        if player_in is not None:
            on_field.append(player_in)  # a substitute may be taken off again later
        subs.append((player_in, player_out, minute))
    return subs


# Mostly whole minutes, so goals land exactly on change minutes and on minute 45.
goal_seconds = st.one_of(st.integers(0, 50).map(lambda m: m * 60), st.integers(0, 3000))


@st.composite
def match(draw, match_id: int):
    length = draw(st.integers(90, 100))
    home, away = draw(team_sheet("home")), draw(team_sheet("away"))
    goals = draw(
        st.lists(
            st.tuples(st.sampled_from(["1H", "2H"]), goal_seconds, st.sampled_from(["H", "A"]), st.booleans()),
            max_size=6,
        )
    )
    return match_id, length, home, away, goals


def brute_stints(matches, strict: bool):
    rows = []
    for mid, length, home, away, _ in matches:
        for team, side, subs in ((f"H{mid}", "home", home), (f"A{mid}", "away", away)):
            for p in LINEUP[side]:
                exits = [s[2] for s in subs if s is not None and s[1] == p]
                rows.append((mid, team, p, 0, min(exits) if exits else length, bool(exits)))
            for s in subs:
                if s is None or s[0] is None:
                    continue
                start = s[2]
                if not strict:
                    rows.append((mid, team, s[0], start, length, False))
                    continue
                exits = [x[2] for x in subs if x is not None and x[1] == s[0] and x[2] >= start]
                end = max(min(exits) if exits else length, start)
                rows.append((mid, team, s[0], start, end, bool(exits)))
    return rows


def brute_plus_minus(matches, strict: bool):
    stints = brute_stints(matches, strict)
    totals: dict[int, int] = {}
    for mid, _, _, _, goals in matches:
        placed = []
        for period, seconds, side, _ in goals:
            t = seconds / 60 + (45 if period == "2H" else 0)
            placed.append((t, period == "1H" and seconds > 2700, f"{side}{mid}"))
        flagged = [t for t, f, _ in placed if f]
        last = max(flagged) if flagged else None
        for smid, team, player, start, end, taken_off in stints:
            if smid != mid:
                continue
            for t, is_flagged, scorer in placed:
                if strict:
                    t = 45.0 if is_flagged else t
                    counts = start <= t < end or (not taken_off and start <= t)
                else:
                    counts = start <= t <= end or (is_flagged and 45 <= end <= last)
                if counts:
                    totals[player] = totals.get(player, 0) + (1 if scorer == team else -1)
    return totals


def _frames(spark, matches):
    def struct_of(team, side, subs):
        return (team, LINEUP[side], *subs)

    match_rows = [(mid, struct_of(f"H{mid}", "home", h), struct_of(f"A{mid}", "away", a)) for mid, _, h, a, _ in matches]
    lengths = spark.createDataFrame([(mid, length) for mid, length, *_ in matches], "matchId long, matchLength int")
    goal_rows = []
    for mid, _, _, _, goals in matches:
        for i, (period, seconds, side, own) in enumerate(goals):
            scorer = f"{side}{mid}"
            other = f"{'A' if side == 'H' else 'H'}{mid}"
            # An own goal is made by the other team and credited to the scorer's side.
            goal_rows.append((mid * 100 + i, mid, SEASON, other if own else scorer, scorer, period, float(seconds), own))
    goals = spark.createDataFrame(goal_rows, GOALS_DDL)
    return spark.createDataFrame(match_rows, MATCHES_DDL), lengths, goals


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=3, unique=True).flatmap(
    lambda ids: st.tuples(*[match(i) for i in ids])))
def test_stints_and_plus_minus_match_brute_force(spark, matches):
    matches = list(matches)
    match_df, lengths, goals = _frames(spark, matches)
    timeline = fb.goal_timeline(goals, SEASON)
    for strict in (False, True):
        stints = fb.player_stints(match_df, lengths, strict=strict)
        got = sorted(
            (r.matchId, r.team, r.playerId, r.onFieldStart, r.onFieldEnd) + ((r.takenOff,) if strict else ())
            for r in stints.collect()
        )
        want = sorted(row if strict else row[:5] for row in brute_stints(matches, strict))
        assert got == want, strict
        totals = {r.playerId: r.plusMinus for r in fb.plus_minus(timeline, stints, strict=strict).collect()}
        assert totals == brute_plus_minus(matches, strict), strict


EVENTS_DDL = (
    "eventId long, competition string, season string, matchId long, homeTeam string, awayTeam string, "
    "event string, eventTeam string, eventPlayerId long, eventPeriod string, eventTime double, tags array<string>"
)
TAG_SETS = [["Goal"], ["Own goal"], ["Accurate"], ["Goal", "Accurate"], [], None, ["Not accurate"]]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 3),                                        # match
            st.sampled_from(["Shot", "Save attempt", "Pass", "Free Kick", None]),
            st.booleans(),                                            # made by the home team
            st.sampled_from(range(len(TAG_SETS))),
            st.integers(1, 3),                                        # copies of the row
        ),
        max_size=30,
    )
)
def test_goals_and_results_match_brute_force(spark, events):
    rows = []
    for i, (mid, event, by_home, tags, copies) in enumerate(events):
        home, away = f"H{mid}", f"A{mid}"
        row = (i, "Cup", SEASON, mid, home, away, event, home if by_home else away, None, "1H", float(i), TAG_SETS[tags])
        rows += [row] * copies
    df = spark.createDataFrame(rows, EVENTS_DDL).repartition(3)

    want_goals = {}
    for i, (mid, event, by_home, tags, _) in enumerate(events):
        t = TAG_SETS[tags] or []
        if event is None or event == "Save attempt" or not ({"Goal", "Own goal"} & set(t)):
            continue
        team, other = (f"H{mid}", f"A{mid}") if by_home else (f"A{mid}", f"H{mid}")
        want_goals[i] = (mid, other if "Own goal" in t else team)
    got_goals = {r.eventId: (r.matchId, r.scoringTeam) for r in fb.goal_events(df).collect()}
    assert got_goals == want_goals

    want_results = {}
    for mid, *_ in events:
        want_results[mid] = [0, 0]
    for mid, scorer in want_goals.values():
        want_results[mid][0 if scorer.startswith("H") else 1] += 1
    got_results = {r.matchId: [r.homeTeamGoals, r.awayTeamGoals] for r in fb.match_results(df).collect()}
    assert got_results == want_results


RESULTS_DDL = (
    "matchId long, competition string, season string, homeTeam string, awayTeam string, "
    "homeTeamGoals long, awayTeamGoals long"
)


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["T1", "T2", "T3", "T4"]), st.sampled_from(["T1", "T2", "T3", "T4"]),
                  st.integers(0, 3), st.integers(0, 3), st.sampled_from(["L1", "L2"])),
        min_size=1,
        max_size=25,
    ).map(lambda ms: [m for m in ms if m[0] != m[1]]).filter(bool)
)
def test_league_table_matches_brute_force(spark, matches):
    rows = [(i, comp, SEASON, home, away, hg, ag) for i, (home, away, hg, ag, comp) in enumerate(matches)]
    results = spark.createDataFrame(rows, RESULTS_DDL)
    table = fb.league_table(fb.team_season_stats(fb.team_match_stats(results)))
    got = sorted((r.competition, r.Pos, r.Team, r.Pld, r.W, r.D, r.L, r.GF, r.GA, r.GD, r.Pts) for r in table.collect())

    totals = {}
    for home, away, hg, ag, comp in matches:
        for team, gf, ga in ((home, hg, ag), (away, ag, hg)):
            t = totals.setdefault((comp, team), [0, 0, 0, 0, 0, 0])
            t[0] += 1
            t[1 if gf > ga else 2 if gf == ga else 3] += 1
            t[4] += gf
            t[5] += ga
    want = []
    for comp in sorted({c for c, _ in totals}):
        teams = [(team, *v) for (c, team), v in totals.items() if c == comp]
        order = sorted(teams, key=lambda t: (-(3 * t[2] + t[3]), -(t[5] - t[6]), -t[5], t[0]))
        for pos, (team, pld, w, d, lost, gf, ga) in enumerate(order, start=1):
            want.append((comp, pos, team, pld, w, d, lost, gf, ga, f"{gf - ga:+d}", 3 * w + d))
    assert got == sorted(want)
