"""The sample tournament gives the worked totals, tables and rankings."""

import datetime as dt
import pytest

from tally.operators import tournament as t
from tests.sample import frames


@pytest.fixture(scope="module")
def sample(spark):
    return frames(spark)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_total_goals(sample):
    matches, *_ = sample
    assert as_dict(t.total_goals(matches), "team_id", "goals") == {1: 14, 2: 10, 3: 10, 4: 11, 5: 3, 6: 4, 7: 8, 8: 5}


def test_total_points_counts_knockouts(sample):
    matches, *_ = sample
    assert as_dict(t.total_points(matches), "team_id", "points") == {1: 16, 2: 7, 3: 9, 4: 6, 5: 2, 6: 1, 7: 2, 8: 1}


def test_group_stage_goals(sample):
    matches, *_ = sample
    assert as_dict(t.group_stage_goals(matches), "team_id", "goals") == {1: 7, 2: 6, 3: 8, 4: 8, 5: 3, 6: 4, 7: 8, 8: 5}


def test_points_table_is_the_worked_group_table(sample):
    matches, teams, *_ = sample
    got = {r.team_name: r.points for r in t.points_table(matches, teams).collect()}
    assert got == {"Brazil": 7, "England": 4, "Uruguay": 9, "France": 6, "India": 2, "Australia": 1, "Italy": 2, "Nigeria": 1}


def test_goals_by_stage(sample):
    matches, teams, *_ = sample
    got = {(r.team_id, r.stage_id): r.goals for r in t.goals_by_stage(matches, teams).collect()}
    assert len(got) == 16
    assert got[(1, 2)] == 3 and got[(1, 3)] == 2 and got[(1, 4)] == 2 and got[(2, 4)] == 1 and got[(4, 3)] == 1


def test_semifinalists_and_participants(sample):
    matches, teams, *_ = sample
    want = {"Brazil": 7, "England": 4, "Uruguay": 9, "France": 6}
    assert {r.team_name: r.points for r in t.semifinalists(matches, teams).collect()} == want
    assert {r.team_name: r.points for r in t.semifinal_participants(matches, teams).collect()} == want


def test_final_winner(sample):
    matches, teams, *_ = sample
    assert [(r.team_name, r.points) for r in t.final_winners(matches, teams).collect()] == [("Brazil", 16)]
    assert [(r.team_name, r.finals_lost) for r in t.final_runners_up(matches, teams).collect()] == [("England", 1)]


def test_scorers_keep_ties(sample):
    matches, teams, *_ = sample
    top = {(r.group_id, r.team_name) for r in t.top_scorer_per_group(matches, teams).collect()}
    assert top == {(1, "Italy"), (2, "Uruguay"), (2, "France")}
    bottom = {(r.group_id, r.team_name) for r in t.bottom_scorer_per_group(matches, teams).collect()}
    assert bottom == {(1, "India"), (2, "Australia")}


def test_top_three(sample):
    matches, *_ = sample
    got = [(r.team_id, r.points, r.place) for r in t.top_teams(t.total_points(matches)).orderBy("place").collect()]
    assert got == [(1, 16, 1), (3, 9, 2), (2, 7, 3)]


def test_furthest_stage_and_labels(sample):
    matches, teams, stages, groups = sample
    furthest = {r.team_id: r.stage_name for r in t.furthest_stage_reached(matches, stages).collect()}
    assert furthest[1] == "Final" and furthest[3] == "Semi_finals" and furthest[5] == "Group_stage"
    labels = t.matches_with_labels(matches.withColumn("ingested_at", matches.match_id), teams, groups, stages)
    row = labels.where("match_id = 16").first()
    assert (row.stage_name, row.team1_name, row.team1_group_name, row.team2_name) == ("Final", "England", "Team A", "Brazil")


def test_points_are_three_per_decided_match_and_two_per_draw(sample):
    matches, *_ = sample
    per_match = t.team_match_points(matches).groupBy("match_id").sum("points").collect()
    draws = {2, 5, 6, 12}
    assert all(r["sum(points)"] == (2 if r.match_id in draws else 3) for r in per_match)


def test_head_to_head_laws(sample):
    matches, *_ = sample
    for r in t.head_to_head(matches).collect():
        assert r.a_wins + r.b_wins + r.draws == r.matches and r.team_a < r.team_b
    pair = t.head_to_head(matches).where("team_a = 1 AND team_b = 2").first()
    assert (pair.matches, pair.a_wins, pair.b_wins, pair.a_goals, pair.b_goals) == (2, 2, 0, 5, 3)


def test_cogroup_keeps_ids_from_either_side(spark, sample):
    matches, teams, *_ = sample
    extra = teams.unionByName(spark.createDataFrame([(99, "Nobody", None)], "team_id BIGINT, team_name STRING, group_id BIGINT"))
    got = {r.team_id: (r.goal_totals, r.team_names) for r in t.cogroup_goals_teams(matches, extra).collect()}
    assert got[99] == ([], ["Nobody"]) and got[1] == ([14], ["Brazil"])


def test_attach_labels_resolves_ids_without_dropping_rows(spark, sample):
    _, teams, stages, groups = sample
    df = spark.createDataFrame([(1, 1, 4), (2, 9, None), (3, None, 2)], "row BIGINT, group_id BIGINT, stage_id BIGINT")
    got = {r.row: (r.group_name, r.stage_name) for r in t.attach_labels(df, stages, groups).collect()}
    assert got == {1: ("Team A", "Final"), 2: (None, None), 3: (None, "Semi_finals")}


def test_participants_of_any_stage(sample):
    matches, teams, *_ = sample
    third = {r.team_name: r.points for r in t.stage_participants(matches, teams, 3).collect()}
    assert third == {"France": 6, "Brazil": 7}


def test_brackets_name_winners_and_the_matches_they_feed(spark):
    from tally.operators.brackets import knockout_brackets

    day = dt.datetime(2024, 5, 1)
    rows = [  # match, tournament, stage, teams, goals, penalties, day of play
        (1, 9, 2, 10, 20, 2, 1, None, None, 1), (2, 9, 2, 30, 40, 1, 1, 3, 4, 1), (3, 9, 3, 20, 30, 1, 0, None, None, 2),
        (4, 9, 4, 10, 40, None, None, None, None, 3), (5, 9, 4, 40, 10, 1, 0, None, None, 4),  # the final was replayed
        (6, 8, 2, 10, 20, 0, 0, None, None, 1), (7, 8, 4, 20, 50, 1, 0, None, None, 2), (8, 7, 2, 10, 60, 0, 0, None, None, 1),
    ]
    matches = spark.createDataFrame([(*r[:-1], day + dt.timedelta(days=r[-1])) for r in rows], """match_id bigint, tournament_id bigint,
        stage_id bigint, team1 bigint, team2 bigint, team1_goals bigint, team2_goals bigint, team1_penalties bigint, team2_penalties bigint, played_at timestamp_ntz""")
    teams = spark.createDataFrame([(10, "Ten"), (20, "Twenty"), (30, "Thirty")], "team_id bigint, team_name string")
    assert sorted(tuple(r) for r in knockout_brackets(matches, teams).collect()) == [
        (1, 9, 10, "Ten", 20, "Twenty", 5, 3), (2, 9, 40, None, 30, "Thirty", 5, 3),
        (6, 8, 20, "Twenty", 10, "Ten", 7, None), (8, 7, None, None, None, None, None, None),
    ]
