"""The sample tournament: 8 teams in 2 groups, 16 matches over 4 stages."""

TEAMS = [
    (1, "Brazil", 1), (2, "England", 1), (3, "Uruguay", 2), (4, "France", 2),
    (5, "India", 1), (6, "Australia", 2), (7, "Italy", 1), (8, "Nigeria", 2),
]
STAGES = [(1, "Group_stage"), (2, "Semi_finals"), (3, "3rd_place"), (4, "Final")]
GROUPS = [(1, "Team A"), (2, "Team B")]
MATCHES = [
    (1, 1, 2, 3, 2, 1), (2, 1, 5, 0, 0, 1), (3, 1, 7, 4, 3, 1), (4, 2, 5, 2, 0, 1),
    (5, 2, 7, 2, 2, 1), (6, 5, 7, 3, 3, 1), (7, 3, 4, 2, 1, 1), (8, 3, 6, 3, 1, 1),
    (9, 3, 8, 3, 2, 1), (10, 4, 6, 5, 1, 1), (11, 4, 8, 2, 1, 1), (12, 6, 8, 2, 2, 1),
    (13, 1, 4, 3, 2, 2), (14, 3, 2, 2, 3, 2), (15, 4, 1, 1, 2, 3), (16, 2, 1, 1, 2, 4),
]
MATCH_SCHEMA = "match_id BIGINT, team1 BIGINT, team2 BIGINT, team1_goals BIGINT, team2_goals BIGINT, stage_id BIGINT"


def frames(spark):
    return (
        spark.createDataFrame(MATCHES, MATCH_SCHEMA),
        spark.createDataFrame(TEAMS, "team_id BIGINT, team_name STRING, group_id BIGINT"),
        spark.createDataFrame(STAGES, "stage_id BIGINT, stage_name STRING"),
        spark.createDataFrame(GROUPS, "group_id BIGINT, group_name STRING"),
    )
