"""A month's scores are moved twice, once by opponent and once by team, and summed where they then lie."""

from tally.operators import ratings


def test_a_month_is_summed_without_a_third_shuffle(spark):
    state = spark.createDataFrame([(1, 1600.0, 100.0, 3, 10), (2, 1500.0, 200.0, 3, 10)], ratings.STATE)
    scores = spark.createDataFrame([(11, 1, 2, 1, 1.0), (11, 2, 1, 1, 0.0)], "month BIGINT, team_id BIGINT, opponent_id BIGINT, matches BIGINT, score DOUBLE")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = ratings.rate_month(state, scores, 11)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 5  # the scores twice, the ratings for each of three joins
