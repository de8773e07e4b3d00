"""Data-quality reports over the feed and the lookups: rule counts, unknown ids, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.columns import name_key


def _rules(counts: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of counts into one ``(rule, row_count)`` row per rule."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) AS (rule, row_count)")


def match_quality_report(feed: DataFrame, teams: DataFrame, stages: DataFrame) -> DataFrame:
    """Rows of the feed breaking each rule; all eight rules always appear.

    ``repeated_rows`` and ``corrected_matches`` count distinct deliveries by ``(match_id,
    ingested_at)``, the pair that identifies a delivery.
    """
    known_stage = F.broadcast(stages.select("stage_id", F.lit(True).alias("_stage_known")))
    flags = {
        "null_goals": F.col("team1_goals").isNull() | F.col("team2_goals").isNull(),
        "null_stage": F.col("stage_id").isNull(),
        "unknown_stage": F.col("stage_id").isNotNull() & F.col("_stage_known").isNull(),
        "same_team": F.col("team1") == F.col("team2"),
        "late_rows": F.col("ingested_at") > F.col("played_at") + F.expr("INTERVAL 24 HOURS"),
    }
    # Only the ids and the flags travel through the lookups of the (possibly large) teams table.
    known = teams.select("team_id").distinct().withColumn("_known", F.lit(True))
    flagged = (
        feed.join(known_stage, "stage_id", "left").select("team1", "team2", *[c.alias(n) for n, c in flags.items()])
        .join(known.withColumnsRenamed({"team_id": "team1", "_known": "_k1"}), "team1", "left")
        .join(known.withColumnsRenamed({"team_id": "team2", "_known": "_k2"}), "team2", "left")
        .withColumn("unknown_team", F.col("_k1").isNull() | F.col("_k2").isNull())
    )
    row_rules = flagged.agg(*[F.count_if(n).alias(n) for n in [*flags, "unknown_team"]])
    deliveries = feed.groupBy("match_id", "ingested_at").agg(F.count(F.lit(1)).alias("_copies"))
    per_match = deliveries.groupBy("match_id").agg(F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
    repeat_rules = per_match.agg(
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_versions"), F.lit(0))).alias("repeated_rows"),
        F.count_if(F.col("_versions") > 1).alias("corrected_matches"),
    )
    return (
        _rules(row_rules, [*flags, "unknown_team"])
        .unionByName(_rules(repeat_rules, ["repeated_rows", "corrected_matches"]))
        .select("rule", F.col("row_count").cast("bigint"))
    )


def team_quality_report(teams: DataFrame, team_groups: DataFrame) -> DataFrame:
    """Team records breaking each rule; all five rules always appear."""
    keyed = teams.withColumn("_key", name_key(F.col("team_name")))
    shared = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_ids"))
    rows = (
        keyed.join(team_groups.select("group_id", F.lit(True).alias("_group_known")), "group_id", "left")
        .join(shared, "_key", "left")
    )
    counts = rows.agg(
        F.count_if(F.col("group_id").isNull()).alias("null_group"),
        F.count_if(F.col("group_id").isNotNull() & F.col("_group_known").isNull()).alias("unknown_group"),
        F.count_if(F.col("team_name").rlike(r"^\s|\s\z")).alias("untrimmed_name"),
        F.count_if(F.length("team_name") > 100).alias("long_name"),
        F.count_if(F.col("_ids") > 1).alias("shared_name_key"),
    )
    return _rules(counts, ["null_group", "unknown_group", "untrimmed_name", "long_name", "shared_name_key"]).select(
        "rule", F.col("row_count").cast("bigint")
    )


def unknown_team_references(feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Team ids named by match rows but missing from the teams lookup, with the rows naming them."""
    named = feed.select(F.explode(F.array_distinct(F.array("team1", "team2"))).alias("team_id"))
    counts = named.groupBy("team_id").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(teams.select("team_id"), "team_id", "left_anti")


def cross_group_fixtures(feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct group-round rows whose teams are not both recorded in the same group."""
    rows = feed.where(F.col("stage_id") == 1).select("match_id", "ingested_at", "team1", "team2").dropDuplicates()
    groups = teams.select("team_id", "group_id")
    joined = rows.join(
        groups.select(F.col("team_id").alias("team1"), F.col("group_id").alias("group1")), "team1", "left"
    ).join(groups.select(F.col("team_id").alias("team2"), F.col("group_id").alias("group2")), "team2", "left")
    same = F.col("group1").isNotNull() & F.col("group2").isNotNull() & (F.col("group1") == F.col("group2"))
    return joined.where(~same).select("match_id", "ingested_at", "team1", "team2", "group1", "group2")


def duplicate_team_names(teams: DataFrame) -> DataFrame:
    """Clubs entered under several ids whose names differ only in case or white space."""
    keyed = teams.select(name_key(F.col("team_name")).alias("name_key"), "team_id")
    return (
        keyed.groupBy("name_key")
        .agg(F.sort_array(F.collect_list("team_id")).alias("team_ids"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )
