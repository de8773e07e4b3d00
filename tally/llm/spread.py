"""Joins in which a key may have any share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_spread(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, by: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row per key and in ``size`` how many of ``rows`` share it.

    Rows of a key with more than a task's share are dealt to several tasks by the column ``by``, and the key's
    group is repeated for each of them. There are fewer such keys than shuffle partitions, so their list is
    small enough to broadcast. ``groups`` is read three times: store it first. ``how`` is inner or left.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(1, -(-(groups.agg(F.sum(size)).first()[0] or 0) // tasks))
    parts = F.ceil(F.col(size) / share).cast("bigint")
    large = F.broadcast(groups.where(F.col(size) > share).select(*keys, parts.alias("_parts")))
    dealt = rows.join(large, keys, "left").withColumn("_part", F.coalesce(F.pmod(F.xxhash64(by), "_parts"), F.lit(0)))
    repeated = groups.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(parts, F.lit(1)) - 1)))
    return dealt.drop("_parts").join(repeated, [*keys, "_part"], how).drop("_part")
