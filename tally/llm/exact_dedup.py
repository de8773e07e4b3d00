"""Exact duplicates among texts of any frequency, with plain DataFrame operations.

Copies are merged in three steps, so no task ever sees more than a bounded number of rows of one text:

1. every task merges its own copies (the partial side of the first aggregation);
2. what the tasks kept of a text is merged in ``salts`` separate groups;
3. the winners of the salted groups are merged into one row.

Each step groups by digest *and* full text, so a digest that two texts share never joins them.
Intermediate group counts are written to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.spread import join_spread

SALTS = 16


def _keyed(docs: DataFrame, text: str, digest, *payload) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(whole.alias("_text"), *payload).withColumn("_digest", digest(F.col("_text")))


def sha256(text):
    """The 32 bytes of a text's SHA-256 over UTF-8."""
    return F.unhex(F.sha2(text, 256))


def _merged(keyed: DataFrame, salts: int, first: list, then: list) -> DataFrame:
    salted = (
        keyed.withColumn("_salt", F.spark_partition_id() % salts)  # constant within a task, so the task's copies still merge
        .groupBy("_digest", "_salt", "_text").agg(*first)
    )
    return salted.groupBy("_digest", "_text").agg(*then)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS, digest=sha256) -> DataFrame:
    """For every row: ``(id, keep_id, group_size, kept, digest)``.

    ``keep_id`` is the largest id among the rows of equal text, ``kept`` whether the row has that id.
    A null text counts as empty. A null id is smaller than any other; a group of null ids only has a
    null ``keep_id`` and its rows are kept. Rows that repeat the kept id are all marked as kept
    (``deduplicate`` leaves one of them). Other columns are ignored. No rows give no rows.
    """
    largest, size = F.max("_id").alias("_id"), F.sum("_n").alias("_n")
    groups = _merged(
        _keyed(docs, text_col, digest, F.col(id_col).alias("_id")), salts, [largest, F.count(F.lit(1)).alias("_n")], [largest, size]
    )
    several = groups.groupBy("_digest").agg(
        F.max("_id").alias("keep_id"), F.sum("_n").alias("group_size"), F.count(F.lit(1)).alias("_texts")
    ).where("group_size > 1").checkpoint()
    # Rows travel to their group without their text, unless different texts share their digest.
    keyed = _keyed(docs, text_col, digest, F.col(id_col).alias("_id"))
    found = join_spread(keyed.select("_id", "_digest"), several.drop("_texts"), ["_digest"], "group_size", by="_id", how="left")
    shared = several.where("_texts > 1").select("_digest")
    if not shared.isEmpty():
        same_text = groups.join(shared, "_digest", "left_semi").select(
            "_digest", "_text", F.col("_id").alias("keep_id"), F.col("_n").alias("group_size")
        )
        found = found.join(shared, "_digest", "left_anti").unionByName(keyed.join(same_text, ["_digest", "_text"]).drop("_text"))
    keep = F.when(F.col("group_size").isNull(), F.col("_id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("_id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("_id").eqNullSafe(keep).alias("kept"), F.col("_digest").alias("digest"),
    )


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS, digest=sha256) -> DataFrame:
    """One whole row per distinct text: the one with the largest id, all its columns unchanged.

    A null text counts as empty and equals an empty one. Among rows that share text and id, the
    largest in the other columns stays. Columns must be sortable (no maps).
    """
    others = [c for c in docs.columns if c != text_col]
    order = [id_col, *[c for c in others if c != id_col]]
    fields = [F.col(c).alias(f"c{i}") for i, c in enumerate(order)]
    row = F.struct(*fields, F.col(text_col).isNotNull().alias("given"))
    best = F.max("_row").alias("_row")
    kept = _merged(_keyed(docs, text_col, digest, row.alias("_row")), salts, [best], [best])
    values = {c: F.col(f"_row.c{i}") for i, c in enumerate(order)} | {text_col: F.when(F.col("_row.given"), F.col("_text"))}
    return kept.select(*[values[c].alias(c) for c in docs.columns])
