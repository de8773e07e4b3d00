"""Profiles of raw text lines: fields, blank lines and line lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.columns import blank_line, utf16_length


def tokenize_fields(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per non-empty comma-separated field; nothing is trimmed."""
    return lines.select(F.explode(F.split(F.col(column), ",", -1)).alias("token")).where(F.col("token") != "")


def blank_line_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lines made only of characters U+0000 to U+0020, the empty line included."""
    return lines.agg(F.count_if(blank_line(F.col(column))).alias("blank_lines"))


def line_length_stats(lines: DataFrame, column: str = "value") -> DataFrame:
    """Count, total, minimum, maximum and mean of line lengths in UTF-16 code units."""
    length = utf16_length(F.col(column))
    agg = lines.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(length).cast("bigint").alias("total"),
        F.min(length).cast("bigint").alias("min_length"),
        F.max(length).cast("bigint").alias("max_length"),
    )
    return agg.withColumn("mean_length", F.when(F.col("n") > 0, F.col("total") / F.col("n")))
