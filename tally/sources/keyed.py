"""Ragged comma-separated records keyed on their first field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.columns import strip_trailing_commas


def read_keyed(lines: DataFrame, column: str = "value") -> DataFrame:
    """``key`` is the first field, ``fields`` the rest (possibly none); trailing commas are removed first.

    Nothing is trimmed: white space, carriage returns and byte order marks stay in the fields.
    """
    f = F.split(strip_trailing_commas(F.col(column)), ",", -1)
    keep = [c for c in lines.columns if c != column]
    return lines.withColumn("_f", f).select(*keep, F.col("_f")[0].alias("key"), F.slice("_f", 2, F.size("_f")).alias("fields"))
