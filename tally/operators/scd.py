"""Type 2 slowly changing dimension: dated versions of team attributes.

A version is ``(k1, k2, attr, start_date, end_date)``, both dates inclusive, the open end being
``9999-12-31``. Three merges are offered:

* ``scd2_pairwise`` and ``scd2_cumulative`` follow two legacy merge rules exactly, faults
  included, for comparing against their output;
* ``scd2_merge`` is the sound merge to use: it closes a changed version the day before the run,
  opens the new value, and leaves unchanged values, closed versions and other keys alone.

Keys compare exactly (case and white space count); values compare with null equal to null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.columns import OPEN_END, strip_ws, strip_zeros
from tally.operators.keyed import WHOLE_KEYS, arranged_group_size, key_group_size, last_values_before, tasks_for, union_all

KEYS = ["k1", "k2"]
VERSIONS_A_TASK = 200_000  # when every day of change is looked up among a key's versions
VERSION = ["k1", "k2", "attr", "start_date", "end_date"]


def _date(d) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def _open() -> Column:
    return F.lit(OPEN_END)


def scd_current(history: DataFrame) -> DataFrame:
    """The open versions."""
    return history.where(F.col("end_date") == _open())


def scd_close(history: DataFrame, as_of) -> DataFrame:
    """End versions the day before ``as_of``."""
    return history.withColumn("end_date", F.date_sub(_date(as_of), 1))


def scd_open(updates: DataFrame, as_of) -> DataFrame:
    """Turn updates into versions valid from ``as_of`` on."""
    return updates.select("k1", "k2", "attr").withColumns({"start_date": _date(as_of), "end_date": _open()})


def tagged_union(history: DataFrame, updates: DataFrame) -> DataFrame:
    """History rows and update rows (dates null, ``is_update`` true) as one bag."""
    h = history.select(*VERSION).withColumn("is_update", F.lit(False))
    u = updates.select("k1", "k2", "attr").withColumns(
        {"start_date": F.lit(None).cast("date"), "end_date": F.lit(None).cast("date"), "is_update": F.lit(True)}
    )
    return union_all(h, u)


def scd_key_row_counts(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Every history and update row with ``n``, the rows its key has over both inputs."""
    return key_group_size(tagged_union(history, updates), KEYS, "n").select(*VERSION, "is_update", "n")


def scd2_pairwise(history: DataFrame, updates: DataFrame, as_of) -> DataFrame:
    """The legacy pairwise merge rule.

    ``n`` = rows of the key over both inputs. n = 1: unchanged (an update keeps null dates).
    n = 2: every history row, open or closed, ends the day before ``as_of``; an update opens on
    ``as_of``. n >= 3: every row of the key is dropped.
    """
    d = _date(as_of)
    rows = key_group_size(tagged_union(history, updates), KEYS, "n").where(F.col("n") <= 2)
    two = F.col("n") == 2
    upd = F.col("is_update")
    return rows.select(
        "k1", "k2", "attr",
        F.when(two & upd, d).otherwise(F.col("start_date")).alias("start_date"),
        F.when(two & upd, _open()).when(two, F.date_sub(d, 1)).otherwise(F.col("end_date")).alias("end_date"),
    )


def scd2_cumulative(history: DataFrame, updates: DataFrame, as_of) -> DataFrame:
    """The legacy cumulative merge rule; closed versions are kept.

    n = 1: unchanged. n >= 2: an open history row ends the day before ``as_of`` (even without an
    update for the key); other history rows stay; every update opens on ``as_of``. Rows out = rows in.
    """
    return _close_and_open(key_group_size(tagged_union(history, updates), KEYS, "n"), as_of)


def scd2_cumulative_again(stored: DataFrame, updates: DataFrame, as_of, buckets: int) -> DataFrame:
    """``scd2_cumulative`` on its own earlier result, in which a row without dates counts as an update again.

    ``stored`` is dealt by key over ``buckets`` partitions, and so is the result: only the updates are moved.
    """
    rows = union_all(stored.select(*VERSION), updates.select("k1", "k2", "attr").repartition(buckets, *KEYS))
    return _close_and_open(arranged_group_size(rows, KEYS, "n").withColumn("is_update", F.col("start_date").isNull()), as_of)


def _close_and_open(rows: DataFrame, as_of) -> DataFrame:
    d = _date(as_of)
    many = F.col("n") >= 2
    upd = F.col("is_update")
    return rows.select(
        "k1", "k2", "attr",
        F.when(many & upd, d).otherwise(F.col("start_date")).alias("start_date"),
        F.when(many & upd, _open())
        .when(many & (F.col("end_date") == _open()), F.date_sub(d, 1))
        .otherwise(F.col("end_date"))
        .alias("end_date"),
    )


def latest_update(updates: DataFrame, order_by: str | None = "seq") -> DataFrame:
    """Per key, the update with the greatest ``order_by``: ``(k1, k2, new_attr)``.

    A maximum over a struct led by ``order_by`` keeps a null value and is combined before the shuffle.
    Without ``order_by`` the updates of a key must agree; different values for one key fail the job.
    """
    if order_by is None:
        values = updates.groupBy(*KEYS).agg(F.collect_set(F.struct(F.col("attr").alias("a"))).alias("_v"))
        return values.select(
            *KEYS,
            F.when(F.size("_v") == 1, F.col("_v")[0]["a"]).otherwise(
                F.raise_error(F.concat_ws(" ", F.lit("conflicting updates without an order for key"), "k1", "k2"))
            ).alias("new_attr"),
        )
    win = updates.groupBy(*KEYS).agg(F.max(F.struct(F.col(order_by).alias("o"), F.col("attr").alias("a"))).alias("_w"))
    return win.select(*KEYS, F.col("_w.a").alias("new_attr"))


def scd2_merge(history: DataFrame, updates: DataFrame, as_of, order_by: str | None = "seq", buckets: int | None = None) -> DataFrame:
    """Sound SCD2 merge of one batch of updates into a history.

    Per key the update with the greatest ``order_by`` wins (without ``order_by``, conflicting
    updates of a key fail the job). With an open version: the same value
    changes nothing; a different value closes it the day before ``as_of`` and opens the new value on
    ``as_of`` (or replaces the value when the open version started on ``as_of``). Without one (a new
    key, or only closed versions) the new value opens on ``as_of``. Closed versions and keys without
    updates are untouched. Fails when ``as_of`` precedes the open start, or is not after a closed
    end, of an updated key. Applying the same batch twice gives the same history.

    ``buckets``: the history is dealt by key over so many partitions. Then only the updates are moved, and the result lies likewise.
    """
    d = _date(as_of)
    winners = latest_update(updates, order_by).withColumn("_upd", F.lit(True))
    if buckets:
        winners = winners.repartition(buckets, *KEYS).hint("merge")  # a broadcast join would read and write the history in any order
    joined = history.select(*VERSION).join(winners, KEYS, "left")
    is_open = F.col("end_date") == _open()
    upd = F.col("_upd").isNotNull()
    same = F.col("attr").eqNullSafe(F.col("new_attr"))

    def version(attr, start, end):
        return F.struct(attr.alias("attr"), start.alias("start_date"), end.alias("end_date"))

    keep = F.array(version(F.col("attr"), F.col("start_date"), F.col("end_date")))
    error = F.concat_ws(" ", F.lit("cannot apply updates of"), F.lit(str(as_of)), F.lit("to key"), "k1", "k2")
    out = (
        F.when(~upd, keep)
        .when(~is_open & (F.col("end_date") >= d), F.raise_error(F.concat(error, F.lit(": a closed version ends on or after that day"))))
        .when(~is_open, keep)
        .when(F.col("start_date") > d, F.raise_error(F.concat(error, F.lit(": the open version starts later"))))
        .when(same, keep)
        .when(F.col("start_date") == d, F.array(version(F.col("new_attr"), d, _open())))
        .otherwise(F.array(version(F.col("attr"), F.col("start_date"), F.date_sub(d, 1)), version(F.col("new_attr"), d, _open())))
    )
    merged = joined.select(*KEYS, F.inline(out))
    still_open = history.where(F.col("end_date") == _open()).select(*KEYS)
    opened = winners.join(still_open, KEYS, "left_anti").select(
        *KEYS, F.col("new_attr").alias("attr"), d.alias("start_date"), _open().alias("end_date")
    )
    return merged.unionByName(opened).select(*VERSION)


def scd2_full_extract(history: DataFrame, extract: DataFrame, as_of) -> DataFrame:
    """The history after loading a complete extract ``(k1, k2, attr)`` of all values that hold from ``as_of`` on.

    A key's open version stays if its value is the extract's (null equals null). Otherwise it ends the day before
    ``as_of``, or goes if it only started on that day, and the extract's value opens; a key that the extract no longer
    holds just ends. Keys without an open version open. Closed versions never change, and loading the same extract
    again changes nothing. Fails when an open version starts after ``as_of``, or when a key has two values in the extract.
    """
    d = _date(as_of)
    news = latest_update(extract, None).withColumn("_given", F.lit(True))
    current = scd_current(history).select(*VERSION).withColumn("_open", F.lit(True))
    both = current.join(news, KEYS, "full")
    is_open, given = F.col("_open").isNotNull(), F.col("_given").isNotNull()
    version = F.struct("attr", "start_date", "end_date")
    ended = F.struct("attr", "start_date", F.date_sub(d, 1).alias("end_date"))
    added = F.struct(F.col("new_attr").alias("attr"), d.alias("start_date"), _open().alias("end_date"))
    late = F.concat_ws(" ", F.lit("the open version starts after"), F.lit(str(as_of)), F.lit("for key"), "k1", "k2")
    versions = (
        F.when(is_open & (F.col("start_date") > d), F.raise_error(late))
        .when(is_open & given & F.col("attr").eqNullSafe(F.col("new_attr")), F.array(version))
        .otherwise(F.array(F.when(is_open & (F.col("start_date") < d), ended), F.when(given, added)))
    )
    loaded = both.select(*KEYS, F.inline(F.filter(versions, lambda v: v.isNotNull())))
    return history.where(F.col("end_date") != _open()).select(*VERSION).unionByName(loaded)


def scd2_apply_batches(history: DataFrame, updates: DataFrame, batch_col: str = "batch_date",
                       order_by: str = "seq") -> DataFrame:
    """The history after applying every batch of ``updates`` in ``batch_col`` order with ``scd2_merge``, in one pass.

    Applied day by day, the sound merge keeps a key's open version and, of each day's winning
    value, only those that differ from the value before; every kept version ends the day before the
    next one starts, and a first change on the open version's own start day replaces it. So per key
    it is two windows over the open version and the daily winners, at most one row per day, instead
    of one rewrite of the whole history per day. Closed versions and keys without updates pass
    through. Fails, like the daily merge, when the first update day of a key precedes its open
    start or is not after one of its closed ends.
    """
    winners = updates.groupBy(*KEYS, F.col(batch_col).alias("_day")).agg(
        F.max(F.struct(F.col(order_by).alias("o"), F.col("attr").alias("a"))).alias("_w")
    ).select(*KEYS, "_day", F.col("_w.a").alias("attr"))
    first = winners.groupBy(*KEYS).agg(F.min("_day").alias("_first"))
    tagged = history.select(*VERSION).join(first, KEYS, "left")
    touched = F.col("_first").isNotNull()
    is_open = F.col("end_date") == _open()
    error = F.concat_ws(" ", F.lit("cannot apply the update batches to key"), "k1", "k2")
    checked = tagged.withColumn(
        "_ok",
        F.when(touched & ~is_open & (F.col("end_date") >= F.col("_first")),
               F.raise_error(F.concat(error, F.lit(": a closed version ends on or after the first update day"))))
        .when(touched & is_open & (F.col("start_date") > F.col("_first")),
              F.raise_error(F.concat(error, F.lit(": the open version starts after the first update day"))))
        .otherwise(F.lit(True)),
    ).where(F.col("_ok").isNotNull())
    kept = checked.where(~touched | ~is_open).select(*VERSION)
    elements = checked.where(touched & is_open).select(*KEYS, "attr", "start_date", F.lit(0).alias("_o")).unionByName(
        winners.select(*KEYS, "attr", F.col("_day").alias("start_date"), F.lit(1).alias("_o"))
    )
    order = Window.partitionBy(*KEYS).orderBy("start_date", "_o")
    changes = elements.withColumn("_prev", F.lag("attr").over(order)).withColumn("_rn", F.row_number().over(order)).where(
        (F.col("_rn") == 1) | ~F.col("attr").eqNullSafe(F.col("_prev"))
    )
    versions = changes.withColumn("_next", F.lead("start_date").over(order)).where(
        F.col("_next").isNull() | (F.col("_next") != F.col("start_date"))
    )
    opened = versions.select(
        *KEYS, "attr", "start_date",
        F.when(F.col("_next").isNull(), _open()).otherwise(F.date_sub("_next", 1)).alias("end_date"),
    )
    return kept.unionByName(opened)


def scd_snapshot_as_of(history: DataFrame, on_date) -> DataFrame:
    """Each key's version covering ``on_date`` (both ends inclusive): ``(k1, k2, attr, start_date)``."""
    d = _date(on_date)
    return history.where((F.col("start_date") <= d) & (d <= F.col("end_date"))).select(*KEYS, "attr", "start_date")


# The team attributes kept in the history, in the order they are shown as columns.
TEAM_ATTRIBUTES = ("coach", "captain", "home_ground", "kit_sponsor", "kit_colours", "chairperson")


def attributes_as_of(history: DataFrame, on_date, attributes: tuple[str, ...] = TEAM_ATTRIBUTES) -> DataFrame:
    """One row per ``k1`` with one column per attribute: the values valid on ``on_date`` (null when none).

    The attribute list is given, so the pivot needs no extra pass to find its columns.
    """
    snap = scd_snapshot_as_of(history, on_date).where(F.col("k2").isin(*attributes))
    return snap.groupBy("k1").pivot("k2", list(attributes)).agg(F.first("attr"))


def profile_timeline(history: DataFrame, attributes: tuple[str, ...] = TEAM_ATTRIBUTES) -> DataFrame:
    """Each ``k1``'s attributes side by side: a row ``(k1, start_date, end_date, *attributes)`` per stretch of days without a change.

    On a day an attribute has the value of its valid version with the latest start, and null if none is valid. Days on
    which no attribute has a version give no row. Null equals null, so a version that only repeats the value before it
    starts no new row. Of versions that share key and start, the one that ends last counts.

    First every key's value is looked up on the days on which one of its versions starts or has just ended; then
    these changes are swept in order of the day, each carrying the other attributes' latest values along. A ``k1`` has one
    change a day at most, however many versions it has, so its changes are dealt to one task once and swept there. A longer
    history makes more tasks, not larger ones: it is dealt by key once, and everything about a key is then found where its
    versions lie.
    """
    tasks = tasks_for(history, VERSIONS_A_TASK)
    dealt = history.select(*KEYS, "attr", "start_date", "end_date").repartition(tasks, *KEYS)
    starts = dealt.where(F.col("k2").isin(*attributes) & (F.col("start_date") <= F.col("end_date"))).groupBy(*KEYS, "start_date").agg(
        F.max(F.struct("end_date", "attr")).alias("v")
    )
    versions = starts.select(*KEYS, "start_date", "v.end_date", "v.attr")
    after = F.when(F.col("end_date") < _open(), F.date_add("end_date", 1))
    days = versions.select(*KEYS, F.explode(F.array("start_date", after)).alias("day")).where("day is not null").distinct()
    values = days.join(versions, KEYS).groupBy(*KEYS, "day").agg(
        F.max(F.when(F.col("day").between(F.col("start_date"), F.col("end_date")), F.struct("start_date", "attr"))).alias("v")
    )
    value = F.struct(F.col("v").isNotNull().alias("valid"), F.col("v.attr").alias("attr"))
    dated = values.select(*KEYS, "day", value.alias("value")).repartition(tasks, "k1")
    changes = dated.groupBy("k1", "day").agg(*[F.max(F.when(F.col("k2") == a, F.col("value"))).alias(f"new_{i}") for i, a in enumerate(attributes)])
    swept = last_values_before(changes, ["k1"], [F.col("day")], {f"old_{i}": f"new_{i}" for i in range(len(attributes))}, WHOLE_KEYS)

    def state(names: list[Column]) -> Column:
        some = F.exists(F.array(*[n["valid"] for n in names]), lambda v: F.coalesce(v, F.lit(False)))
        return F.struct(some.alias("some"), *[n["attr"].alias(f"a{i}") for i, n in enumerate(names)])

    places = range(len(attributes))
    now = state([F.coalesce(f"new_{i}", f"old_{i}") for i in places])
    was = state([F.col(f"old_{i}") for i in places])
    stretches = last_values_before(
        swept.select("k1", "day", now.alias("now"), was.alias("was")).where("now != was"), ["k1"], [F.desc("day")], {"next": "day"}, WHOLE_KEYS
    )
    return stretches.where("now.some").select(
        "k1", F.col("day").alias("start_date"), F.coalesce(F.date_sub("next", 1), _open()).alias("end_date"),
        *[F.col(f"now.a{i}").alias(a) for i, a in enumerate(attributes)],
    )


def scd_change_counts(history: DataFrame) -> DataFrame:
    """Per key: number of versions, first start, last end and whether a version is open."""
    return history.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
        F.bool_or(F.col("end_date") == _open()).alias("is_open"),
    )


def scd_changes_between(history: DataFrame, date_a, date_b) -> DataFrame:
    """Keys added, removed or changed between two dates, with the value on each date."""
    a = scd_snapshot_as_of(history, date_a).select(*KEYS, F.col("attr").alias("attr_a"), F.lit(True).alias("_a"))
    b = scd_snapshot_as_of(history, date_b).select(*KEYS, F.col("attr").alias("attr_b"), F.lit(True).alias("_b"))
    both = a.join(b, KEYS, "full")
    status = (
        F.when(F.col("_a").isNull(), F.lit("added"))
        .when(F.col("_b").isNull(), F.lit("removed"))
        .when(~F.col("attr_a").eqNullSafe(F.col("attr_b")), F.lit("changed"))
    )
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(*KEYS, "attr_a", "attr_b", "status")


def scd_history_check(history: DataFrame, slices: int | None = None) -> DataFrame:
    """Keys with reversed dates, overlapping versions or several open versions, one row per problem.

    Versions sorted by start overlap when one starts on or before the latest end before it. The sort
    is a range partitioning into ``slices`` ordered slices, so even a key holding a large share of all
    versions is spread over several tasks: each slice flags overlaps inside itself, and one small row
    per (slice, key) carries the slice's latest end to the next slice of the same key.
    """
    spark = history.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    versions = history.select(*KEYS, "start_date", "end_date")
    ranged = versions.repartitionByRange(n, *KEYS, "start_date", "end_date").withColumn("_slice", F.spark_partition_id())
    inside = Window.partitionBy("_slice", *KEYS).orderBy("start_date", "end_date").rowsBetween(Window.unboundedPreceding, -1)
    flagged = ranged.withColumn("_prev_end", F.max("end_date").over(inside))
    segments = flagged.groupBy("_slice", *KEYS).agg(
        F.min("start_date").alias("_first_start"),
        F.max("end_date").alias("_last_end"),
        F.coalesce(F.bool_or(F.col("start_date") <= F.col("_prev_end")), F.lit(False)).alias("_inner"),
        F.bool_or(F.col("start_date") > F.col("end_date")).alias("_reversed"),
        F.count_if(F.col("end_date") == _open()).alias("_open"),
    )
    earlier = Window.partitionBy(*KEYS).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("_carry", F.max("_last_end").over(earlier))
    across = F.coalesce(F.col("_first_start") <= F.col("_carry"), F.lit(False))
    per_key = segments.groupBy(*KEYS).agg(
        F.bool_or("_reversed").alias("start_after_end"),
        F.bool_or(F.col("_inner") | across).alias("overlap"),
        (F.sum("_open") > 1).alias("several_open"),
    )
    problems = F.filter(
        F.array(*[F.when(F.col(p), F.lit(p)) for p in ("start_after_end", "overlap", "several_open")]),
        lambda p: p.isNotNull(),
    )
    return per_key.select(*KEYS, F.explode(problems).alias("problem"))


def norm_keys(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "norm_k1": strip_zeros(strip_ws(F.col("k1"))),
        "norm_k2": F.lower(strip_ws(F.col("k2"))),
    })


def scd_update_key_anomalies(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Update keys that match no history key exactly but do after trimming, zero-stripping and case-folding."""
    hist_keys = history.select(*KEYS).distinct()
    upd_keys = updates.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("row_count"))
    unmatched = norm_keys(upd_keys.join(hist_keys, KEYS, "left_anti"))
    hist_norm = norm_keys(hist_keys).select("norm_k1", "norm_k2").distinct()
    return unmatched.join(hist_norm, ["norm_k1", "norm_k2"], "left_semi").select(*KEYS, "norm_k1", "norm_k2", "row_count")


def attribute_at(history: DataFrame, attribute: str) -> DataFrame:
    """Versions of one attribute, ready for a point-in-time join: ``(k1, attr, start_date, end_date)``."""
    return history.where(F.col("k2") == attribute).select("k1", "attr", "start_date", "end_date")


def match_attribute_at_kickoff(current: DataFrame, history: DataFrame, attribute: str = "coach") -> DataFrame:
    """Each match with the attribute value of both teams valid on the day of kick-off.

    A team id matches ``k1`` written in decimal digits. The join is an equality on the team with a
    date-range condition, so Spark compares a match only with that team's versions.
    """
    versions = attribute_at(history, attribute)
    day = F.to_date("played_at")
    m = current.select("match_id", "team1", "team2", "played_at").withColumn("_day", day)

    def side(df: DataFrame, team: str, out: str) -> DataFrame:
        v = versions.select(
            F.col("k1").alias(f"_{out}_k"), F.col("attr").alias(out),
            F.col("start_date").alias(f"_{out}_s"), F.col("end_date").alias(f"_{out}_e"),
        )
        cond = (
            (F.col(team).cast("string") == F.col(f"_{out}_k"))
            & (F.col(f"_{out}_s") <= F.col("_day"))
            & (F.col("_day") <= F.col(f"_{out}_e"))
        )
        return df.join(v, cond, "left").drop(f"_{out}_k", f"_{out}_s", f"_{out}_e")

    out = side(side(m, "team1", "team1_coach"), "team2", "team2_coach")
    return out.select("match_id", "team1", "team2", "played_at", "team1_coach", "team2_coach")
