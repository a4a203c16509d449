"""Identities that ranges of days share, estimated from one small summary per day.

A summary is a theta sketch: the smallest hashes of a day's identities. Sketches can
be united and intersected later, so the records are read once per day and never again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idcensus.sources.tables import filter_digit_prefix

# 2**14 hashes, 128 KB a day; the standard error is 0.8% of all identities in both ranges.
SKETCH_SIZE_LOG2 = 14

DayRange = tuple[str, str]


def daily_summaries(cert: DataFrame, size_log2: int = SKETCH_SIZE_LOG2) -> DataFrame:
    """One row per ``stat_date`` with the ``sketch`` of its raw identity pairs.

    Days without an identity have none. Sketches are built before the shuffle, so a day
    moves a few summaries and no records.
    """
    identity = F.xxhash64("first_id_number", "second_id_number")
    return filter_digit_prefix(cert).groupBy("stat_date").agg(F.theta_sketch_agg(identity, size_log2).alias("sketch"))


def before_and_since(days: Sequence[str]) -> list[tuple[DayRange, DayRange]]:
    """For each day but the first: all days before it, and all days from it on."""
    days = sorted(days)
    return [((days[0], days[i - 1]), (days[i], days[-1])) for i in range(1, len(days))]


def range_overlaps(summaries: DataFrame, pairs: Sequence[tuple[DayRange, DayRange]],
                   size_log2: int = SKETCH_SIZE_LOG2) -> DataFrame:
    """Estimated identities in both ranges of each pair, and in at least one.

    ``summaries`` is what ``daily_summaries`` gave, usually read back from a table. Both
    ends of a range are included. Pairs with a range that has no summary are left out.
    """
    days = [row["stat_date"] for row in summaries.select("stat_date").collect()]
    members = [(i, side, day) for i, pair in enumerate(pairs) for side, (low, high) in enumerate(pair)
               for day in days if low <= day <= high]
    used = summaries.sparkSession.createDataFrame(members, "pair int, side int, stat_date string")
    ranges = used.join(summaries, "stat_date").groupBy("pair", "side").agg(
        F.min("stat_date").alias("low"), F.max("stat_date").alias("high"),
        F.theta_union_agg("sketch", size_log2).alias("sketch"))
    first, second = (ranges.where(F.col("side") == side).select("pair", *[F.col(c).alias(f"{c}_{side}") for c in ("low", "high", "sketch")])
                     for side in (0, 1))
    both = first.join(second, "pair")
    return both.select(
        F.col("low_0").alias("first_from"), F.col("high_0").alias("first_to"),
        F.col("low_1").alias("second_from"), F.col("high_1").alias("second_to"),
        F.theta_sketch_estimate(F.theta_intersection("sketch_0", "sketch_1")).alias("approx_shared"),
        F.theta_sketch_estimate(F.theta_union("sketch_0", "sketch_1", size_log2)).alias("approx_total"))
