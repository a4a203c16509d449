"""Cheap estimates: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna summary
behind ``percentile_approx``; both are mergeable sketches, combined on the map
side, so a day of any size costs one small shuffle.

Heavy hitters come from ``approx_top_k``, a mergeable summary of bounded size
that is filled in one scan inside the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group_by: Sequence[str], values: dict[str, Column],
                       rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct estimates per group; nulls are not counted."""
    aggs = [F.approx_count_distinct(expr, rsd).alias(name) for name, expr in values.items()]
    return df.groupBy(*group_by).agg(*aggs)


def approx_quantiles_by(df: DataFrame, group_by: Sequence[str], column: str,
                        probabilities: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """``percentile_approx`` per group; rank error is at most 1/accuracy of the rows."""
    probs = list(probabilities.values())
    out = df.groupBy(*group_by).agg(
        F.percentile_approx(column, probs, accuracy).alias("_q"))
    cols = [F.col("_q")[i].alias(name) for i, name in enumerate(probabilities)]
    return out.select(*group_by, *cols)


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01,
                  count_name: str = "row_count") -> DataFrame:
    """Values of ``column`` that hold at least ``min_share`` of all rows, with their counts.

    Nulls are never reported but count among all rows. The summary tracks forty
    times as many values as can reach the share, so a count is off by a small
    part of the share at most.
    """
    places = math.ceil(1 / min_share)
    found = df.agg(F.count(F.lit(1)).alias("_total"),
                   F.expr(f"approx_top_k(`{column}`, {places}, {places * 40})").alias("_top"))
    rows = found.select("_total", F.explode("_top").alias("_t")).where(F.col("_t.item").isNotNull())
    return rows.where(F.col("_t.count") >= F.lit(min_share) * F.col("_total")).select(
        F.col("_t.item").alias(column), F.col("_t.count").alias(count_name))
