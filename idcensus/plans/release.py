"""Releases that protect the people in them: groups of at least k, and noisy counts."""

from __future__ import annotations

import secrets
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idcensus.functions.identity import FEMALE, MALE
from idcensus.session import ensure_checkpoint_dir

REGION_LENGTH = 6
AXES = ("region", "birthday")
TASK_CELLS = 20_000  # a group with no more pairs of region and birthday is divided in one task
GROUP = "region_from string, region_to string, birthday_from string, birthday_to string, person_count bigint, male_count bigint"


def _cuts(cells: DataFrame, axis: str, k: int, values: int) -> DataFrame:
    """Per group, the cuts between two neighbouring values that leave ``k`` people on both sides.

    The least ``cut`` is the best: a group is cut where it still has the larger part of all
    ``values`` of an axis, and there as evenly as possible.
    """
    in_order = Window.partitionBy("group").orderBy("value")
    counts = cells.groupBy("group", F.col(axis).alias("value")).agg(F.sum("persons").alias("n"))
    counts = counts.select("group", "value", F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("below"),
                           F.sum("n").over(Window.partitionBy("group")).alias("all"),
                           (-F.count("value").over(Window.partitionBy("group")) / values).alias("spread"))
    allowed = counts.where((F.col("below") >= k) & (F.col("all") - F.col("below") >= k))
    return allowed.select("group", F.struct("spread", F.abs(2 * F.col("below") - F.col("all")).alias("uneven"), F.lit(axis).alias("axis"), "value").alias("cut"))


def _best_cut(places: np.ndarray, persons: np.ndarray, axis: str, k: int, values: int) -> tuple | None:
    """The least of the cuts that ``_cuts`` finds for one group, whose values are given by their places in order."""
    order = np.argsort(places, kind="stable")
    places, below = places[order], np.cumsum(persons[order])
    last = np.flatnonzero(np.diff(places))  # of each value but the highest
    allowed = last[(below[last] >= k) & (below[-1] - below[last] >= k)]
    if not len(allowed):
        return None
    uneven = np.abs(2 * below[allowed] - below[-1])
    best = int(np.argmin(uneven))
    return -(len(last) + 1) / values, int(uneven[best]), axis, int(places[allowed[best]])


def _divide(cells: pd.DataFrame, k: int, values: dict[str, int]) -> pd.DataFrame:
    """Divide one group as far as possible; one row per group that is left."""
    places, names = zip(*(pd.factorize(cells[axis], sort=True) for axis in AXES))
    places, names = dict(zip(AXES, places)), dict(zip(AXES, names))
    persons, males = cells["persons"].to_numpy(), cells["males"].to_numpy()
    left, found = [np.arange(len(cells))], []
    while left:
        rows = left.pop()
        cuts = [_best_cut(places[axis][rows], persons[rows], axis, k, values[axis]) for axis in AXES]
        if cut := min(filter(None, cuts), default=None):
            *_, axis, value = cut
            low = places[axis][rows] <= value
            left += [rows[low], rows[~low]]
        else:
            ends = [names[axis][end(places[axis][rows])] for axis in AXES for end in (np.min, np.max)]
            found.append((*ends, persons[rows].sum(), males[rows].sum()))
    return pd.DataFrame(found, columns=[column.split()[0] for column in GROUP.split(", ")])


def anonymous_groups(people: DataFrame, k: int = 10) -> DataFrame:
    """Divide people into groups of at least ``k`` by ranges of region and birthday.

    ``people`` has one row per person with ``first_id_number``, ``birthday`` and
    ``gender``. All groups are cut in two at the same time, each near its median, until none can be cut
    any more without leaving fewer than ``k`` on one side (LeFevre, DeWitt and
    Ramakrishnan, "Mondrian multidimensional k-anonymity", ICDE 2006). Work is done on counts
    per region and birthday, so people leave their task only as part of a count. Groups
    of up to ``TASK_CELLS`` such counts are divided to the end in one task each. Fewer
    than ``k`` people in all give no group.
    """
    ensure_checkpoint_dir(people.sparkSession)
    cells = people.select(F.substring("first_id_number", 1, REGION_LENGTH).alias("region"), "birthday", "gender").groupBy(*AXES).agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(F.col("gender") == MALE).alias("males"))
    cells = cells.withColumn("group", F.lit("")).checkpoint()
    values = cells.agg(*[F.count_distinct(axis).alias(axis) for axis in AXES]).first()
    values = {axis: max(values[axis], 1) for axis in AXES}
    done = small = cells.where("false")
    while True:
        sizes = cells.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
        large = [r["group"] for r in sizes.where(F.col("size") > TASK_CELLS).collect()]
        small = small.unionByName(cells.where(~F.col("group").isin(large)))
        if not large:
            break
        cells = cells.where(F.col("group").isin(large))
        region, birthday = (_cuts(cells, axis, k, values[axis]) for axis in AXES)
        cuts = region.unionByName(birthday)
        cuts = cuts.groupBy(F.col("group").alias("_group")).agg(F.min("cut").alias("cut"))
        # Null-safe, so that Spark shuffles both sides and can split a large group.
        found = cells.join(cuts, cells["group"].eqNullSafe(cuts["_group"]), "left").checkpoint()
        done = done.unionByName(found.where("cut IS NULL").select(*cells.columns))
        value = F.when(F.col("cut.axis") == "region", F.col("region")).otherwise(F.col("birthday"))
        half = F.when(value <= F.col("cut.value"), F.lit("0")).otherwise(F.lit("1"))
        cells = found.where("cut IS NOT NULL").withColumn("group", F.concat("group", half)).select(*cells.columns)
    groups = done.groupBy("group").agg(
        *[f(axis).alias(f"{axis}_{end}") for axis in AXES for f, end in ((F.min, "from"), (F.max, "to"))],
        F.sum("persons").alias("person_count"), F.sum("males").alias("male_count"))
    groups = groups.drop("group").unionByName(small.groupBy("group").applyInPandas(lambda rows: _divide(rows, k, values), GROUP))
    return groups.where(F.col("person_count") >= k).select(
        "region_from", "region_to", "birthday_from", "birthday_to", "person_count", "male_count",
        (F.col("person_count") - F.col("male_count")).alias("female_count"))


def _happens(chance: Fraction) -> bool:
    return secrets.randbelow(chance.denominator) < chance.numerator


def _happens_exp(exponent: Fraction) -> bool:
    """True with probability exp(-``exponent``), for an exponent from 0 to 1."""
    tries = 1
    while _happens(exponent / tries):
        tries += 1
    return tries % 2 == 1


def integer_noise(scale: Fraction) -> int:
    """A whole number n with probability in proportion to exp(-\\|n\\| / ``scale``).

    Drawn with whole numbers only (Canonne, Kamath and Steinke, "The discrete Gaussian for
    differential privacy", NeurIPS 2020), because the gaps between floating-point
    numbers would give true counts away.
    """
    top, bottom = scale.numerator, scale.denominator
    while True:
        rest = secrets.randbelow(top)
        if not _happens_exp(Fraction(rest, top)):
            continue
        wholes = 0
        while _happens_exp(Fraction(1)):
            wholes += 1
        size, negative = (rest + top * wholes) // bottom, bool(secrets.randbelow(2))
        if size or not negative:  # zero must not count twice
            return -size if negative else size


def noisy(count: Column, scale: Fraction) -> Column:
    """A count plus new ``integer_noise`` for each row."""
    @F.pandas_udf("double")
    def add(counts: pd.Series) -> pd.Series:
        return counts.map(lambda n: float(n + integer_noise(scale))).astype("float64")

    return add.asNondeterministic()(count)


def private_daily_counts(demographics_by_day: DataFrame, days: DataFrame, budget: float = 1.0) -> DataFrame:
    """Distinct people per day and gender with noise that hides every single person.

    ``days`` has the ``stat_date`` values to report, which are public. A person adds at
    most one to each day, so to all counts together at most the number of days; noise
    of that scale divided by ``budget`` makes the release ``budget``-differentially
    private. The result is checkpointed: a second look at it must not draw new noise,
    as averages would reveal the counts.
    """
    ensure_checkpoint_dir(days.sparkSession)
    days = days.select("stat_date").distinct()
    rows = days.withColumn("gender", F.explode(F.array(F.lit(MALE), F.lit(FEMALE))))
    people = demographics_by_day.select("stat_date", "gender", "first_id_number", "second_id_number").distinct()
    counts = people.groupBy("stat_date", "gender").agg(F.count(F.lit(1)).alias("n"))
    rows = rows.join(counts, ["stat_date", "gender"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    scale = Fraction(max(days.count(), 1)) / Fraction(budget)
    return rows.select("stat_date", "gender", noisy(F.col("n"), scale).alias("noisy_count")).checkpoint()
