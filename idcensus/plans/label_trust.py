"""How far each source of sex labels can be trusted, from how the sources agree."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idcensus.functions.identity import MALE
from idcensus.operators.transforms import valid_rows
from idcensus.plans.reports import decode_all_records
from idcensus.session import ensure_checkpoint_dir

LOWEST, HIGHEST = 0.001, 0.999  # no source is taken to be always wrong or always right


def sex_votes(cert: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct votes ``imei``, ``label_source`` and ``sex`` (1 male, 0 female).

    ``known`` has these columns; certification records add a source of their own.
    """
    labels = known.select("imei", "label_source", F.col("sex").cast("int").alias("sex")).where(
        "imei IS NOT NULL AND label_source IS NOT NULL AND sex IN (0, 1)")
    certified = valid_rows(decode_all_records(cert)).select(
        "imei", F.lit("certification").alias("label_source"), (F.col("gender") == MALE).cast("int").alias("sex"))
    return labels.unionByName(certified).distinct()


def source_accuracy(votes: DataFrame, precision: float = 1e-4) -> DataFrame:
    """``vote_count`` and ``accuracy`` of every ``label_source``, without known truth.

    Expectation maximisation (Dawid and Skene, 1979): a device's sex is judged by the
    accuracy of the sources that vote on it, and a source by the devices it votes on, in
    turns, until no accuracy changes by more than ``precision``. Devices with the same
    votes are judged as one, so a turn costs as much as there are different sets of votes.
    The driver holds one number per source.
    """
    ensure_checkpoint_dir(votes.sparkSession)
    vote = F.struct("label_source", "sex")
    devices = votes.groupBy("imei").agg(F.sort_array(F.collect_list(vote)).alias("votes"))
    patterns = devices.groupBy("votes").agg(F.count(F.lit(1)).alias("devices")).checkpoint()

    def turn(male: Column) -> dict[str | None, tuple[int, float]]:
        """Votes and accuracy of each source; under None the share of men among devices."""
        itself = F.array(F.struct(F.lit(None).cast("string").alias("label_source"), F.lit(1).alias("sex")))
        judged = patterns.select("devices", male.alias("male"), F.explode(F.concat("votes", itself)).alias("vote"))
        right = F.when(F.col("vote.sex") == 1, F.col("male")).otherwise(1 - F.col("male"))
        rows = judged.groupBy("vote.label_source").agg(
            F.sum("devices").alias("n"), F.sum(F.col("devices") * right).alias("right")).collect()
        return {r["label_source"]: (r["n"], min(max(r["right"] / r["n"], LOWEST), HIGHEST)) for r in rows}

    def odds(share: float) -> float:
        return math.log(share / (1 - share))

    found = turn(F.size(F.filter("votes", lambda v: v["sex"] == 1)) / F.size("votes"))
    changed = bool(found)
    while changed:
        before = found
        weights = F.create_map(*[F.lit(x) for source, (_, share) in found.items() if source is not None
                                 for x in (source, odds(share))])
        log_odds = F.aggregate("votes", F.lit(odds(found[None][1])), lambda total, v: total + F.when(
            v["sex"] == 1, weights[v["label_source"]]).otherwise(-weights[v["label_source"]]))
        found = turn(1 / (1 + F.exp(-log_odds)))
        changed = any(abs(found[s][1] - before[s][1]) > precision for s in found if s is not None)
    rows = [(source, n, share) for source, (n, share) in found.items() if source is not None]
    return votes.sparkSession.createDataFrame(rows, "label_source string, vote_count bigint, accuracy double")
