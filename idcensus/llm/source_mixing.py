"""Mixes sources to target weights by balanced sampling.

Each source gets a target number of words. A document of the source then belongs
in the mix a fractional number of times: the whole part is certain, and the rest is
a probability that the cube method rounds to 0 or 1 (Deville and Tille, "Efficient
balanced sampling: the cube method", Biometrika 2004). It moves the probabilities of
three documents at a time along the one direction that changes neither the expected
words nor the expected number of documents, until one of the three is decided. Only a
small landing problem is left in the end: short documents there balance the words.

Sources are cut into blocks that fit a task. What is left of each block meets again
in the next pass, until one block is left.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idcensus.llm.corpus import WORD_SEPARATORS
from idcensus.session import ensure_checkpoint_dir

BLOCK_ROWS = 2_000
LONG_SHARE = 0.005  # of a source's words; a document with more is drawn on its own
DECIDED = 1e-9  # a probability this close to 0 or 1 is decided

UNITS = "doc_id bigint, source string, size bigint, target double, source_size bigint, copies int, chance double, tie bigint"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words that the mix takes from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source. Sources take ``weights`` in turn, by code point,
    null last. Together the targets are ``share`` times all words, split by weight; no
    target exceeds ``most`` times its source, and what is cut off there goes to the
    others by weight.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, map(float, weights)))
    rows = sizes.select("source", "source_size", F.get(cycle, (F.row_number().over(in_turn) - 1) % len(weights)).alias("weight"),
                        (F.col("source_size") * float(most)).alias("cap"))
    # Sources reach their cap in the order of cap per weight. The level is what a weight of 1
    # gets if the sources before are full; it rises as long as they do fill up, then falls.
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * float(share)
    rows = rows.withColumn("level", (total - full) / open_weight)
    level = F.max("level").over(Window.partitionBy())
    return rows.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def fly(chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Decide all chances but two, keeping their sum and that of chances times sizes."""
    out, size = chances.tolist(), sizes.tolist()
    draws = iter(random.random(len(out)).tolist())
    active: list[int] = []
    for unit in range(len(out)):
        active.append(unit)
        if len(active) < 3:
            continue
        a, b, c = (size[i] for i in active)
        move = (b - c, c - a, a - b)
        if not any(move):
            move = (1, -1, 0)
        up = down = float("inf")
        for i, m in zip(active, move):
            if m > 0:
                up, down = min(up, (1 - out[i]) / m), min(down, out[i] / m)
            elif m < 0:
                up, down = min(up, out[i] / -m), min(down, (1 - out[i]) / -m)
        # Drawn so that no chance changes on average.
        step = up if next(draws) * (up + down) < down else -down
        for i, m in zip(active, move):
            out[i] += step * m
            if out[i] < DECIDED or out[i] > 1 - DECIDED:
                out[i] = float(out[i] > 0.5)
        active = [i for i in active if 0 < out[i] < 1]
    return np.array(out)


def draw(chances: np.ndarray, sizes: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    """Draw the first ``count`` units; the others' chances make up for the words gained or lost each time."""
    out = chances.copy()
    after = np.append(np.cumsum(sizes[::-1])[::-1][1:], 0)
    for i in range(count):
        drawn = float(random.random() < out[i])
        out[i + 1:] = np.clip(out[i + 1:] + (out[i] - drawn) * sizes[i] / max(after[i], 1), 0, 1)
        out[i] = drawn
    return out


def decide_block(chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator, last: bool) -> np.ndarray:
    """Decide most chances of a block, or all if it is the ``last`` of its source. Long documents come first.

    A document much longer than the others would stay open to the end, as none can
    make up for it while words and documents are both fixed. So, in the last block, documents with
    a notable share of its words are drawn first. Short documents are kept back for the
    next pass or, in the last block, for the landing: the few that the flight leaves
    open are drawn, and the short ones balance the words.
    """
    kept = len(sizes) // (4 if last else 20)
    long = int(np.count_nonzero(sizes > sizes.sum() * LONG_SHARE)) if last else 0
    out = draw(chances, sizes, long, random)
    middle = slice(long, max(len(sizes) - kept, long))
    out[middle] = fly(out[middle], sizes[middle], random)
    if last:
        at = np.flatnonzero((out > 0) & (out < 1))
        out[at] = draw(out[at], sizes[at], len(at), random)
    return out


def decide(units: DataFrame, blocks: DataFrame, seed: int) -> DataFrame:
    """One pass over ``units``: ``blocks`` says into how many blocks each source is cut."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "tie", "doc_id"], ascending=[False, True, True], kind="stable")
        random = np.random.default_rng([seed, int(rows["block"].iloc[0]), int(rows["source_key"].iloc[0]) & 0xFFFFFFFF])
        chances = decide_block(rows["chance"].to_numpy(), rows["size"].to_numpy(), random, rows["blocks"].iloc[0] == 1)
        return rows.assign(chance=chances, doc_id=rows["doc_id"].astype("Int64"))[[c.split()[0] for c in UNITS.split(", ")]]

    counted = units.join(blocks.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    placed = counted.withColumn("block", F.pmod(F.xxhash64("tie", F.lit(seed)), "blocks")).withColumn("source_key", F.xxhash64("source"))
    return placed.groupBy("source", "block").applyInPandas(run, UNITS)


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
        seed: int = 11, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How many ``copies`` of each document the mix takes, so that every source meets its target.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` (see ``source_targets``) and ``copies``, at most
    ``most``. The words taken from a source differ from its target by about one short
    document. A source of very few documents can only come as close as whole documents allow.

    Null and empty texts have no words. A null source is a source of its own. The result
    depends on the rows and ``seed`` alone, not on their order or partitioning; repeated
    rows are drawn one by one. Other columns are ignored, very long texts are counted whole,
    and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), WORD_SEPARATORS), ""))
    sized = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        words.cast("bigint").alias("size"), F.xxhash64("doc_id", "text").alias("tie")).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    targets = targets.withColumnRenamed("source", "_source")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = sized.join(targets, sized["source"].eqNullSafe(targets["_source"])).withColumn("copies", F.floor(rate).cast("int"))
    units = units.withColumn("chance", rate - F.col("copies")).select(*[c.split()[0] for c in UNITS.split(", ")])

    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    done, left = units.where(~is_open), units.where(is_open)
    for turn in range(64):
        blocks = left.groupBy("source").agg((F.floor((F.count(F.lit(1)) - 1) / block_rows) + 1).alias("blocks")).checkpoint()
        decided = decide(left, blocks, seed + turn).checkpoint()
        done, left = done.unionByName(decided.where(~is_open)), decided.where(is_open)
        if not blocks.where("blocks > 1").limit(1).count():
            break
    return done.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") + F.col("chance").cast("int")).alias("copies"))
