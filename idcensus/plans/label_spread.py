"""Uses of the links between labelled devices and others: inferred sexes and training folds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idcensus.functions.text import clean_text
from idcensus.session import ensure_checkpoint_dir

FOLDS = {"train": 0.8, "validation": 0.1, "test": 0.1}
LARGE_SHARE = 0.01  # clusters with a larger share of the devices are placed one by one
HASH_RANGES = 1024
TRIMS = 2  # how often accounts and devices with one open link are solved before the others


def device_accounts(cert: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct pairs of ``device`` (trimmed) and ``account`` that occur in either table."""
    rows = cert.select(clean_text("imei").alias("device"), F.col("user_id").alias("account")).unionByName(
        devices.select(clean_text("imei").alias("device"), F.col("uid").alias("account")))
    return rows.where("device IS NOT NULL AND account IS NOT NULL").distinct()


def infer_device_sex(links: DataFrame, labels: DataFrame, follow: float = 0.85, precision: float = 1e-9) -> DataFrame:
    """``male_score`` of each device without a label: towards 1 for male, 0 for female, 0.5 for unknown.

    ``links`` are ``device_accounts``; ``labels`` have one ``imei`` and ``sex`` per device. Every account
    and every unlabelled device scores ``follow`` times the mean score of what it is linked to, plus
    ``(1 - follow) / 2``. Most nodes have one open link. They are solved exactly, by putting their
    equation into that of their neighbour. For the others, accounts and devices are updated in turns, and
    each step goes a little further than the mean says (cyclic Chebyshev iteration, Golub and Varga,
    1961), which takes about a quarter of the steps of plain averaging.
    """
    ensure_checkpoint_dir(links.sparkSession)
    labels = labels.select(F.col("imei").alias("_imei"), F.col("sex").cast("double").alias("label"))
    # Null-safe conditions make Spark shuffle both sides, so that it can split a default device.
    links = links.join(labels, links["device"].eqNullSafe(labels["_imei"]), "left").select("device", "account", "label").checkpoint()
    open_links = links.where("label IS NULL").select("device", "account")

    def equations(rows: DataFrame, node: str) -> DataFrame:
        """A node's score is ``base`` plus ``weight`` times the sum of the scores that it has open links to."""
        weight = follow / F.count(F.lit(1))
        return rows.groupBy(F.col(node).alias("node")).agg(
            ((1 - follow) / 2 + weight * F.coalesce(F.sum("label"), F.lit(0.0))).alias("base"), weight.alias("weight")).checkpoint()

    nodes = {"account": equations(links, "account"), "device": equations(links.where("label IS NULL"), "device")}
    solved = []
    for here, there in TRIMS * [("account", "device"), ("device", "account")]:
        ends = open_links.groupBy(F.col(here).alias("node")).agg(F.count(F.lit(1)).alias("n"), F.min(there).alias("other"))
        ends = ends.where("n = 1").join(nodes[here], "node").select("node", "other", "base", "weight").checkpoint()
        solved.append((here, there, ends))
        nodes[here] = nodes[here].join(ends, "node", "left_anti").checkpoint()
        put_in = ends.groupBy(F.col("other").alias("node")).agg(F.sum("base").alias("more"), F.sum("weight").alias("back"))
        own = 1 - F.col("weight") * F.coalesce("back", F.lit(0.0))  # what is left of the node's own score
        base = F.col("base") + F.col("weight") * F.coalesce("more", F.lit(0.0))
        nodes[there] = nodes[there].join(put_in, "node", "left").select(
            "node", (base / own).alias("base"), (F.col("weight") / own).alias("weight")).checkpoint()
        open_links = open_links.join(ends, open_links[here].eqNullSafe(ends["node"]), "left_anti").checkpoint()

    def start(node: str) -> DataFrame:
        linked = open_links.select(F.col(node).alias("node")).distinct()
        return nodes[node].join(linked, "node", "left_semi").withColumn("score", F.lit(0.5)).checkpoint()

    def update(old: DataFrame, here: str, there: str, others: DataFrame, reach: float) -> DataFrame:
        arriving = open_links.join(others, open_links[there].eqNullSafe(others["node"])).select(
            F.col(here).alias("node"), F.col("score").alias("arriving"))
        rows = old.unionByName(arriving, allowMissingColumns=True).groupBy("node").agg(
            F.max("base").alias("base"), F.max("weight").alias("weight"), F.max("score").alias("score"),
            F.sum("arriving").alias("arriving"))
        new = F.col("base") + F.col("weight") * F.col("arriving")
        return rows.select("node", "base", "weight", (F.col("score") + reach * (new - F.col("score"))).alias("score")).checkpoint()

    accounts, devices = start("account"), start("device")
    # Solving the ends leaves no node a larger total weight than ``follow``.
    shrink = follow / (1 + math.sqrt(1 - follow**2))  # of the error, in each update
    reach = 1.0
    for i in range(math.ceil(math.log(precision / 2) / math.log(shrink) / 2)):
        accounts = update(accounts, "account", "device", devices, reach)
        reach = 1 / (1 - follow**2 * reach / (4 if i else 2))
        devices = update(devices, "device", "account", accounts, reach)
        reach = 1 / (1 - follow**2 * reach / 4)

    scores = {name: nodes[name].join(found.select("node", "score"), "node", "left").select("node", F.coalesce("score", "base").alias("score"))
              for name, found in (("account", accounts), ("device", devices))}
    # No device waits for the accounts that were solved first.
    for here, there, ends in reversed(solved[1:]):
        others = scores[there].select(F.col("node").alias("_node"), "score")
        found = ends.join(others, ends["other"].eqNullSafe(others["_node"])).select(
            "node", (F.col("base") + F.col("weight") * F.col("score")).alias("score"))
        scores[here] = scores[here].unionByName(found).checkpoint()
    return scores["device"].select(F.col("node").alias("imei"), F.col("score").alias("male_score"))


def place_large(sizes: list[int], total: int) -> tuple[list[str], dict[str, float]]:
    """Folds of large clusters, given from the largest down, and the share of all other devices that each fold gets."""
    room = {fold: share * total for fold, share in FOLDS.items()}
    placed = []
    for size in sizes:
        fold = max(room, key=room.get)
        room[fold] -= size
        placed.append(fold)
    left = {fold: max(r, 0.0) for fold, r in room.items()}
    return placed, {fold: r / (sum(left.values()) or 1.0) for fold, r in left.items()}


def split_labels(labels: DataFrame, links: DataFrame, clusters: DataFrame) -> DataFrame:
    """Each label's ``imei`` and ``sex`` with a ``fold`` that linked devices share.

    ``links`` are ``device_accounts`` and ``clusters`` have ``account_id`` and ``cluster_id``. Devices
    without an account stand alone. The few clusters with over ``LARGE_SHARE`` of the
    devices are placed first, each where most room is left, which is 'train' for any that fits nowhere.
    The others follow in an order drawn by hash and fill the folds one after another, so shares
    are met within ``LARGE_SHARE`` and the same tables always give the same folds.
    """
    ensure_checkpoint_dir(labels.sparkSession)
    # A device's accounts are all in one cluster.
    one_account = links.groupBy("device").agg(F.min("account").alias("account"))
    clusters = clusters.select(F.col("account_id"), F.col("cluster_id"))
    of_device = one_account.join(clusters, F.col("account") == F.col("account_id")).select("device", "cluster_id")
    rows = labels.join(of_device, labels["imei"] == of_device["device"], "left").select(
        "imei", "sex", F.struct("cluster_id", F.when(F.col("cluster_id").isNull(), F.col("imei")).alias("alone")).alias("linked"))
    rows = rows.checkpoint()
    sizes = rows.groupBy("linked").agg(F.count(F.lit(1)).alias("size")).withColumn(
        "range", F.pmod(F.xxhash64("linked"), F.lit(HASH_RANGES))).checkpoint()
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    is_large = F.col("size") > LARGE_SHARE * total
    # At most 1 / LARGE_SHARE rows.
    large = sizes.where(is_large).orderBy(F.desc("size"), "linked").select("linked.cluster_id", "linked.alone", "size").collect()
    placed, shares = place_large([r["size"] for r in large], total)
    fixed = labels.sparkSession.createDataFrame(
        [((r["cluster_id"], r["alone"]), fold) for r, fold in zip(large, placed)],
        "linked struct<cluster_id: bigint, alone: string>, fold string")

    small = sizes.where(~is_large)
    # One row per range: the devices in the ranges before it.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = small.groupBy("range").agg(F.sum("size").alias("n")).select(
        F.col("range").alias("_range"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("range").orderBy(F.xxhash64("linked", F.lit(1)), "linked").rowsBetween(Window.unboundedPreceding, -1)
    at = small.join(starts, F.col("range") == F.col("_range")).select(
        "linked", (F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("at"))
    rest = total - sum(r["size"] for r in large)
    fold = F.when(F.col("at") < shares["train"] * rest, "train").when(
        F.col("at") < (shares["train"] + shares["validation"]) * rest, "validation").otherwise("test")
    folds = at.select("linked", fold.alias("fold")).unionByName(fixed).withColumnRenamed("linked", "_linked")
    return rows.join(folds, rows["linked"].eqNullSafe(folds["_linked"])).select("imei", "sex", "fold")
