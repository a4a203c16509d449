"""Ranks accounts by how closely they are tied to devices used by people of both sexes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idcensus.functions.identity import FEMALE, MALE
from idcensus.functions.text import clean_text
from idcensus.operators.transforms import filter_gender, valid_rows
from idcensus.plans.reports import decode_all_records
from idcensus.session import ensure_checkpoint_dir


def contradictory_devices(cert: DataFrame) -> DataFrame:
    """Devices (``imei``) on which valid records of both sexes certified."""
    rows = valid_rows(decode_all_records(cert))
    return filter_gender(rows, MALE).select("imei").intersect(filter_gender(rows, FEMALE).select("imei"))


def walk_shares(links: DataFrame, starts: DataFrame, restart: float, precision: float) -> DataFrame:
    """Long-run share of steps that a random walk with restarts spends at each account.

    ``links`` has ``account``, ``device`` and ``weight``; ``starts`` lists distinct devices. At
    every step the walk jumps to one of ``starts`` with probability ``restart``, or follows a
    link by weight. Each pass follows the walk from devices to accounts and back, which
    shrinks the error by (1 - ``restart``) squared, until the whole is below ``precision``.
    Accounts that the walk never reaches have no row.
    """
    stay = 1 - restart
    of_account = links.groupBy(F.col("account").alias("_account")).agg(F.sum("weight").alias("_all"))
    of_device = links.groupBy(F.col("device").alias("_device")).agg(F.sum("weight").alias("_every"))
    # Null-safe conditions make Spark shuffle both sides, so that it can split a default device.
    links = links.join(of_account, links["account"].eqNullSafe(of_account["_account"]))
    links = links.join(of_device, links["device"].eqNullSafe(of_device["_device"])).select(
        "account", "device", (stay * F.col("weight") / F.col("_all")).alias("to_device"),
        (stay * F.col("weight") / F.col("_every")).alias("to_account")).checkpoint()

    jumps = starts.select(F.col("device").alias("at"), F.lit(restart / max(starts.count(), 1)).alias("share"))

    def accounts(devices: DataFrame) -> DataFrame:
        moved = links.join(devices, links["device"].eqNullSafe(devices["at"]))
        return moved.groupBy(F.col("account").alias("at")).agg(F.sum(F.col("share") * F.col("to_account")).alias("share"))

    devices = jumps
    for _ in range(math.ceil(math.log(precision) / math.log(stay * stay))):
        reached = accounts(devices)
        back = links.join(reached, links["account"].eqNullSafe(reached["at"]))
        back = back.select(F.col("device").alias("at"), (F.col("share") * F.col("to_device")).alias("share"))
        devices = back.unionByName(jumps).groupBy("at").agg(F.sum("share").alias("share")).checkpoint()
    return accounts(devices).select(F.col("at").alias("account"), "share")


def account_risk(cert: DataFrame, restart: float = 0.5, precision: float = 1e-9) -> DataFrame:
    """``risk`` of every account: how often a walk from contradictory devices comes by.

    A link weighs as many days as account and device occur together. Accounts out of
    reach have risk 0, and so have all if no device is contradictory.
    """
    ensure_checkpoint_dir(cert.sparkSession)
    rows = cert.select(F.col("user_id").alias("account"), clean_text("imei").alias("device"), "stat_date").where("account IS NOT NULL")
    days = rows.where("device IS NOT NULL").distinct()
    links = days.groupBy("account", "device").agg(F.count(F.lit(1)).alias("weight"))
    starts = contradictory_devices(cert).withColumnRenamed("imei", "device").checkpoint()
    shares = walk_shares(links, starts, restart, precision).withColumnRenamed("account", "_account")
    accounts = rows.select("account").distinct()
    found = accounts.join(shares, accounts["account"] == shares["_account"], "left")
    return found.select(F.col("account").alias("account_id"), F.coalesce("share", F.lit(0.0)).alias("risk"))
