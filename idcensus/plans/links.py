"""The device that an account was linked to when a certification record was written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idcensus.functions.text import clean_text


def account_links(devices: DataFrame) -> DataFrame:
    """``account`` and its ``links``: one ``link_date`` and ``linked_imei`` per day, in order.

    Of several devices on a day the lowest by code point counts. A list grows with the
    number of snapshot days only, however many rows an account has.
    """
    rows = devices.where("uid IS NOT NULL AND imei IS NOT NULL")
    per_day = rows.groupBy(F.col("uid").alias("account"), F.col("stat_date").alias("link_date")).agg(
        F.min(clean_text("imei")).alias("linked_imei"))
    return per_day.groupBy("account").agg(
        F.sort_array(F.collect_list(F.struct("link_date", "linked_imei"))).alias("links"))


def linked_device_at_update(cert: DataFrame, devices: DataFrame) -> DataFrame:
    """Every certification record with its account's latest link up to the day of ``update_time``.

    ``link_date`` and ``linked_imei`` are null if the record has no account or time, or
    if the account had no link yet; later links never stand in. Each record meets one
    row of its account instead of all its links, so nothing is multiplied.
    """
    links = account_links(devices)
    day = F.date_format(F.col("update_time").cast("date"), "yyyyMMdd")
    # Null-safe, so that Spark shuffles both sides and can split an account with very many records.
    rows = cert.join(links, cert["user_id"].eqNullSafe(links["account"]), "left")
    rows = rows.select("user_id", "imei", "stat_date", "update_time",
                       F.array_max(F.filter("links", lambda link: link["link_date"] <= day)).alias("found"))
    return rows.select("user_id", "imei", "stat_date", "update_time", "found.link_date", "found.linked_imei")
