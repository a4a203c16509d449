"""Labels of devices and accounts for training and user profiles, and a check of their sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idcensus.functions.identity import MALE
from idcensus.functions.text import clean_text
from idcensus.operators.transforms import valid_rows
from idcensus.plans.daily import AGE_HI, AGE_LO
from idcensus.plans.reports import all_day_new_labels, decode_all_records


def device_votes(cert: DataFrame, known: DataFrame) -> DataFrame:
    """Per device, how many rows label it ``male`` and ``female``, and the rows' ``origin``.

    A device in the training set is judged by its labels there alone; the others
    get the new labels of all days.
    """
    added = all_day_new_labels(cert, known).select(
        "imei", (F.col("sex") == MALE).cast("int").alias("sex"), F.lit("added").alias("origin"))
    rows = known.select("imei", "sex", F.lit("known").alias("origin")).where("imei IS NOT NULL").unionByName(added)
    return rows.groupBy("imei").agg(F.count_if(F.expr("sex = 1")).alias("male"), F.count_if(F.expr("sex = 0")).alias("female"),
                                    F.min("origin").alias("origin"))


def agreed_labels(votes: DataFrame) -> DataFrame:
    """One label per device whose votes all agree: 1 male, 0 female."""
    return votes.where("(male > 0) != (female > 0)").select("imei", (F.col("male") > 0).cast("int").alias("sex"), "origin")


def contradictory_devices(votes: DataFrame) -> DataFrame:
    """Devices labelled both ways, with their votes."""
    return votes.where("male > 0 AND female > 0")


def account_labels(cert: DataFrame, age_year: int = 2017, width: int = 10) -> DataFrame:
    """Age range and sex of each account whose records of its latest day agree on both.

    All of a person's accounts are labelled. Ages outside the demographics' range
    leave an account without a label, and earlier days never stand in.
    """
    rows = valid_rows(decode_all_records(cert, age_year))
    days = rows.groupBy("uid", "stat_date").agg(
        F.min("age").alias("youngest"), F.max("age").alias("oldest"),
        F.min("gender").alias("sex"), F.max("gender").alias("other"))
    latest = days.groupBy("uid").agg(F.max_by(F.struct("youngest", "oldest", "sex", "other"), "stat_date").alias("d"))
    latest = latest.select(F.col("uid").alias("user_id"), "d.*").where(
        (F.col("sex") == F.col("other")) & (F.col("youngest") >= AGE_LO) & (F.col("oldest") <= AGE_HI))

    def start(age: str):
        return (F.floor((F.col(age) - AGE_LO) / width) * width + AGE_LO).cast("int")

    text = F.concat_ws("-", start("youngest"), F.least(start("youngest") + width - 1, F.lit(AGE_HI)))
    return latest.where(start("youngest") == start("oldest")).select("user_id", text.alias("age_range"), "sex")


def device_source_agreement(cert: DataFrame, devices: DataFrame) -> DataFrame:
    """Per day, accounts whose devices are in one source only, match or differ.

    Rows become one per day, account and device first, so that a default device id or
    a repeated row weighs nothing.
    """
    def links(df: DataFrame, account: str, source: str) -> DataFrame:
        found = df.select("stat_date", F.col(account).alias("account"), clean_text("imei").alias("imei"),
                          F.lit(source == "cert").alias("in_cert"), F.lit(source == "map").alias("in_map"))
        return found.where("account IS NOT NULL AND imei IS NOT NULL")

    rows = links(cert, "user_id", "cert").unionByName(links(devices, "uid", "map"))
    per_device = rows.groupBy("stat_date", "account", "imei").agg(
        F.max("in_cert").alias("in_cert"), F.max("in_map").alias("in_map"))
    per_account = per_device.groupBy("stat_date", "account").agg(
        F.max("in_cert").alias("cert"), F.max("in_map").alias("map"), F.max(F.expr("in_cert AND in_map")).alias("both"))
    return per_account.groupBy("stat_date").agg(
        F.count_if(F.expr("NOT map")).alias("cert_only"), F.count_if(F.expr("NOT cert")).alias("map_only"),
        F.count_if(F.expr("both")).alias("matching"), F.count_if(F.expr("cert AND map AND NOT both")).alias("differing"))
