"""The demographics of all days as a history and as a release without personal ids."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IDENTITY = ("first_id_number", "second_id_number")
TOKEN_DIGITS = 32  # hexadecimal; 128 bits keep tokens apart for any number of people


def demographics_history(demographics_by_day: DataFrame) -> DataFrame:
    """Which account and device each identity used from which day until when.

    One row per unbroken run of the same account and device; ``valid_to`` is
    exclusive and null for the run that is still open. A day on which an identity
    is missing does not end its run. Several rows of an identity on a day count as
    the one with the lowest account, then device.
    """
    # At most one row per identity and day reaches the window, so that an identity
    # shared by many accounts stays small there.
    days = demographics_by_day.groupBy(*IDENTITY, "stat_date").agg(
        F.min(F.struct("uid", "imei", "birthday", "gender")).alias("kept"))
    in_order = Window.partitionBy(*IDENTITY).orderBy("stat_date")
    used = F.struct("kept.uid", "kept.imei")
    runs = days.withColumn("before", F.lag(used).over(in_order)).where(~F.col("before").eqNullSafe(used))
    return runs.select(*IDENTITY, "kept.birthday", "kept.gender", "kept.uid", "kept.imei",
                       F.col("stat_date").alias("valid_from"),
                       F.lead("stat_date").over(in_order).alias("valid_to"))


def keyed_token(key: str, kind: str, *values: str) -> Column:
    """A token for the values of some columns that nobody can compute without ``key``.

    ``kind`` keeps tokens of different columns apart. This runs in Python, because
    Spark's own functions would show the key in query plans and event logs.
    """
    secret = key.encode()

    @F.pandas_udf("string")
    def token(texts: pd.Series) -> pd.Series:
        return pd.Series([hmac.digest(secret, t.encode(), "sha256").hex()[:TOKEN_DIGITS] for t in texts])

    # As JSON, so that no two lists of values give the same text; nulls differ from empty texts.
    return token(F.to_json(F.struct(F.lit(kind).alias("kind"), *values)))


def pseudonymous_demographics(demographics_by_day: DataFrame, key: str | None) -> DataFrame:
    """Demographics with tokens in place of identities, accounts and devices.

    Equal originals have equal tokens in every release with the same ``key``. A
    missing or empty key raises before anything runs.
    """
    if not key:
        raise ValueError("pseudonymous demographics need a secret key")
    return demographics_by_day.select(
        "stat_date", keyed_token(key, "person", *IDENTITY).alias("person_token"),
        keyed_token(key, "account", "uid").alias("account_token"),
        keyed_token(key, "device", "imei").alias("device_token"), "age", "gender")
