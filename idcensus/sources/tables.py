"""Readers for the job's inputs.

A source is a ``DataFrame``, a catalog table name or a Parquet path. Readers
only select and filter, so Catalyst pushes the day predicate into the scan
(``PartitionFilters`` on a table partitioned by ``stat_date``, ``PushedFilters``
on a flat file) and prunes every column the caller does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from idcensus.functions.text import has_digit_prefix

Source = DataFrame | str


def load(spark: SparkSession, src: Source) -> DataFrame:
    """Open a source: a frame as is, a path with Parquet, else a catalog table.

    Spark reads the day of a folder partitioned by ``stat_date`` as a number.
    Such a source is opened again with the day declared as text, so that day
    filters still prune folders.
    """
    if isinstance(src, DataFrame):
        return src
    if "/" not in src and not src.endswith(".parquet"):
        return spark.table(src)
    found = spark.read.parquet(src)
    if "stat_date" not in found.columns or isinstance(found.schema["stat_date"].dataType, StringType):
        return found
    fields = [StructField(f.name, StringType()) if f.name == "stat_date" else f for f in found.schema]
    return spark.read.schema(StructType(fields)).parquet(src)


def filter_snapshot(df: DataFrame, stat_date: str) -> DataFrame:
    """Rows of one snapshot day; the day is compared as text, never as a number."""
    return df.where(F.col("stat_date") == F.lit(str(stat_date)))


def filter_digit_prefix(df: DataFrame) -> DataFrame:
    """Rows whose identity prefix starts with an ASCII digit (see ``has_digit_prefix``)."""
    return df.where(has_digit_prefix("first_id_number"))


def scan_cert_snapshot(spark: SparkSession, src: Source, stat_date: str) -> DataFrame:
    """One day of certification records: device, account and both identity parts."""
    return filter_snapshot(load(spark, src), stat_date).select(
        "imei", "user_id", "first_id_number", "second_id_number")


def scan_cert_history(spark: SparkSession, src: Source) -> DataFrame:
    """Certification records of every day, without the device."""
    return load(spark, src).select("user_id", "first_id_number", "second_id_number")


def scan_device_snapshot(spark: SparkSession, src: Source, stat_date: str) -> DataFrame:
    """One day of the account-to-device map."""
    return filter_snapshot(load(spark, src), stat_date).select("imei", "uid")


def scan_known_labels(spark: SparkSession, src: Source) -> DataFrame:
    """Training-set labels by position: first column the device, second the label.

    Column names in the stored table do not matter; further columns are dropped.
    Nothing is trimmed or deduplicated.
    """
    df = load(spark, src)
    first, second = df.columns[0], df.columns[1]
    return df.select(
        F.col(f"`{first}`").cast("string").alias("imei"),
        F.col(f"`{second}`").try_cast("int").alias("sex"),
    )
