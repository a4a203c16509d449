"""Erases accounts from every stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from idcensus.plans.daily import backfill_demographics, new_labels, read_day
from idcensus.schemas import CERT_RECORD, DEMOGRAPHICS, DEVICE_UID, NEW_LABELS
from idcensus.session import ensure_checkpoint_dir
from idcensus.sources.sinks import overwrite_days, overwrite_partition, overwrite_table, read_partitioned

# Up to so many requests are sent to every task, so that the stored rows need no shuffle to meet them.
SENT_REQUESTS = 1_000_000
DEVICE_LINK = StructType([f for f in DEVICE_UID.fields if f.name != "stat_date"])


def days_with(table: DataFrame, account: str, requests: DataFrame) -> dict[str, int]:
    """Rows of requested accounts on each day that has any."""
    rows = table.join(requests, table[account] == requests["_account"], "left_semi")
    return {r["stat_date"]: r["n"] for r in rows.groupBy("stat_date").agg(F.count(F.lit(1)).alias("n")).collect()}


def erase_rows(target: str, schema: StructType, account: str, requests: DataFrame) -> dict[str, int]:
    """Replace the days of a partitioned table that hold requested accounts; returns rows erased per day."""
    stored = read_partitioned(requests.sparkSession, target, schema)
    found = days_with(stored, account, requests)
    if not found:
        return found
    kept = stored.where(F.col("stat_date").isin(list(found))).join(
        requests, stored[account] == requests["_account"], "left_anti")
    # Written days can't be told from emptied ones afterwards, so they are counted first.
    filled = {r["stat_date"] for r in kept.select("stat_date").distinct().collect()}
    overwrite_days(kept, target, schema, gather=False)
    for day in found.keys() - filled:
        overwrite_partition(requests.sparkSession.createDataFrame([], schema), target, day, schema)
    return found


def erase_accounts(requests: DataFrame, cert_table: str, device_table: str, demographics_table: str,
                   new_labels_table: str, known: DataFrame) -> DataFrame:
    """Leave the stored tables as if the accounts in ``requests`` (column ``account``) had never certified.

    Their certification records and device links go. Demographics of the days concerned are
    rebuilt from the records that remain, so that a person's other account takes an erased one's
    place, and the new labels are those of the latest day again. Days are replaced in place, so no
    older version stays; copies kept elsewhere have to be erased there. Null, repeated
    and unknown accounts in ``requests`` do no harm. A run that stopped is completed by starting it
    again. Returns ``table_name`` and ``rows_erased``, no values.
    """
    spark = requests.sparkSession
    ensure_checkpoint_dir(spark)
    requests = requests.select(F.col("account").alias("_account")).where("_account IS NOT NULL").distinct().checkpoint()
    if requests.count() <= SENT_REQUESTS:
        requests = F.broadcast(requests)
    # Found before the records go, as a stopped run may have erased those already.
    stale = days_with(read_partitioned(spark, demographics_table, DEMOGRAPHICS), "uid", requests)
    links = erase_rows(device_table, DEVICE_LINK, "uid", requests)
    records = erase_rows(cert_table, CERT_RECORD, "user_id", requests)
    cert = read_partitioned(spark, cert_table, CERT_RECORD)
    backfill_demographics(spark, cert, demographics_table, sorted(stale.keys() | records.keys()))
    latest = cert.agg(F.max("stat_date")).first()[0]
    if latest is not None:
        overwrite_table(new_labels(read_day(spark, demographics_table, latest), known), new_labels_table, NEW_LABELS)
    counts = {"certification": records, "device links": links, "demographics": stale}
    return spark.createDataFrame([(name, sum(days.values())) for name, days in counts.items()],
                                 "table_name string, rows_erased bigint")
