"""Streams of identity events: first sightings and hourly update counts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idcensus.sources.tables import filter_digit_prefix


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def large_state_store(spark: SparkSession) -> Iterator[None]:
    """Start the queries of this block on the RocksDB state store.

    The default store keeps every state entry on the executor heap; RocksDB
    keeps it on local disk with a bounded cache, which state that grows with
    every distinct key needs. A session that names another store keeps it. The
    store is recorded in the query's checkpoint at its first start, so the
    setting is restored once the block ends.
    """
    before = spark.conf.get(STATE_STORE_KEY, None)
    if before in (None, DEFAULT_STATE_STORE):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE_KEY)
        else:
            spark.conf.set(STATE_STORE_KEY, before)


def first_seen_identities(records: DataFrame) -> DataFrame:
    """Each raw identity pair once, from the first record the stream shows.

    Streaming ``dropDuplicates`` keeps the seen pairs in the state store, so a
    restart from the checkpoint never emits a pair again. The state holds one
    entry per distinct pair ever seen, so start it inside
    ``large_state_store``.
    """
    rows = filter_digit_prefix(records).select(
        "first_id_number", "second_id_number", "imei", "user_id", "stat_date")
    return rows.dropDuplicates(["first_id_number", "second_id_number"])


def hourly_updates(records: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Certification updates per hour of ``update_time``, closed after a watermark.

    Rows without a time are ignored. An hour is emitted once the watermark
    (the latest time seen minus ``lateness``) passes its end; rows arriving
    for an hour that is already closed are dropped.
    """
    timed = records.where(F.col("update_time").isNotNull()).select(
        F.col("update_time").cast("timestamp").alias("update_time"))
    counted = (timed.withWatermark("update_time", lateness)
               .groupBy(F.window("update_time", "1 hour").alias("hour"))
               .agg(F.count(F.lit(1)).alias("update_count")))
    return counted.select(F.col("hour.start").alias("hour_start"),
                          F.col("hour.end").alias("hour_end"), "update_count")
