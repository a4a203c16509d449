"""Random shards of equal size by a two-pass external shuffle.

The first pass scatters records over buckets small enough for one task's
memory, by a seeded hash. The second shuffles every bucket in memory
(Fisher-Yates, Spark's ``shuffle``) and lays the buckets end to end, which is a
random order of the whole table. Shard ``s`` is the ``s``-th equal stretch of
that order, so shard sizes differ by one row at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 16 << 20


def record_bytes(text: str = "text"):
    """Stored size of a record: UTF-8 bytes of its text and one for the separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def write_shards(docs: DataFrame, target: str, shards: int = 16, seed: int = 17,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` as ``shards`` random shards under ``target`` and read them back.

    Shards are folders ``shard=0`` and so on. The result has all input columns
    in a struct ``record`` (so that no name can clash), ``shard`` and ``slot``,
    the row's place in its shard, from 0 without gaps. A bucket is shuffled and
    written by one task, so a task that runs again leaves no row out and none
    twice. An empty table gives an empty result; null texts are
    records like others. Rows are spread by ``doc_id`` and text, so copies of a
    text go to different buckets, and only exact repeats of a row share one.
    """
    total = docs.agg(F.sum(record_bytes())).first()[0] or 0
    buckets = total // bucket_bytes + 1
    # The multiplier keeps the buckets apart from the hash that deals out partitions.
    place = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.crc32("text")), F.lit(buckets))
    scattered = docs.select(place.alias("bucket"), F.struct(*[docs[c] for c in docs.columns]).alias("record"))

    sizes = docs.select(place.alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                          F.sum("n").over(Window.partitionBy()).alias("n"))

    filled = scattered.groupBy("bucket").agg(F.collect_list("record").alias("records"))
    mixed = filled.select("bucket", F.posexplode(F.shuffle("records", seed)).alias("at", "record"))
    placed = mixed.join(starts, "bucket").withColumn("position", F.col("start") + F.col("at"))
    shard = F.expr(f"position * {shards} div n")
    placed = placed.select("record", "position", "n", shard.cast("int").alias("shard"))
    slot = F.col("position") - F.expr(f"(shard * n + {shards - 1}) div {shards}")
    rows = placed.select("record", slot.alias("slot"), "shard")
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(target)
    return docs.sparkSession.read.schema(rows.schema).parquet(target)
