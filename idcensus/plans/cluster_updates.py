"""Account clusters that are kept and updated day by day instead of rebuilt.

Two tables are kept: the cluster of each account, and the cluster of each device and
identity. A day's links then join whole clusters: every cluster that a link touches
counts as one node, so the graph to solve is as large as the day, not the history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idcensus.functions.text import clean_text
from idcensus.operators.graph import connected_components
from idcensus.session import ensure_checkpoint_dir

ACCOUNTS = "account_id bigint, cluster_id bigint"
KEYS = "key string, cluster_id bigint"


@dataclass(frozen=True)
class ClusterTables:
    """Clusters of ``accounts`` (``account_id``) and of the ``keys`` that link them, both with ``cluster_id``."""

    accounts: DataFrame
    keys: DataFrame

    def write(self, folder: str) -> None:
        """Store both tables in a new folder."""
        self.accounts.write.parquet(f"{folder}/accounts")
        self.keys.write.parquet(f"{folder}/keys")

    @staticmethod
    def read(spark: SparkSession, folder: str) -> ClusterTables:
        return ClusterTables(spark.read.schema(ACCOUNTS).parquet(f"{folder}/accounts"),
                             spark.read.schema(KEYS).parquet(f"{folder}/keys"))

    @staticmethod
    def empty(spark: SparkSession) -> ClusterTables:
        return ClusterTables(spark.createDataFrame([], ACCOUNTS), spark.createDataFrame([], KEYS))


def account_keys(cert: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct accounts with each device and identity that links them to others.

    Devices are trimmed and identities are not. An account without either has one row with a null key.
    """
    device = F.when(F.col("imei").isNotNull(), F.to_json(F.struct(clean_text("imei").alias("imei"))))
    identity = F.when(F.col("first_id_number").isNotNull(), F.to_json(F.struct("first_id_number", "second_id_number")))
    in_cert = cert.select(F.col("user_id").alias("account_id"), F.explode(F.array(device, identity)).alias("key"))
    in_map = devices.select(F.col("uid").alias("account_id"), device.alias("key"))
    return in_cert.unionByName(in_map).where("account_id IS NOT NULL").distinct()


def _relabel(rows: DataFrame, moved: DataFrame) -> DataFrame:
    """``rows`` with the new cluster of every cluster that moved."""
    # Null-safe, so that Spark shuffles both sides and can split a giant cluster.
    found = rows.join(moved, rows["cluster_id"].eqNullSafe(moved["node"]), "left")
    return found.withColumn("cluster_id", F.coalesce("component", "cluster_id")).select(*rows.columns)


def add_links(stored: ClusterTables, links: DataFrame) -> ClusterTables:
    """The tables after some more rows of ``account_keys``: the same as if all links were clustered at once.

    A cluster has the id of its smallest account. Adding links again changes nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    known = stored.accounts.withColumnRenamed("account_id", "_account")
    links = links.join(known, links["account_id"].eqNullSafe(known["_account"]), "left").select(
        "account_id", "key", F.coalesce("cluster_id", "account_id").alias("node"), F.col("cluster_id").isNull().alias("new"))
    links = links.checkpoint()
    # One row per key keeps the texts of keys out of most shuffles. Least and greatest skip nulls.
    keys = links.where("key IS NOT NULL").groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    keys = keys.join(stored.keys.withColumnRenamed("cluster_id", "stored"), "key", "left").select(
        "key", "stored", F.least("first", "stored").alias("cluster_id"), F.greatest("last", "stored").alias("last")).checkpoint()
    # Most keys have one node and link nothing.
    shared = keys.where("cluster_id < last").select(F.col("key").alias("_key"), "stored", F.col("cluster_id").alias("dst"))
    # Null-safe, so that Spark shuffles both sides and can split a default device.
    edges = links.join(shared, links["key"].eqNullSafe(shared["_key"])).select(F.col("node").alias("src"), "dst").unionByName(
        shared.where("stored IS NOT NULL").select(F.col("stored").alias("src"), "dst"))
    nodes = links.select("node").unionByName(shared.select(F.col("stored").alias("node")))
    moved = connected_components(nodes, edges).where("node != component").checkpoint()

    new_accounts = links.where("new").select("account_id", F.col("account_id").alias("cluster_id")).distinct()
    new_keys = keys.where("stored IS NULL").select("key", "cluster_id")
    return ClusterTables(_relabel(stored.accounts.unionByName(new_accounts), moved),
                         _relabel(stored.keys.unionByName(new_keys), moved))


def merged_clusters(before: DataFrame, after: DataFrame) -> DataFrame:
    """Clusters of ``before`` that share one in ``after`` with another of them, with their numbers of accounts."""
    old = before.groupBy(F.col("cluster_id").alias("old_cluster_id")).agg(F.count(F.lit(1)).alias("old_account_count"))
    # A cluster's id is one of its accounts, which is all it takes to find it again.
    old = old.join(after, old["old_cluster_id"] == after["account_id"]).select("old_cluster_id", "old_account_count", "cluster_id")
    joined = old.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("parts")).where("parts > 1")
    sizes = after.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("account_count"))
    return old.join(joined.join(sizes, "cluster_id"), "cluster_id").select("old_cluster_id", "old_account_count", "cluster_id", "account_count")
