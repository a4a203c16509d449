"""Account clusters: accounts connected through shared devices or identities.

Used for household and fraud review. A giant cluster usually means a default
or emulator device id links unrelated accounts; the size distribution shows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idcensus.functions.text import clean_text
from idcensus.operators.graph import connected_components, star_edges


def account_device_clusters(cert: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per account with the smallest account id of its cluster.

    Accounts are the non-null ``user_id`` of certification records and
    ``uid`` of the device map. Two accounts are linked when they share a
    trimmed device id (either table, any day) or a raw identity pair with a
    non-null first part.
    """
    on_device = cert.select(clean_text("imei").alias("device"), F.col("user_id").alias("account"))
    on_device = on_device.unionByName(
        devices.select(clean_text("imei").alias("device"), F.col("uid").alias("account")))
    on_device = on_device.where(F.col("device").isNotNull())
    on_identity = cert.where(F.col("first_id_number").isNotNull()).select(
        "first_id_number", "second_id_number", F.col("user_id").alias("account"))
    edges = star_edges(on_device, ["device"], "account").unionByName(
        star_edges(on_identity, ["first_id_number", "second_id_number"], "account"))
    nodes = cert.select(F.col("user_id").alias("account_id")).unionByName(
        devices.select(F.col("uid").alias("account_id")))
    labelled = connected_components(nodes, edges, node_col="account_id")
    return labelled.select("account_id", F.col("component").alias("cluster_id"))


def cluster_size_distribution(clusters: DataFrame) -> DataFrame:
    """Number of clusters of each size (accounts per cluster)."""
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("cluster_count"))
