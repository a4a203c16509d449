"""Connected components of an account graph, as iterated DataFrame joins.

Accounts that share a device or an identity belong to one cluster. Members of
a shared group are linked to the group's smallest member only (a star), never
to each other, so a default device id carried by a third of all accounts adds
one edge per account instead of every pair.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a few aggregations and joins, the number of rounds grows with
the logarithm of the component size, and every round's edges are checkpointed
to the session's shared folder so lineage stays short and a lost executor
only recomputes one round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idcensus.session import ensure_checkpoint_dir


def star_edges(members: DataFrame, group_cols: Sequence[str], node_col: str) -> DataFrame:
    """Link every member of a group to the group's smallest member.

    ``members`` has one row per (group, node) occurrence; rows with a null
    node are ignored, and a null group value is a value of its own. The minimum is a map-side-combined aggregate and the
    join back is a plain equi-join that AQE splits when a group is hot.
    """
    rows = members.where(F.col(node_col).isNotNull()).select(*group_cols, F.col(node_col).alias("src"))
    rows = rows.distinct()
    roots = rows.groupBy(*group_cols).agg(F.min("src").alias("dst"))
    roots = roots.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)], "dst")
    same_group = [rows[c].eqNullSafe(roots[f"_g{i}"]) for i, c in enumerate(group_cols)]
    edges = rows.join(roots, on=same_group, how="inner").select("src", "dst")
    return edges.where(F.col("src") != F.col("dst"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    mins = both.groupBy("src").agg(F.min("dst").alias("_m"))
    mins = mins.select("src", F.least(F.col("src"), F.col("_m")).alias("_m"))
    larger = both.where(F.col("dst") > F.col("src"))
    mins = mins.withColumnRenamed("src", "_src")
    # Null-safe so that both sides are shuffled for the join and Spark can split
    # the partition of a root with very many neighbours.
    joined = larger.join(mins, larger["src"].eqNullSafe(mins["_src"]))
    out = joined.select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
    oriented = oriented.where(F.col("hi") != F.col("lo"))
    mins = oriented.groupBy("hi").agg(F.min("lo").alias("_m"))
    joined = oriented.join(mins, on="hi")
    to_min = joined.select(F.col("lo").alias("src"), F.col("_m").alias("dst"))
    self_to_min = mins.select(F.col("hi").alias("src"), F.col("_m").alias("dst"))
    out = to_min.unionByName(self_to_min).where(F.col("src") != F.col("dst"))
    return out.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node points to exactly one root and roots point nowhere."""
    multi = (edges.groupBy("src").agg(F.count_distinct("dst").alias("_n"))
             .where(F.col("_n") > 1).limit(1).count())
    if multi:
        return False
    parents = edges.select(F.col("dst").alias("src")).distinct()
    chained = parents.join(edges.select("src").distinct(), on="src", how="left_semi")
    return chained.limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str = "node",
                         max_rounds: int = 64) -> DataFrame:
    """Label each node with the smallest node id of its connected component.

    ``nodes`` has one column ``node_col``; ``edges`` has ``src`` and ``dst``
    of the same type. Returns ``node_col`` and ``component``. Isolated nodes
    are their own component.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    # Checkpoint the raw edges first: a round reads its input in several
    # branches, which would otherwise each rebuild the edges from the scans.
    current = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    current = current.checkpoint()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    parent = current.select(F.col("src").alias(node_col), F.col("dst").alias("component"))
    all_nodes = nodes.select(node_col).where(F.col(node_col).isNotNull()).distinct()
    labelled = all_nodes.join(parent, on=node_col, how="left")
    return labelled.select(node_col,
                           F.coalesce(F.col("component"), F.col(node_col)).alias("component"))
