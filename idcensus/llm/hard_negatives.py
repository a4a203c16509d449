"""Hard negatives for training embeddings, found exactly with cover trees.

For an anchor and one of its positives (the most similar rows of its label), hard
negatives are the most similar rows of other labels whose score lies within a
window below the positive's score. The score is the inner product.

Candidates are dealt at random into blocks, and each block becomes a cover tree.
One more component gives all its vectors the same length, which turns inner
products into distances: the radius around a node's centre then bounds the scores
of everything below it. A search goes to the node with the highest bound first,
leaves out nodes that no window reaches any more, and computes the scores in the
leaves it comes to. The anchors meet the blocks chunk by chunk.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idcensus.session import ensure_checkpoint_dir

BLOCK_ROWS = 32_768  # candidates in one tree
CHUNK_ROWS = 512  # anchors that meet a tree in one task
LEAF_ROWS = 1_024
FAN_OUT = 16
ANY_SCORE = (-(1 << 62), 1 << 62)

FOUND = "query bigint, window int, score bigint, vec_id bigint"


class CoverTree:
    """Integer vectors under nested balls; ``search`` finds the best scores within windows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        points = vectors.astype(np.float64)
        squares = (points * points).sum(axis=1)
        self.square = squares.max()  # of every vector's length, once it has its additional component
        lifted = np.column_stack([points, np.sqrt(self.square - squares)])
        order: list[np.ndarray] = []
        self.nodes: list[tuple] = []  # (first, last) of a leaf, or (centres, radii, first child)
        waiting, placed = [np.argsort(ids, kind="stable")], 0
        while len(self.nodes) < len(waiting):
            inside = waiting[len(self.nodes)]
            owner, radii, centres = self._cover(lifted[inside])
            if len(inside) <= LEAF_ROWS or len(centres) == 1:
                order.append(inside)
                self.nodes.append((placed, placed + len(inside)))
                placed += len(inside)
            else:
                self.nodes.append((points[inside[centres]], radii, len(waiting)))
                waiting += [inside[owner == i] for i in range(len(centres))]
        at = np.concatenate(order)
        self.ids, self.labels, self.points = ids[at], labels[at], points[at]

    def _cover(self, lifted: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Centres as far apart as they reach, the points of each and its covering radius."""
        def square_distance(centre: int) -> np.ndarray:
            return np.maximum(2 * (self.square - lifted @ lifted[centre]), 0)

        centres, nearest = [0], square_distance(0)
        owner = np.zeros(len(lifted), np.int64)
        while len(lifted) > LEAF_ROWS and len(centres) < FAN_OUT:
            farthest = int(nearest.argmax())
            distance = square_distance(farthest)
            closer = distance < nearest
            if not closer[farthest] or nearest[farthest] < 0.5:  # different integer vectors are 1 apart
                break
            owner[closer] = len(centres)
            nearest = np.where(closer, distance, nearest)
            centres.append(farthest)
        radii = np.zeros(len(centres))
        np.maximum.at(radii, owner, np.sqrt(nearest))
        return owner, radii, centres

    def _bounds(self, centres: np.ndarray, radii: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that each ball can hold for each vector, with room for rounding."""
        score = centres @ asked.T
        square = (asked * asked).sum(axis=1)
        distance = np.sqrt(np.maximum(square + self.square - 2 * score, 0))
        radii = radii[:, None]
        half, reach = radii * radii / 2, np.sqrt(square) * radii
        # Both the vector's length and its distance from the centre limit how much the radius can matter.
        high = score + np.minimum(reach, np.where(distance > radii, distance * radii - half, np.inf))
        low = score - np.minimum(reach, distance * radii + half)
        return low - 0.5, high + 0.5

    def search(self, asked: np.ndarray, labels: np.ndarray, same: bool, low: np.ndarray, high: np.ndarray,
               want: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each vector asked for, the ``want`` best rows with or without its label and a score from ``low`` to ``high``.

        Returns positions in ``asked``, negative scores and ids. The vectors go down the
        tree together, each only to the nodes that can still hold something for it.
        """
        floors, high = low.astype(np.float64), high.astype(np.float64)  # a score below the floor comes too late
        best = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        everyone = np.arange(len(asked))
        heap = [(-np.inf, 0, everyone, np.full(len(asked), -np.inf), np.full(len(asked), np.inf))]
        while heap:
            _, at, who, lowest, highest = heapq.heappop(heap)
            who = who[(highest >= floors[who]) & (lowest <= high[who]) & (floors[who] <= high[who])]
            if not who.size:
                continue
            if len(self.nodes[at]) == 3:
                centres, radii, child = self.nodes[at]
                for i, (lowest, highest) in enumerate(zip(*self._bounds(centres, radii, asked[who]))):
                    heapq.heappush(heap, (-highest.max(), child + i, who, lowest, highest))
                continue
            first, last = self.nodes[at]
            scores = self.points[first:last] @ asked[who].T
            fits = (scores >= floors[who]) & (scores <= high[who]) & ((self.labels[first:last, None] == labels[who]) == same)
            row, column = np.nonzero(fits)
            if row.size:
                new = who[column], -scores[row, column], self.ids[first + row]
                best = tuple(map(np.concatenate, zip(best, new)))
                order = np.lexsort(best[::-1])
                starts = np.searchsorted(best[0][order], everyone)
                place = np.arange(len(order)) - starts[best[0][order]]
                order, place = order[place < want], place[place < want]
                best = tuple(column[order] for column in best)
                full = place == want - 1
                floors[best[0][full]] = -best[1][full]
        return best


def usable_rows(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the vector as whole multiples of 1/``scale``, one row per id."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    found = found.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vec")).alias("row"))
    return found.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def build_trees(candidates: DataFrame, blocks: int) -> DataFrame:
    """One cover tree for each random block of candidates: ``block`` and the pickled ``tree``."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        tree = CoverTree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vec"].to_list()))
        return pd.DataFrame({"block": rows["block"].iloc[:1], "tree": [pickle.dumps(tree)]})

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    return candidates.withColumn("block", block).groupBy("block").applyInPandas(build, "block int, tree binary")


def search_trees(trees: DataFrame, blocks: int, queries: DataFrame, chunks: int, same: bool, want: int) -> DataFrame:
    """The best ``want`` rows of each query and window over all trees.

    ``queries`` has ``query``, ``label``, ``vec`` and ``windows``, a list of lowest
    and highest scores; ``same`` asks for rows of the query's label or of all others.
    """
    def run(tree: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        windows = [(i, w, span["low"], span["high"]) for i, spans in enumerate(asked["windows"]) for w, span in enumerate(spans)]
        if not len(tree) or not windows:
            return pd.DataFrame(columns=["query", "window", "score", "vec_id"], dtype="int64")
        of, window, low, high = np.array(windows, np.int64).T
        vectors, labels = np.stack(asked["vec"].to_list()).astype(np.float64), asked["label"].to_numpy()
        place, score, vec_id = pickle.loads(tree["tree"].iloc[0]).search(vectors[of], labels[of], same, low, high, want)
        return pd.DataFrame({"query": asked["query"].to_numpy()[of[place]], "window": window[place],
                             "score": (-score).astype(np.int64), "vec_id": vec_id})

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = queries.withColumn("chunk", F.pmod(F.xxhash64("query"), F.lit(chunks)).cast("int")).withColumn("block", numbers(blocks))
    copied = trees.withColumn("chunk", numbers(chunks))
    found = copied.groupBy("block", "chunk").cogroup(dealt.groupBy("block", "chunk")).applyInPandas(run, FOUND)
    best = Window.partitionBy("query", "window").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= want)


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
         low_percent: int = 50, high_percent: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor and positive: exact results over all rows.

    ``rows`` has ``vec_id``, an integer ``label`` and ``embedding``; ``anchors`` is a
    condition on ``vec_id``. A positive is one of the first ``positives`` other rows
    of the anchor's label by score; its negatives are the first ``negatives`` rows of
    other labels with a score between ``low_percent`` and ``high_percent`` of its own.
    Scores are inner products of components rounded down to multiples of 1/``scale``,
    times ``scale`` squared, exact up to 2**53; ties go to the smaller id.

    Rows without id, label or vector, or with a component that is null or not finite,
    take no part. Of rows that share an id, the one with the smallest label and vector
    counts. Shorter vectors count as if they ended in zeros. Equal vectors of a label are
    searched for once, and only as many of them as can be asked for are candidates, so
    a vector that very many rows share costs no more than others. Other columns are
    ignored, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    points = usable_rows(rows, scale).checkpoint()
    count, width = points.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vec")), F.lit(0))).first()
    padding = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vec"))
    points = points.withColumn("vec", F.concat("vec", padding))

    alike = Window.partitionBy("label", "vec").orderBy("vec_id")
    candidates = points.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= max(positives + 1, negatives))
    blocks = count // BLOCK_ROWS + 1
    trees = build_trees(candidates.drop("place"), blocks).checkpoint()

    asked = points.where(anchors)
    queries = asked.groupBy("label", "vec").agg(F.min("vec_id").alias("query")).checkpoint()
    chunks = queries.count() // CHUNK_ROWS + 1

    def window(low: Column, high: Column) -> Column:
        return F.struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))

    # One more than asked for, as an anchor finds itself.
    everything = F.array(window(*map(F.lit, ANY_SCORE)))
    similar = search_trees(trees, blocks, queries.withColumn("windows", everything), chunks, True, positives + 1)
    similar = similar.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "score", "vec_id"))).alias("similar"))
    queries = queries.join(similar, "query").checkpoint()

    below = F.transform("similar", lambda p: window(F.ceil(p["score"] * low_percent / 100), F.floor(p["score"] * high_percent / 100)))
    hard = search_trees(trees, blocks, queries.withColumn("windows", below), chunks, False, negatives)
    hard = hard.groupBy("query").agg(F.collect_list(F.struct("window", "place", "score", "vec_id")).alias("hard"))
    answers = queries.join(hard, "query").select(F.col("label").alias("_label"), F.col("vec").alias("_vec"), "similar", "hard")

    # Null-safe, so that Spark shuffles both sides and can split a vector that many anchors share.
    own = asked.join(answers, asked["label"].eqNullSafe(answers["_label"]) & asked["vec"].eqNullSafe(answers["_vec"]))
    others = F.slice(F.filter("similar", lambda p: p["vec_id"] != F.col("vec_id")), 1, positives)
    pairs = own.select(F.col("vec_id").alias("anchor_id"), F.explode(others).alias("p"), "hard")
    pairs = pairs.select("anchor_id", "p", F.explode("hard").alias("n")).where(F.col("n.window") == F.col("p.place") - 1)
    return pairs.select("anchor_id", F.col("p.vec_id").alias("positive_id"), F.col("n.place").cast("int").alias("rank"),
                        F.col("n.vec_id").alias("negative_id"), F.col("p.score").alias("positive_score"), F.col("n.score").alias("negative_score"))
