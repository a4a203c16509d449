"""Near-duplicate groups of documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint: the bitwise majority of the hashes of
its word shingles. Documents whose fingerprints differ in a few bits are
linked, and linked documents form a group.

Links are found without comparing all pairs. A fingerprint is cut into
``max_distance + 1`` segments laid out as a ring. If two fingerprints differ in
at most ``max_distance`` bits, some segment starts a chain in which the first
``n`` segments together differ in at most ``n - 1`` bits, for every ``n``
(the pigeonring principle: Qin and Xiao, "Pigeonring: A Principle for Faster
Thresholded Similarity Search", VLDB 2018). So the first segment agrees, and
either the second agrees too, or one half of the second and one half of the
third do. These exact agreements are the join keys; the rest of the chain is
checked bit by bit before the whole distance is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idcensus.llm.corpus import lower_words
from idcensus.operators.graph import connected_components
from idcensus.session import ensure_checkpoint_dir

BITS = 64
SEED = 42
# Shingles whose bits are counted at once, which bounds memory for long texts.
COUNT_BLOCK = 1 << 15
# Fingerprints of one bucket compared in one task; larger buckets are cut into
# blocks of this size and every pair of blocks is compared, on any executor.
BUCKET_BLOCK = 2048


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text: a bit is set if more than half of the shingle hashes have it.

    A text with fewer words than a shingle is one shingle; one without words
    (or null) has fingerprint 0.
    """
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    count = max(len(words) - shingle_words + 1, 1)
    starts = np.concatenate(([0], ends[:count - 1] + 1)).tolist()
    stops = ends[-count:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, COUNT_BLOCK):
        spans = zip(starts[at:at + COUNT_BLOCK], stops[at:at + COUNT_BLOCK])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and its fingerprint as a signed 64-bit number ``fp``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": values.view(np.int64)})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInPandas(run, "doc_id bigint, fp bigint")


def segments(max_distance: int) -> list[int]:
    """Bit masks of the ``max_distance + 1`` ring segments, lowest bits first."""
    edges = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _halves(mask: int) -> tuple[int, int]:
    low = (mask & -mask).bit_length() - 1
    middle = (low + mask.bit_length()) // 2
    first = mask & ((1 << middle) - 1)
    return first, mask ^ first


def probe_masks(max_distance: int) -> list[tuple[int, int]]:
    """(start segment, mask) of every exact agreement that a chain can rest on."""
    ring = segments(max_distance)
    if len(ring) < 3:
        return [(i, mask) for i, mask in enumerate(ring)]
    out = []
    for i, first in enumerate(ring):
        second, third = ring[(i + 1) % len(ring)], ring[(i + 2) % len(ring)]
        out.append((i, first | second))
        out += [(i, first | a | b) for a in _halves(second) for b in _halves(third)]
    return out


def _near(fp: np.uint64, others: np.ndarray, start: int, ring: list[int]) -> np.ndarray:
    """Positions in ``others`` reached by a chain from ``start``; the last link is the full distance."""
    at = np.arange(others.size)
    differing, chain = others ^ fp, 0
    for length in range(1, len(ring) + 1):
        chain |= ring[(start + length - 1) % len(ring)]
        keep = np.bitwise_count(differing & np.uint64(chain)) < length
        at, differing = at[keep], differing[keep]
    return at


def spanning_links(nodes: np.ndarray, fps: np.ndarray, start: int,
                   ring: list[int]) -> list[tuple[int, int]]:
    """Links that connect a bucket's near fingerprints: at most one per node, never all pairs."""
    links, left = [], np.arange(fps.size)
    while left.size > 1:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            node = reached.pop()
            near = _near(fps[node], fps[left], start, ring)
            links += [(int(nodes[node]), int(nodes[other])) for other in left[near]]
            reached.extend(left[near])
            left = np.delete(left, near)
    return links


def near_links(points: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (``src``, ``dst``) that join up all ``points`` within ``max_distance`` bits.

    ``points`` has one row per distinct fingerprint: ``node`` and ``fp``.
    Fingerprints further apart are linked only through others between them.
    """
    probes, ring = probe_masks(max_distance), segments(max_distance)
    signed = [(mask - (1 << BITS)) if mask >> (BITS - 1) else mask for _, mask in probes]
    keys = F.array(*[F.struct(F.lit(i).alias("probe"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(signed)])
    rows = points.select("node", "fp", F.explode(keys).alias("k")).select("k.*", "node", "fp")
    bucket = Window.partitionBy("probe", "key")
    rows = rows.select("*", F.count(F.lit(1)).over(bucket).alias("size"),
                       F.row_number().over(bucket.orderBy("node")).alias("rank"))
    block = F.floor((F.col("rank") - 1) / BUCKET_BLOCK).cast("int")
    last = F.floor((F.col("size") - 1) / BUCKET_BLOCK).cast("int")
    rows = rows.where("size > 1").select("probe", "key", "node", "fp", block.alias("block"),
                                         F.explode(F.sequence(F.lit(0), last)).alias("other"))
    groups = rows.groupBy("probe", "key", F.least("block", "other").alias("a"),
                          F.greatest("block", "other").alias("b")).agg(
        F.collect_list("node").alias("nodes"), F.collect_list("fp").alias("fps"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [link for probe, nodes, fps in zip(batch["probe"], batch["nodes"], batch["fps"])
                     for link in spanning_links(np.asarray(nodes), np.asarray(fps).view(np.uint64),
                                                probes[probe][0], ring)]
            yield pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

    return groups.select("probe", "nodes", "fps").mapInPandas(run, "src bigint, dst bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``max_distance`` bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``fp`` and ``component_id``, the smallest
    ``doc_id`` of its group. Null and empty texts share fingerprint 0 and so
    form a group. Repeated rows stay repeated. A null ``doc_id`` takes part
    with its fingerprint but never names a group unless no other id is there.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    points = marked.groupBy("fp").agg(F.min("doc_id").alias("node"))
    links = near_links(points.where("node IS NOT NULL"), max_distance).checkpoint()
    linked = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    groups = connected_components(linked, links)
    groups = points.join(groups, "node", "left").select(
        F.col("fp").alias("_fp"), F.coalesce("component", "node").alias("component_id"))
    # The null-safe condition makes Spark shuffle both sides afresh, so that it
    # can split the partition of a fingerprint shared by very many copies.
    joined = marked.join(groups, marked["fp"].eqNullSafe(groups["_fp"]))
    return joined.select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest ``doc_id`` stays.

    All columns are kept. Rows are told apart by keys of their own, so different
    texts stay even if they share a ``doc_id`` or have none. A row without one
    gives way to any other row of its group.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # The checkpoint fixes the keys.
    keyed = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).checkpoint()
    texts = keyed.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))
    groups = near_duplicates(texts, shingle_words, max_distance).select(F.col("doc_id").alias("row"), "component_id")
    ids = keyed.select("row", F.col("doc.doc_id").alias("doc_id"))
    first = groups.join(ids, "row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first"))
    return keyed.join(first.select("first.row"), "row", "left_semi").select("doc.*")
