"""Find benchmark items in documents, also when they are paraphrased.

Passages (overlapping runs of words) and benchmark items are TF-IDF vectors over
the items' content words. A long item is searched by overlapping parts of a
passage's length, as no passage is like the whole of it. A randomised singular value decomposition of all
passages, added up across the executors, gives a small latent space; passages
close to an item or a part in it are candidates, unless their full vectors lie far apart. A
candidate counts if it has most of the
item's words in the same order (longest common subsequence) and enough of the
words with which the item ends, its answer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idcensus.llm.corpus import lower_words, stretches
from idcensus.session import ensure_checkpoint_dir

STEP = 16  # a passage starts every STEP words and is two steps long
RANK = 32
MIN_LATENT = 0.38  # cosine in the latent space that makes a candidate
MIN_COSINE = 0.42  # and of its TF-IDF vectors that leaves it one
MIN_ORDERED = 0.6
MIN_ANSWER = 0.5
ANSWER_WORDS = 8
MIN_TERMS = 8  # words by which an item or part is searched at least, if it has so many
PART_ITEMS = 100_000  # benchmark rows that are broadcast at once
MIN_ITEM_WORDS = 8
BLOCK_CELLS = 1 << 25  # cosines held at once


def common_subsequence(item: list[bytes], text: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit per item word."""
    masks: dict[bytes, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    rest = full
    for word in text:
        hit = rest & masks.get(word, 0)
        rest = ((rest + hit) | (rest - hit)) & full
    return len(item) - rest.bit_count()


def matches(item: list[bytes], text: list[bytes]) -> float:
    """Share of the item's words found in order; 0 if too few of its answer's words are there."""
    answer, there = item[-ANSWER_WORDS:], Counter(text)
    found = sum((Counter(answer) & there).values())
    return common_subsequence(item, text) / len(item) if found >= MIN_ANSWER * len(answer) else 0.0


def parts(item: list[bytes]) -> list[list[bytes]]:
    """What an item is searched by: itself, or overlapping parts if it is over two passages long."""
    size = 2 * STEP
    if len(item) <= 2 * size:
        return [item]
    return [item[at:at + size] for at in [*range(0, len(item) - size, STEP), len(item) - size]]


def search_terms(items: list[list[bytes]]) -> list[bytes]:
    """The words by which different items are searched.

    Function words, found in many items, tell nothing about one. But items may
    also share a reading passage or a template, so the rarest words of each part
    stay if it would have too few.
    """
    spread = Counter(w for words in items for w in set(words))
    kept = {w for w, n in spread.items() if n <= max(0.02 * len(items), 3)}
    short = [own for words in items for part in parts(words) if len((own := set(part)) & kept) < MIN_TERMS]
    return sorted(kept.union(*(sorted(own, key=lambda w: (spread[w], w))[:MIN_TERMS] for own in short)))


def lay_out(texts: list[list[bytes]], terms: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place and number of every known term in a row of texts, and the place where each text starts.

    Texts start at whole steps with an empty step between them, so that no
    passage holds words of two texts.
    """
    steps = np.array([0, *(len(words) // STEP + 2 for words in texts)])
    starts = np.cumsum(steps) * STEP + STEP
    found = np.fromiter(map(terms.get, chain.from_iterable(texts), repeat(-1)), np.int64)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    places = np.arange(found.size) + np.repeat(starts[:-1] - np.cumsum(lengths) + lengths, lengths)
    return places[found >= 0], found[found >= 0], starts


def passages(places: np.ndarray, terms: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Passage and term of every distinct pair, sorted; passage ``p`` starts at place ``p * STEP``."""
    last = places // STEP * size + terms
    pairs = np.sort(np.concatenate([last, last - size]), kind="stable")
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], size)


def sum_rows(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``values`` over equal, sorted ``keys``."""
    edges = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[edges], np.add.reduceat(values, edges) if edges.size else values


def cosines(near: np.ndarray, item: np.ndarray, firsts: np.ndarray, having: np.ndarray, squares: np.ndarray,
            item_terms: np.ndarray) -> np.ndarray:
    """TF-IDF cosines of (passage, item) pairs.

    Passage ``p`` has the terms ``having[firsts[p]:firsts[p + 1]]``, ``squares`` are the
    terms' squared weights, and ``item_terms`` holds ``item * len(squares) + term``, sorted.
    """
    if not near.size:
        return np.zeros(0)
    lengths = firsts[near + 1] - firsts[near]
    ends = np.cumsum(lengths)
    terms = having[np.arange(ends[-1]) + np.repeat(firsts[near] - ends + lengths, lengths)]
    keys = np.repeat(item, lengths) * len(squares) + terms
    place = np.minimum(np.searchsorted(item_terms, keys), item_terms.size - 1)
    both = np.where(item_terms[place] == keys, squares[terms], 0.0)
    shared, own = (np.add.reduceat(x, ends - lengths) for x in (both, squares[terms]))
    owners, known = np.divmod(item_terms, len(squares))
    return shared / np.sqrt(own * np.bincount(owners, squares[known], minlength=item.max() + 1)[item])


def add_up(frame: DataFrame, make: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple[int, ...],
           size: int) -> np.ndarray:
    """Sum of ``make(passages, terms)`` over all rows: per task first, then in a few tasks, then here."""
    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            for places, terms in zip(batch["places"], batch["terms"]):
                total += make(*passages(np.frombuffer(places, "<i8"), np.frombuffer(terms, "<i8"), size))
        yield pd.DataFrame({"total": [total.tobytes()]})

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            for found in batch["total"]:
                total += np.frombuffer(found).reshape(shape)
        yield pd.DataFrame({"total": [total.tobytes()]})

    found = frame.mapInPandas(part, "total binary").repartition(8).mapInPandas(whole, "total binary")
    return sum((np.frombuffer(r["total"]).reshape(shape) for r in found.collect()), np.zeros(shape))


def latent_space(frame: DataFrame, weights: np.ndarray, rank: int = RANK, seed: int = 23) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix, as columns.

    A random projection finds their range in one pass over the passages and a
    second pass turns it into singular vectors (Halko, Martinsson and Tropp,
    "Finding Structure with Randomness", SIAM Review 2011).
    """
    def gram_times(basis: np.ndarray) -> np.ndarray:
        weighted = (basis * weights[:, None]).astype(np.float32)

        def make(rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
            out = np.zeros(basis.shape)
            if rows.size:
                _, sums = sum_rows(rows, weighted[terms])
                passage = np.cumsum(np.diff(rows, prepend=rows[0]) != 0)
                order = np.argsort(terms, kind="stable")
                found, sums = sum_rows(terms[order], sums[passage[order]])
                out[found] = sums * weights[found, None]
            return out
        return add_up(frame, make, basis.shape, len(weights))

    start = np.random.default_rng(seed).normal(size=(len(weights), min(rank, len(weights))))
    basis, _ = np.linalg.qr(gram_times(start))
    values, vectors = np.linalg.eigh(basis.T @ gram_times(basis))
    return basis @ vectors[:, ::-1][:, np.sort(values)[::-1] > 1e-9 * max(values.max(initial=0), 1e-300)]


def find_items(docs: DataFrame, benchmark: DataFrame, part_items: int = PART_ITEMS) -> DataFrame:
    """Benchmark items in documents: ``doc_id``, ``item_id`` and the best ``match``.

    ``benchmark`` has ``item_id`` and ``text``. It is broadcast in parts of about
    ``part_items`` rows, and each part is searched for in all documents. ``match`` is the share of
    the item's words found in order. Items of fewer than ``MIN_ITEM_WORDS`` words match
    nothing, as any text can hold them by chance; null and empty ones are among
    them. Null and empty texts match nothing either, and very long ones are read whole. Rows with equal
    ``doc_id`` and ``item_id`` become one. Other columns are ignored, and an empty
    table on either side gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    parts = benchmark.count() // part_items + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = [find_part(docs, benchmark.where(part == i)) for i in range(parts)]
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(F.max("match").alias("match"))


def find_part(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``find_items`` for items that fit in memory; a document's matches may be spread over rows."""
    spark = docs.sparkSession
    rows = benchmark.select("item_id", "text").collect()
    same: dict[tuple[bytes, ...], list[int]] = {}
    for r in rows:
        if len(words := lower_words(r["text"])) >= MIN_ITEM_WORDS:
            same.setdefault(tuple(words), []).append(r["item_id"])
    items = [(ids, list(words)) for words, ids in same.items()]
    result = "doc_id bigint, item_id bigint, match double"
    if not items:
        return spark.createDataFrame([], result)
    terms = {w: i for i, w in enumerate(search_terms([words for _, words in items]))}
    shared = spark.sparkContext.broadcast((terms, items))

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in stretches(batch["text"]):
                places, found, starts = lay_out([lower_words(t) for t in batch["text"][part]], shared.value[0])
                yield pd.DataFrame({"places": [places.tobytes()], "terms": [found.tobytes()],
                                    "passages": [int(starts[-1]) // STEP]})

    located = docs.select("text").mapInPandas(locate, "places binary, terms binary, passages bigint").checkpoint()
    total = located.agg(F.sum("passages")).first()[0] or 0
    having = add_up(located, lambda _, t: np.bincount(t, minlength=len(terms)).astype(float), (len(terms),), len(terms))
    weights = np.log((total + 1) / (having + 1)) + 1e-3
    space = latent_space(located, weights)
    searched = [(i, part) for i, (_, words) in enumerate(items) for part in parts(words)]
    whole = np.array([i for i, _ in searched])
    pairs = sorted({i * len(terms) + terms[w] for i, (_, part) in enumerate(searched) for w in part if w in terms})
    item_terms = np.array(pairs, np.int64)
    vectors = np.zeros((len(searched), space.shape[1]))
    owners, known = np.divmod(item_terms, len(terms))
    np.add.at(vectors, owners, weights[known, None] * space[known])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    model = spark.sparkContext.broadcast(((space * weights[:, None]).astype(np.float32), vectors.astype(np.float32), weights**2, item_terms, whole))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (terms, items), (projection, vectors, squares, item_terms, whole) = shared.value, model.value
        block = min(max(BLOCK_CELLS // len(vectors), 1), 4096)
        for batch in batches:
            for part in stretches(batch["text"]):
                texts = [lower_words(t) for t in batch["text"][part]]
                places, found, starts = lay_out(texts, terms)
                rows, having = passages(places, found, len(terms))
                at, sums = sum_rows(rows, projection[having])
                sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
                best: dict[tuple[int, int], float] = {}
                firsts = np.append(np.flatnonzero(np.diff(rows, prepend=-1)), rows.size)
                for first in range(0, len(at), block):
                    near, item = np.nonzero(sums[first:first + block] @ vectors.T >= MIN_LATENT)
                    near += first
                    close = cosines(near, item, firsts, having, squares, item_terms) >= MIN_COSINE
                    for row, number in sorted(set(zip(near[close].tolist(), whole[item[close]].tolist()))):
                        place = int(at[row]) * STEP
                        text = int(np.searchsorted(starts, place + STEP, "right")) - 1
                        if best.get((text, number)) == 1.0:
                            continue
                        start, words = place - int(starts[text]), items[number][1]
                        share = matches(words, texts[text][max(start - len(words), 0):start + 2 * STEP + len(words)])
                        if share >= MIN_ORDERED:
                            best[text, number] = max(share, best.get((text, number), 0.0))
                ids = batch["doc_id"][part].astype("Int64").array
                out = [(ids[text], item_id, share) for (text, item), share in best.items() for item_id in items[item][0]]
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "match"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(search, result)
