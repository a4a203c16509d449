"""Language-model scores from a Bloom filter of quantised n-gram counts.

The model keeps no n-gram. A count is quantised to a level, the whole part of
its base-2 logarithm plus one, and the n-gram is entered once per level up to
its own; a lookup probes level by level until one is missing (Talbot and
Osborne, "Randomised Language Modelling for Statistical Machine Translation",
ACL 2007). The filter grows with the n-grams entered, so that lookups go wrong
as rarely in a large corpus as in a small one. It is broadcast, at about 1.3
bytes for each level of each n-gram.

Counts cover every training document. Beside the model's score stands an exact
unigram score as a base line. It takes the commonest words from a broadcast
table and joins the others with the full counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idcensus.llm.corpus import held_out, lower_words, stretches
from idcensus.session import ensure_checkpoint_dir, work_path

END = np.uint64(1)  # stands for the end of a text among word hashes
FALSE_HITS = 0.01  # chance that a lookup finds a level that was never entered
PROBES = 4
FREQUENT_WORDS = 100_000
PRIOR = 2.0  # weight of the unigram estimate in a bigram's probability
# The filter is built in slices; all probes of an n-gram fall into one slice.
SLICES = 256
MIN_SLICE_BYTES = 4096  # in smaller slices chance could gather too many n-grams


def tokens(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all lower-case words with an end after each text, and the texts' lengths."""
    found = [lower_words(text) for text in texts]
    lengths = np.fromiter(map(len, found), np.int64, len(found)) + 1
    out = np.full(lengths.sum(), END)
    inside = np.ones(out.size, bool)
    inside[np.cumsum(lengths) - 1] = False
    out[inside] = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(found)), np.uint64, inside.sum())
    return out, lengths


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def bigrams(found: np.ndarray) -> np.ndarray:
    """Hashes of each token with the one before it; a text begins after the end of another."""
    before = np.concatenate([[END], found[:-1]])
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + found)


def levels(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(float))[1]


def level_count(level: np.ndarray) -> np.ndarray:
    """The count that a level stands for: the middle of its range, 0 for level 0."""
    return np.where(level > 1, 0.75 * 2.0**level - 0.5, level)


def bytes_needed(entries: int, false_hits: float = FALSE_HITS) -> int:
    """Size of a filter in which a lookup of what is not among its ``entries`` hits with chance ``false_hits``."""
    filled = false_hits ** (1 / PROBES)
    bits = -entries * PROBES / np.log1p(-filled)
    return SLICES * max(int(np.ceil(bits / 8 / SLICES)), MIN_SLICE_BYTES)


def positions(grams: np.ndarray, level: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slice and bit of every probe for n-grams at a level; a slice has ``bits`` bits, below 2**32."""
    at, low = mix(grams + np.uint64(level * 0x632BE59BD9B4E019 % (1 << 64))), np.uint64(0xFFFFFFFF)
    step = at >> np.uint64(32) | np.uint64(1)
    for i in range(PROBES):
        yield grams & np.uint64(SLICES - 1), ((at + np.uint64(i) * step) & low) * np.uint64(bits) >> np.uint64(32)


def lookup(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Levels of n-grams in a filter of ``SLICES`` rows of bytes, by repeated probes."""
    grams, places = np.unique(grams, return_inverse=True)
    out, left, bits = np.zeros(grams.size, np.int64), np.arange(grams.size), table.shape[1] * 8
    for level in range(1, 64):
        there = np.ones(left.size, bool)
        for part, bit in positions(grams[left], level, bits):
            there &= (table[part, bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        left = left[there]
        if not left.size:
            break
        out[left] = level
    return out[places]


def count_ngrams(docs: DataFrame) -> DataFrame:
    """Counts of all words and word pairs: ``pair``, ``gram`` and ``n``.

    Tasks count what they read, so one shuffle is left. It goes by slice of the
    filter, which then needs none.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in stretches(batch["text"]):
                found, _ = tokens(batch["text"][part])
                for pair, grams in ((False, found), (True, bigrams(found))):
                    gram, n = np.unique(grams, return_counts=True)
                    yield pd.DataFrame({"pair": pair, "gram": gram.view(np.int64), "n": n})

    found = docs.select("text").mapInPandas(run, "pair boolean, gram bigint, n bigint")
    # For two's complement numbers this is the slice that ``positions`` uses.
    dealt = found.withColumn("slice", F.col("gram").bitwiseAND(SLICES - 1)).repartition("slice")
    return dealt.groupBy("slice", "pair", "gram").agg(F.sum("n").alias("n")).drop("slice")


def build_filter(counts: DataFrame, size: int | None = None) -> np.ndarray:
    """Enter all counted n-grams into a filter on the executors.

    It has ``size`` bytes, by default as many as the n-grams' levels need.
    Each task sends the slices that it has n-grams for; after ``count_ngrams``
    these are different ones.
    """
    if size is None:
        # A number has as many binary digits as its level says.
        size = bytes_needed(counts.agg(F.sum(F.length(F.bin("n")))).first()[0] or 0)
    width = size // SLICES

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            grams, level = batch["gram"].to_numpy().view(np.uint64), levels(batch["n"].to_numpy())
            for i in range(1, int(level.max(initial=0)) + 1):
                for part, bit in positions(grams[level >= i], i, width * 8):
                    for own in np.unique(part):
                        table, mine = slices.setdefault(int(own), np.zeros(width, np.uint8)), bit[part == own]
                        np.bitwise_or.at(table, mine >> np.uint64(3), np.uint8(1) << (mine & np.uint64(7)).astype(np.uint8))
        yield pd.DataFrame({"part": list(slices), "table": [t.tobytes() for t in slices.values()]})

    table = np.zeros((SLICES, width), np.uint8)
    for row in counts.select("gram", "n").mapInPandas(run, "part int, table binary").toLocalIterator(prefetchPartitions=True):
        table[row["part"]] |= np.frombuffer(row["table"], np.uint8)
    return table


def score(docs: DataFrame, filter_bytes: int | None = None) -> DataFrame:
    """Score every whole text with a bigram model of the documents not held out.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words
    and one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (exact smoothed unigrams) and ``score`` (the model), both log10
    probabilities of the text. A null text is an empty one. Repeated rows stay;
    without training documents all words are unknown. The model's filter takes the
    size that its n-grams need, unless ``filter_bytes`` names one.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_out(7, 2).alias("held_out"), "text")
    folder = work_path(spark, "ngrams")
    count_ngrams(rows.where("NOT held_out")).write.partitionBy("pair").parquet(folder)
    counts = spark.read.schema("gram bigint, n bigint, pair boolean").parquet(folder)
    words = counts.where("NOT pair")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = words.orderBy(F.desc("n"), "gram").limit(FREQUENT_WORDS).select("gram", "n").toPandas().sort_values("gram")
    table = build_filter(counts, filter_bytes)
    shared = spark.sparkContext.broadcast((table, top["gram"].to_numpy(), top["n"].to_numpy()))
    floor = np.log10(total + distinct + 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, frequent, frequent_n = shared.value
        for batch in batches:
            for part in stretches(batch["text"]):
                found, lengths = tokens(batch["text"][part])
                starts = np.cumsum(lengths) - lengths
                single = level_count(lookup(table, found))
                before = np.concatenate([level_count(lookup(table, np.array([END]))), single[:-1]])
                both = np.minimum(level_count(lookup(table, bigrams(found))), np.minimum(single, before))
                alone = np.minimum((single + 1) / (total + distinct + 1), 1.0)
                chance = np.log10((both + PRIOR * alone) / (before + PRIOR))

                word = found.view(np.int64)
                place = np.minimum(np.searchsorted(frequent, word), max(len(frequent) - 1, 0))
                common = frequent[place] == word if len(frequent) else np.zeros(word.size, bool)
                exact = np.log10(np.where(common, frequent_n[place], 0) + 1.0) if len(frequent) else np.zeros(word.size)
                edges = np.concatenate([[0], np.cumsum(~common)])
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"][part], "held_out": batch["held_out"][part], "n_tokens": lengths,
                    "known": np.add.reduceat(common, starts, dtype=np.int64), "base": np.add.reduceat(exact, starts),
                    "rare": np.split(word[~common], edges[starts[1:]]), "score": np.add.reduceat(chance, starts)})

    scored = rows.mapInPandas(run, "doc_id bigint, held_out boolean, n_tokens bigint, known bigint, base double, "
                                   "rare array<bigint>, score double").checkpoint()
    scored = scored.withColumn("row", F.monotonically_increasing_id())  # fixed by the checkpoint
    rare = scored.select("row", F.explode("rare").alias("_gram"))
    rest = rare.join(words, F.col("_gram") == F.col("gram")).groupBy(F.col("row").alias("_row")).agg(
        F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("log"))
    joined = scored.join(rest, F.col("row") == F.col("_row"), "left")
    return joined.select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("log", F.lit(0.0)) - F.col("n_tokens") * float(floor)).alias("base_score"), "score")
