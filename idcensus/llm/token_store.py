"""Token ids of a corpus in compressed blocks, in document order.

A store is a folder with two Parquet tables. ``dictionary`` has one row: a
zstandard dictionary trained on sampled documents and its SHA-256 ``hash``.
``blocks`` holds runs of documents: each document's ids are one zstandard frame
of their own, so a short document is read without its neighbours, and
``offsets`` says where its frame lies in ``data``. Blocks carry the hash of the
dictionary that they need, and reading with another one fails.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idcensus.llm.tokenizers import WordTokenizer, per_worker

BLOCK_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS = 500
LEVEL = 3
RANGES = 100  # of ids that a read looks for, at most

BLOCKS = ("part int, first_id bigint, last_id bigint, first_token bigint, hash string, "
          "id_bytes int, doc_ids array<bigint>, n_tokens array<bigint>, offsets array<bigint>, data binary")


def train_dictionary(samples: Sequence[bytes]) -> bytes:
    """A zstandard dictionary for the samples.

    Training needs a certain variety; with less, the samples themselves serve,
    which the format allows as well.
    """
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, list(samples)).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def sample_texts(docs: DataFrame, count: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Texts of the ``count`` documents whose ids hash lowest."""
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)
    ids = [r["doc_id"] for r in picked.collect() if r["doc_id"] is not None]
    rows = docs.where(F.col("doc_id").isin(ids)).select("text").limit(count)
    return [r["text"] or "" for r in rows.collect()]


def write_tokens(docs: DataFrame, target: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode whole texts and write a store of their ids under ``target``.

    ``tokenizer`` is the content of a ``tokenizers`` file that drops white
    space. Every document gets ``end_id`` appended, so that null and empty texts
    have one token. Documents lie in ascending ``doc_id`` order, null first;
    repeated rows stay. Other columns are ignored.
    """
    spark = docs.sparkSession
    local = WordTokenizer(tokenizer)
    small = local.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 and end_id < 1 << 16
    kind = "<u2" if small else "<u4"
    end = np.array([end_id], "<u4").tobytes()

    def ids(encoder: WordTokenizer, text: str | None) -> np.ndarray:
        return np.frombuffer(encoder.encode(text) + end, "<u4").astype(kind)

    dictionary = train_dictionary([ids(local, t).tobytes() for t in sample_texts(docs)])
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, data binary").coalesce(1) \
        .write.parquet(f"{target}/dictionary")
    shared = spark.sparkContext.broadcast((tokenizer, dictionary))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        definition, trained = shared.value
        encoder = per_worker(WordTokenizer, definition)
        packer = zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(trained))
        part, first_token = TaskContext.get().partitionId(), 0
        doc_ids, counts, frames, size = [], [], [], 0

        def block() -> pd.DataFrame:
            offsets = np.cumsum([0, *map(len, frames)])
            return pd.DataFrame([[part, doc_ids[0], doc_ids[-1], first_token, digest, np.dtype(kind).itemsize,
                                  doc_ids, counts, offsets, b"".join(frames)]],
                                columns=[c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                found = ids(encoder, text)
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                counts.append(found.size)
                frames.append(packer.compress(found.tobytes()))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    first_token += sum(counts)
                    doc_ids, counts, frames, size = [], [], [], 0
        if frames:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(run, BLOCKS).write.parquet(f"{target}/blocks")


def read_tokens(spark: SparkSession, target: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Read a store: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the tokens of all documents before this one; ``ids`` are
    little-endian 32-bit numbers. With ``doc_ids``, only blocks that can hold
    them are read and only their frames are unpacked.
    """
    row = spark.read.parquet(f"{target}/dictionary").first()
    shared = spark.sparkContext.broadcast((row["hash"], bytes(row["data"])))
    blocks = spark.read.schema(BLOCKS).parquet(f"{target}/blocks")
    per_part = blocks.select("part", F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)").alias("n"))
    per_part = per_part.groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        # Plain comparisons, which Parquet can check against a row group's statistics.
        runs = np.array_split(np.array(sorted(wanted), np.int64), min(len(wanted), RANGES)) if wanted else []
        inside = [(F.col("first_id") <= int(r[-1])) & (F.col("last_id") >= int(r[0])) for r in runs]
        blocks = blocks.where(reduce(or_, inside, F.col("first_id").isNull()) if inside else F.lit(False))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest, trained = shared.value
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained))
        for batch in batches:
            for b in batch.itertuples():
                if b.hash != digest:
                    raise ValueError(f"block needs dictionary {b.hash}, the store has {digest}")
                starts = b.part_start + b.first_token + np.cumsum([0, *b.n_tokens])
                rows = []
                for i, doc_id in enumerate(b.doc_ids):
                    if wanted is None or doc_id in wanted:
                        raw = unpacker.decompress(b.data[b.offsets[i]:b.offsets[i + 1]])
                        ids = np.frombuffer(raw, f"<u{b.id_bytes}").astype("<u4")
                        rows.append((doc_id, starts[i], ids.size, ids.tobytes()))
                found = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"])
                yield found.astype({"doc_id": "Int64"})

    return blocks.join(starts, "part").mapInPandas(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
