"""Token counts of documents for a SentencePiece model.

Counts come from a two-tier lookup on the map side: a broadcast table of the
most frequent segments (a word with the space before it) and, for the others,
a cache in each worker that encodes a segment when it first meets it. No
segment is shuffled, and the counts don't depend on what either tier holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idcensus.llm.tokenizers import SEGMENT, PieceCounter, per_worker

FREQUENT_SEGMENTS = 50_000
SAMPLE_DOCUMENTS = 2_000


def frequent_segments(docs: DataFrame, limit: int = FREQUENT_SEGMENTS,
                      sample_documents: int = SAMPLE_DOCUMENTS) -> list[str]:
    """The commonest segments of about ``sample_documents`` documents, at most ``limit``.

    The choice only decides how fast later lookups are.
    """
    rows = docs.count()
    sample = docs.select("text").sample(min(1.0, sample_documents / max(rows, 1)), seed=7)
    segments = F.explode(F.regexp_extract_all(F.concat(F.lit(" "), "text"), F.lit(SEGMENT.pattern), 0))
    counts = sample.select(segments.alias("segment")).groupBy("segment").count()
    top = counts.orderBy(F.desc("count"), "segment").limit(limit)
    return [r["segment"] for r in top.collect()]


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Count every whole text's tokens as the ``sentencepiece`` library does.

    ``model`` is the content of a model file whose pieces hold a space only in
    front and no line end. Returns one row per input row: ``doc_id``,
    ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).
    Null and empty texts have 0 of both. Repeated rows stay; other columns are
    ignored.
    """
    counter = PieceCounter((model, ()))
    pieces = map(counter.pieces.id_to_piece, range(len(counter.pieces)))
    if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces):
        raise ValueError("the model has pieces that cross a space or a line end")
    top = frequent_segments(docs)
    frequent = tuple(zip(top, counter.encode_segments(top))) if top else ()
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = per_worker(PieceCounter, shared.value).count
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                "n_tokens": [count(t) for t in batch["text"]]})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    counted = rows.mapInPandas(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
