"""Mixes of sources: targets, balance and repeatability."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from idcensus.llm.source_mixing import decide_block, mix, source_targets

DOCS = "doc_id bigint, text string, source string"


def reshared(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Targets by handing on what is over a source's limit until nothing is."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, open_, left = {}, dict(weight), share * sum(sizes.values())
    while open_:
        over = [s for s in open_ if left * open_[s] / sum(open_.values()) > most * sizes[s]]
        if not over:
            return targets | {s: left * w / sum(open_.values()) for s, w in open_.items()}
        for s in over:
            targets[s] = most * sizes[s]
            del open_[s]
        left = share * sum(sizes.values()) - sum(targets.values())
    return targets


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 5, "b": 1000, "c": 70, "é": 20, "Z": 400, None: 60}, {"a": 10}, {"a": 0, "b": 0}])
def test_targets_equal_those_of_repeated_resharing(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"), (3, 1, 2), 1.5, 2)
    assert {r["source"]: r["target"] for r in found.collect()} == pytest.approx(reshared(sizes))


def corpus(spark, documents=6000):
    """Made-up texts of very different length; one source holds half of them."""
    random = np.random.default_rng(4)
    sizes = random.lognormal(3, 1, documents).astype(int)
    rows = [(i, "w " * int(n), "abcdef"[max(int(random.integers(-5, 6)), 0)]) for i, n in enumerate(sizes)]
    return spark.createDataFrame(rows + [(documents, "w " * 9000, "a")], DOCS)


def test_sources_meet_their_targets(spark):
    found = mix(corpus(spark), block_rows=300).toPandas()
    assert len(found) == 6001 and found["copies"].between(0, 2).all()
    found["words"] = found["size"] * found["copies"]
    by_source = found.groupby("source").agg(size=("size", "sum"), whole=("source_size", "first"), target=("target", "first"), words=("words", "sum"))
    assert (by_source["size"] == by_source["whole"]).all()
    assert by_source["target"].to_dict() == pytest.approx(reshared(by_source["size"].to_dict()))
    assert ((by_source["words"] - by_source["target"]).abs() < 0.01 * by_source["target"]).all()


def test_same_result_under_any_partitioning(spark):
    docs = corpus(spark, 800)
    rows = [sorted(map(tuple, mix(df, block_rows=100).collect())) for df in (docs, docs.repartition(7).orderBy(F.rand(1)))]
    assert rows[0] == rows[1]


def test_odd_rows(spark):
    rows = [(1, None, "a"), (1, None, "a"), (2, "", None), (3, "one two", None), (None, "one", "b"), (None, "one", "b"), (4, " \n", "c")]
    found = mix(spark.createDataFrame(rows, DOCS).withColumns({"size": F.lit("x"), "block": F.lit(1), "_source": F.lit(2)}))
    rows = found.collect()
    assert len(rows) == 7 and sum(r["size"] for r in rows) == 4
    assert mix(spark.createDataFrame([], DOCS)).collect() == []


def test_documents_are_drawn_as_often_as_their_chance_says():
    sizes = np.sort(np.random.default_rng(6).lognormal(5, 1, 300).astype(int))[::-1]
    runs = np.array([decide_block(np.full(300, 0.3), sizes, np.random.default_rng(i), True) for i in range(600)])
    assert set(np.unique(runs)) == {0.0, 1.0}
    assert np.abs(runs.mean(axis=0) - 0.3).max() < 0.1
    assert np.percentile(np.abs(runs @ sizes - 0.3 * sizes.sum()), 95) < 0.01 * sizes.sum()
