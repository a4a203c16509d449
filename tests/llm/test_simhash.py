"""SimHash fingerprints and groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from idcensus.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for i in fps:
            for j in fps:
                if (fps[i] ^ fps[j]).bit_count() <= distance and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_groups_equal_brute_force(documents):
    rng = random.Random(5)
    words = [f"W{i}" for i in range(50)]
    texts = [None, "", " \n", "one", "One", "a\x1cb c d É é", "x " * 70_000]
    for _ in range(25):  # made-up texts, each with copies that change a word or two
        base = rng.choices(words, k=rng.choice([3, 4, 5, 60, 300]))
        for edits in (0, 0, 1, 2):
            copy = base.copy()
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(rng.choice([" ", "\n", "\t "]).join(copy))
    rows = simhash.near_duplicates(documents(*texts, fp=F.lit("clash"))).collect()
    fps = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["fp"] % (1 << 64) for r in rows} == fps
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_groups(fps, 4)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 7])
def test_links_join_up_every_near_pair(spark, distance, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_BLOCK", 5)
    rng = random.Random(distance)
    fps = set()
    for _ in range(12):
        base = rng.getrandbits(64)
        fps |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, distance + 1))) for _ in range(12)}
    nodes = dict(enumerate(sorted(fps)))
    points = [(i, int(np.uint64(f).astype(np.int64))) for i, f in nodes.items()]
    links = simhash.near_links(spark.createDataFrame(points, "node bigint, fp bigint"), distance).collect()
    assert all((nodes[r["src"]] ^ nodes[r["dst"]]).bit_count() <= distance for r in links)
    group = {i: i for i in nodes}
    for _ in nodes:
        for r in links:
            group[r["src"]] = group[r["dst"]] = min(group[r["src"]], group[r["dst"]])
    assert group == plain_groups(nodes, distance)


def test_one_document_of_each_group_stays(documents):
    docs = documents("a b c d e", "a b c d e", "other words stand here now", (7, "unlike both of them"),
                     (7, "unlike both of them"), (None, "without an id at all"), _first=F.lit("clash"))
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in kept.collect()) == [
        (False, 0), (False, 2), (False, 7), (True, 0)]


def test_different_texts_stay_under_one_or_no_id(documents):
    texts = ["one text of some words", "quite another line of words here", "and a third that is like neither"]
    docs = documents(*[(i, t + end) for i, end in ((None, " none"), (7, " seven")) for t in texts], (None, texts[0] + " seven"))
    kept = [(r["doc_id"], r["text"]) for r in simhash.one_per_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([(i, t + end) for i, end in ((None, " none"), (7, " seven")) for t in texts], key=str)


def test_empty_table(documents):
    assert simhash.near_duplicates(documents("a").limit(0)).count() == 0
