"""How many of the leaks that an exhaustive search finds the candidate search finds too."""

from __future__ import annotations

import numpy as np

from idcensus.llm.corpus import lower_words, read_table
from idcensus.llm.decontaminate import MIN_ORDERED, STEP, find_items, matches


def exhaustive(texts: dict[int, str], items: dict[int, str]) -> dict[tuple[int, int], float]:
    """Every item against every passage of every text."""
    split = {i: lower_words(text) for i, text in items.items()}
    terms = {w: n for n, w in enumerate(sorted(set().union(*split.values())))}
    counts = np.zeros((len(terms), len(split)), np.float32)
    for column, words in enumerate(split.values()):
        np.add.at(counts, ([terms[w] for w in words], column), 1)
    lengths, reach = counts.sum(axis=0), max(map(len, split.values()))
    found: dict[tuple[int, int], float] = {}
    for doc_id, text in texts.items():
        words = lower_words(text)
        windows = [words[max(at - reach, 0):at + 2 * STEP + reach] for at in range(0, max(len(words), 1), STEP)]
        present = np.zeros((len(windows), len(terms)), np.float32)
        for row, window in enumerate(windows):
            present[row, [terms[w] for w in set(window) if w in terms]] = 1
        # No passage holds more of an item in order than it holds at all.
        for row, column in np.argwhere(present @ counts >= MIN_ORDERED * lengths):
            item = list(split)[column]
            share = matches(split[item], windows[row])
            if share >= MIN_ORDERED:
                found[doc_id, item] = max(share, found.get((doc_id, item), 0))
    return found


def test_search_finds_what_an_exhaustive_search_finds(spark, mid_dir):
    docs, benchmark = read_table(spark, mid_dir, "documents"), read_table(spark, mid_dir, "benchmark")
    edited = []  # items with every sixth word replaced or left out, each inside other text
    rows = [r for r in benchmark.collect() if r["text"]]
    carriers = [r["text"].split()[:120] for r in docs.where("length(text) > 900").orderBy("doc_id").limit(len(rows)).collect()]
    for i, (row, carrier) in enumerate(zip(rows, carriers)):
        words = row["text"].split()
        changed = [w if n % 6 else "other" for n, w in enumerate(words)] if i % 2 else [w for n, w in enumerate(words) if n % 6]
        edited.append((10_000_000 + i, " ".join([*carrier[:60], *changed, *carrier[60:]])))
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame(edited, "doc_id bigint, text string"))
    expected = exhaustive({r["doc_id"]: r["text"] for r in docs.collect()}, {r["item_id"]: r["text"] for r in rows})
    found = {(r["doc_id"], r["item_id"]) for r in find_items(docs, benchmark).collect()}
    print(f"exhaustive {len(expected)}, found of them {len(found & expected.keys())}, others {len(found - expected.keys())}")
    given, changed = ({pair for pair in expected if (pair[0] >= 10_000_000) == new} for new in (False, True))
    assert given and len(changed) > 0.9 * len(edited)
    for pairs in (given, changed):
        assert len(found & pairs) >= 0.9 * len(pairs)
    assert found <= expected.keys()
