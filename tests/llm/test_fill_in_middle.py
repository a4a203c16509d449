"""Rearranged documents: their form, their cuts and the way back."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from idcensus.llm.fill_in_middle import LineCounter, chunk_ends, restore, transform


def by_lines(doc_id, text, spm_percent=50):
    """The same result from a list of all lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, _, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text):
        return doc_id, len(lines), "plain", None, None, text
    a, b = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if order % 100 < spm_percent:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts():
    random = np.random.default_rng(1)
    words = ["über", "line", "\n", "\n\n", "a<S", "<", ">", "日本", "\r", " ", "x" * 90, " "]
    texts = [" ".join(random.choice(words, random.integers(1, 900))) for _ in range(60)]
    return texts + ["", None, "\n", "no line end", "a <P> b\nc", "<S>", "same\n" * 30_000, "y" * 300_000, texts[0], "🙂\n🙂"]


def test_equals_cutting_all_lines_and_restores_the_text(spark, documents):
    texts = made_up_texts()
    found = transform(documents(*texts, output=F.lit(1), form=F.lit("x"), n=F.lit(0)))
    rows = sorted(map(tuple, found.withColumn("back", restore()).collect()))
    for (*row, back), text in zip(rows, texts, strict=True):
        assert tuple(row) == by_lines(row[0], text)
        assert back == (text or "")


def test_documents_without_an_id_and_repeated_rows(spark, documents):
    rows = sorted(tuple(r)[1:] for r in transform(documents((None, "a\nb\nc"), (None, "a\nb\nc"))).collect())
    assert rows == [by_lines(None, "a\nb\nc")[1:]] * 2


def test_share_of_rearranged_documents(documents):
    docs = documents(*["one\ntwo\nthree"] * 400)
    counts = {r["form"]: r["count"] for r in transform(docs, percent=50, spm_percent=0).groupBy("form").count().collect()}
    assert counts.keys() == {"plain", "psm"} and 140 < counts["plain"] < 260


def test_empty_table(documents):
    assert transform(documents("a").where("false")).collect() == []


def test_shared_passages_fall_into_the_same_chunks():
    random = np.random.default_rng(2)
    shared = random.integers(32, 126, 40_000, np.uint8).tobytes()
    texts = [random.integers(32, 126, 777 * i, np.uint8).tobytes() + shared for i in (1, 2)]
    chunks = [{text[a:b] for a, b in zip([0, *chunk_ends(text)], chunk_ends(text))} for text in texts]
    assert len(b"".join(chunks[0] & chunks[1])) > 30_000


def test_counter_with_little_memory_gives_the_same_lines():
    data = "".join(t or "" for t in made_up_texts()).encode()
    small, large = LineCounter(500).read(data), LineCounter().read(data)
    lines = range(0, large.lines + 1, 97)
    assert [small.end_of(i) for i in lines] == [large.end_of(i) for i in lines]
