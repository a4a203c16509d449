"""Token counts, the token store and random shards."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from idcensus.llm import sharding, token_counts, token_store
from idcensus.llm.jobs import tokenizer_file
from idcensus.llm.tokenizers import CACHED_LENGTH, PieceCounter, WordTokenizer
from idcensus.session import work_path

# Made-up texts with odd spacing, special strings, other scripts and very long words.
TEXTS = ["", None, " ", "\n", "a", "  two  spaces \n\n next\tline ", "▁x ▁", "<s></s><unk> <|endoftext|>it's",
         "Straße ﬁ Ünïcode 中文字 한국 مرحبا", "é = ̸x", "nul\x00 \x1c sep\x85a b", "x" * 30_000,
         "the cat sat " * 5_000, "a", "a"]


def test_token_counts_equal_the_library(documents):
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = token_counts.count_tokens(documents(*TEXTS, n_tokens=F.lit("clash")), model).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        assert r["n_tokens"] == len(library.encode(text)), text[:40]
        assert r["n_bytes"] == len(text.encode())
        assert r["over_limit"] == (r["n_tokens"] > 4096)


def test_token_counts_of_an_empty_table(documents):
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    assert token_counts.count_tokens(documents("a").limit(0), model).count() == 0


def test_token_counts_on_sample_data(spark, small_dir):
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in token_counts.count_tokens(docs, model).collect():
        assert r["n_tokens"] == len(library.encode(texts[r["doc_id"]]))


def library_ids(definition: str, text: str | None) -> list[int]:
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_store_returns_the_library_ids_in_order(spark, documents):
    definition = tokenizer_file("word_bpe_49k.json").read_text()
    target = work_path(spark, "test-tokens")
    docs = documents(*TEXTS, (None, "no id"), ids=F.lit("clash"))
    token_store.write_tokens(docs, target, definition)
    rows = token_store.read_tokens(spark, target).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, *range(len(TEXTS))]
    start = 0
    for r in rows:
        expected = library_ids(definition, "no id" if r["doc_id"] is None else TEXTS[r["doc_id"]])
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected
        assert (r["start"], r["n_tokens"]) == (start, len(expected))
        start += len(expected)
    some = token_store.read_tokens(spark, target, [5, 8]).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in some] == [5, 8]
    assert some[1]["start"] == next(r["start"] for r in rows if r["doc_id"] == 8)
    assert token_store.read_tokens(spark, target, []).collect() == []


def test_reading_few_documents_skips_row_groups_of_others(spark, documents, capsys):
    target = work_path(spark, "test-tokens")
    token_store.write_tokens(documents("a", "b"), target, tokenizer_file("word_bpe_49k.json").read_text())
    token_store.read_tokens(spark, target, [1, 7]).explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert any("LessThanOrEqual(first_id,7)" in line and "GreaterThanOrEqual(last_id,7)" in line for line in pushed)


def test_store_of_an_empty_table(spark, documents):
    target = work_path(spark, "test-tokens")
    token_store.write_tokens(documents("a").limit(0), target, tokenizer_file("word_bpe_49k.json").read_text())
    assert token_store.read_tokens(spark, target).count() == 0


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_shards_hold_every_row_once(spark, documents, shards):
    docs = documents(*TEXTS, *[f"copy {i % 3}" for i in range(200)], (None, None), shard=F.lit("clash"))
    written = sharding.write_shards(docs, work_path(spark, "test-shards"), shards, bucket_bytes=2_000)
    rows = [(r["record"]["doc_id"], r["record"]["text"], r["shard"], r["slot"]) for r in written.collect()]
    assert sorted(str(r[:2]) for r in rows) == sorted(str((r["doc_id"], r["text"])) for r in docs.collect())
    sizes = [sorted(slot for *_, s, slot in rows if s == shard) for shard in range(shards)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1


def test_shards_mix_the_rows(spark, documents):
    docs = documents(*[f"text {i}" for i in range(2_000)])
    rows = sharding.write_shards(docs, work_path(spark, "test-shards"), 2, bucket_bytes=5_000).collect()
    ids = [r["record"]["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.1


def test_shards_of_an_empty_table(spark, documents):
    assert sharding.write_shards(documents("a").limit(0), work_path(spark, "test-shards")).count() == 0


def test_words_encode_as_the_library_does():
    definition = tokenizer_file("word_bpe_49k.json").read_text()
    encoder = WordTokenizer(definition)
    assert encoder.letters
    for text in ["it's don't. I'LL, we're's! Abc?!; a.b ,, ...", "<|endoftext|>. <|ENDOFTEXT|> <|endoftext|>",
                 "ÉCOLE, Straße. été a.́ İstanbul K. ſ! ×÷ naïve:", "x1 1,5 a_b 東京. 　  b\x85c", "", None]:
        expected = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert list(memoryview(encoder.encode(text)).cast("I")) == expected


def test_word_caches_forget_long_words():
    encoder = WordTokenizer(tokenizer_file("word_bpe_49k.json").read_text())
    counter = PieceCounter((tokenizer_file("piece_bpe_32k.model").read_bytes(), ()))
    for text in ["short " + "long" * 100 + "!" * 80, "long" * 100 + "!" * 80 + " " + "!" * 80]:
        assert list(memoryview(encoder.encode(text)).cast("I")) == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert counter.count(text) == len(counter.pieces.encode(text))
    assert b"short" in encoder.words and max(map(len, encoder.words)) <= CACHED_LENGTH
    assert set(counter.seen) == {" short"}
