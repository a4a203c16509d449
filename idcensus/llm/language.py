"""Language identification by a recurrent network that reads bytes.

A bidirectional gated recurrent network reads each word's bytes and gives every
position a probability for each language; a document's probabilities are the
mean over all its positions. The network is small and trained here, in numpy,
by backpropagation through time. Words are read on their own, so a worker reads a
word once however often it occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idcensus.llm.corpus import WORD_SEPARATORS, held_out, stretches
from idcensus.llm.tokenizers import per_worker

UNKNOWN = "und"
# Longer words are read in stretches of this many bytes.
STRETCH = 24
WORD = re.compile(rb"[^\x20\x09-\x0D]{1,%d}" % STRETCH)
HIDDEN = 16
STEPS = 500
BATCH = 256
SAMPLE_DOCUMENTS = 300
SAMPLE_WORDS = 200
CACHE_WORDS = 500_000
ROWS = 1024  # words that the network reads at once


def pad(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of bytes, and which places hold one."""
    width = max(map(len, words))
    data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
    return data, np.arange(width) < np.fromiter(map(len, words), int, len(words))[:, None]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def softmax(x: np.ndarray) -> np.ndarray:
    """Over the last axis."""
    chance = np.exp(x - x.max(axis=-1, keepdims=True))
    return chance / chance.sum(axis=-1, keepdims=True)


class ByteTagger:
    """The network: two gated recurrent layers, one per direction, and a softmax per position."""

    def __init__(self, languages: list[str], seed: int = 11):
        rng, h = np.random.default_rng(seed), HIDDEN
        self.languages = languages
        self.weights = {"out": rng.normal(0, 0.1, (2 * h, len(languages))), "bias": np.zeros(len(languages))}
        for d in "fb":  # forward and backward; gates in the order update, reset, new
            self.weights |= {f"in_{d}": rng.normal(0, 0.3, (256, 3 * h)), f"state_{d}": rng.normal(0, 0.2, (h, 3 * h))}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _step(self, direction: str, data: np.ndarray, state: np.ndarray):
        """States after one more byte each, then the gates and values they come from."""
        h = HIDDEN
        x, s = self.weights[f"in_{direction}"][data], state @ self.weights[f"state_{direction}"]
        gates = sigmoid(x[:, :2 * h] + s[:, :2 * h])
        update, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(x[:, 2 * h:] + reset * s[:, 2 * h:])
        return new + update * (state - new), update, reset, new, s[:, 2 * h:]

    def _read(self, direction: str, data: np.ndarray, there: np.ndarray):
        """States after each position, and what backpropagation needs of each step."""
        states = np.zeros((*data.shape, HIDDEN), np.float32)
        state, steps = np.zeros((len(data), HIDDEN), np.float32), []
        for t in range(data.shape[1]) if direction == "f" else reversed(range(data.shape[1])):
            here = there[:, t, None]
            after, *gates = self._step(direction, data[:, t], state)
            steps.append((t, state, *gates, here))
            state = np.where(here, after, state)
            states[:, t] = state
        return states, steps

    def positions(self, data: np.ndarray, there: np.ndarray):
        """Language probabilities of every position, with the passes behind them."""
        (forward, f), (backward, b) = self._read("f", data, there), self._read("b", data, there)
        states = np.concatenate([forward, backward], axis=2)
        return softmax(states @ self.weights["out"] + self.weights["bias"]), states, {"f": f, "b": b}

    def gradients(self, data: np.ndarray, there: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy over positions, by backpropagation through time."""
        h = HIDDEN
        chance, states, passes = self.positions(data, there)
        error = (chance - np.eye(len(self.languages), dtype=np.float32)[target][:, None]) * there[..., None]
        error /= there.sum()
        out = {"out": np.einsum("nth,ntl->hl", states, error), "bias": error.sum(axis=(0, 1))}
        inner = error @ self.weights["out"].T
        for d, steps in passes.items():
            recur, into = self.weights[f"state_{d}"], inner[..., :h] if d == "f" else inner[..., h:]
            out[f"in_{d}"], out[f"state_{d}"] = np.zeros((256, 3 * h), np.float32), np.zeros_like(recur)
            later = np.zeros((len(data), h), np.float32)
            for t, state, update, reset, new, s_new, here in reversed(steps):
                total = later + into[:, t]
                mine = total * here
                d_new = mine * (1 - update) * (1 - new**2)
                d_update = mine * (state - new) * update * (1 - update)
                d_reset = d_new * s_new * reset * (1 - reset)
                by_input = np.concatenate([d_update, d_reset, d_new], axis=1)
                by_state = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                np.add.at(out[f"in_{d}"], data[:, t], by_input)
                out[f"state_{d}"] += state.T @ by_state
                later = np.where(here, mine * update + by_state @ recur.T, total)
        return out

    def fit(self, words: list[bytes], targets: np.ndarray, steps: int = STEPS, seed: int = 5) -> ByteTagger:
        """Adam over random batches of words; every position of a word has the word's language."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            picked = rng.integers(0, len(words), BATCH)
            found = self.gradients(*pad([words[i] for i in picked]), targets[picked])
            rate = 0.02 * (1 - 0.9 * step / steps)
            for k, g in found.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                scale = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
                self.weights[k] -= (rate * mean[k] / (1 - 0.9**step) / scale).astype(np.float32)
        return self

    def word_sums(self, words: list[bytes]) -> np.ndarray:
        """Per word, the language probabilities summed over its positions.

        Words of one length are read together, which needs no padding and keeps no
        steps for backpropagation.
        """
        out = np.zeros((len(words), len(self.languages)), np.float32)
        sizes = np.fromiter(map(len, words), int, len(words))
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            for rows in np.split(same, range(ROWS, len(same), ROWS)):
                data = np.frombuffer(b"".join([words[i] for i in rows]), np.uint8).reshape(len(rows), size)
                logits = np.tile(self.weights["bias"], (size, len(rows), 1))
                for direction, into in zip("fb", np.split(self.weights["out"], 2)):
                    state = np.zeros((len(rows), HIDDEN), np.float32)
                    for t in range(size)[::1 if direction == "f" else -1]:
                        state = self._step(direction, data[:, t], state)[0]
                        logits[t] += state @ into
                out[rows] = softmax(logits).sum(axis=0)
        return out


class WordReader:
    """A network with the results for the words that a worker has met."""

    def __init__(self, model: ByteTagger):
        self.model = model
        self.known: dict[bytes, int] = {}
        self.sums = np.zeros((0, len(model.languages)), np.float32)

    def text_sums(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Per text, the language probabilities summed over all positions of its words.

        New words of all texts are read at once, as the network is slow on a few.
        """
        cut = [WORD.findall(text.encode().lower()) for text in texts]
        words = set().union(*cut)
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > CACHE_WORDS:
            self.known, new = {}, list(words)
        if new:
            start, end = len(self.known), len(self.known) + len(new)
            if end > len(self.sums):
                more = np.zeros((end, self.sums.shape[1]), np.float32)
                self.sums = np.concatenate([self.sums, more])
            self.sums[start:end] = self.model.word_sums(new)
            self.known.update(zip(new, range(start, end)))
        places = (np.fromiter(map(self.known.__getitem__, w), int, len(w)) for w in cut)
        return [self.sums[p].sum(axis=0, dtype=float) for p in places]


def train(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ByteTagger | None:
    """Fit on up to ``sample_documents`` documents of each ``lang``, ``SAMPLE_WORDS`` random words each.

    Documents held out by ``held_out(4, 2)`` are never used. None if no document
    has both a language and words.
    """
    usable = docs.select("doc_id", "lang", "text").where(~held_out(4, 2) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(sample_documents))
    picked = usable.groupBy("lang", place.alias("place")).agg(F.min("doc_id").alias("_id")).select("_id")
    words = F.slice(F.shuffle(F.split("text", WORD_SEPARATORS), 1), 1, SAMPLE_WORDS)
    rows = usable.join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select("doc_id", "lang", words.alias("w"))
    found = [(r["lang"], w) for r in sorted(rows.collect(), key=lambda r: (r["doc_id"], r["lang"]))
             for w in WORD.findall(" ".join(r["w"]).encode().lower())]
    languages = sorted({lang for lang, _ in found})
    if not languages:
        return None
    # As many words of each language, so that none is favoured.
    rng, places = np.random.default_rng(2), {lang: [] for lang in languages}
    for i, (lang, _) in enumerate(found):
        places[lang].append(i)
    size = max(map(len, places.values()))
    chosen = np.concatenate([rng.choice(p, size) for p in places.values()])
    targets = np.repeat(np.arange(len(languages)), size)
    return ByteTagger(languages).fit([found[i][1] for i in chosen], targets)


def language(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Column:
    """A column for frames with ``text``: the text's language and its ``score``.

    Learns from ``doc_id``, ``text`` and ``lang`` of ``docs``, without those held
    out; predictions use the whole text only. ``score`` is the mean probability of
    the language. Texts that are null or have no letter, and all texts if there
    was nothing to learn from, are ``und`` with score 0; ``½`` and ``²`` are no letters.
    Very long texts are read whole, an empty table gives no rows, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, sample_documents))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        reader = per_worker(WordReader, model) if model else None
        for batch in batches:
            out = [(UNKNOWN, 0.0)] * len(batch)
            for part in stretches(batch):
                texts = {i: t for i, t in enumerate(batch[part], part.start) if reader and t and any(map(str.isalpha, t))}
                for i, total in zip(texts, reader.text_sums(texts.values()) if texts else ()):
                    best = int(total.argmax())
                    out[i] = model.languages[best], min(total[best] / total.sum(), 1.0)
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    return predict("text")


def identify(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every row; repeated rows stay."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_out(4, 2).alias("held_out"),
                       language(docs, sample_documents).alias("found"))
    return rows.select("doc_id", "held_out", "found.*")
