"""Word caches around the tokenizer libraries, for use inside tasks.

Both vocabularies here never merge across a space, so a text's tokens are those
of its words side by side, and a word needs encoding once per worker only.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable
from struct import pack

import numpy as np
import sentencepiece
import tokenizers

# Words remembered per worker process; a full cache starts again. Longer words, such
# as sentences in scripts without spaces, are forgotten after their text.
CACHE_WORDS = 500_000
CACHED_LENGTH = 64

# A line end, or a word with the spaces before it, or spaces at a line's end.
SEGMENT = re.compile("\n| *[^ \n]+| +")

# Letters of Western European languages, and marks that can end a word. Apostrophes
# and the signs around special strings mean more to tokenizers.
LETTERS = "".join(c for c in map(chr, range(256)) if re.match("[A-Za-zÀ-ÖØ-öø-ÿ]", c))
MARKS = "".join(c for c in string.punctuation if c not in "'<|>")
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([{re.escape(MARKS)}]*)")

_workers: dict[tuple[str, int], object] = {}


def forget_long(known: dict, new: Iterable) -> None:
    """Take long ones among ``new`` words out of a cache, which bounds its bytes."""
    for word in new:
        if len(word) > CACHED_LENGTH:
            del known[word]


def per_worker(make, content):
    """``make(content)``, once per worker process and content."""
    key = (make.__name__, hash(content))
    if key not in _workers:
        _workers.clear()
        _workers[key] = make(content)
    return _workers[key]


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` file that drops white space."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.words: dict[bytes, bytes] = {}
        self.letters = self._letter_table()

    def _letter_table(self) -> dict[int, str]:
        """How the merges see each of ``LETTERS``; empty if that depends on the letters around it."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if not normalizer or not splitter:
            return {}

        def parts(text: str) -> list[str]:
            return [part for part, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))]

        table = {ord(c): "".join(parts(c)) for c in LETTERS}
        return table if parts(LETTERS + MARKS) == [LETTERS.translate(table), MARKS] else {}

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Token ids of each word.

        Most words are letters with or without marks behind. Their letters go
        straight to the merges, which saves most of the library's time for a word.
        """
        plain, whole = [], {}
        for word in words:
            text = word.decode()
            found = self.letters and PLAIN_WORD.fullmatch(text)
            if found:
                plain.append((word, *found.groups()))
            else:
                whole[text] = word
        for marks in {marks for _, _, marks in plain}:
            if marks.encode() not in self.words:
                whole[marks] = marks.encode()
        found = self.tokenizer.encode_batch(list(whole), add_special_tokens=False)
        ids = {word: np.array(e.ids, "<u4").tobytes() for word, e in zip(whole.values(), found)}
        merge, table = self.tokenizer.model.tokenize, self.letters
        for word, letters, marks in plain:
            own = [token.id for token in merge(letters.translate(table))]
            ids[word] = pack(f"<{len(own)}I", *own) + (ids.get(marks.encode()) or self.words.get(marks.encode(), b""))
        return ids

    def encode(self, text: str | None) -> bytes:
        """Token ids of the text, each as four little-endian bytes."""
        words, known = (text or "").encode().split(), self.words
        new = list({w for w in words if w not in known})
        if len(known) + len(new) > CACHE_WORDS:
            known.clear()
            new = list(set(words))
        found = self._encode_words(new) if new else {}
        known.update(found)
        ids = b"".join([known[w] for w in words])
        forget_long(known, found)
        return ids


class PieceCounter:
    """Counts the tokens of texts for a SentencePiece model.

    ``frequent`` maps common segments to their token counts; others are encoded
    once and remembered in ``seen``.
    """

    def __init__(self, content: tuple[bytes, tuple[tuple[str, int], ...]]):
        model, frequent = content
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.frequent = dict(frequent)
        self.seen: dict[str, int] = {}

    def encode_segments(self, segments: list[str]) -> list[int]:
        """Token counts of segments, each on its own.

        The library puts a space before every input. A line end keeps that
        space apart from the segment; the two tokens are taken off again.
        """
        found = self.pieces.encode(["\n" + s for s in segments], num_threads=1)
        return [len(ids) - 2 for ids in found]

    def count(self, text: str | None) -> int:
        """Number of tokens of the whole text; 0 if it is null or empty."""
        if not text:
            return 0
        segments = SEGMENT.findall(" " + text.replace("▁", " "))
        frequent, seen = self.frequent, self.seen
        counts = list(map(frequent.get, segments))
        missed = [s for s, n in zip(segments, counts) if n is None] if None in counts else []
        new = list({s for s in missed if s not in seen})
        if len(seen) + len(new) > CACHE_WORDS:
            seen.clear()
            new = list(set(missed))
        if new:
            seen.update(zip(new, self.encode_segments(new)))
        total = sum(filter(None, counts)) + sum(map(seen.__getitem__, missed))
        forget_long(seen, new)
        return total
