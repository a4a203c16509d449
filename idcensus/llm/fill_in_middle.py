"""Rearranges documents so that a model learns to fill in their middle.

A text is cut at two line starts into prefix, middle and suffix, and the parts are
written with the middle last. Lines are counted by chunks: a rolling hash of the
content sets the chunk borders, so that passages which documents share fall into
the same chunks. Each worker remembers what it has counted in a chunk, keyed by the
chunk's own bytes. The counts of a text's chunks, added up, show which chunk holds
a cut, and only that one is searched for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idcensus.llm.corpus import stretches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"

WINDOW_STEPS = 5  # the rolling hash covers 2**5 bytes
CHUNK_BITS = 10  # a border every 2**10 bytes, on average
LEAST_CHUNK = 64  # bytes from one border to the next
MEMORY_BYTES = 64 << 20  # of chunks that a worker remembers

BYTE_HASHES = np.frombuffer(b"".join(hashlib.sha256(bytes([b])).digest()[:4] for b in range(256)), "<u4")


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``; a border depends only on the bytes shortly before it."""
    rolling = BYTE_HASHES[np.frombuffer(data, np.uint8)]
    for step in range(WINDOW_STEPS):
        width = 1 << step  # the hash of twice as many bytes, from two hashes side by side
        wider = rolling.copy()
        wider[width:] += rolling[:-width] << np.uint32(width)
        rolling = wider
    borders = np.flatnonzero(rolling < 1 << (32 - CHUNK_BITS)) + 1
    borders = borders[np.diff(borders, prepend=-LEAST_CHUNK) >= LEAST_CHUNK]
    ends = borders.tolist()
    return ends if ends and ends[-1] == len(data) else [*ends, len(data)]


def characters(data: bytes) -> int:
    """Code points of UTF-8 bytes, which need not begin or end with a whole one."""
    return int(np.count_nonzero(np.frombuffer(data, np.int8) >= -64))


class LineCounter:
    """Finds lines in texts and remembers line ends and code points of chunks."""

    def __init__(self, memory_bytes: int = MEMORY_BYTES):
        self.memory_bytes = memory_bytes
        self.known: dict[bytes, tuple[int, int]] = {}
        self.held = 0

    def summary(self, chunk: bytes) -> tuple[int, int]:
        """Line ends and code points of a chunk."""
        found = self.known.get(chunk)
        if found is None:
            found = chunk.count(b"\n"), characters(chunk)
            if self.held + len(chunk) > self.memory_bytes:
                self.known, self.held = {}, 0
            if len(chunk) <= self.memory_bytes:
                self.known[chunk] = found
                self.held += len(chunk)
        return found

    def read(self, data: bytes) -> TextLines:
        """Where the chunks of a text lie and what they hold."""
        ends = chunk_ends(data)
        starts = [0, *ends[:-1]]
        counts = np.array([self.summary(data[a:b]) for a, b in zip(starts, ends)], np.int64).reshape(-1, 2)
        return TextLines(data, starts, np.vstack([[0, 0], counts.cumsum(axis=0)]))


class TextLines:
    """A text whose lines can be found through the running counts of its chunks."""

    def __init__(self, data: bytes, starts: list[int], totals: np.ndarray):
        self.data, self.starts, self.totals = data, starts, totals
        self.lines = int(totals[-1, 0]) + bool(data and not data.endswith(b"\n"))

    def end_of(self, line: int) -> tuple[int, int]:
        """Bytes and code points up to the end of the ``line``-th line, counted from 1; 0 is the start."""
        if line == 0:
            return 0, 0
        if line > self.totals[-1, 0]:
            return len(self.data), int(self.totals[-1, 1])
        chunk = int(np.searchsorted(self.totals[:, 0], line)) - 1
        start = at = self.starts[chunk]
        for _ in range(line - int(self.totals[chunk, 0])):
            at = self.data.index(b"\n", at) + 1
        return at, int(self.totals[chunk, 1]) + characters(self.data[start:at])


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on seed and document only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: str, doc_id: int | None, counter: LineCounter, seed: int, percent: int, spm_percent: int) -> tuple:
    """Number of lines, form, code points of prefix and middle, and the text in that form."""
    data = text.encode()
    found = counter.read(data)
    first, second, chance, order = draws(seed, doc_id)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or chance % 100 >= percent:
        return found.lines, "plain", None, None, text
    (a, before), (b, until) = (found.end_of(line) for line in sorted(n % (found.lines + 1) for n in (first, second)))
    prefix, middle, suffix = data[:a].decode(), data[a:b].decode(), data[b:].decode()
    if order % 100 < spm_percent:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return found.lines, form, before, until - before, output


def transform(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Rearrange whole texts: ``doc_id``, ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``percent`` of the documents are rearranged, ``spm_percent`` of those with the
    suffix first (``spm``), the others with the prefix first (``psm``). The rest keep
    their text (``plain``), and so do empty texts and those that hold one of the marks,
    which could not be told from the marks set here. Null texts count as empty.

    Cuts, form and choice follow from ``seed`` and ``doc_id``, so repeated rows give
    equal results; documents without an id share one draw. A text without line ends is
    one line. Very long texts are read whole. Other columns are ignored, and an empty
    table gives an empty result.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = LineCounter()
        for batch in batches:
            for part in stretches(batch["text"]):
                rows = [(doc_id, *rearrange(text or "", doc_id, counter, seed, percent, spm_percent))
                        for doc_id, text in zip((None if i is pd.NA else int(i) for i in batch["doc_id"][part].astype("Int64")), batch["text"][part])]
                found = pd.DataFrame(rows, columns=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
                yield found.astype({"doc_id": "Int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restore(output: str = "output", form: str = "form") -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(output, ANY_MARK)
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))
