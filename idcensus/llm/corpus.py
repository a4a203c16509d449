"""What the corpus operators share: tables, words and hold-out splits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD_SEPARATORS = r"[\x20\x09-\x0D]+"

# Characters of text that array code works on at once.
STRETCH_CHARS = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(modulus: int, remainder: int, key: str = "doc_id") -> Column:
    """True for rows kept out of fitting: ``crc32(key as text) mod modulus == remainder``.

    A null key belongs to the fitting side.
    """
    bucket = F.crc32(F.col(key).cast("string")) % modulus
    return F.coalesce(bucket == remainder, F.lit(False))


def lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text with A-Z in lower case; other letters stay as they are.

    ``bytes`` methods know ASCII only, which gives exactly the separators of
    ``WORD_SEPARATORS``.
    """
    return text.encode().lower().split() if text else []


def stretches(texts: pd.Series, chars: int = STRETCH_CHARS) -> Iterator[slice]:
    """Runs of texts with about ``chars`` characters together, or one longer text."""
    ends = texts.str.len().fillna(0).cumsum().to_numpy()
    at = 0
    while at < len(ends):
        stop = max(int(np.searchsorted(ends, (ends[at - 1] if at else 0) + chars, "right")), at + 1)
        yield slice(at, stop)
        at = stop
