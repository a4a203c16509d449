"""Recovers records whose identity number was mistyped by one character.

A valid number is cut into parts and listed once without each of them. A mistyped one has
its wrong character in one part, so both are the same around it. Only such pairs are
compared. No number meets all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idcensus.functions.text import clean_text, has_digit_prefix, is_signed_int
from idcensus.operators.transforms import decode_identities

FULL_WIDTH_DIGITS = "".join(chr(0xFF10 + i) for i in range(10))

# Reasons that a mistyped first part can have.
MISTYPED = ("short_id", "bad_birth_year")

# Fewer parts give fewer rows to shuffle, and more numbers that agree by chance.
PARTS = 4


def keys_around_parts(text: str, size: Column) -> list[Column]:
    """What surrounds each part, for a text that has ``size`` characters or should have them."""
    bounds = [F.floor(size * i / PARTS).cast("int") for i in range(PARTS + 1)]
    return [F.concat(size.cast("string"), F.lit(f"/{i}/"), F.left(F.col(text), start), F.right(F.col(text), size - stop))
            for i, (start, stop) in enumerate(zip(bounds, bounds[1:]))]


def read_as_typed(c: Column | str) -> Column:
    """Text with full-width digits as ASCII ones, trimmed."""
    return clean_text(F.translate(c, FULL_WIDTH_DIGITS, "0123456789"))


def repair_identities(cert: DataFrame) -> DataFrame:
    """Lost raw identity pairs with the one valid identity that they can stand for.

    Lost are records that fail the digit rule or are rejected as ``short_id`` or
    ``bad_birth_year``. A valid identity fits if its second part is the same and its
    first part differs by at most one character. An equal one wins; otherwise exactly
    one must fit. ``record_count`` counts the lost records of the pair.
    """
    raw = {"raw_first_id": "first_id_number", "raw_second_id": "second_id_number", "passes": "passes"}
    rows = decode_identities(cert.withColumn("passes", has_digit_prefix("first_id_number")), 0, keep=raw)
    valid = rows.where("passes AND reject_reason IS NULL").select("first_id_number", "second_id_number").distinct()

    lost = rows.where((~F.col("passes") | F.col("reject_reason").isin(*MISTYPED)) & F.col("raw_first_id").isNotNull() & F.col("raw_second_id").isNotNull())
    lost = lost.groupBy("raw_first_id", "raw_second_id").agg(F.count(F.lit(1)).alias("record_count"))
    second = read_as_typed("raw_second_id")
    number = F.when(is_signed_int(second), second.try_cast("int").cast("string"))
    lost = lost.withColumns({"typed": read_as_typed("raw_first_id"), "second_id_number": F.coalesce(number, second)})

    listed = valid.withColumn("key", F.explode(F.array(*keys_around_parts("first_id_number", F.length("first_id_number")))))
    # The valid number can be one character shorter or longer.
    around = [key for change in (-1, 0, 1) for key in keys_around_parts("typed", F.length("typed") + change)]
    found = lost.withColumn("key", F.explode(F.array(*around))).join(listed, ["second_id_number", "key"])
    found = found.withColumn("distance", F.levenshtein("typed", "first_id_number", 1)).where(F.col("distance") >= 0)
    fits = found.groupBy("raw_first_id", "raw_second_id", "second_id_number", "record_count").agg(
        F.collect_set(F.struct("distance", "first_id_number")).alias("fits"))
    best = F.array_min("fits")
    return fits.where((best["distance"] == 0) | (F.size("fits") == 1)).select(
        "raw_first_id", "raw_second_id", best["first_id_number"].alias("first_id_number"), "second_id_number", "record_count")
