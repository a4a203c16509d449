"""Identity-number decoding: birthday, birth year, age, gender, label codes.

The identity number arrives split in two parts: the first holds the region
code (6 characters) followed by the birthday ``yyyyMMdd`` (8 characters); the
second is the single character whose parity gives the sex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from idcensus.functions.text import parse_integer

MALE = "male"
FEMALE = "female"

# Reject reasons in the order they are tested.
REJECT_REASONS = ("null_imei", "bad_uid", "bad_second_id", "short_id", "bad_birth_year")

# Shortest cleaned first part that holds a whole birthday.
MIN_FIRST_ID_LENGTH = 14


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def birthday(first_id: Column | str) -> Column:
    """Characters 7-14 of the cleaned first part; null when it is too short.

    Kept as text: ``19951399`` is a birthday even though no such date exists.
    """
    c = _col(first_id)
    return F.when(F.length(c) >= MIN_FIRST_ID_LENGTH, F.substring(c, 7, 8))


def birth_year(birthday_col: Column | str) -> Column:
    """First four characters of the birthday, as an integer (null if not one)."""
    return parse_integer(F.substring(_col(birthday_col), 1, 4), "int")


def age_in_year(birth_year_col: Column | str, year: Column | int) -> Column:
    """Age as the run year minus the birth year; month and day are ignored."""
    year_col = year if isinstance(year, Column) else F.lit(int(year))
    return (year_col.cast("int") - _col(birth_year_col)).cast("int")


def gender_from_parity(n: Column | str) -> Column:
    """Even values are female and odd values (negative ones too) male."""
    c = _col(n)
    return F.when(c % 2 == 0, F.lit(FEMALE)).when(c % 2 != 0, F.lit(MALE))


def encode_sex(gender: Column | str) -> Column:
    """Training-label code: male 1, female 0, anything else -1."""
    c = _col(gender)
    return F.when(c == MALE, F.lit(1)).when(c == FEMALE, F.lit(0)).otherwise(F.lit(-1))


def decode_sex(code: Column | str) -> Column:
    """Label text: code 1 is male, every other code (null too) female."""
    c = _col(code)
    return F.when(c == 1, F.lit(MALE)).otherwise(F.lit(FEMALE))
