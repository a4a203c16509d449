"""Column expressions: trimming, strict integers, the digit rule, dates, decoding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from idcensus.functions import (
    birthday,
    clean_text,
    decode_sex,
    encode_sex,
    gender_from_parity,
    has_digit_prefix,
    normalize_run_date,
    parse_integer,
)


def _one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_strips_control_and_space_characters(spark):
    values = ["\x00\t a b\r\n", " x ", "　x", "", None]
    assert _one_column(spark, values, clean_text) == ["a b", "x", "　x", "", None]


@pytest.mark.parametrize("text, expected", [
    ("-3", -3), ("+5", 5), ("07", 7), ("0", 0),
    ("3.0", None), ("X", None), ("1e1", None), ("１", None), ("", None), (None, None),
    ("99999999999", None),
])
def test_parse_integer_accepts_only_signed_ascii_integers(spark, text, expected):
    assert _one_column(spark, [text], lambda c: parse_integer(c, "int")) == [expected]


@pytest.mark.parametrize("text, passes", [
    ("1abc", True), ("99000119900315", True), ("1abc\n", True), ("1abc\r\n", True),
    ("1 ", True), ("1\u0085", True), ("1abc ", True),
    ("1a\nb", False), ("1\n\n", False), ("1 x", False), ("1\r\r", False),
    (" 1", False), ("\t1", False), ("E12345678", False), ("１２", False),
    ("", False), (None, False),
])
def test_digit_prefix_rule(spark, text, passes):
    assert _one_column(spark, [text], has_digit_prefix) == [passes]


def test_birthday_needs_fourteen_characters(spark):
    values = ["99000119900315", "990010200002291234", "9900261990", None]
    assert _one_column(spark, values, birthday) == ["19900315", "20000229", None, None]


def test_gender_parity_handles_negatives_and_nulls(spark):
    values = [1, 2, 0, -3, -4, None]
    got = _one_column(spark, values, gender_from_parity, "int")
    assert got == ["male", "female", "female", "male", "female", None]


def test_sex_codes_round_trip(spark):
    genders = ["male", "female", "other", None]
    codes = _one_column(spark, genders, encode_sex)
    assert codes == [1, 0, -1, -1]
    assert _one_column(spark, codes, decode_sex, "int") == ["male", "female", "female", "female"]
    assert _one_column(spark, [2, None], decode_sex, "int") == ["female", "female"]


@pytest.mark.parametrize("arg, day, year", [
    ("20171220", "20171220", 2017),
    ("20160229", "20160229", 2016),
    ("20170230", "20170302", 2017),
    ("20171232", "20180101", 2017),
    ("20171301", "20180101", 2017),
    ("20170100", "20161231", 2017),
    ("2017122099", "20171220", 2017),
    ("20171218 ", "20171218", 2017),
    ("201712", None, None),
    ("2017-12-20", None, None),
    ("2017121a", None, None),
    ("", None, None),
    (None, None, None),
])
def test_run_dates_roll_over_leniently(spark, arg, day, year):
    row = _one_column(spark, [arg], normalize_run_date)[0]
    assert (row["stat_date"], row["age_year"]) == (day, year)
