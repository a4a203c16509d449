"""Column expressions: text cleaning, identity decoding and run dates."""

from idcensus.functions.dates import age_year_of_day, day_start, normalize_run_date
from idcensus.functions.identity import (
    FEMALE,
    MALE,
    REJECT_REASONS,
    age_in_year,
    birth_year,
    birthday,
    decode_sex,
    encode_sex,
    gender_from_parity,
)
from idcensus.functions.text import (
    TRIM_CHARS,
    clean_text,
    has_digit_prefix,
    is_signed_int,
    parse_integer,
)

__all__ = [
    "FEMALE",
    "MALE",
    "REJECT_REASONS",
    "TRIM_CHARS",
    "age_in_year",
    "age_year_of_day",
    "birth_year",
    "birthday",
    "clean_text",
    "day_start",
    "decode_sex",
    "encode_sex",
    "gender_from_parity",
    "has_digit_prefix",
    "is_signed_int",
    "normalize_run_date",
    "parse_integer",
]
