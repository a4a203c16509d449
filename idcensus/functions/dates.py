"""Run-date arguments: ``yyyyMMdd`` text to the snapshot day and age year.

A scheduler hands the job a date argument as typed. Year, month and day are
read from characters 1-4, 5-6 and 7-8 and rolled over leniently, so
``20171232`` names 1 January 2018 while ages are still counted from 2017.
Later characters are ignored; a shorter or non-numeric argument is unusable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from idcensus.functions.text import clean_text, parse_integer

DAY_FORMAT = "yyyyMMdd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_run_date(arg: Column | str) -> Column:
    """Struct ``(stat_date string, age_year int)``; both null when unusable."""
    c = _col(arg)
    usable_length = F.coalesce(F.length(c), F.lit(0)) >= 8
    y = parse_integer(clean_text(F.substring(c, 1, 4)), "int")
    m = parse_integer(clean_text(F.substring(c, 5, 2)), "int")
    d = parse_integer(clean_text(F.substring(c, 7, 2)), "int")
    ok = usable_length & y.isNotNull() & m.isNotNull() & d.isNotNull() & y.between(1, 9999)
    first_of_year = F.make_date(F.when(ok, y), F.lit(1), F.lit(1))
    rolled = F.date_add(F.add_months(first_of_year, F.when(ok, m) - 1), F.when(ok, d) - 1)
    return F.struct(
        F.when(ok, F.date_format(rolled, DAY_FORMAT)).alias("stat_date"),
        F.when(ok, y).alias("age_year"),
    )


def day_start(stat_date: Column | str) -> Column:
    """The ``yyyyMMdd`` text as a date (null when it is not a date)."""
    return F.try_to_date(_col(stat_date), DAY_FORMAT)


def age_year_of_day(stat_date: Column | str) -> Column:
    """Age year of a snapshot day: its first four characters as a number."""
    return parse_integer(F.substring(_col(stat_date), 1, 4), "int")
