"""History, pseudonymous release and redelivery on made-up rows."""

from __future__ import annotations

import uuid

import pytest

from helpers import frame_rows
from idcensus.plans import daily, history, jobs, reports
from idcensus.schemas import CERT_INFO


def test_open_periods_are_the_latest_demographics(spark, small_dir):
    columns = ["first_id_number", "second_id_number", "uid", "imei"]
    current = jobs.demographics_history(spark, small_dir).where("valid_to IS NULL").select(columns)
    assert frame_rows(current) == frame_rows(jobs.latest_demographics(spark, small_dir).select(columns))


def test_tokens_stand_for_originals_one_to_one(spark, small_dir):
    rows = reports.all_day_demographics(jobs.cert_info(spark, small_dir)).cache()
    released = history.pseudonymous_demographics(rows, "a made-up key")
    originals = {"person_token": ["first_id_number", "second_id_number"], "account_token": ["uid"], "device_token": ["imei"]}
    assert released.count() == rows.count()
    for token, columns in originals.items():
        assert released.where(f"{token} IS NULL").isEmpty()
        assert released.select(token).distinct().count() == rows.select(columns).distinct().count()
        assert (released.select("stat_date", token).distinct().count()
                == rows.select("stat_date", *columns).distinct().count())
    again = history.pseudonymous_demographics(rows, "a made-up key")
    other = history.pseudonymous_demographics(rows, "another made-up key")
    assert frame_rows(again) == frame_rows(released)
    assert released.select("person_token").intersect(other.select("person_token")).isEmpty()
    assert "made-up" not in released._jdf.queryExecution().toString()
    rows.unpersist()


def test_redelivery_replaces_its_days_only(spark):
    def cert(*rows):
        return spark.createDataFrame([("a", uid, "900000199001011", "1", day, None) for uid, day in rows], CERT_INFO)

    name = uuid.uuid4().hex
    tables = f"cert_{name}", f"demographics_{name}"
    try:
        daily.redeliver_days(spark, cert((1, "20171201"), (1, "20171202"), (1, "20171203")), *tables,
                             ["20171201", "20171202", "20171203"])
        for days in (["20171203", "20171202"], ["20171202", "20171203"]):  # again, in another order
            daily.redeliver_days(spark, cert((7, "20171202"), (8, "20171201")), *tables, days)
            stored = spark.table(tables[0]).select("stat_date", "user_id")
            assert frame_rows(stored) == [("20171201", 1), ("20171202", 7)]
            found = daily.read_demographics(spark, tables[1]).select("stat_date", "uid")
            assert frame_rows(found) == [("20171201", 1), ("20171202", 7)]
    finally:
        for table in tables:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
