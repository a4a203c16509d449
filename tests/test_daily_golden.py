"""The daily job, the label step and the legacy path on hand-made rows.

Every identity number, account and device below is made up for the test;
region codes start with 99 and devices are short invented ids.
"""

from __future__ import annotations

import pytest

from helpers import frame_rows, multiset
from idcensus.plans import daily
from idcensus.schemas import CERT_INFO, DEVICE_UID, KNOWN_LABELS
from idcensus.session import work_path
from idcensus.sources.tables import scan_known_labels

DAY = "20171220"

# Made-up certification rows exercising each rule of the job.
CERT_ROWS = [
    ("d01", 1, "99000119900315", "1", DAY),
    ("d02", 2, "99000219881102", "2", DAY),
    ("d03", 3, "99000119900315", "1", DAY),
    ("d04", 4, "99000119900315", "4", DAY),
    ("d05", 5, "99000320101231", "0", DAY),
    ("d06", 6, "99000420110101", "5", DAY),
    ("d07", 7, "99000519410101", "7", DAY),
    ("d08", 8, "99000619401231", "8", DAY),
    ("d09", 9, "E1234567", "1", DAY),
    ("d10", 10, None, "1", DAY),
    ("d11", 11, " 99000719750505", "1", DAY),
    (" d12 ", 12, "99000119900315 ", "1", DAY),
    ("d13", 13, "99000219881102", "02", DAY),
    ("d14", 14, "99000819951399", "9", DAY),
    ("d02", 15, "99000919700707", "3", DAY),
    ("d16", 16, "990010200002291234", "-3", DAY),
    ("d17", 17, "99001119800808", "6", "20171219"),
    ("d14", 18, "99001219600606", "5", DAY),
]

# Made-up training-set labels.
KNOWN_ROWS = [("d01", 1), ("d04", 1), ("d04", 0), (" d05", 0), ("d12", 0), (None, 0), ("d99", 1)]

# Made-up account-to-device links.
DEVICE_ROWS = [
    ("m01", 1, DAY), ("m01b", 1, DAY), ("m02", 2, "20171219"), ("m03", 3, DAY),
    ("m06", 6, DAY), ("m17", 17, DAY), ("m99", 99, DAY),
]

EXPECTED_DEMOGRAPHICS = [
    ("d01", 1, "99000119900315", "1", "19900315", 27, "male"),
    ("d02", 2, "99000219881102", "2", "19881102", 29, "female"),
    ("d04", 4, "99000119900315", "4", "19900315", 27, "female"),
    ("d05", 5, "99000320101231", "0", "20101231", 7, "female"),
    ("d07", 7, "99000519410101", "7", "19410101", 76, "male"),
    ("d12", 12, "99000119900315", "1", "19900315", 27, "male"),
    ("d13", 13, "99000219881102", "2", "19881102", 29, "female"),
    ("d14", 14, "99000819951399", "9", "19951399", 22, "male"),
    ("d02", 15, "99000919700707", "3", "19700707", 47, "male"),
    ("d16", 16, "990010200002291234", "-3", "20000229", 17, "male"),
    ("d14", 18, "99001219600606", "5", "19600606", 57, "male"),
]

EXPECTED_NEW_LABELS = [
    ("d02", "female"), ("d02", "male"), ("d05", "female"), ("d07", "male"),
    ("d13", "female"), ("d14", "male"), ("d14", "male"), ("d16", "male"),
]

EXPECTED_LEGACY = [
    ("m01", 1, "99000119900315", "1", "19900315", 27, "male"),
    ("m01b", 1, "99000119900315", "1", "19900315", 27, "male"),
    ("m06", 6, "99000420110101", "5", "20110101", 6, "male"),
    ("m17", 17, "99001119800808", "6", "19800808", 37, "female"),
]

# Made-up rows that pass the digit filter but cannot be decoded.
MALFORMED_ROWS = [
    (None, 21, "99002119900101", "1", DAY, "null_imei"),
    ("x22", None, "99002219900101", "1", DAY, "bad_uid"),
    ("x23", 23, "99002319900101", None, DAY, "bad_second_id"),
    ("x24", 24, "99002419900101", "X", DAY, "bad_second_id"),
    ("x25", 25, "99002519900101", "3.0", DAY, "bad_second_id"),
    ("x26", 26, "9900261990", "1", DAY, "short_id"),
    ("x27", 27, "990027ABCD0101", "1", DAY, "bad_birth_year"),
]


def cert_frame(spark, rows=CERT_ROWS):
    return spark.createDataFrame([(*r, None) for r in rows], CERT_INFO)


@pytest.fixture()
def cert(spark):
    return cert_frame(spark)


@pytest.fixture()
def known(spark):
    return scan_known_labels(spark, spark.createDataFrame(KNOWN_ROWS, KNOWN_LABELS))


def test_daily_demographics(cert):
    assert frame_rows(daily.daily_demographics(cert, DAY)) == multiset(EXPECTED_DEMOGRAPHICS)


def test_new_labels(cert, known):
    labels = daily.new_labels(daily.daily_demographics(cert, DAY), known)
    assert frame_rows(labels) == multiset(EXPECTED_NEW_LABELS)


def test_legacy_device_demographics(spark, cert):
    devices = spark.createDataFrame(DEVICE_ROWS, DEVICE_UID)
    assert frame_rows(daily.device_demographics(cert, devices, DAY)) == multiset(EXPECTED_LEGACY)


def test_quarantine_names_first_reason(spark):
    rows = [r[:5] for r in MALFORMED_ROWS] + [("x28", 3000000000, "99002819900101", "1", DAY)]
    got = frame_rows(daily.daily_quarantine(cert_frame(spark, rows), DAY))
    expected = [(r[0], r[1], r[2], r[3], r[5]) for r in MALFORMED_ROWS]
    assert got == multiset(expected)
    demo = frame_rows(daily.daily_demographics(cert_frame(spark, rows), DAY))
    assert [r[1] for r in demo] == [3000000000]


def test_run_daily_writes_both_outputs_and_reports_counts(spark, cert, known):
    root = work_path(spark, "test-run-daily")
    metrics = daily.run_daily(spark, DAY, cert, known, f"{root}/demo", f"{root}/labels").first()
    assert metrics.asDict() == {
        "stat_date": DAY, "age_year": 2017, "raw_count": 14, "unique_count": 13,
        "rejected_count": 0, "valid_count": 11, "male_count": 7, "female_count": 4,
        "gender_ratio": 1.75, "new_label_count": 8,
    }
    written = daily.read_demographics(spark, f"{root}/demo")
    assert frame_rows(written) == multiset([(*r, DAY) for r in EXPECTED_DEMOGRAPHICS])


def test_fail_mode_stops_before_any_write(spark, known):
    rows = CERT_ROWS + [r[:5] for r in MALFORMED_ROWS]
    root = work_path(spark, "test-fail-mode")
    with pytest.raises(daily.MalformedRecordsError) as err:
        daily.run_daily(spark, DAY, cert_frame(spark, rows), known, f"{root}/demo",
                        f"{root}/labels")
    assert "x2" not in str(err.value) and "9900" not in str(err.value)
    with pytest.raises(Exception):
        spark.read.parquet(f"{root}/demo").count()


def test_reject_mode_sets_rows_aside(spark, known):
    rows = CERT_ROWS + [r[:5] for r in MALFORMED_ROWS]
    root = work_path(spark, "test-reject-mode")
    metrics = daily.run_daily(spark, DAY, cert_frame(spark, rows), known, f"{root}/demo",
                              f"{root}/labels", on_error="reject",
                              quarantine_target=f"{root}/quarantine").first()
    assert metrics["rejected_count"] == len(MALFORMED_ROWS)
    assert metrics["valid_count"] == 11
    assert spark.read.parquet(f"{root}/quarantine").count() == len(MALFORMED_ROWS)


def test_bad_run_argument_writes_nothing(spark, cert, known):
    root = work_path(spark, "test-bad-arg")
    with pytest.raises(ValueError):
        daily.run_daily(spark, "2017-12-20", cert, known, f"{root}/demo", f"{root}/labels")
    with pytest.raises(Exception):
        spark.read.parquet(f"{root}/demo").count()


def test_rollover_run_date_reads_next_year_day_with_old_age_year(spark, known):
    rows = [("d01", 1, "99000119900315", "1", "20180101")]
    root = work_path(spark, "test-rollover")
    metrics = daily.run_daily(spark, "20171232", cert_frame(spark, rows), known,
                              f"{root}/demo", f"{root}/labels").first()
    assert (metrics["stat_date"], metrics["age_year"], metrics["valid_count"]) == (
        "20180101", 2017, 1)
    age = daily.read_demographics(spark, f"{root}/demo").first()["age"]
    assert age == 27
