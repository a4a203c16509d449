"""Label sets and source agreement on made-up rows."""

from __future__ import annotations

from helpers import frame_rows
from idcensus.plans import jobs, labels

CERT = "imei string, user_id bigint, first_id_number string, second_id_number string, stat_date string"


def test_account_labels_use_the_latest_day_only(spark):
    def born(year: int) -> str:
        return f"900000{year}01011"

    rows = [("d", 1, born(1990), "1", "20171219"), ("d", 1, born(1950), "2", "20171220"),  # 67, the last range
            ("d", 2, born(2010), "1", "20171220"), ("d", 2, born(2001), "3", "20171220"), ("d", 2, born(2001), "3", "20171220"),
            ("d", 3, born(1990), "1", "20171220"), ("d", 3, born(1990), "2", "20171220"),  # both sexes
            ("d", 4, born(2000), "1", "20171220"), ("d", 4, born(1999), "1", "20171220"),  # 17 and 18
            ("d", 5, born(2011), "1", "20171220"), ("d", 5, born(1990), "1", "20171219"),  # too young
            ("d", 6, born(2001), "1", "20171220"), ("d", 6, born(2000), "1", "20171220")]  # 16 and 17
    assert frame_rows(labels.account_labels(spark.createDataFrame(rows, CERT))) == [
        (1, "67-76", "female"), (2, "7-16", "male"), (4, "17-26", "male")]


def test_sources_agree_or_differ_per_account(spark):
    cert = spark.createDataFrame([(" a ", 1, None, None, "d1"), ("a", 1, None, None, "d1"), ("b", 2, None, None, "d1"),
                                  ("c", 3, None, None, "d1"), (None, 4, None, None, "d1"), ("x", None, None, None, "d2")], CERT)
    devices = spark.createDataFrame([("a", 1, "d1"), ("z", 1, "d1"), ("B", 2, "d1"), ("", 4, "d1"), (None, 3, "d1")],
                                    "imei string, uid bigint, stat_date string")
    assert frame_rows(labels.device_source_agreement(cert, devices)) == [("d1", 1, 1, 1, 1)]


def test_contradictory_devices_get_no_label(spark):
    votes = spark.createDataFrame([("a", 2, 0, "known"), ("b", 1, 1, "added"), ("c", 0, 0, "known"), ("d", 0, 3, "added")],
                                  "imei string, male bigint, female bigint, origin string")
    assert frame_rows(labels.agreed_labels(votes)) == [("a", 1, "known"), ("d", 0, "added")]
    assert [r["imei"] for r in labels.contradictory_devices(votes).collect()] == ["b"]


def test_known_devices_are_judged_by_their_own_labels(spark, small_dir):
    known = {r["imei"] for r in jobs.known_labels(spark, small_dir).collect()}
    rows = jobs.training_label_set(spark, small_dir).collect()
    assert len({r["imei"] for r in rows}) == len(rows)
    assert {r["origin"] for r in rows} == {"known", "added"}
    assert all((r["imei"] in known) == (r["origin"] == "known") for r in rows)
