"""Row-level operators on small hand-made frames, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import frame_rows
from idcensus.operators.transforms import (
    attach_devices,
    conform_output,
    dedup_identities,
    exclude_known_devices,
    filter_age_band,
)
from idcensus.plans import reports
from idcensus.schemas import NEW_LABELS
from idcensus.sources.tables import filter_snapshot, scan_known_labels

RAW = "imei string, user_id bigint, first_id_number string, second_id_number string"


def test_dedup_keeps_lowest_account_then_device_nulls_last(spark):
    # Made-up identity numbers; "2" and "02" are different raw pairs.
    rows = [
        ("d9", None, "910000200001", "2"),
        ("d5", 7, "910000200001", "2"),
        ("d1", 7, "910000200001", "2"),
        (None, 3, "910000200001", "2"),
        ("d3", 3, "910000200001", "2"),
        ("d2", 1, "910000200001", "02"),
        ("d4", None, "910000200001", None),
        (None, None, "910000200001", None),
    ]
    df = spark.createDataFrame(rows, RAW)
    out = dedup_identities(df, count_as="raw_rows").select(
        "imei", "user_id", "first_id_number", "second_id_number", "raw_rows")
    assert frame_rows(out) == sorted([
        ("d3", 3, "910000200001", "2", 5),
        ("d2", 1, "910000200001", "02", 1),
        ("d4", None, "910000200001", None, 2),
    ], key=lambda r: tuple((v is None, str(v)) for v in r))


def test_anti_join_keeps_duplicates_and_ignores_null_and_padded_keys(spark):
    labels = spark.createDataFrame(
        [("a", 1), ("a", 0), ("b", 1), ("c", 0)], "imei string, code int")
    # A null key and a padded key on the known side: neither removes anything.
    known = spark.createDataFrame(
        [("b", 1), (None, 0), (" c", 1), ("b", 0)], "imei string, sex int")
    out = exclude_known_devices(labels, known)
    assert frame_rows(out) == [("a", 0), ("a", 1), ("c", 0)]


def test_attach_devices_fans_out_per_device_row(spark):
    # Made-up identity numbers, accounts and devices.
    certs = spark.createDataFrame(
        [(1, "910000200001", "1"), (2, "910000200002", "2"), (None, "910000200003", "3")],
        "user_id bigint, first_id_number string, second_id_number string")
    devices = spark.createDataFrame(
        [("d1", 1), ("d2", 1), ("d1", 1), ("d3", None), ("d4", 9)], "imei string, uid bigint")
    out = attach_devices(certs, devices)
    assert out.columns == ["imei", "uid", "first_id_number", "second_id_number"]
    assert frame_rows(out) == [("d1", 1, "910000200001", "1"), ("d1", 1, "910000200001", "1"),
                               ("d2", 1, "910000200001", "1")]


def test_age_band_is_inclusive_and_drops_null_ages(spark):
    df = spark.createDataFrame([(6,), (7,), (40,), (76,), (77,), (None,)], "age int")
    assert sorted(r["age"] for r in filter_age_band(df).collect()) == [7, 40, 76]
    assert sorted(r["age"] for r in filter_age_band(df, 40, 40).collect()) == [40]


def test_conform_output_orders_names_and_types(spark):
    df = spark.createDataFrame([("male", "d1", 5)], "sex string, imei string, extra int")
    out = conform_output(df, NEW_LABELS)
    assert out.columns == ["imei", "sex"]
    assert out.first()["imei"] == "d1"


def test_snapshot_day_is_compared_as_text(spark):
    df = spark.createDataFrame([("20171220",), ("020171220",), ("x",)], "stat_date string")
    assert filter_snapshot(df, "20171220").count() == 1
    assert filter_snapshot(df, 20171220).count() == 1


def test_known_labels_are_read_by_position(spark):
    df = spark.createDataFrame([(" d1", "1", "src"), ("d2", "x", None)],
                               "device string, label string, label_source string")
    out = scan_known_labels(spark, df)
    assert out.columns == ["imei", "sex"]
    assert frame_rows(out) == [(" d1", 1), ("d2", None)]


def test_age_bands_cover_the_demographics_range_without_overlap(spark):
    ages = spark.createDataFrame([(a,) for a in range(5, 80)], "age int")
    labelled = ages.select("age", reports.age_band(F.col("age")).alias("band")).collect()
    for r in labelled:
        inside = [name for name, lo, hi in reports.AGE_BANDS if lo <= r["age"] <= hi]
        assert ([r["band"]] if r["band"] else []) == inside
        assert (r["band"] is not None) == (7 <= r["age"] <= 76)


def test_device_sex_changes_on_hand_made_days(spark):
    # Made-up devices: d1 turns mixed then female, d2 never changes, d3 skips a day.
    rows = [
        ("d1", "20171201", "male"), ("d1", "20171202", "male"), ("d1", "20171202", "female"),
        ("d1", "20171203", "female"), ("d2", "20171201", "female"), ("d2", "20171203", "female"),
        ("d3", "20171201", "male"), ("d3", "20171205", "female"), ("d3", "20171205", "female"),
    ]
    df = spark.createDataFrame(rows, "imei string, stat_date string, gender string")
    assert frame_rows(reports.device_sex_changes(df)) == [
        ("d1", "20171201", "20171202", "male", "mixed"),
        ("d1", "20171202", "20171203", "mixed", "female"),
        ("d3", "20171201", "20171205", "male", "female"),
    ]


def test_dedup_on_one_numeric_column_keeps_lowest_nulls_last(spark):
    # Made-up identity numbers and accounts.
    rows = [(None, "910000200001", "2"), (7, "910000200001", "2"), (3, "910000200001", "2"),
            (None, "910000200002", "1"), (None, "910000200002", "1")]
    df = spark.createDataFrame(rows, "user_id bigint, first_id_number string, "
                                     "second_id_number string")
    out = dedup_identities(df, order_by=("user_id",))
    assert out.columns == ["user_id", "first_id_number", "second_id_number"]
    assert frame_rows(out) == [(3, "910000200001", "2"), (None, "910000200002", "1")]
    assert "SortAggregate" not in out._jdf.queryExecution().executedPlan().toString()


def test_multi_identity_accounts_counts_decoded_identities(spark):
    # Made-up identity numbers, accounts and devices. Account 1 holds two
    # people (a copy of the first padded on the right decodes to the same one);
    # account 2 repeats one person; account 3 has one person plus a record
    # whose second part is not a number; for account 4, "01" and "1" decode
    # to the same identity.
    first_a, first_b, first_c = "99010119900101123", "99010119851231456", "99010120000229789"
    rows = [
        ("d1", 1, first_a, "4", "20171201"), ("d2", 1, f"{first_a} ", "4", "20171202"),
        ("d1", 1, first_b, "3", "20171203"),
        ("d3", 2, first_a, "4", "20171201"), ("d3", 2, first_a, "4", "20171202"),
        ("d4", 3, first_b, "3", "20171201"), ("d4", 3, first_c, "X", "20171202"),
        ("d5", 4, first_c, "1", "20171201"), ("d6", 4, first_c, "01", "20171205"),
        (None, 5, first_a, "4", "20171201"), ("d7", 5, first_b, "3", "20171201"),
    ]
    df = spark.createDataFrame(rows, RAW + ", stat_date string")
    out = reports.multi_identity_accounts(df)
    assert out.columns == ["uid", "identity_count", "device_count", "first_day", "last_day"]
    assert frame_rows(out) == [(1, 2, 2, "20171201", "20171203")]


def test_distinct_values_are_not_held_where_rows_are_read(spark):
    rows = [("a", "1", "23", "d", "20171202"), ("a", "12", "3", "d", "20171201"), ("a", "12", "3", None, "20171203"),
            ("a", None, "3", "e", "20171202"), (None, "1", "2", "d", "20171201"), (None, "1", "2", "d", "20171201")]
    df = spark.createDataFrame(rows, "k string, a string, b string, c string, stat_date string")
    out = reports.count_values(df, ["k"], {"pairs": ["a", "b"], "singles": ["c"]})
    assert set(map(tuple, out.collect())) == {("a", 2, 2, "20171201", "20171203"), (None, 1, 1, "20171201", "20171201")}
    # The plan lists the last step first: below the last exchange nothing is sorted or grouped.
    reading = out._jdf.queryExecution().sparkPlan().toString().rsplit("REPARTITION_BY_COL", 1)[1]
    assert "Aggregate" not in reading and "Sort" not in reading
