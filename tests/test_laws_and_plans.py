"""Laws the results obey, and the shape of the physical plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from helpers import frame_rows
from idcensus.operators import graph, transforms
from idcensus.plans import daily, jobs, reports
from idcensus.session import ensure_checkpoint_dir, work_path
from idcensus.sources.tables import load


def test_funnel_laws_hold_for_every_day(spark, small_dir):
    for r in jobs.daily_funnel_by_day(spark, small_dir).collect():
        assert r["raw_count"] >= r["unique_count"] >= r["rejected_count"] + r["valid_count"]
        assert r["male_count"] + r["female_count"] == r["valid_count"]
        assert r["new_label_count"] <= r["valid_count"]


def test_quarantine_plus_decoded_equals_unique(spark, small_dir):
    cert = jobs.cert_info(spark, small_dir)
    decoded = daily.decode_snapshots(cert, jobs.RUN_DATE)
    unique = decoded.count()
    rejected = jobs.daily_quarantine(spark, small_dir).count()
    decodable = decoded.where(F.col("reject_reason").isNull()).count()
    assert rejected + decodable == unique


def test_new_labels_never_name_a_known_device(spark, small_dir):
    labels = jobs.new_labels(spark, small_dir)
    known = jobs.known_labels(spark, small_dir).where(F.col("imei").isNotNull())
    assert labels.join(known, on="imei", how="left_semi").count() == 0
    demo = jobs.daily_demographics(spark, small_dir)
    removed = demo.join(known, on="imei", how="left_semi").count()
    assert labels.count() == demo.count() - removed


def test_results_do_not_depend_on_row_order_or_partitioning(spark, small_dir):
    cert = jobs.cert_info(spark, small_dir)
    shuffled = cert.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    base = frame_rows(daily.daily_demographics(cert, jobs.RUN_DATE))
    assert frame_rows(daily.daily_demographics(shuffled, jobs.RUN_DATE)) == base
    assert frame_rows(reports.daily_funnel_by_day(shuffled, jobs.known_labels(spark, small_dir))) \
        == frame_rows(jobs.daily_funnel_by_day(spark, small_dir))


def test_backfill_resumes_without_doubling(spark, small_dir):
    cert = jobs.cert_info(spark, small_dir)
    root = work_path(spark, "test-backfill")
    days = sorted(r["stat_date"] for r in cert.select("stat_date").distinct().collect())
    # A first run that stops after its first group of days.
    daily.backfill_demographics(spark, cert, f"{root}/demo", days=days[:5], days_per_job=5,
                                ledger=f"{root}/ledger")
    daily.backfill_demographics(spark, cert, f"{root}/demo", days=days, days_per_job=5,
                                ledger=f"{root}/ledger")
    once = frame_rows(daily.read_demographics(spark, f"{root}/demo"))
    assert once == frame_rows(reports.all_day_demographics(cert).select(
        "imei", "uid", "first_id_number", "second_id_number", "birthday", "age", "gender",
        "stat_date"))
    daily.backfill_demographics(spark, cert, f"{root}/demo")
    assert frame_rows(daily.read_demographics(spark, f"{root}/demo")) == once


def test_latest_demographics_upsert_is_day_by_day_and_idempotent(spark, small_dir):
    ensure_checkpoint_dir(spark)
    cert = jobs.cert_info(spark, small_dir)
    rows = reports.all_day_demographics(cert)
    merged_once = reports.upsert_current(None, rows)
    current = None
    for day in sorted(r["stat_date"] for r in rows.select("stat_date").distinct().collect()):
        current = reports.upsert_current(current, rows.where(F.col("stat_date") == day))
        current = current.checkpoint()
    assert frame_rows(current) == frame_rows(merged_once)
    again = reports.upsert_current(merged_once, merged_once)
    assert frame_rows(again) == frame_rows(merged_once)


def test_current_table_upsert_day_by_day_matches_one_merge(spark, small_dir):
    ensure_checkpoint_dir(spark)
    rows = reports.all_day_demographics(jobs.cert_info(spark, small_dir))
    rows = rows.select(*rows.columns).checkpoint()
    root = work_path(spark, "test-upsert")
    days = sorted(r["stat_date"] for r in rows.select("stat_date").distinct().collect())
    for day in days:
        reports.upsert_current_table(spark, f"{root}/daily", rows.where(F.col("stat_date") == day))
    once = reports.upsert_current_table(spark, f"{root}/once", rows)
    assert frame_rows(reports.read_current_table(spark, f"{root}/daily")) == frame_rows(once)
    rerun = reports.upsert_current_table(spark, f"{root}/daily", rows)
    assert frame_rows(rerun) == frame_rows(once)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_plan_pushes_the_day_and_prunes_columns(spark, small_dir):
    plan = _plan(jobs.daily_demographics(spark, small_dir))
    assert "EqualTo(stat_date,20171220)" in plan
    assert "update_time" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert plan.count("Exchange") == 1


def test_funnel_of_all_days_dedups_in_one_shuffle(spark, small_dir):
    plan = _plan(reports.decode_snapshots(jobs.cert_info(spark, small_dir)))
    assert plan.count("Exchange hashpartitioning(stat_date") == 1


def test_device_profile_stands_for_every_pair(spark):
    demo = spark.createDataFrame(
        [("d1", 1, 30, "male"), ("d1", 2, 40, "female"), ("d1", 2, 40, "female"),
         ("d2", 3, 8, "male"), ("d3", 4, 76, "female")],
        "imei string, uid bigint, age int, gender string")
    # Made-up device map: a padded imei, a repeated link, a null account and an unmatched device.
    links = spark.createDataFrame(
        [(" d1\t", 10, "20171220"), ("d1", 11, "20171220"), ("d1", 11, "20171220"),
         ("d2", None, "20171220"), ("d9", 12, "20171220"), ("d3", 13, "20171219")],
        "imei string, uid bigint, stat_date string")
    profile = reports.linked_device_profiles(demo, links, "20171220")
    assert frame_rows(profile) == [
        ("d1", 10, 3, 1, 2, 30, 40), ("d1", 11, 3, 1, 2, 30, 40), ("d1", 11, 3, 1, 2, 30, 40),
        ("d2", None, 1, 1, 0, 8, 8)]
    pairs = demo.join(links.where("stat_date = '20171220'")
                      .select(F.trim(F.col("imei"), F.lit(" \t")).alias("imei"), "uid"), on="imei")
    assert profile.agg(F.sum("profile_rows")).first()[0] == pairs.count()


def test_linked_device_profiles_have_one_row_per_device(spark, small_dir):
    plan = _plan(jobs.linked_device_profiles(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    profile = jobs.linked_device_profiles(spark, small_dir)
    links = jobs.device_uid(spark, small_dir).where(F.col("stat_date") == jobs.RUN_DATE)
    assert profile.count() <= links.count()


def test_a_stopped_upsert_keeps_the_history(spark, small_dir, monkeypatch):
    rows = reports.all_day_demographics(jobs.cert_info(spark, small_dir))
    root = work_path(spark, "test-upsert-stop")
    days = sorted(r["stat_date"] for r in rows.select("stat_date").distinct().collect())
    first, rest = rows.where(F.col("stat_date") == days[0]), rows.where(F.col("stat_date") > days[0])
    reports.upsert_current_table(spark, root, first)

    def stop(frame, target, schema):
        frame.limit(1).write.parquet(f"{target}/unfinished")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(reports, "overwrite_table", stop)
        with pytest.raises(KeyboardInterrupt):
            reports.upsert_current_table(spark, root, rest)
    assert frame_rows(reports.read_current_table(spark, root)) == frame_rows(reports.upsert_current(None, first))
    reports.upsert_current_table(spark, root, rest)
    assert frame_rows(reports.read_current_table(spark, root)) == frame_rows(reports.upsert_current(None, rows))


HOT = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
       "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
       "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.coalescePartitions.enabled": "false",
       "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"}


@pytest.mark.parametrize("join", ["exclude", "flag", "profile", "large_star"])
def test_joins_split_a_hot_key(spark, join):
    # Made-up rows, half of them on one device or node.
    ids = spark.range(0, 40_000, 1, 20)
    hot = F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id"))
    rows = ids.select(hot.cast("string").alias("imei"), F.col("id").alias("uid"), F.lit("20171220").alias("stat_date"))
    known = ids.where("id < 900").select(F.col("id").cast("string").alias("imei"), F.lit(1).alias("sex"))
    demographics = known.select("imei", F.lit("male").alias("gender"), F.lit(20).alias("age"))
    before = {k: spark.conf.get(k, None) for k in HOT}
    for k, v in HOT.items():
        spark.conf.set(k, v)
    try:
        df = {"exclude": lambda: transforms.exclude_known_devices(rows, known),
              "flag": lambda: transforms.flag_new_devices(rows, known),
              "profile": lambda: reports.linked_device_profiles(demographics, rows, "20171220"),
              "large_star": lambda: graph._large_star(ids.where("id > 0").select(
                  F.col("id").alias("src"), F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id") - 1).alias("dst")))}[join]()
        df.collect()
        assert "skew=true" in _plan(df)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("job", [jobs.legacy_funnel_counts, jobs.daily_new_identities])
def test_the_history_is_read_once(spark, small_dir, job):
    assert len(re.findall(r"FileScan[^\n]*cert_info", _plan(job(spark, small_dir)))) == 1


def test_day_partitioned_folders_keep_the_day_as_text(spark, small_dir):
    folder = f"{work_path(spark, 'test-by-day')}/cert_info.parquet"
    jobs.cert_info(spark, small_dir).write.partitionBy("stat_date").parquet(folder)
    cert = load(spark, folder)
    assert cert.schema["stat_date"].dataType.simpleString() == "string"
    day = daily.daily_demographics(cert, "20171220")
    assert re.search(r"PartitionFilters: \[[^\]]*20171220", _plan(day))
    assert frame_rows(day) == frame_rows(jobs.daily_demographics(spark, small_dir))
    ledger = work_path(spark, "test-ledger")
    target = work_path(spark, "test-by-day-demographics")
    assert daily.backfill_demographics(spark, cert, target, ledger=ledger).count() > 0
    assert daily.backfill_demographics(spark, cert, target, ledger=ledger).count() == 0
