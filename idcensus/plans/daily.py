"""The daily demographics job and its variants.

One day of certification records becomes one partition of the demographics
table: rows pass the digit filter, one row survives per raw identity pair,
the survivor is decoded into birthday, age and gender, and ages 7 to 76 are
kept. Devices whose derived sex the training set lacks become new labels.

Every transform here is a lazy ``DataFrame`` plan; only ``run_daily``,
``backfill_demographics``, ``redeliver_days`` and ``scheduled_runs`` act, and they act once per
output plus one small aggregate for the metrics.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idcensus.functions.dates import age_year_of_day, normalize_run_date
from idcensus.operators.metrics import funnel_counts
from idcensus.operators.transforms import (
    attach_devices,
    conform_output,
    decode_identities,
    dedup_identities,
    filter_age_band,
    flag_new_devices,
    rejected_rows,
    to_new_labels,
    valid_rows,
)
from idcensus.schemas import CERT_RECORD, DEMOGRAPHICS, NEW_LABELS, QUARANTINE, RUN_METRICS
from idcensus.sources.sinks import (
    is_path,
    overwrite_days,
    overwrite_partition,
    overwrite_table,
    partition_path,
    read_partitioned,
)
from idcensus.sources.tables import filter_digit_prefix, filter_snapshot

AGE_LO = 7
AGE_HI = 76

RAW_COLUMNS = {
    "raw_imei": "imei",
    "raw_user_id": "user_id",
    "raw_first_id_number": "first_id_number",
    "raw_second_id_number": "second_id_number",
}


class MalformedRecordsError(RuntimeError):
    """Raised in fail mode when a surviving record cannot be decoded.

    The message carries counts per reason only, never identity or device values.
    """


@dataclass(frozen=True)
class RunDate:
    """A resolved run argument: the snapshot day and the year used for ages."""

    stat_date: str
    age_year: int


def resolve_run_date(spark: SparkSession, run_arg: str | None) -> RunDate | None:
    """Read a run argument as ``normalize_run_date`` does; None when unusable."""
    arg = F.lit(run_arg).cast("string")
    row = spark.range(1).select(normalize_run_date(arg).alias("d")).first()
    if row is None or row["d"]["stat_date"] is None:
        return None
    return RunDate(row["d"]["stat_date"], int(row["d"]["age_year"]))


def decode_snapshots(cert: DataFrame, stat_date: str | None = None,
                     age_year: int | Column | None = None,
                     run_keys: Sequence[str] = ()) -> DataFrame:
    """Filter, deduplicate per day and decode certification records.

    With ``stat_date`` only that day is read (the predicate reaches the scan);
    without it every day is processed in the same shuffle, each with its own
    survivors and its own age year. One row per surviving pair and day:
    ``stat_date``, ``raw_rows`` (raw rows of the pair), the raw values, the
    seven decoded columns and ``reject_reason``. ``run_keys`` names further
    columns of ``cert`` that split runs (such as an ``age_year`` column); they
    join the dedup key and are kept.
    """
    rows = cert if stat_date is None else filter_snapshot(cert, stat_date)
    rows = filter_digit_prefix(rows).select(
        "stat_date", *run_keys, "imei", "user_id", "first_id_number", "second_id_number")
    unique = dedup_identities(rows, group_by=("stat_date", *run_keys), count_as="raw_rows")
    if age_year is None:
        age_year = age_year_of_day("stat_date") if stat_date is None else int(str(stat_date)[:4])
    keep = {"stat_date": "stat_date", **{k: k for k in run_keys}, "raw_rows": "raw_rows",
            **RAW_COLUMNS}
    return decode_identities(unique, age_year, keep=keep)


def demographics_of(decoded: DataFrame, lo: int = AGE_LO, hi: int = AGE_HI,
                    with_day: bool = False) -> DataFrame:
    """Valid decoded rows in the age band, shaped as demographics rows."""
    rows = filter_age_band(valid_rows(decoded), lo, hi)
    cols = [f.name for f in DEMOGRAPHICS.fields] + (["stat_date"] if with_day else [])
    return rows.select(*cols)


def quarantine_of(decoded: DataFrame, with_day: bool = False) -> DataFrame:
    """Malformed survivors with their raw values and first reject reason."""
    cols = [F.col(raw).alias(name) for raw, name in RAW_COLUMNS.items()]
    day = [F.col("stat_date")] if with_day else []
    return rejected_rows(decoded).select(*cols, "reject_reason", *day)


def daily_demographics(cert: DataFrame, stat_date: str, age_year: int | None = None,
                       lo: int = AGE_LO, hi: int = AGE_HI) -> DataFrame:
    """One day's demographics; malformed survivors are set aside (dropped)."""
    decoded = decode_snapshots(cert, stat_date, age_year)
    return conform_output(demographics_of(decoded, lo, hi), DEMOGRAPHICS)


def daily_quarantine(cert: DataFrame, stat_date: str) -> DataFrame:
    """One day's malformed survivors, each with the first reason that applies."""
    return conform_output(quarantine_of(decode_snapshots(cert, stat_date)), QUARANTINE)


def new_labels(demographics: DataFrame, known: DataFrame) -> DataFrame:
    """Device labels of the demographics that the training set lacks.

    ``known`` is read by position (see ``scan_known_labels``). Nothing is
    deduplicated: a device may repeat, also with both sexes.
    """
    return conform_output(to_new_labels(demographics, known), NEW_LABELS)


def legacy_joined(cert: DataFrame, devices: DataFrame, stat_date: str) -> DataFrame:
    """Legacy path before decoding: survivors of all days joined to one day's devices.

    Certification records of every day are deduplicated per raw pair on the
    lowest ``user_id`` before the join, so an account that lost the dedup
    brings no devices.
    """
    certs = filter_digit_prefix(cert).select("user_id", "first_id_number", "second_id_number")
    unique = dedup_identities(certs, order_by=("user_id",))
    day_devices = filter_snapshot(devices, stat_date).select("imei", "uid")
    return attach_devices(unique, day_devices)


def device_demographics(cert: DataFrame, devices: DataFrame, stat_date: str,
                        age_year: int | None = None) -> DataFrame:
    """Legacy demographics with devices taken from the account-to-device map.

    No age band; malformed joined rows are dropped.
    """
    year = int(str(stat_date)[:4]) if age_year is None else age_year
    decoded = decode_identities(legacy_joined(cert, devices, stat_date), year, uid_col="uid")
    return conform_output(valid_rows(decoded), DEMOGRAPHICS)


def read_day(spark: SparkSession, target: str, stat_date: str) -> DataFrame:
    """Read back one written demographics partition."""
    if is_path(target):
        return spark.read.schema(DEMOGRAPHICS).parquet(partition_path(target, stat_date))
    return spark.table(target).where(F.col("stat_date") == stat_date).select(
        *[f.name for f in DEMOGRAPHICS.fields])


def _reason_summary(decoded: DataFrame) -> str:
    counts = (rejected_rows(decoded).groupBy("reject_reason").count()
              .orderBy("reject_reason").collect())
    return ", ".join(f"{r['reject_reason']}={r['count']}" for r in counts)


def run_daily(spark: SparkSession, run_arg: str | None, cert: DataFrame, known: DataFrame,
              demographics_target: str, new_labels_target: str, on_error: str = "fail",
              quarantine_target: str | None = None, lo: int = AGE_LO,
              hi: int = AGE_HI) -> DataFrame:
    """Run the daily job: write demographics and new labels, return the metrics.

    1. Resolve ``run_arg``; an unusable one raises before anything is written.
    2. Decode the day once (persisted, so a lost executor only recomputes its
       blocks) and count the whole funnel in one aggregate.
    3. ``on_error="fail"`` raises if any survivor is malformed, before any
       write; ``"reject"`` sets those rows aside (written to
       ``quarantine_target`` when given) and reports how many.
    4. Replace the day's demographics partition, then read it back: the
       written table cuts the lineage for the label step.
    5. Replace the whole new-labels target with this run's labels.

    Returns one row of counts; it never carries identity or device values.
    """
    if on_error not in ("fail", "reject"):
        raise ValueError("on_error must be 'fail' or 'reject'")
    run = resolve_run_date(spark, run_arg)
    if run is None:
        raise ValueError("run argument is not a usable yyyyMMdd date")

    decoded = decode_snapshots(cert, run.stat_date, run.age_year)
    decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        funnel = funnel_counts(decoded, group_by=(), lo=lo, hi=hi).first()
        rejected = funnel["rejected_count"] or 0
        if on_error == "fail" and rejected > 0:
            raise MalformedRecordsError(
                f"{rejected} malformed records on {run.stat_date}: {_reason_summary(decoded)}")
        overwrite_partition(demographics_of(decoded, lo, hi), demographics_target,
                            run.stat_date, DEMOGRAPHICS)
        if quarantine_target is not None:
            overwrite_partition(quarantine_of(decoded), quarantine_target,
                                run.stat_date, QUARANTINE)
    finally:
        decoded.unpersist()

    written = read_day(spark, demographics_target, run.stat_date)
    overwrite_table(new_labels(written, known), new_labels_target, NEW_LABELS)
    label_count = _count_table(spark, new_labels_target)
    row = (run.stat_date, run.age_year, funnel["raw_count"] or 0, funnel["unique_count"],
           funnel["rejected_count"], funnel["valid_count"], funnel["male_count"],
           funnel["female_count"], funnel["gender_ratio"], label_count)
    return spark.createDataFrame([row], RUN_METRICS)


def _count_table(spark: SparkSession, target: str) -> int:
    if is_path(target):
        return spark.read.schema(NEW_LABELS).parquet(target).count()
    return spark.table(target).count()


def backfill_demographics(spark: SparkSession, cert: DataFrame, target: str,
                          days: list[str] | None = None, days_per_job: int = 31,
                          ledger: str | None = None, lo: int = AGE_LO,
                          hi: int = AGE_HI) -> DataFrame:
    """Rebuild one demographics partition per snapshot day, restartably.

    Days are processed in groups of ``days_per_job`` (a month by default), so
    the data persisted between the funnel and the write, the files written per
    job (write tasks times days) and the work redone after a stop all stay
    bounded however long the history is. Each group is one job that
    deduplicates every day in the same shuffle and replaces exactly the
    partitions of its days (dynamic overwrite), so days outside ``cert`` stay
    untouched. A day whose result is empty is emptied
    explicitly. With ``ledger`` (a folder), finished groups are recorded there
    after they commit and skipped when the backfill is started again; without
    it a rerun simply redoes every day, ending with the same rows.
    Returns the per-day funnel of the groups processed in this call.
    """
    if days is None:
        days = sorted(r["stat_date"] for r in cert.select("stat_date").distinct().collect())
    done: set[str] = set()
    if ledger is not None:
        done = _ledger_days(spark, ledger)
    todo = [d for d in days if d not in done]
    size = max(days_per_job, 1)
    funnels = []
    for start in range(0, len(todo), size):
        group = todo[start:start + size]
        rows = cert.where(F.col("stat_date").isin(group))
        decoded = decode_snapshots(rows).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            funnel = funnel_counts(decoded, lo=lo, hi=hi).collect()
            overwrite_days(demographics_of(decoded, lo, hi, with_day=True), target, DEMOGRAPHICS)
        finally:
            decoded.unpersist()
        with_rows = {r["stat_date"] for r in funnel if r["valid_count"] > 0}
        empty = spark.createDataFrame([], DEMOGRAPHICS)
        for day in group:
            if day not in with_rows:
                overwrite_partition(empty, target, day, DEMOGRAPHICS)
        if ledger is not None:
            spark.createDataFrame([(d,) for d in group], "stat_date string").write.mode(
                "append").parquet(ledger)
        funnels.extend(funnel)
    schema = ("stat_date string, raw_count bigint, unique_count bigint, rejected_count bigint, "
              "valid_count bigint, male_count bigint, female_count bigint, gender_ratio double")
    return spark.createDataFrame(
        [tuple(r[c] for c in ("stat_date", "raw_count", "unique_count", "rejected_count",
                              "valid_count", "male_count", "female_count", "gender_ratio"))
         for r in funnels], schema)


def redeliver_days(spark: SparkSession, delivery: DataFrame, cert_table: str, demographics_table: str,
                   days: Collection[str]) -> None:
    """Take in certification records of ``days`` that replace those stored before.

    Both tables are partitioned by ``stat_date``; their other days stay as they
    are. Demographics are rebuilt from the stored records, so a run that stopped in
    between is mended by taking in the same delivery again. A day without rows in
    ``delivery`` is emptied; rows of days not named are ignored.
    """
    wanted = sorted(set(days))
    rows = delivery.where(F.col("stat_date").isin(wanted))
    overwrite_days(rows, cert_table, CERT_RECORD)
    filled = {r["stat_date"] for r in rows.select("stat_date").distinct().collect()}
    for day in set(wanted) - filled:
        overwrite_partition(spark.createDataFrame([], CERT_RECORD), cert_table, day, CERT_RECORD)
    stored = read_partitioned(spark, cert_table, CERT_RECORD)
    backfill_demographics(spark, stored, demographics_table, wanted)


def _ledger_days(spark: SparkSession, ledger: str) -> set[str]:
    try:
        rows = spark.read.schema("stat_date string").parquet(ledger).collect()
    except Exception as exc:  # a missing ledger folder means nothing is done yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise
    return {r["stat_date"] for r in rows}


def read_demographics(spark: SparkSession, target: str) -> DataFrame:
    """The whole demographics table with its ``stat_date`` column."""
    return read_partitioned(spark, target, DEMOGRAPHICS)


def scheduled_runs(spark: SparkSession, requests: DataFrame, cert: DataFrame, known: DataFrame,
                   demographics_target: str, new_labels_target: str, lo: int = AGE_LO,
                   hi: int = AGE_HI) -> DataFrame:
    """Run the daily job for every scheduler request, as if in submission order.

    Each request's argument is resolved like ``run_daily``'s; unusable ones
    get status ``bad_arg`` and write nothing. The runs are independent per
    day, so instead of one job per request all requested days are decoded in
    one shuffle (keyed by day and age year) and their partitions replaced in
    one write. Afterwards the new-labels target holds the labels of the last
    usable request in ``requested_at`` then ``request_id`` order, which is
    what running them one by one leaves behind. Requests for days without
    records report zero counts and leave that day's partition empty.
    Runs use reject mode: malformed survivors are counted, not raised.
    """
    resolved = requests.select(
        "request_id", "run_arg", "requested_at",
        normalize_run_date("run_arg").alias("_d"),
    ).select("request_id", "run_arg", "requested_at",
             F.col("_d.stat_date").alias("stat_date"), F.col("_d.age_year").alias("age_year"))
    ok = resolved.where(F.col("stat_date").isNotNull())
    ordered = ok.orderBy(F.col("requested_at").desc(), F.col("request_id").desc())
    runs = [(r["stat_date"], r["age_year"]) for r in
            ordered.select("stat_date", "age_year").collect()]
    # Last request per day decides what its partition holds.
    final_year: dict[str, int] = {}
    for day, year in runs:
        final_year.setdefault(day, year)

    run_frame = spark.createDataFrame(sorted(set(runs)), "stat_date string, age_year int")
    rows = cert.where(F.col("stat_date").isin(sorted(final_year))).join(run_frame, "stat_date")
    decoded = decode_snapshots(rows, age_year=F.col("age_year"), run_keys=("age_year",))
    decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        funnel = funnel_counts(flag_new_devices(decoded, known), group_by=("stat_date", "age_year"),
                               lo=lo, hi=hi, new_label_flag="_new_device")
        kept = spark.createDataFrame(sorted(final_year.items()), "stat_date string, age_year int")
        demo = filter_age_band(valid_rows(decoded), lo, hi).join(
            kept, on=["stat_date", "age_year"], how="left_semi")
        overwrite_days(demo.select(*[f.name for f in DEMOGRAPHICS.fields], "stat_date"),
                       demographics_target, DEMOGRAPHICS)
        counts = funnel.collect()
    finally:
        decoded.unpersist()

    with_rows = {r["stat_date"] for r in counts
                 if r["valid_count"] > 0 and final_year.get(r["stat_date"]) == r["age_year"]}
    empty = spark.createDataFrame([], DEMOGRAPHICS)
    for day in sorted(final_year):
        if day not in with_rows:
            overwrite_partition(empty, demographics_target, day, DEMOGRAPHICS)
    if runs:
        last_day = runs[0][0]
        written = read_day(spark, demographics_target, last_day)
        overwrite_table(new_labels(written, known), new_labels_target, NEW_LABELS)

    count_schema = ("stat_date string, age_year int, raw_count bigint, unique_count bigint, "
                    "rejected_count bigint, valid_count bigint, new_label_count bigint")
    count_rows = [(r["stat_date"], r["age_year"], r["raw_count"], r["unique_count"],
                   r["rejected_count"], r["valid_count"], r["new_label_count"] or 0)
                  for r in counts]
    per_run = spark.createDataFrame(count_rows, count_schema)
    out = resolved.join(per_run, on=["stat_date", "age_year"], how="left")
    ok_row = F.col("stat_date").isNotNull()

    def count(name: str):
        return F.when(ok_row, F.coalesce(F.col(name), F.lit(0))).cast("bigint").alias(name)

    return out.select(
        "request_id", "run_arg",
        F.when(ok_row, F.lit("ok")).otherwise(F.lit("bad_arg")).alias("status"),
        "stat_date", count("raw_count"), count("unique_count"), count("rejected_count"),
        count("valid_count"), count("new_label_count"),
    )
