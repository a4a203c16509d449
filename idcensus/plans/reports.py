"""Reports over the certification data: quality, distributions, conflicts.

Each report is one declarative plan. Aggregations pre-aggregate on the map
side (a default device id or a test identity shared by a third of all rows is
reduced to one row per task before the shuffle), and joins between repeated
keys join pre-aggregated counts rather than emitting every pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idcensus.functions.dates import day_start
from idcensus.functions.identity import FEMALE, MALE, decode_sex
from idcensus.functions.text import clean_text
from idcensus.operators.metrics import funnel_counts, gender_counts
from idcensus.operators.transforms import (
    conform_output,
    decode_identities,
    filter_age_band,
    flag_new_devices,
    join_by_device,
    to_new_labels,
    valid_rows,
)
from idcensus.plans.daily import AGE_HI, AGE_LO, decode_snapshots, demographics_of
from idcensus.schemas import DEMOGRAPHICS
from idcensus.sources.sinks import overwrite_table, with_day
from idcensus.sources.tables import filter_digit_prefix, filter_snapshot

CERT_COLUMNS = ("imei", "user_id", "first_id_number", "second_id_number", "stat_date",
                "update_time")

# Age bands of the band-share report: label, lowest and highest age (inclusive).
# Together they cover the demographics age range 7 to 76.
AGE_BANDS = (
    ("7-17", 7, 17),
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65-76", 65, 76),
)


def decode_all_records(cert: DataFrame, age_year: int = 2017) -> DataFrame:
    """Every digit-filtered record of every day, decoded without deduplication.

    Columns: ``stat_date``, the seven demographics columns (null when the
    record is malformed) and ``reject_reason``.
    """
    rows = filter_digit_prefix(cert)
    decoded = decode_identities(rows, age_year, keep={"stat_date": "stat_date"})
    return decoded


def decoded_in_band(cert: DataFrame, lo: int = AGE_LO, hi: int = AGE_HI,
                    age_year: int = 2017) -> DataFrame:
    """Decoded records of all days with no reject reason and age in the band."""
    decoded = valid_rows(decode_all_records(cert, age_year))
    return filter_age_band(decoded, lo, hi).select("stat_date", *[f.name for f in DEMOGRAPHICS])


def gender_ratio(demographics: DataFrame) -> DataFrame:
    """Male and female rows, their total and ratio."""
    return gender_counts(demographics)


def label_coverage(demographics: DataFrame, known: DataFrame) -> DataFrame:
    """Valid rows and how many of them are new labels, in one pass.

    A left join to the distinct known keys flags each row without changing
    the row count.
    """
    flagged = flag_new_devices(demographics.select("imei"), known)
    return flagged.agg(
        F.count(F.lit(1)).alias("valid_count"),
        F.count_if("_new_device").alias("new_label_count"),
    )


def sex_code_roundtrip(known: DataFrame) -> DataFrame:
    """Each training-set row with its label code and the code decoded to text."""
    return known.select("imei", F.col("sex").alias("code"), decode_sex("sex").alias("sex_text"))


def daily_funnel_by_day(cert: DataFrame, known: DataFrame, lo: int = AGE_LO,
                        hi: int = AGE_HI) -> DataFrame:
    """The run funnel for every snapshot day, in one pass over the records.

    All days deduplicate in one shuffle, each with its own age year; the
    new-label flag comes from a left join to the distinct known device keys
    and is counted in the same final aggregate.
    """
    flagged = flag_new_devices(decode_snapshots(cert), known)
    funnel = funnel_counts(flagged, lo=lo, hi=hi, new_label_flag="_new_device")
    return funnel.select(
        "stat_date", "raw_count", "unique_count", "rejected_count", "valid_count",
        "male_count", "female_count", "gender_ratio", "new_label_count")


def reject_reasons_by_day(cert: DataFrame) -> DataFrame:
    """Malformed survivors counted per day and reason."""
    decoded = decode_snapshots(cert)
    return (decoded.where(F.col("reject_reason").isNotNull())
            .groupBy("stat_date", "reject_reason").agg(F.count(F.lit(1)).alias("row_count")))


def reject_share_by_day(cert: DataFrame) -> DataFrame:
    """Malformed survivors per day and reason, as a share of the day's unique identities.

    A rising share for one reason is the usual sign that an upstream system
    changed the format of a field. The per-reason counts are aggregated first;
    the day totals come from a window over those few rows per day.
    """
    decoded = decode_snapshots(cert)
    per_reason = decoded.groupBy("stat_date", "reject_reason").agg(
        F.count(F.lit(1)).alias("row_count"))
    day = Window.partitionBy("stat_date")
    shares = per_reason.withColumn("unique_count", F.sum("row_count").over(day).cast("bigint"))
    return shares.where(F.col("reject_reason").isNotNull()).select(
        "stat_date", "reject_reason", "row_count", "unique_count",
        (F.col("row_count") / F.col("unique_count")).alias("share"))


def age_band(age: Column) -> Column:
    """Label of the ``AGE_BANDS`` entry holding ``age``; null outside every band."""
    label = None
    for name, lo, hi in AGE_BANDS:
        test = age.between(lo, hi)
        label = F.when(test, F.lit(name)) if label is None else label.when(test, F.lit(name))
    return label


def age_band_share_by_day(demographics_by_day: DataFrame) -> DataFrame:
    """Valid demographics per day and age band, with the band's share of the day.

    A sudden shift between bands usually means a new certification channel
    (a school or pension programme, say) or a change upstream. Counts are
    aggregated per (day, band) first; the day totals come from a window over
    those few rows per day.
    """
    per_band = demographics_by_day.groupBy(
        "stat_date", age_band(F.col("age")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("row_count"))
    day = Window.partitionBy("stat_date")
    totals = per_band.withColumn("day_count", F.sum("row_count").over(day).cast("bigint"))
    return totals.select("stat_date", "age_band", "row_count", "day_count",
                         (F.col("row_count") / F.col("day_count")).alias("share"))


def device_sex_changes(demographics_by_day: DataFrame) -> DataFrame:
    """Days on which the sex derived for a device differs from its previous day.

    A device's sex on a day is ``male`` or ``female`` when all its valid
    identities that day agree and ``mixed`` otherwise. A change usually means
    the device changed hands, and its label should not go to training
    unchecked. Rows are first reduced to one per (device, day), so the window
    per device holds at most one row per snapshot day, however many records
    a default device id carries.
    """
    per_day = demographics_by_day.groupBy("imei", "stat_date").agg(
        F.count_if(F.col("gender") == MALE).alias("_m"),
        F.count_if(F.col("gender") == FEMALE).alias("_f"),
    )
    sex = (F.when((F.col("_m") > 0) & (F.col("_f") > 0), F.lit("mixed"))
           .when(F.col("_m") > 0, F.lit(MALE)).otherwise(F.lit(FEMALE)))
    order = Window.partitionBy("imei").orderBy("stat_date")
    days = per_day.select("imei", "stat_date", sex.alias("sex"))
    days = days.select("imei", "stat_date", "sex",
                       F.lag("stat_date").over(order).alias("previous_date"),
                       F.lag("sex").over(order).alias("previous_sex"))
    changed = days.where(F.col("previous_sex").isNotNull() & (F.col("previous_sex") != F.col("sex")))
    return changed.select("imei", "previous_date", "stat_date", "previous_sex", "sex")


def age_gender_distribution(demographics: DataFrame) -> DataFrame:
    """Rows per (age, gender)."""
    return demographics.groupBy("age", "gender").agg(F.count(F.lit(1)).alias("row_count"))


def birth_year_distribution(cert: DataFrame) -> DataFrame:
    """Distinct decoded identities per (birth year, gender), all days, no age band."""
    decoded = valid_rows(decode_all_records(cert))
    years = decoded.select(
        F.substring("birthday", 1, 4).cast("int").alias("birth_year"), "gender",
        "first_id_number", "second_id_number").distinct()
    return years.groupBy("birth_year", "gender").agg(F.count(F.lit(1)).alias("identity_count"))


def shared_devices(demographics: DataFrame) -> DataFrame:
    """Devices that carry at least two distinct identities."""
    out = demographics.groupBy("imei").agg(
        F.count_distinct("first_id_number", "second_id_number").alias("identity_count"),
        F.count_distinct("uid").alias("account_count"),
        F.count_if(F.col("gender") == MALE).alias("male_count"),
        F.count_if(F.col("gender") == FEMALE).alias("female_count"),
    )
    return out.where(F.col("identity_count") >= 2)


def count_values(rows: DataFrame, keys: list[str], counted: dict[str, list[str]]) -> DataFrame:
    """Distinct values per group: a count for each entry of ``counted``, and ``first_day`` and ``last_day``.

    An entry names the columns of its values; values with a null don't count. Every value is a
    row, and rows are spread by group and value before anything is counted. So the tasks
    that read the input hold none of it, and a group with a third of all rows is counted
    by many tasks.
    """
    def value(kind: int, columns: list[str]) -> Column:
        # With the sizes in front, no two values look the same.
        *first, last = [F.col(c).cast("string") for c in columns]
        sizes = [part for c in first for part in (F.length(c), F.lit(" "))]
        return F.struct(F.lit(kind).alias("kind"), F.concat(*sizes, *first, last).alias("value"))

    values = F.array(*(value(i, columns) for i, columns in enumerate([["stat_date"], *counted.values()])))
    listed = rows.select(*keys, F.inline(values)).where("value IS NOT NULL")
    distinct = listed.repartition(*keys, "kind", "value").distinct()
    day = F.when(F.col("kind") == 0, F.col("value"))
    return distinct.groupBy(*keys).agg(*(F.count_if(F.col("kind") == i).alias(name) for i, name in enumerate(counted, 1)),
                                       F.min(day).alias("first_day"), F.max(day).alias("last_day"))


def multi_account_identities(cert: DataFrame) -> DataFrame:
    """Decoded identities that certified at least two accounts, all days."""
    decoded = valid_rows(decode_all_records(cert))
    out = count_values(decoded, ["first_id_number", "second_id_number"], {"account_count": ["uid"], "device_count": ["imei"]})
    return out.where(F.col("account_count") >= 2)


def multi_identity_accounts(cert: DataFrame) -> DataFrame:
    """Accounts that certified at least two decoded identities, all days.

    An account holding several people's identities is shared or resold, so
    its devices' derived labels are doubtful.
    """
    decoded = valid_rows(decode_all_records(cert))
    out = count_values(decoded, ["uid"], {"identity_count": ["first_id_number", "second_id_number"], "device_count": ["imei"]})
    return out.where(F.col("identity_count") >= 2)


def known_label_conflicts(known: DataFrame) -> DataFrame:
    """Training-set devices labelled both 0 and 1."""
    out = known.where(F.col("imei").isNotNull()).groupBy("imei").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("sex") == 1).alias("male_rows"),
        F.count_if(F.col("sex") == 0).alias("female_rows"),
    )
    return out.where((F.col("male_rows") > 0) & (F.col("female_rows") > 0))


def label_agreement(demographics: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of derived gender and training label per device, counted.

    Both sides are first counted per device and value, then the counts are
    joined: a device repeated m times on one side and n on the other adds
    ``m * n`` pairs without materialising them.
    """
    left = demographics.groupBy("imei", "gender").agg(F.count(F.lit(1)).alias("_m"))
    right = (known.where(F.col("imei").isNotNull())
             .groupBy("imei", F.col("sex").alias("known_sex")).agg(F.count(F.lit(1)).alias("_n")))
    pairs = left.join(right, on="imei", how="inner")
    return pairs.groupBy("gender", "known_sex").agg(
        F.sum(F.col("_m") * F.col("_n")).cast("bigint").alias("pair_count"),
        F.count(F.lit(1)).alias("device_count"),
    )


def new_label_conflicts(labels: DataFrame) -> DataFrame:
    """Devices whose new labels include both sexes."""
    out = labels.groupBy("imei").agg(
        F.count_if(F.col("sex") == MALE).alias("male_rows"),
        F.count_if(F.col("sex") == FEMALE).alias("female_rows"),
    )
    return out.where((F.col("male_rows") > 0) & (F.col("female_rows") > 0))


def snapshot_diff(cert: DataFrame, day: str, previous_day: str) -> DataFrame:
    """Raw identity pairs present on exactly one of two days."""
    rows = filter_digit_prefix(cert.where(F.col("stat_date").isin(day, previous_day)))
    seen = rows.groupBy("first_id_number", "second_id_number").agg(
        F.max(F.col("stat_date") == day).alias("_on_day"),
        F.max(F.col("stat_date") == previous_day).alias("_on_previous"),
    )
    return seen.where(F.col("_on_day") != F.col("_on_previous")).select(
        "first_id_number", "second_id_number",
        F.when(F.col("_on_day"), F.lit("added")).otherwise(F.lit("removed")).alias("change"))


def daily_new_identities(cert: DataFrame) -> DataFrame:
    """Distinct raw pairs per day and how many were seen for the first time.

    The history is read once: each pair keeps the set of its days.
    """
    days = (filter_digit_prefix(cert).groupBy("first_id_number", "second_id_number")
            .agg(F.sort_array(F.collect_set("stat_date")).alias("days")))
    seen = days.select(F.posexplode("days").alias("before", "stat_date"))
    return seen.groupBy("stat_date").agg(
        F.count(F.lit(1)).alias("seen_count"), F.count_if(F.col("before") == 0).alias("new_count"))


def latest_per_identity(rows: DataFrame) -> DataFrame:
    """Per decoded identity, the row of its latest day (lowest uid, then imei).

    An identity has at most a few rows per day after the daily dedup, so a
    window partitioned by identity stays small even for a shared identity.
    """
    order = Window.partitionBy("first_id_number", "second_id_number").orderBy(
        F.col("stat_date").desc(), F.col("uid").asc_nulls_last(), F.col("imei").asc_nulls_last())
    ranked = rows.withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def upsert_current(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge day rows into a current table keyed by identity.

    A later day replaces an identity's row; merging the same rows again
    changes nothing, so the merge is idempotent.
    """
    rows = updates if current is None else current.unionByName(updates)
    return latest_per_identity(rows)


IDENTITY = ("first_id_number", "second_id_number")

def merge_into_current(current: DataFrame, updates: DataFrame) -> DataFrame:
    """``upsert_current`` as a full outer join of the current table with the updates.

    ``current`` holds one row per identity. The updates are first reduced to
    their latest row per identity; each identity then keeps the update when its
    day is later, or equal with a lower ``(uid, imei)``, and the current row
    otherwise.
    """
    cols = current.columns
    latest = latest_per_identity(updates.select(*cols))
    c, u = current.alias("c"), latest.alias("u")
    joined = c.join(u, on=[F.col(f"c.{k}") == F.col(f"u.{k}") for k in IDENTITY], how="full_outer")

    def rank(side: str) -> Column:
        return F.struct(F.col(f"{side}.uid").isNull(), F.col(f"{side}.uid"),
                        F.col(f"{side}.imei").isNull(), F.col(f"{side}.imei"))

    take_update = F.col("u.stat_date").isNotNull() & (
        F.col("c.stat_date").isNull()
        | (F.col("u.stat_date") > F.col("c.stat_date"))
        | ((F.col("u.stat_date") == F.col("c.stat_date")) & (rank("u") < rank("c"))))
    return joined.select(*[F.when(take_update, F.col(f"u.{name}")).otherwise(F.col(f"c.{name}"))
                           .alias(name) for name in cols])


def newest_version(spark: SparkSession, target: str) -> int | None:
    """Number of the newest complete version under ``target``; None before the first."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(target)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    complete = [int(name[8:]) for name in names if name.startswith("version=") and name[8:].isdigit()
                and files.exists(hadoop.Path(f"{target}/{name}/_SUCCESS"))]
    return max(complete, default=None)


def read_current_table(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete version of a current table; empty before the first."""
    version = newest_version(spark, target)
    schema = with_day(DEMOGRAPHICS)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target}/version={version}")


def upsert_current_table(spark: SparkSession, target: str, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the current table in the folder ``target`` and return it.

    Every merge writes a version of its own (``version=<n>``), and readers take
    the newest that is complete. So a run that stops leaves the version before it
    untouched, and the next run writes over what was left unfinished. Running the same
    merge again leaves the same rows. Old versions stay for retention to handle.
    """
    rows = updates.select(*with_day(DEMOGRAPHICS).fieldNames())
    version = newest_version(spark, target)
    merged = latest_per_identity(rows) if version is None else merge_into_current(
        read_current_table(spark, target), rows)
    number = 0 if version is None else version + 1
    overwrite_table(merged, f"{target}/version={number}", with_day(DEMOGRAPHICS))
    return read_current_table(spark, target)


def legacy_funnel(unique: DataFrame, day_devices: DataFrame, age_year: int) -> DataFrame:
    """Counts along the legacy path, as one row, with one read of the history.

    ``unique`` has one row per raw identity pair with its ``raw_rows``. Each
    account's devices are first counted by whether they are null, the only thing
    about a device that decoding depends on; an account without devices stays with a
    count of 0, so the same rows give all four figures.
    """
    links = day_devices.groupBy(F.col("uid").alias("_uid")).agg(
        F.count(F.lit(1)).alias("devices"), F.count("imei").alias("named"))
    rows = unique.join(links, unique["user_id"] == links["_uid"], "left")
    decoded = decode_identities(rows.withColumn("imei", F.lit("")), age_year,
                                keep={"raw_rows": "raw_rows", "devices": "devices", "named": "named"})
    return decoded.agg(
        F.coalesce(F.sum("raw_rows"), F.lit(0)).cast("bigint").alias("raw_count"),
        F.count(F.lit(1)).alias("unique_count"),
        F.coalesce(F.sum("devices"), F.lit(0)).cast("bigint").alias("joined_count"),
        F.coalesce(F.sum(F.when(F.col("reject_reason").isNull(), F.col("named"))), F.lit(0))
        .cast("bigint").alias("row_count"))


def device_account_fanout(devices: DataFrame, day: str) -> DataFrame:
    """Devices per number of distinct linked accounts on one day."""
    links = (filter_snapshot(devices, day)
             .where(F.col("imei").isNotNull() & F.col("uid").isNotNull())
             .select("imei", "uid").distinct())
    per_device = links.groupBy("imei").agg(F.count(F.lit(1)).alias("accounts"))
    return per_device.groupBy("accounts").agg(F.count(F.lit(1)).alias("device_count"))


def late_rows_by_day(cert: DataFrame) -> DataFrame:
    """Rows per day written before 00:00 of the previous day, and rows without a time."""
    boundary_type = cert.schema["update_time"].dataType
    boundary = F.date_sub(day_start("stat_date"), 1).cast(boundary_type)
    return cert.groupBy("stat_date").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("update_time") < boundary).alias("late_count"),
        F.count_if(F.col("update_time").isNull()).alias("missing_time_count"),
    )


def duplicate_rows_by_day(cert: DataFrame) -> DataFrame:
    """Rows, distinct rows and extra copies per day (nulls equal to nulls)."""
    copies = cert.groupBy(*CERT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    out = copies.groupBy("stat_date").agg(
        F.sum("_copies").cast("bigint").alias("total_count"),
        F.count(F.lit(1)).alias("distinct_count"),
    )
    return out.withColumn("extra_copies", F.col("total_count") - F.col("distinct_count"))


def linked_device_profiles(demographics: DataFrame, devices: DataFrame, day: str) -> DataFrame:
    """Each account linked to a device on ``day``, with that device's demographics profile.

    One row per device-map row of the day whose imei, trimmed, carries
    demographics rows: ``imei``, ``linked_uid`` (null kept, repeats kept) and
    the device's profile — how many demographics rows it carries, how many are
    male and female, and their youngest and oldest age.

    Every (demographics row, linked account) pair would be quadratic in a
    shared default device id, so the demographics are first reduced to one
    profile row per device (partial aggregation before the shuffle) and the
    links join that. The output is at most one row per link; ``profile_rows``
    says how many pairs each link stands for.
    """
    profiles = demographics.groupBy("imei").agg(
        F.count(F.lit(1)).alias("profile_rows"),
        F.count_if(F.col("gender") == MALE).alias("male_count"),
        F.count_if(F.col("gender") == FEMALE).alias("female_count"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )
    links = filter_snapshot(devices, day).select(
        clean_text("imei").alias("imei"), F.col("uid").alias("linked_uid"))
    joined = join_by_device(links, profiles, "inner")
    return joined.select("imei", "linked_uid", "profile_rows", "male_count", "female_count",
                         "min_age", "max_age")


def all_day_demographics(cert: DataFrame, lo: int = AGE_LO, hi: int = AGE_HI) -> DataFrame:
    """Demographics of every snapshot day with ``stat_date``, ages from each day."""
    return demographics_of(decode_snapshots(cert), lo, hi, with_day=True)


def all_day_new_labels(cert: DataFrame, known: DataFrame, lo: int = AGE_LO,
                       hi: int = AGE_HI) -> DataFrame:
    """New labels of every snapshot day, with ``stat_date``."""
    demo = all_day_demographics(cert, lo, hi)
    return to_new_labels(demo, known, keep=("stat_date",))
