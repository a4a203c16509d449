"""Ready-made jobs over a folder of input tables.

Each function takes a ``SparkSession`` and a folder holding the Parquet
tables ``cert_info``, ``device_uid``, ``known_labels`` and ``run_requests``,
runs one job with its usual parameters and returns the result ``DataFrame``.
Jobs that write put their outputs in a fresh folder under the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idcensus.functions.dates import normalize_run_date
from idcensus.operators import sketches, transforms
from idcensus.plans import (
    cluster_updates,
    clusters,
    daily,
    exports,
    history,
    label_spread,
    label_trust,
    labels,
    links,
    overlap,
    release,
    repair,
    reports,
    risk,
    shifts,
)
from idcensus.schemas import DEMOGRAPHICS, NEW_LABELS
from idcensus.session import ensure_checkpoint_dir, work_path
from idcensus.sources import sinks, tables
from idcensus.sources.tables import filter_snapshot, load

RUN_DATE = "20171220"
PREVIOUS_DATE = "20171219"
AGE_YEAR = 2017


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def cert_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certification records."""
    return load(spark, table_path(data_dir, "cert_info"))


def device_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-to-device links."""
    return load(spark, table_path(data_dir, "device_uid"))


def known_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-set labels, read by column position."""
    return tables.scan_known_labels(spark, table_path(data_dir, "known_labels"))


def run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-date arguments handed to the daily job by a scheduler."""
    return load(spark, table_path(data_dir, "run_requests"))


def daily_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics of 20171220: one row per distinct raw identity, ages 7-76."""
    return daily.daily_demographics(cert_info(spark, data_dir), RUN_DATE)


def new_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """New device labels of 20171220 that the training set lacks."""
    demo = daily.daily_demographics(cert_info(spark, data_dir), RUN_DATE)
    return daily.new_labels(demo, known_labels(spark, data_dir))


def device_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy demographics with devices from the 20171220 device map."""
    return daily.device_demographics(cert_info(spark, data_dir), device_uid(spark, data_dir),
                                     RUN_DATE)


def daily_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed survivors of 20171220 with their first reject reason."""
    return daily.daily_quarantine(cert_info(spark, data_dir), RUN_DATE)


def decode_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every digit-filtered record of every day decoded with year 2017, with reject reasons."""
    decoded = reports.decode_all_records(cert_info(spark, data_dir), AGE_YEAR)
    return decoded.select("stat_date", *DEMOGRAPHICS.fieldNames(), "reject_reason")


def filter_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records of all days (year 2017) with ages 7 to 76."""
    return reports.decoded_in_band(cert_info(spark, data_dir), daily.AGE_LO, daily.AGE_HI,
                                   AGE_YEAR)


def dedup_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw record per raw identity pair of 20171220, survivor chosen repeatably."""
    rows = tables.filter_digit_prefix(filter_snapshot(cert_info(spark, data_dir), RUN_DATE))
    unique = transforms.dedup_identities(
        rows.select("imei", "user_id", "first_id_number", "second_id_number"))
    return unique.select("imei", "user_id", "first_id_number", "second_id_number")


def filter_digit_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certification records of all days whose identity prefix starts with a digit."""
    return tables.filter_digit_prefix(cert_info(spark, data_dir))


def scan_cert_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certification records of 20171220 as stored."""
    return tables.scan_cert_snapshot(spark, table_path(data_dir, "cert_info"), RUN_DATE)


def scan_cert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certification records of all days without the device."""
    return tables.scan_cert_history(spark, table_path(data_dir, "cert_info"))


def scan_device_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-to-device links of 20171220 as stored."""
    return tables.scan_device_snapshot(spark, table_path(data_dir, "device_uid"), RUN_DATE)


def scan_known_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-set labels by column position."""
    return known_labels(spark, data_dir)


def run_request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scheduler argument resolved to its snapshot day and age year."""
    req = run_requests(spark, data_dir)
    resolved = req.select("request_id", "run_arg", normalize_run_date("run_arg").alias("_d"))
    return resolved.select("request_id", "run_arg", F.col("_d.stat_date").alias("stat_date"),
                           F.col("_d.age_year").alias("age_year"))


def gender_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Males, females, total and ratio among the demographics of 20171220."""
    return reports.gender_ratio(daily_demographics(spark, data_dir))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows of 20171220 and how many are new labels."""
    return reports.label_coverage(daily_demographics(spark, data_dir),
                                  known_labels(spark, data_dir))


def legacy_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records, distinct identities and joined device rows of the legacy path."""
    cert = cert_info(spark, data_dir)
    rows = tables.filter_digit_prefix(cert).select("user_id", "first_id_number", "second_id_number")
    unique = transforms.dedup_identities(rows, order_by=("user_id",), count_as="raw_rows")
    return reports.legacy_funnel(unique, filter_snapshot(device_uid(spark, data_dir), RUN_DATE), AGE_YEAR)


def sex_code_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-set rows with their label code decoded back to text."""
    return reports.sex_code_roundtrip(known_labels(spark, data_dir))


def daily_funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run funnel and gender split of every snapshot day, in one pass."""
    return reports.daily_funnel_by_day(cert_info(spark, data_dir), known_labels(spark, data_dir))


def reject_reasons_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed survivors per day and reason."""
    return reports.reject_reasons_by_day(cert_info(spark, data_dir))


def reject_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed survivors per day and reason as a share of unique identities."""
    return reports.reject_share_by_day(cert_info(spark, data_dir))


def age_gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics rows of 20171220 per age and gender."""
    return reports.age_gender_distribution(daily_demographics(spark, data_dir))


def birth_year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct decoded identities per birth year and gender, all days."""
    return reports.birth_year_distribution(cert_info(spark, data_dir))


def shared_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices carrying at least two identities on 20171220."""
    return reports.shared_devices(daily_demographics(spark, data_dir))


def multi_account_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identities that certified at least two accounts, all days."""
    return reports.multi_account_identities(cert_info(spark, data_dir))


def multi_identity_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that certified at least two identities, all days."""
    return reports.multi_identity_accounts(cert_info(spark, data_dir))


def known_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-set devices labelled both male and female."""
    return reports.known_label_conflicts(known_labels(spark, data_dir))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived gender against the training label, per pair of values, on 20171220."""
    return reports.label_agreement(daily_demographics(spark, data_dir),
                                   known_labels(spark, data_dir))


def new_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose new labels of 20171220 include both sexes."""
    return reports.new_label_conflicts(new_labels(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw identity pairs added on 20171220 or removed since 20171219."""
    return reports.snapshot_diff(cert_info(spark, data_dir), RUN_DATE, PREVIOUS_DATE)


def daily_new_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, distinct raw pairs seen and seen for the first time."""
    return reports.daily_new_identities(cert_info(spark, data_dir))


def device_account_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per number of linked accounts on 20171220."""
    return reports.device_account_fanout(device_uid(spark, data_dir), RUN_DATE)


def age_band_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid demographics of every day per age band, with each band's share of the day."""
    return reports.age_band_share_by_day(reports.all_day_demographics(cert_info(spark, data_dir)))


def device_sex_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a device's derived sex differs from its previous snapshot day."""
    return reports.device_sex_changes(reports.all_day_demographics(cert_info(spark, data_dir)))


def late_rows_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and time-less certification rows per day."""
    return reports.late_rows_by_day(cert_info(spark, data_dir))


def duplicate_rows_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated certification rows per day."""
    return reports.duplicate_rows_by_day(cert_info(spark, data_dir))


def linked_device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account linked to a device on 20171220, with the device's demographics profile."""
    return reports.linked_device_profiles(daily_demographics(spark, data_dir),
                                       device_uid(spark, data_dir), RUN_DATE)


def account_device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped into clusters through shared devices or identities."""
    return clusters.account_device_clusters(cert_info(spark, data_dir), device_uid(spark, data_dir))


def cluster_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of account clusters of each size."""
    return clusters.cluster_size_distribution(account_device_clusters(spark, data_dir))


def approx_distinct_identities_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raw identity pairs per day."""
    rows = tables.filter_digit_prefix(cert_info(spark, data_dir))
    pair = F.struct("first_id_number", "second_id_number")
    return sketches.approx_distinct_by(rows, ["stat_date"], {"approx_identities": pair})


def approx_distinct_devices_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices and accounts per day of the device map."""
    return sketches.approx_distinct_by(device_uid(spark, data_dir), ["stat_date"],
                                       {"approx_devices": F.col("imei"),
                                        "approx_accounts": F.col("uid")})


def approx_age_quantiles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated age quartiles of every day's demographics."""
    demo = reports.all_day_demographics(cert_info(spark, data_dir))
    return sketches.approx_quantiles_by(demo, ["stat_date"], "age",
                                        {"q25": 0.25, "q50": 0.5, "q75": 0.75})


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device ids carried by at least 1% of all certification records."""
    return sketches.heavy_hitters(cert_info(spark, data_dir), "imei", 0.01, count_name="approx_rows")


def run_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for 20171220 in reject mode and return its metrics row.

    Outputs go to a fresh folder under the session's shared checkpoint folder.
    """
    out = work_path(spark, "run-daily")
    return daily.run_daily(spark, RUN_DATE, cert_info(spark, data_dir), known_labels(spark, data_dir),
                           f"{out}/demographics", f"{out}/new_labels", on_error="reject",
                           quarantine_target=f"{out}/quarantine")


def backfill_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the demographics partition of every snapshot day and read the table back."""
    out = f"{work_path(spark, 'backfill')}/demographics"
    daily.backfill_demographics(spark, cert_info(spark, data_dir), out)
    return daily.read_demographics(spark, out)


def latest_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current demographics: one row per decoded identity from its latest day.

    Every day is backfilled, then merged into a current table keyed by identity.
    """
    out = work_path(spark, "latest")
    daily.backfill_demographics(spark, cert_info(spark, data_dir), f"{out}/demographics")
    rows = daily.read_demographics(spark, f"{out}/demographics")
    return reports.upsert_current_table(spark, f"{out}/current", rows)


def scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every scheduler request and report each run."""
    out = work_path(spark, "scheduled")
    return daily.scheduled_runs(spark, run_requests(spark, data_dir), cert_info(spark, data_dir),
                                known_labels(spark, data_dir), f"{out}/demographics",
                                f"{out}/new_labels")


def export_demographics_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the demographics of 20171220 as legacy text lines and read the lines back."""
    root = f"{work_path(spark, 'export-demographics')}/demographics"
    folder = exports.export_demographics_text(daily_demographics(spark, data_dir), root, RUN_DATE)
    return spark.read.option("lineSep", "\n").text(folder)


def export_new_labels_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the new labels of 20171220 as legacy text lines and read the lines back."""
    folder = f"{work_path(spark, 'export-labels')}/new_labels"
    exports.export_new_labels_text(new_labels(spark, data_dir), folder)
    return spark.read.option("lineSep", "\n").text(folder)


def demographics_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy text demographics of 20171220 and read them back typed."""
    root = f"{work_path(spark, 'roundtrip')}/demographics"
    exports.export_demographics_text(daily_demographics(spark, data_dir), root, RUN_DATE)
    return exports.read_demographics_text(spark, root)


def overwrite_partition_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 20171219, 20171220 twice, then an empty 20171219, and read the table."""
    target = f"{work_path(spark, 'partition-sequence')}/demographics"
    cert = cert_info(spark, data_dir)
    sinks.overwrite_partition(daily.daily_demographics(cert, PREVIOUS_DATE), target,
                              PREVIOUS_DATE, DEMOGRAPHICS)
    for _ in range(2):
        sinks.overwrite_partition(daily.daily_demographics(cert, RUN_DATE), target, RUN_DATE,
                                  DEMOGRAPHICS)
    sinks.overwrite_partition(spark.createDataFrame([], DEMOGRAPHICS), target, PREVIOUS_DATE,
                              DEMOGRAPHICS)
    return daily.read_demographics(spark, target)


def overwrite_table_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the new labels of 20171219, then of 20171220, and read the table."""
    target = f"{work_path(spark, 'table-sequence')}/new_labels"
    cert = cert_info(spark, data_dir)
    known = known_labels(spark, data_dir)
    for day in (PREVIOUS_DATE, RUN_DATE):
        fresh = daily.new_labels(daily.daily_demographics(cert, day), known)
        sinks.overwrite_table(fresh, target, NEW_LABELS)
    return spark.read.schema(NEW_LABELS).parquet(target)


def training_label_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed label per known or newly certified device; contradictory devices are written apart."""
    ensure_checkpoint_dir(spark)
    out = work_path(spark, "training-labels")
    votes = labels.device_votes(cert_info(spark, data_dir), known_labels(spark, data_dir)).checkpoint()
    labels.contradictory_devices(votes).write.parquet(f"{out}/contradictory")
    labels.agreed_labels(votes).write.parquet(f"{out}/labels")
    return spark.read.parquet(f"{out}/labels")


def account_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age range and sex of every certified account."""
    return labels.account_labels(cert_info(spark, data_dir), AGE_YEAR)


def device_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per day by how the certification records and the device map agree on devices."""
    return labels.device_source_agreement(cert_info(spark, data_dir), device_uid(spark, data_dir))


def demographics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which account and device each identity used from which day until when."""
    return history.demographics_history(reports.all_day_demographics(cert_info(spark, data_dir)))


def pseudonymous_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics of all days with tokens for people, accounts and devices.

    Each call draws a new key and forgets it, so its tokens can't be linked to other
    releases. For stable tokens, call the function in ``history`` with a kept key.
    """
    return history.pseudonymous_demographics(
        reports.all_day_demographics(cert_info(spark, data_dir)), secrets.token_hex())


def linked_device_at_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every certification record with the device its account was linked to at the time."""
    return links.linked_device_at_update(cert_info(spark, data_dir), device_uid(spark, data_dir))


def range_overlap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identities that the days before and since each day share, from stored daily summaries."""
    folder = work_path(spark, "daily-summaries")
    overlap.daily_summaries(cert_info(spark, data_dir)).write.parquet(folder)
    days = [row["stat_date"] for row in cert_info(spark, data_dir).select("stat_date").distinct().collect()]
    return overlap.range_overlaps(spark.read.parquet(folder), overlap.before_and_since(days))


def cluster_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account clusters of the days before 20171220 that this day's links joined."""
    cert, devices = cert_info(spark, data_dir), device_uid(spark, data_dir)
    out, earlier = work_path(spark, "clusters"), F.col("stat_date") < RUN_DATE
    tables_before = cluster_updates.add_links(cluster_updates.ClusterTables.empty(spark),
                                              cluster_updates.account_keys(cert.where(earlier), devices.where(earlier)))
    tables_before.write(f"{out}/before")
    before = cluster_updates.ClusterTables.read(spark, f"{out}/before")
    day = cluster_updates.account_keys(filter_snapshot(cert, RUN_DATE), filter_snapshot(devices, RUN_DATE))
    cluster_updates.add_links(before, day).write(f"{out}/after")
    after = cluster_updates.ClusterTables.read(spark, f"{out}/after")
    return cluster_updates.merged_clusters(before.accounts, after.accounts)


def repair_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mistyped identity pairs with the one valid identity that is at most one character away."""
    return repair.repair_identities(cert_info(spark, data_dir))


def account_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each account is tied to devices used by people of both sexes."""
    return risk.account_risk(cert_info(spark, data_dir))


def anonymous_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current demographics as groups of at least 10 people."""
    return release.anonymous_groups(reports.latest_per_identity(reports.all_day_demographics(cert_info(spark, data_dir))))


def private_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Men and women per day with a privacy budget of 1."""
    cert = cert_info(spark, data_dir)
    return release.private_daily_counts(reports.all_day_demographics(cert), cert.select("stat_date"))


def reject_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reject reason, the day from which its share changed."""
    return shifts.reject_share_shift(cert_info(spark, data_dir))


def label_source_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source of sex labels can be trusted, judged by how the sources agree."""
    known = load(spark, table_path(data_dir, "known_labels"))
    return label_trust.source_accuracy(label_trust.sex_votes(cert_info(spark, data_dir), known))


def infer_device_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex score of every linked device that has no training label."""
    links = label_spread.device_accounts(cert_info(spark, data_dir), device_uid(spark, data_dir))
    return label_spread.infer_device_sex(links, training_label_set(spark, data_dir))


def split_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training labels in folds for training, validation and test that no linked devices straddle."""
    cert, devices = cert_info(spark, data_dir), device_uid(spark, data_dir)
    return label_spread.split_labels(training_label_set(spark, data_dir), label_spread.device_accounts(cert, devices),
                                     clusters.account_device_clusters(cert, devices))
