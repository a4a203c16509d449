"""Links in time, repairs, kept clusters, overlaps, risk, protected releases and share shifts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from idcensus.plans import cluster_updates, jobs, overlap, release, reports, shifts
from idcensus.plans.clusters import account_device_clusters
from idcensus.plans.repair import PARTS, keys_around_parts, repair_identities
from idcensus.plans.risk import account_risk
from idcensus.schemas import CERT_INFO, DEVICE_UID
from idcensus.sources.tables import filter_digit_prefix

# Identity numbers in these tests are made up, with region codes that are not in use.


def cert_rows(spark, rows):
    """Certification records from (device, account, first part, second part, day)."""
    return spark.createDataFrame([(*row, None) for row in rows], CERT_INFO)


def test_repairs_long_and_short_numbers_by_one_character(spark):
    long = "990001" + "19900101" + "7" * 40
    valid = ["99000119900101123", "99000219900101123", long]
    lost = {"X9000119900101123": None, "99000119x00101123": valid[0], "99000119900101 23": None, "x" + valid[0]: valid[0],
            "９9000219900101123": valid[1], "x9000219900101123": valid[1], "x" + long: long, "x" + long[1:]: long, "x" + long[2:]: None,
            "９900": None, "x": None, "": None}
    rows = [("d", i, first, "2", "20171220") for i, first in enumerate([*valid, *lost, *lost])]
    found = {r["raw_first_id"]: (r["first_id_number"], r["record_count"]) for r in repair_identities(cert_rows(spark, rows)).collect()}
    # A blank inside does not make a number invalid, so that record was never lost.
    expected = {first: (to, 2) for first, to in lost.items() if to} | {"X9000119900101123": (valid[0], 2)}
    assert found == expected


def test_two_possible_numbers_repair_nothing(spark):
    rows = [("d", 1, "99000119900101123", "2", "20171220"), ("d", 2, "99000119900101124", "2", "20171220"),
            ("d", 3, "9900011990010112x", "2", "20171220"), ("d", 4, "x99000119900101124", "2", "20171220"),
            ("d", 5, "99000119x00101124", "02", "20171220"), ("d", 6, "99000119x00101124", None, "20171220")]
    found = repair_identities(cert_rows(spark, rows)).collect()
    assert {(r["raw_first_id"], r["raw_second_id"]): r["first_id_number"] for r in found} == {
        ("x99000119900101124", "2"): "99000119900101124", ("99000119x00101124", "02"): "99000119900101124"}


def test_numbers_one_character_apart_share_one_of_few_keys(spark):
    random, pairs = np.random.default_rng(4), []
    for size in range(1, 45):
        text = "".join(random.choice(list("0123"), size))
        for at in range(size + 1):
            pairs += [(text, text[:at] + "x" + text[at:])] + [(text, text[:at] + new + text[at + 1:]) for new in ("", "x") if at < size]
    rows = spark.createDataFrame(pairs, "valid string, typed string")
    listed = keys_around_parts("valid", F.length("valid"))
    around = [key for change in (-1, 0, 1) for key in keys_around_parts("typed", F.length("typed") + change)]
    assert len(listed) == PARTS <= 4
    assert rows.where(~F.arrays_overlap(F.array(*listed), F.array(*around))).count() == 0


def test_kept_clusters_equal_a_full_rebuild(spark, small_dir):
    cert, devices = jobs.cert_info(spark, small_dir), jobs.device_uid(spark, small_dir)
    tables, before = cluster_updates.ClusterTables.empty(spark), None
    for low, high in (("0", "20171212"), ("20171213", "20171219"), ("20171220", "20171220"), ("20171220", "20171220")):
        days = F.col("stat_date").between(low, high)
        before = tables
        tables = cluster_updates.add_links(tables, cluster_updates.account_keys(cert.where(days), devices.where(days)))
        tables = cluster_updates.ClusterTables(tables.accounts.checkpoint(), tables.keys.checkpoint())
        until = F.col("stat_date") <= high
        rebuilt = account_device_clusters(cert.where(until), devices.where(until))
        assert sorted(map(tuple, tables.accounts.collect())) == sorted(map(tuple, rebuilt.collect()))
        assert tables.keys.count() == tables.keys.select("key").distinct().count()
    assert cluster_updates.merged_clusters(before.accounts, tables.accounts).count() == 0


def test_merges_name_old_clusters_and_sizes(spark):
    cert = cert_rows(spark, [("a", 1, None, None, "1"), ("a", 2, None, None, "1"), ("b", 3, None, None, "1"), ("c", 9, None, None, "1"),
                             ("b", 2, None, None, "2"), ("b", 5, None, None, "2"), ("c", 10, None, None, "2")])
    none = spark.createDataFrame([], DEVICE_UID)
    first = cluster_updates.add_links(cluster_updates.ClusterTables.empty(spark), cluster_updates.account_keys(cert.where("stat_date = '1'"), none))
    second = cluster_updates.add_links(first, cluster_updates.account_keys(cert.where("stat_date = '2'"), none))
    found = cluster_updates.merged_clusters(first.accounts, second.accounts)
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1, 4), (3, 1, 1, 4)]


def test_stored_keys_are_shuffled_once_to_be_kept(spark):
    links = cluster_updates.account_keys(cert_rows(spark, [("a", 1, None, None, "1"), ("a", 2, None, None, "1")]), spark.createDataFrame([], DEVICE_UID))
    tables = cluster_updates.add_links(cluster_updates.ClusterTables.empty(spark), links)
    # One join, which gives moved clusters their new ids: its two sides.
    plan = tables.keys._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 2


def test_overlaps_of_any_ranges_from_summaries(spark, mid_dir):
    cert = jobs.cert_info(spark, mid_dir)
    summaries = overlap.daily_summaries(cert).checkpoint()
    exact = defaultdict(set)
    for r in filter_digit_prefix(cert).select("stat_date", "first_id_number", "second_id_number").distinct().collect():
        exact[r[0]].add((r[1], r[2]))
    days = sorted(exact)
    pairs = overlap.before_and_since(days) + [((days[2], days[8]), (days[5], days[5])), ((days[0], days[9]), (days[4], days[-1])), (("1", "2"), (days[0], days[1]))]
    found = {(r[0], r[1], r[2], r[3]): (r[4], r[5]) for r in overlap.range_overlaps(summaries, pairs).collect()}
    assert len(found) == len(pairs) - 1
    for (a, b, c, d), (shared, total) in found.items():
        first, second = (set().union(*(exact[day] for day in days if low <= day <= high)) for low, high in ((a, b), (c, d)))
        union = len(first | second)
        assert abs(shared - len(first & second)) <= 0.05 * union and abs(total - union) <= 0.05 * union


def test_risk_equals_a_dense_solution(spark, small_dir):
    cert = jobs.cert_info(spark, small_dir)
    days = {(r[0], r[1].strip("".join(map(chr, range(33)))), r[2]) for r in cert.select("user_id", "imei", "stat_date").dropna().collect()}
    weight = Counter((account, device) for account, device, _ in days)
    nodes = {node: i for i, node in enumerate(sorted({(0, a) for a, _ in weight} | {(1, d) for _, d in weight}, key=str))}
    moves = np.zeros((len(nodes), len(nodes)))
    for (account, device), n in weight.items():
        a, d = nodes[0, account], nodes[1, device]
        moves[a, d] = moves[d, a] = n
    moves /= moves.sum(axis=1, keepdims=True)
    sexes = defaultdict(set)
    for r in reports.decode_all_records(cert).where("reject_reason IS NULL").select("imei", "gender").collect():
        sexes[r[0]].add(r[1])
    jump = np.zeros(len(nodes))
    jump[[nodes[1, d] for d, both in sexes.items() if len(both) == 2]] = 1
    share = np.linalg.solve(np.eye(len(nodes)) - 0.5 * moves.T, 0.5 * jump / jump.sum())
    found = {r["account_id"]: r["risk"] for r in account_risk(cert).collect()}
    assert set(found) == {r[0] for r in cert.select("user_id").dropna().collect()}
    assert sum(found.values()) == pytest.approx(1 / 3)
    assert found == pytest.approx({a: share[nodes[0, a]] if (0, a) in nodes else 0 for a in found}, abs=1e-8)


def test_no_contradictory_device_means_no_risk(spark):
    cert = cert_rows(spark, [("a", 1, "99000119900101123", "2", "20171220"), (None, 2, "99000119900101123", "2", "20171220")])
    assert sorted(map(tuple, account_risk(cert).collect())) == [(1, 0.0), (2, 0.0)]


@pytest.mark.parametrize("k", [3, 10])
def test_groups_hide_people_and_cannot_be_cut(spark, small_dir, k):
    people = reports.latest_per_identity(reports.all_day_demographics(jobs.cert_info(spark, small_dir)))
    rows = [(r["first_id_number"][:6], r["birthday"], r["gender"]) for r in people.collect()]
    groups = release.anonymous_groups(people, k).collect()
    assert sum(g["person_count"] for g in groups) == len(rows)
    members = defaultdict(list)
    for region, birthday, gender in rows:
        inside = [i for i, g in enumerate(groups) if g["region_from"] <= region <= g["region_to"] and g["birthday_from"] <= birthday <= g["birthday_to"]]
        assert len(inside) == 1
        members[inside[0]].append((region, birthday, gender))
    for i, g in enumerate(groups):
        own = members[i]
        assert len(own) == g["person_count"] >= k and sum(p[2] == "male" for p in own) == g["male_count"] == len(own) - g["female_count"]
        for axis in (0, 1):
            values = sorted(p[axis] for p in own)
            assert not any(values[j - 1] != values[j] and k <= j <= len(own) - k for j in range(1, len(own)))


def test_groups_are_the_same_divided_in_one_task_or_by_many(spark, small_dir, monkeypatch):
    people = reports.latest_per_identity(reports.all_day_demographics(jobs.cert_info(spark, small_dir)))
    in_one_task = release.anonymous_groups(people, 10).collect()
    monkeypatch.setattr(release, "TASK_CELLS", 100)
    assert sorted(release.anonymous_groups(people, 10).collect()) == sorted(in_one_task)


def test_too_few_people_give_no_group(spark, small_dir):
    people = reports.all_day_demographics(jobs.cert_info(spark, small_dir)).limit(4)
    assert release.anonymous_groups(people, 5).collect() == []


def test_noise_has_the_scale_of_the_budget(spark, small_dir):
    draws = np.array([release.integer_noise(Fraction(14)) for _ in range(20_000)])
    assert abs(draws.mean()) < 1 and np.abs(draws).mean() == pytest.approx(14, rel=0.05)
    assert (draws == 0).mean() == pytest.approx(math.tanh(1 / 28), rel=0.3)


def test_counts_are_exact_with_a_very_large_budget_and_new_each_time(spark, small_dir):
    cert = jobs.cert_info(spark, small_dir)
    demographics = reports.all_day_demographics(cert)
    exact = {(r[0], r[1]): r[2] for r in demographics.groupBy("stat_date", "gender").agg(F.count_distinct("first_id_number", "second_id_number")).collect()}
    days = cert.select("stat_date").unionByName(spark.createDataFrame([("20180101",)], "stat_date string"))

    def release_of(budget):
        return {(r[0], r[1]): r[2] for r in release.private_daily_counts(demographics, days, budget).collect()}

    found = release_of(1e9)
    assert found == {(day, sex): exact.get((day, sex), 0) for day in {d for d, _ in exact} | {"20180101"} for sex in ("male", "female")}
    assert release_of(1) != release_of(1)


def test_share_shift_finds_the_planted_day_and_few_others():
    random, totals = np.random.default_rng(8), np.full(30, 2000)
    hits = random.binomial(totals, np.where(np.arange(30) < 18, 0.01, 0.02))
    assert shifts.gains(hits, totals).argmax() + 1 == 18 and shifts.p_value(hits, totals) < 0.01
    steady = [shifts.p_value(random.binomial(totals, 0.01), totals, 1000) for _ in range(200)]
    assert 0.01 < np.mean(np.array(steady) < 0.1) < 0.2


def test_share_shift_of_records(spark):
    rows = [("d", i, f"990001{1990 if i % 4 or day < '3' else '19x0'}0101{i:03}", "2", day) for day in "12345" for i in range(40)]
    found = shifts.reject_share_shift(cert_rows(spark, rows)).collect()
    assert [(r[0], r[1], r[2], r[3]) for r in found] == [("bad_birth_year", "3", 0.0, 0.25)] and found[0]["p_value"] < 0.01
    assert shifts.reject_share_shift(cert_rows(spark, rows[:40])).collect() == []
