"""Account clusters against a brute-force union-find; sketches against exact counts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from helpers import multiset
from idcensus.operators import sketches
from idcensus.operators.graph import connected_components
from idcensus.plans import clusters, jobs, reports
from idcensus.sources.tables import filter_digit_prefix


def _union_find(nodes, groups):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups:
        members = [m for m in members if m is not None]
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {}
    for n in nodes:
        roots.setdefault(find(n), []).append(n)
    return {n: min(members) for members in roots.values() for n in members}


def test_components_of_a_small_graph(spark):
    # A chain, a star, a cycle and isolated nodes.
    edges = [(1, 2), (2, 3), (3, 4), (10, 11), (10, 12), (10, 13), (20, 21), (21, 22), (22, 20),
             (7, 7)]
    nodes = [1, 2, 3, 4, 10, 11, 12, 13, 20, 21, 22, 7, 30, 31]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node bigint"),
                               spark.createDataFrame(edges, "src bigint, dst bigint"))
    expected = _union_find(nodes, edges)
    assert multiset(got.collect()) == multiset(expected.items())


def test_long_path_converges(spark):
    n = 200
    edges = [(i, i + 1) for i in range(n)]
    got = connected_components(spark.createDataFrame([(i,) for i in range(n + 1)], "node bigint"),
                               spark.createDataFrame(edges, "src bigint, dst bigint"))
    assert {r["component"] for r in got.collect()} == {0}


def test_account_clusters_match_union_find(spark, small_dir):
    cert = jobs.cert_info(spark, small_dir)
    devices = jobs.device_uid(spark, small_dir)
    got = clusters.account_device_clusters(cert, devices).collect()

    cert_rows = cert.select("imei", "user_id", "first_id_number", "second_id_number").collect()
    dev_rows = devices.select("imei", "uid").collect()
    trim = "".join(chr(c) for c in range(0x21))
    nodes = {r["user_id"] for r in cert_rows if r["user_id"] is not None}
    nodes |= {r["uid"] for r in dev_rows if r["uid"] is not None}
    by_device, by_identity = {}, {}
    for r in cert_rows:
        if r["imei"] is not None:
            by_device.setdefault(r["imei"].strip(trim), []).append(r["user_id"])
        if r["first_id_number"] is not None:
            key = (r["first_id_number"], r["second_id_number"])
            by_identity.setdefault(key, []).append(r["user_id"])
    for r in dev_rows:
        if r["imei"] is not None:
            by_device.setdefault(r["imei"].strip(trim), []).append(r["uid"])
    expected = _union_find(nodes, list(by_device.values()) + list(by_identity.values()))
    assert multiset(got) == multiset(expected.items())
    sizes = clusters.cluster_size_distribution(spark.createDataFrame(got)).collect()
    assert sum(r["size"] * r["cluster_count"] for r in sizes) == len(nodes)


def test_approx_distinct_identities_within_bounds(spark, mid_dir):
    approx = {r["stat_date"]: r["approx_identities"]
              for r in jobs.approx_distinct_identities_by_day(spark, mid_dir).collect()}
    exact_df = (filter_digit_prefix(jobs.cert_info(spark, mid_dir))
                .select("stat_date", "first_id_number", "second_id_number").distinct()
                .groupBy("stat_date").count())
    exact = {r["stat_date"]: r["count"] for r in exact_df.collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.15 * n


def test_approx_distinct_devices_within_bounds(spark, mid_dir):
    devices = jobs.device_uid(spark, mid_dir)
    exact = {r["stat_date"]: (r["d"], r["a"]) for r in devices.groupBy("stat_date").agg(
        F.count_distinct("imei").alias("d"), F.count_distinct("uid").alias("a")).collect()}
    for r in jobs.approx_distinct_devices_by_day(spark, mid_dir).collect():
        d, a = exact[r["stat_date"]]
        assert abs(r["approx_devices"] - d) <= 0.15 * d
        assert abs(r["approx_accounts"] - a) <= 0.15 * a


def test_age_quartiles_within_one_percent_of_rank(spark, mid_dir):
    demo = reports.all_day_demographics(jobs.cert_info(spark, mid_dir))
    ages = {}
    for r in demo.select("stat_date", "age").collect():
        ages.setdefault(r["stat_date"], []).append(r["age"])
    for r in jobs.approx_age_quantiles_by_day(spark, mid_dir).collect():
        values = sorted(ages[r["stat_date"]])
        n = len(values)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            lo = max(0, math.floor((p - 0.01) * n) - 1)
            hi = min(n - 1, math.ceil((p + 0.01) * n))
            assert values[lo] <= r[name] <= values[hi], (r["stat_date"], name)


def test_heavy_devices_have_counts_close_to_exact(spark, mid_dir):
    cert = jobs.cert_info(spark, mid_dir)
    total = cert.count()
    counts = {r["imei"]: r["count"] for r in cert.groupBy("imei").count().collect()}
    got = {r["imei"]: r["approx_rows"] for r in jobs.approx_heavy_devices(spark, mid_dir).collect()}
    assert {v for v, n in counts.items() if v is not None and n >= 0.01 * total} <= set(got)
    assert got
    assert all(counts[v] >= 0.005 * total and abs(n - counts[v]) <= 0.005 * total for v, n in got.items())


def test_heavy_hitters_of_a_skewed_column(spark):
    # Made-up values: one holds a third of the rows, two sit at and just above the
    # 1% threshold of 91 rows out of 9,100, and nulls count among all rows.
    rows = ["hot"] * 3000 + ["warm"] * 95 + ["edge"] * 91 + ["rare"] * 40 + [None] * 500
    rows += [f"v{i}" for i in range(5374)]
    assert len(rows) == 9100
    df = spark.createDataFrame([(v,) for v in rows], "v string").repartition(13)
    got = {r["v"]: r["row_count"] for r in sketches.heavy_hitters(df, "v", 0.01).collect()}
    assert set(got) == {"hot", "warm", "edge"}
    assert all(abs(got[v] - rows.count(v)) <= 45 for v in got)
