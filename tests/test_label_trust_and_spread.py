"""Trust in label sources, inferred device sexes and training folds, against plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from idcensus.plans import clusters, jobs, label_spread, label_trust

CERT = "imei string, user_id bigint, first_id_number string, second_id_number string, stat_date string"
LINKS = "device string, account bigint"


def plain_accuracy(votes: set[tuple[str, str, int]]) -> dict[str, float]:
    """The same estimate with one loop over all devices."""
    by_device = defaultdict(list)
    for device, source, sex in votes:
        by_device[device].append((source, sex))
    male = {d: sum(s for _, s in v) / len(v) for d, v in by_device.items()}
    before = None
    while True:
        right = defaultdict(list)
        for device, source, sex in votes:
            right[source].append(male[device] if sex else 1 - male[device])
        found = {s: min(max(np.mean(r), 0.001), 0.999) for s, r in right.items()}
        if before and all(abs(found[s] - before[s]) <= 1e-4 for s in found):
            return found
        share = min(max(np.mean(list(male.values())), 0.001), 0.999)
        for device, cast in by_device.items():
            odds = share / (1 - share) * math.prod(
                (found[s] / (1 - found[s])) ** (1 if sex else -1) for s, sex in cast)
            male[device] = odds / (1 + odds)
        before = found


def test_source_accuracy_equals_a_plain_loop_and_finds_the_worse_source(spark):
    rng = random.Random(5)
    votes = set()
    for device in range(600):
        truth = rng.random() < 0.6
        for source, right in (("good", 0.95), ("fair", 0.85), ("poor", 0.6)):
            if rng.random() < 0.8:
                votes.add((str(device), source, int(truth if rng.random() < right else not truth)))
    rows = label_trust.source_accuracy(spark.createDataFrame(sorted(votes), "imei string, label_source string, sex int")).collect()
    expected = plain_accuracy(votes)
    assert {r["label_source"]: r["accuracy"] for r in rows} == pytest.approx(expected, abs=1e-6)
    assert {r["label_source"]: r["vote_count"] for r in rows} == Counter(source for _, source, _ in votes)
    assert expected["good"] > expected["fair"] > expected["poor"]


def test_votes_leave_out_incomplete_labels_and_repeats(spark):
    known = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "x"), ("a", 0, "x"), (None, 1, "x"), ("b", None, "x"), ("b", 2, "x"), ("b", 1, None)],
        "imei string, sex int, label_source string")
    votes = label_trust.sex_votes(spark.createDataFrame([], CERT), known)
    assert sorted(map(tuple, votes.collect())) == [("a", "x", 0), ("a", "x", 1)]
    assert label_trust.source_accuracy(votes.limit(0)).count() == 0


def test_inferred_sexes_solve_the_equations(spark):
    rng = random.Random(2)
    links = {(f"d{rng.randrange(40)}", rng.randrange(50)) for _ in range(90)} | {("default", a) for a in range(0, 50, 2)}
    links |= {("alone", 99)}
    labels = {f"d{i}": i % 3 % 2 for i in range(12)} | {"elsewhere": 1}
    nodes = sorted({d for d, _ in links}) + sorted({a for _, a in links})
    place = {node: i for i, node in enumerate(nodes)}
    matrix, constant = np.eye(len(nodes)), np.full(len(nodes), 0.075)
    for node in nodes:
        if node in labels:
            constant[place[node]] = labels[node]
            continue
        near = [a if d == node else d for d, a in links if node in (d, a)]
        for other in near:
            matrix[place[node], place[other]] -= 0.85 / len(near)
    solved = np.linalg.solve(matrix, constant)
    frame, known = spark.createDataFrame(sorted(links), LINKS), spark.createDataFrame(sorted(labels.items()), "imei string, sex int")
    found = {r["imei"]: r["male_score"] for r in label_spread.infer_device_sex(frame, known).collect()}
    assert found == pytest.approx({d: solved[place[d]] for d, _ in links if d not in labels}, abs=1e-7)
    assert found["alone"] == pytest.approx(0.5)
    assert label_spread.infer_device_sex(frame.limit(0), known).count() == 0


def test_devices_at_the_ends_of_links_are_solved_without_iteration(spark):
    links = spark.createDataFrame([("known", 1), ("a", 1), ("a", 2), ("b", 2), ("b", 3), ("a", 4)], LINKS)
    known = spark.createDataFrame([("known", 1)], "imei string, sex int")
    found = {r["imei"]: r["male_score"] for r in label_spread.infer_device_sex(links, known, precision=0.5).collect()}
    # Scores of a, b and the accounts 1 to 4.
    weights = np.array([[0, 0, 1 / 3, 1 / 3, 0, 1 / 3], [0, 0, 0, 1 / 2, 1 / 2, 0], [1 / 2, 0, 0, 0, 0, 0],
                        [1 / 2, 1 / 2, 0, 0, 0, 0], [0, 1, 0, 0, 0, 0], [1, 0, 0, 0, 0, 0]])
    solved = np.linalg.solve(np.eye(6) - 0.85 * weights, 0.075 + 0.85 * np.array([0, 0, 1 / 2, 0, 0, 0]))
    assert found == pytest.approx({"a": solved[0], "b": solved[1]}, abs=1e-12)


def test_linked_devices_share_a_fold_and_folds_have_their_sizes(spark, small_dir):
    cert, devices = jobs.cert_info(spark, small_dir), jobs.device_uid(spark, small_dir)
    labels = jobs.training_label_set(spark, small_dir)
    links = label_spread.device_accounts(cert, devices)
    groups = clusters.account_device_clusters(cert, devices).checkpoint()
    folds = {r["imei"]: r["fold"] for r in label_spread.split_labels(labels, links, groups).collect()}
    assert len(folds) == labels.count()
    cluster = {r["account_id"]: r["cluster_id"] for r in groups.collect()}
    seen = defaultdict(set)
    for device, account in links.collect():
        if device in folds:
            seen[cluster[account]].add(folds[device])
    assert seen and all(len(f) == 1 for f in seen.values())
    for fold, share in label_spread.FOLDS.items():
        assert abs(Counter(folds.values())[fold] / len(folds) - share) < 0.03
    mixed = label_spread.split_labels(labels.orderBy("sex", "imei").selectExpr("imei", "1 - sex AS sex"), links, groups)
    assert {r["imei"]: r["fold"] for r in mixed.collect()} == folds


@pytest.mark.parametrize("sizes", [[], [70], [300], [850], [110] * 8, [90, 60, 50, 30]])
def test_large_clusters_leave_the_folds_their_shares(sizes):
    placed, rest = label_spread.place_large(sizes, 1000)
    filled = Counter()
    for size, fold in zip(sizes, placed):
        filled[fold] += size
    for fold, share in label_spread.FOLDS.items():
        got = (filled[fold] + rest[fold] * (1000 - sum(sizes))) / 1000
        assert abs(got - share) <= 0.03 or max(sizes) > 830
    assert not sizes or sizes[0] <= 100 or placed[0] == "train"
