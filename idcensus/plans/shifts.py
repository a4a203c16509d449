"""The day from which the share of undecodable records changed, per reason."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idcensus.plans.daily import decode_snapshots

SIMULATIONS = 20_000  # the standard error of a p-value is 0.0035 at most
SIMULATED_AT_ONCE = 1_000

SHIFTS = "reject_reason string, change_date string, share_before double, share_from double, p_value double"


def log_likelihood(hits: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Binomial log-likelihood of ``hits`` at their own share, without the constant part."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(hits > 0, hits * np.log(hits / of), 0.0) + np.where(hits < of, (of - hits) * np.log1p(-hits / of), 0.0)


def gains(hits: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For each day but the first, how much better two shares fit than one; ``hits`` may have many rows.

    Twice the gain in log-likelihood; 0 where one side has no records.
    """
    before, total = np.cumsum(hits, axis=-1), np.cumsum(totals)
    left, right = before[..., :-1], before[..., -1:] - before[..., :-1]
    n_left, n_right = total[:-1], total[-1] - total[:-1]
    gain = 2 * (log_likelihood(left, n_left) + log_likelihood(right, n_right) - log_likelihood(before[..., -1:], total[-1:]))
    return np.where((n_left > 0) & (n_right > 0), np.maximum(gain, 0), 0.0)


def p_value(hits: np.ndarray, totals: np.ndarray, simulations: int = SIMULATIONS, seed: int = 1) -> float:
    """How often the largest gain is at least as high if the share never changes, by simulation."""
    random = np.random.default_rng(seed)
    share = hits.sum() / max(totals.sum(), 1)
    highest = gains(hits, totals).max() - 1e-9
    reached = sum(int((gains(random.binomial(totals, share, (SIMULATED_AT_ONCE, len(totals))), totals).max(axis=1) >= highest).sum())
                  for _ in range(simulations // SIMULATED_AT_ONCE))
    return reached / (simulations // SIMULATED_AT_ONCE * SIMULATED_AT_ONCE)


def reject_share_shift(cert: DataFrame) -> DataFrame:
    """Per reject reason, the day that best divides the days before from those with another share.

    ``p_value`` allows for the choice of the best day. Spark counts records per day and
    reason; the test needs only these counts, a few per day.
    """
    spark = cert.sparkSession
    counted = decode_snapshots(cert).groupBy("stat_date", "reject_reason").agg(F.count(F.lit(1)).alias("n")).collect()
    days = sorted(row["stat_date"] for row in cert.select("stat_date").distinct().collect())
    place = {day: i for i, day in enumerate(days)}
    totals = np.zeros(len(days), np.int64)
    by_reason: dict[str, np.ndarray] = {}
    for row in counted:
        totals[place[row["stat_date"]]] += row["n"]
        if row["reject_reason"] is not None:
            by_reason.setdefault(row["reject_reason"], np.zeros(len(days), np.int64))[place[row["stat_date"]]] = row["n"]

    def share(hits: np.ndarray, of: np.ndarray) -> float | None:
        return float(hits.sum() / of.sum()) if of.sum() else None

    rows = []
    for reason, hits in sorted(by_reason.items()) if len(days) > 1 else []:
        at = int(gains(hits, totals).argmax()) + 1
        rows.append((reason, days[at], share(hits[:at], totals[:at]), share(hits[at:], totals[at:]), p_value(hits, totals)))
    return spark.createDataFrame(rows, SHIFTS)
