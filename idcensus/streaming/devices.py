"""Streams about devices: alerts when people of both sexes use one, and confirmed account links."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from idcensus.functions.text import clean_text
from idcensus.operators.transforms import decode_identities, valid_rows
from idcensus.sources.tables import filter_digit_prefix

MICROSECOND = timedelta(microseconds=1)
STATE_BUCKETS = 1 << 13  # a batch writes each bucket that it touches anew
LINK_BUCKETS = 1 << 10  # for each day

Chain = tuple[str, int, int]  # gender, first and last time in microseconds


def join_chains(chains: Iterable[Chain], within: int) -> list[Chain]:
    """Times of a gender as chains: within one, no two neighbours are further apart than ``within``."""
    out: list[Chain] = []
    for gender, first, last in sorted(chains):
        if out and out[-1][0] == gender and first - out[-1][2] <= within:
            out[-1] = gender, out[-1][1], max(last, out[-1][2])
        else:
            out.append((gender, first, last))
    return out


def both_sexes(chains: list[Chain], within: int) -> bool:
    """Whether two times of different genders are at most ``within`` apart.

    The ends of the chains tell: inside a chain there is a time in any stretch of
    length ``within``.
    """
    in_time = sorted((first, last, gender) for gender, first, last in chains)
    latest: dict[str, int] = {}
    for first, last, gender in in_time:
        if any(first - end <= within for other, end in latest.items() if other != gender):
            return True
        latest[gender] = max(last, latest.get(gender, last))
    return False


def sex_change_alerts(records: DataFrame, window: timedelta = timedelta(days=3), delay: timedelta = timedelta(days=60)) -> DataFrame:
    """Each device (``imei``) once, as soon as records of both sexes lie at most ``window`` apart.

    The order of arrival does not matter for records up to ``delay`` behind the newest
    ``update_time``; older ones may be left out. Times are kept as chains, first in each task, so a
    default device sends a few rows to its state, and its state is no larger than that of others. Chains that no record
    in time can reach any more are dropped. A device that had its alert is
    remembered for good, with nothing but its id. Devices share ``STATE_BUCKETS`` state entries by hash, as an
    entry and a Python call for each device would take most of the time. Start it inside ``large_state_store``.
    """
    within = window // MICROSECOND
    decoded = valid_rows(decode_identities(filter_digit_prefix(records), 0, keep={"update_time": "update_time"}))
    timed = decoded.where("update_time IS NOT NULL").select("imei", "gender", F.unix_micros(F.col("update_time").cast("timestamp")).alias("at"))

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows = rows.sort_values(["imei", "gender", "at"])
            new = (rows["at"].diff() > within) | (rows["imei"] != rows["imei"].shift()) | (rows["gender"] != rows["gender"].shift())
            found = rows.groupby(new.cumsum()).agg(imei=("imei", "first"), gender=("gender", "first"), first=("at", "first"), last=("at", "last"))
            yield found

    def alert(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        alerted, *stored = state.get if state.exists else ([], [], [], [], [])
        chains, before, seen = defaultdict(list), set(alerted), set()
        for device, *chain in zip(*stored):
            chains[device].append(tuple(chain))
        for rows in () if state.hasTimedOut else batches:
            for device, *chain in zip(*(rows[c].tolist() for c in ("imei", "gender", "first", "last"))):
                if device not in before:
                    chains[device].append(tuple(chain))
                    seen.add(device)
        for device in seen:
            chains[device] = join_chains(chains[device], within)
        alerts = [device for device in seen if both_sexes(chains[device], within)]
        for device in alerts:
            del chains[device]
        newest = state.getCurrentWatermarkMs() * 1000
        left = [(device, *c) for device, found in chains.items() for c in found if c[2] + within >= newest]
        if alerted or alerts or left:
            state.update(([*alerted, *alerts], *([row[i] for row in left] for i in range(4))))
        elif state.exists:
            state.remove()
        if left:
            state.setTimeoutTimestamp(max((max(row[3] for row in left) + within) // 1000, newest // 1000) + 1)
        if alerts:
            yield pd.DataFrame({"imei": alerts})

    chains = timed.mapInPandas(chain, "imei string, gender string, first bigint, last bigint")
    chains = chains.withColumn("time", F.timestamp_micros("last")).withWatermark("time", f"{delay // timedelta(seconds=1)} seconds")
    return chains.withColumn("bucket", F.pmod(F.xxhash64("imei"), F.lit(STATE_BUCKETS))).groupBy("bucket").applyInPandasWithState(
        alert, "imei string",
        "alerted array<string>, imeis array<string>, genders array<string>, firsts array<bigint>, lasts array<bigint>",
        "append", GroupStateTimeout.EventTimeTimeout)


def confirmed_links(records: DataFrame, devices: DataFrame, delay: timedelta = timedelta(days=30)) -> DataFrame:
    """Links of a day, account and device once both streams have shown them, each once.

    The links of a day share ``LINK_BUCKETS`` state entries by hash. An entry tells which of
    its links each stream has shown, and is dropped when its day is more than ``delay``
    behind the newest day; rows of such days may be left out. Days that are no dates count
    as missing, like missing accounts and devices. Start it inside ``large_state_store``.
    """
    def links(rows: DataFrame, account: str, source: int) -> DataFrame:
        found = rows.select("stat_date", F.col(account).alias("user_id"), clean_text("imei").alias("imei"), F.lit(source).alias("source"),
                            F.try_to_timestamp("stat_date", F.lit("yyyyMMdd")).alias("day"))
        found = found.where("day IS NOT NULL AND user_id IS NOT NULL AND imei IS NOT NULL")
        # A row at the watermark is late already, so a second more keeps the last day in time.
        return found.withWatermark("day", f"{delay.days} days 1 second")

    def confirm(key: tuple[str, pd.Timestamp, int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        accounts, imeis, sources = state.get if state.exists else ([], [], [])
        shown, confirmed = dict(zip(zip(accounts, imeis), sources)), []
        for rows in batches:
            for account, imei, source in zip(*(rows[c].tolist() for c in ("user_id", "imei", "source"))):
                before = shown.get((account, imei), 0)
                if before | source != before:
                    shown[account, imei] = before | source
                    if before:
                        confirmed.append((key[0], account, imei))
        state.update(([account for account, _ in shown], [imei for _, imei in shown], list(shown.values())))
        state.setTimeoutTimestamp(max(int(rows["day_ms"].iloc[0]), state.getCurrentWatermarkMs() + 1))
        if confirmed:
            yield pd.DataFrame(confirmed, columns=["stat_date", "user_id", "imei"])

    both = links(records, "user_id", 1).unionByName(links(devices, "uid", 2)).withColumn("day_ms", F.unix_millis("day"))
    bucket = F.pmod(F.xxhash64("user_id", "imei"), F.lit(LINK_BUCKETS))
    return both.withColumn("bucket", bucket).groupBy("stat_date", "day", "bucket").applyInPandasWithState(
        confirm, "stat_date string, user_id bigint, imei string", "accounts array<bigint>, imeis array<string>, sources array<int>",
        "append", GroupStateTimeout.EventTimeTimeout)
