"""Alerts and confirmed links from streams, in any batching and after restarts."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from idcensus.streaming.devices import both_sexes, join_chains
from idcensus.streaming.identities import large_state_store

# Identity numbers in these tests are made up, with a region code that is not in use.
PERSON = "99000119900101123"
START = datetime(2017, 12, 1)


def record(device, sex, day, account=1):
    """A record of a man or woman on a device, some days after the start."""
    return device, account, PERSON, str(int(sex == "m")), "20171220", None if day is None else START + timedelta(days=day)


def drain(spark, stream, folder):
    with large_state_store(spark):
        query = (stream.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    return query


def add_files(spark, folder, batches, schema):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def test_chains_tell_what_all_pairs_tell():
    random = np.random.default_rng(2)
    for _ in range(2000):
        times = [("mf"[int(random.integers(2))], int(random.integers(60))) for _ in range(random.integers(1, 9))]
        within = int(random.integers(0, 9))
        near = any(a[0] != b[0] and abs(a[1] - b[1]) <= within for a in times for b in times)
        chains = join_chains([(sex, at, at) for sex, at in times], within)
        assert both_sexes(chains, within) == near
        halves = [join_chains([(sex, at, at) for sex, at in part], within) for part in (times[::2], times[1::2])]
        assert join_chains(halves[0] + halves[1], within) == chains
