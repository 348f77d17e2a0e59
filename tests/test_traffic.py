"""Peak hours, silent organisations and moved topics against plain-Python models."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meterstream.functions.key_hash import key_partition, murmur2
from meterstream.operators import traffic
from meterstream.plans import traffic_jobs
from tests import brute
from tests.conftest import read_rows

HOUR = 3_600_000


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def frames(tables):
    return read_rows(f"{tables}/usage_frames.parquet")


def plain_peaks(records):
    """``records``: (orgId, project, event time, units)."""
    groups = defaultdict(list)
    for org, project, at, units in records:
        groups[org, project].append((at, units))
    peaks = {}
    for who, rows in groups.items():
        loads = {at: sum(u for t, u in rows if at - HOUR < t <= at) for at, _ in rows}
        most = max(loads.values())
        peaks[who] = (most, min(at for at, load in loads.items() if load == most), sum(u for _, u in rows))
    return peaks


def test_peak_hour_usage(spark, tables, frames):
    records = [
        (r["orgId"], r["project"], r["broker_ms"] if r["timestamp"] is None else r["timestamp"], brute.units(r["recordNumber"], r["bytesNumber"]))
        for r in brute.accepted_usage(frames)
    ]
    got = {(r.orgId, r.project): (r.peak_units, r.peak_end, r.units) for r in traffic_jobs.peak_hour_usage(spark, tables).collect()}
    assert got == plain_peaks(records)


def test_peaks_at_the_edges_of_hours(spark):
    """Records exactly one hour apart never count together; refunds lower the load."""
    rng = random.Random(5)
    times = [-HOUR, -1, 0, 1, HOUR - 1, HOUR, HOUR + 1, 2 * HOUR]
    rows = [(org, None, rng.choice(times), rng.randint(-2, 4)) for org in "abcdefgh" for _ in range(rng.randint(1, 9))]
    table = spark.createDataFrame([(o, p, t, n, -(1 << 20), 0) for o, p, t, n in rows], "orgId string, project string, timestamp long, recordNumber long, bytesNumber long, broker_ms long")
    got = {(r.orgId, r.project): (r.peak_units, r.peak_end, r.units) for r in traffic.peak_loads(table).collect()}
    assert got == plain_peaks(rows)


def test_silent_organisations(spark, tables, frames):
    times = defaultdict(set)
    for r in brute.accepted_usage(frames):
        if r["orgId"] is not None:
            times[r["orgId"]].add(r["broker_ms"])
    end = max(max(t) for t in times.values())
    for least in (6 * HOUR, HOUR // 2):
        want = set()
        for org, seen in times.items():
            seen = sorted(seen)
            want |= {(org, a, b, b - a) for a, b in zip(seen, seen[1:]) if b - a >= least}
            want |= {(org, seen[-1], None, end - seen[-1])} if end - seen[-1] >= least else set()
        got = traffic_jobs.silent_organisations(spark, tables, least).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def plain_murmur2(data: bytes) -> int:
    m, h = 0x5BD1E995, 0x9747B28C ^ len(data)
    whole = len(data) // 4 * 4
    for at in range(0, whole, 4):
        k = int.from_bytes(data[at : at + 4], "little") * m % 2**32
        h = (h * m % 2**32) ^ ((k ^ k >> 24) * m % 2**32)
    if data[whole:]:
        h = (h ^ int.from_bytes(data[whole:], "little")) * m % 2**32
    h = (h ^ h >> 13) * m % 2**32
    return h ^ h >> 15


def test_key_hash(spark):
    rng = random.Random(3)
    keys = [b"21", b"abc", b"", *(rng.randbytes(n) for n in range(1, 40))]
    got = spark.createDataFrame([(k,) for k in [*keys, None]], "key binary").select("key", murmur2(F.col("key")).alias("h"), key_partition(F.col("key"), 16).alias("p")).collect()
    assert [r.h for r in got] == [*map(plain_murmur2, keys), None]
    assert [r.p for r in got[:2]] == [12, 11] and got[-1].p is None


def test_usage_topic_repartition(spark, tables, frames):
    latest, queues = {}, defaultdict(list)
    for r in sorted(brute.frames_once(frames), key=lambda r: (r["partition"], r["offset"])):
        old = r["partition"]
        latest[old] = max(latest.get(old, 0), brute.broker_ms(r))
        new = old % 16 if r["key"] is None else (plain_murmur2(r["key"]) & 0x7FFFFFFF) % 16
        queues[new].append((latest[old], old, r["offset"], r["key"], r["value"]))
    want = {(old, offset): (new, at, key, value) for new, queue in queues.items() for at, (_, old, offset, key, value) in enumerate(sorted(queue, key=lambda q: q[:3]))}
    got = traffic_jobs.usage_topic_repartition(spark, tables).collect()
    assert len(got) == len(want)
    assert {(r.partition, r.offset): (r.new_partition, r.new_offset, r.key, r.value) for r in got} == want


def test_moved_files_are_in_order(spark, tables, tmp_path):
    traffic_jobs.run_repartition(spark, f"{tables}/usage_frames.parquet", str(tmp_path / "moved"), 3)
    for folder in (tmp_path / "moved").glob("new_partition=*"):
        offsets = [row["new_offset"] for file in sorted(folder.glob("*.parquet")) for row in read_rows(str(file))]
        assert offsets == list(range(len(offsets)))


def test_keys_are_hashed_before_rows_are_written(spark, frames, tables, capsys):
    """The moved rows are read more than once, so their plan must not hash the keys again."""
    traffic.moved_frames(spark.read.parquet(f"{tables}/usage_frames.parquet"), 16).explain()
    plan = capsys.readouterr().out
    assert "new_partition" in plan and "ArrowEvalPython" not in plan and "aggregate(" not in plan
