"""The usage job on its own clock: every accepted unit is billed once, whatever stops the job."""

import json
import time
from collections import Counter

import pytest

from meterstream.session import new_run_dir
from meterstream.streaming import live_usage as L
from meterstream.streaming.runs import read_frames_stream
from meterstream.streaming.usage_stream import read_quarantine, read_reports
from tests import brute
from tests.conftest import read_rows


@pytest.fixture(scope="module")
def units(sf001):
    """Billable units by organisation and project, for records whose key is only theirs."""
    records = brute.accepted_usage(read_rows(f"{sf001}/usage_frames.parquet"))
    pairs = {}
    for r in records:
        pairs.setdefault(r["key"], set()).add((r["orgId"], r["project"]))
    total, own = 0, Counter()
    mixed = {pair for found in pairs.values() if len(found) > 1 for pair in found}
    for r in records:
        n = brute.units(r["recordNumber"], r["bytesNumber"])
        total += n
        if (r["orgId"], r["project"]) not in mixed:
            own[r["orgId"], r["project"]] += n
    return total, own


def wait(done, seconds=120):
    until = time.time() + seconds
    while not done():
        assert time.time() < until
        time.sleep(1)


def billed(reports):
    total, own = 0, Counter()
    for r in reports:
        for line in json.loads(r.report)[0]["reportList"]:
            total += line["usage"]
            own[line["ouId"], line["propertyName"]] += line["usage"]
    return total, own


def check(reports, units, started, ended):
    total, own = billed(reports)
    assert total == units[0]
    assert all(own[pair] == n for pair, n in units[1].items())
    times = [r.statistic_time for r in reports]
    assert len(times) == len(set(times)) > 0
    assert all(t % 3000 == 0 and started < t <= ended + 3000 for t in times)


def test_all_units_are_billed_when_input_ends(spark, sf001, units):
    started = time.time() * 1000
    reports = L.usage_reports_processing_time(spark, sf001).collect()
    check(reports, units, started, time.time() * 1000)


def test_copies_and_restarts_bill_nothing_twice(spark, sf001, units):
    run_dir = new_run_dir(spark, "live_restart")
    frames = spark.read.parquet(f"{sf001}/usage_frames.parquet")
    started = time.time() * 1000
    frames.where("partition < 5").write.parquet(f"{run_dir}/source/a")
    # The first run is stopped while its last period is open.
    for query in L.run_live_usage_reports(read_frames_stream(spark, f"{run_dir}/source"), run_dir, every="1 second"):
        wait(lambda q=query: any(p.numInputRows > 100 for p in q.recentProgress))
        query.stop()
    frames.where("partition > 3").write.parquet(f"{run_dir}/source/b")
    L.run_live_usage_reports(read_frames_stream(spark, f"{run_dir}/source"), run_dir)
    check(read_reports(spark, run_dir).collect(), units, started, time.time() * 1000)
    rejected = read_quarantine(spark, run_dir)
    assert rejected.count() == rejected.select("partition", "offset").distinct().count() > 0


def test_running_job_reports_a_period_without_further_input(spark, sf001):
    run_dir = new_run_dir(spark, "live_running")
    spark.read.parquet(f"{sf001}/usage_frames.parquet").limit(40).write.parquet(f"{run_dir}/source/a")
    queries = L.run_live_usage_reports(read_frames_stream(spark, f"{run_dir}/source"), run_dir, every="1 second")
    wait(lambda: queries[0].lastProgress and queries[0].lastProgress.batchId > 0)
    wait(lambda: read_reports(spark, run_dir).count())
    assert all(query.isActive for query in queries)
    for query in queries:
        query.stop()
