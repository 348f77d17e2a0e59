import json
from collections import Counter

import pytest

from meterstream.plans import usage_jobs as U
from tests import brute
from tests.conftest import read_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def frames(tables):
    return read_rows(f"{tables}/usage_frames.parquet")


def test_validate_matches_strict_parser(spark, tables, frames):
    got = {(r.partition, r.offset): r.reason for r in U.validate_tagged_json(spark, tables).collect()}
    want = {(r["partition"], r["offset"]): brute.reason(r["value"]) for r in brute.frames_once(frames)}
    assert got == want


def test_source_reports_decodes_every_accepted_frame(spark, tables, frames):
    got = sorted(tuple(r) for r in U.source_reports(spark, tables).collect())
    want = sorted(
        (
            r["key"],
            r["partition"],
            r["offset"],
            r["broker_ms"],
            r["orgId"],
            r["project"],
            r["timestamp"],
            r["recordNumber"],
            r["bytesNumber"],
        )
        for r in brute.accepted_usage(frames)
    )
    assert got == want


def test_usage_reports_match_brute_force(spark, tables, frames):
    got = {r.statistic_time: json.loads(r.report) for r in U.usage_reports(spark, tables).collect()}
    want = brute.reports(brute.accepted_usage(frames))
    assert got == want


def test_hourly_reports_conserve_units(spark, tables, frames):
    records = brute.accepted_usage(frames)
    got = {r.statistic_time: json.loads(r.report) for r in U.hourly_usage_reports(spark, tables).collect()}
    assert got == brute.reports(records, 3_600_000)
    total = sum(line["usage"] for rep in got.values() for line in rep[0]["reportList"])
    assert total == sum(brute.units(r["recordNumber"], r["bytesNumber"]) for r in records)


def test_window_sums_and_last_values(spark, tables, frames):
    totals = brute.window_totals(brute.accepted_usage(frames))
    sums = {(r.key, r.period_end): (r.units, r.bytes, r.records) for r in U.window_sums(spark, tables).collect()}
    assert sums == {g: (t["units"], t["bytes"], t["records"]) for g, t in totals.items()}
    last = {(r.key, r.period_end): (r.orgId, r.project, r.timestamp) for r in U.window_last_values(spark, tables).collect()}
    assert last == {g: (t["last"]["orgId"], t["last"]["project"], t["last"]["timestamp"]) for g, t in totals.items()}


@pytest.mark.parametrize("grace", [0, 30_000])
def test_late_marks_match_sequential_scan(spark, tables, frames, grace):
    fn = U.late_no_grace if grace == 0 else U.late_with_grace
    got = {(r.partition, r.offset): r.late for r in fn(spark, tables).collect()}
    assert got == brute.late_marks(brute.accepted_usage(frames), grace)


def test_bad_message_summary_counts_rejects(spark, tables, frames):
    got = {(r.hour_start, r.reason): r.frames for r in U.bad_message_summary(spark, tables).collect()}
    want = Counter()
    for r in brute.frames_once(frames):
        reason = brute.reason(r["value"])
        if reason != "ok":
            ms = brute.broker_ms(r)
            want[(ms - ms % 3_600_000, reason)] += 1
    assert got == dict(want)


def test_quarantine_keeps_rejected_frames_with_reason(spark, tables, frames):
    got = Counter((r.partition, r.offset, bytes(r.value) if r.value is not None else None, r.reason) for r in U.quarantine(spark, tables).collect())
    want = Counter()
    for r in brute.frames_once(frames):
        reason = brute.reason(r["value"])
        if reason not in ("ok", "null_value") and r["key"] is not None:
            want[(r["partition"], r["offset"], r["value"], reason)] += 1
    assert got == want


def test_job_runners_write_records(spark, tables, frames):
    from meterstream.session import new_run_dir

    run_dir = new_run_dir(spark, "runners")
    U.run_usage_reports(spark, f"{tables}/usage_frames.parquet", f"{run_dir}/reports", f"{run_dir}/quarantine")
    written = spark.read.parquet(f"{run_dir}/reports").collect()
    assert all(r.key is None for r in written)
    assert {r.statistic_time: json.loads(bytes(r.value)) for r in written} == brute.reports(brute.accepted_usage(frames))
    U.run_publish_reports(spark, f"{tables}/usage_records.parquet", f"{run_dir}/published")
    published = spark.read.parquet(f"{run_dir}/published").collect()
    assert len(published) == spark.read.parquet(f"{tables}/usage_records.parquet").count()
    assert all(brute.reason(bytes(r.value)) == "ok" for r in published)
    U.run_merge_partial_reports(spark, f"{tables}/report_frames.parquet", f"{run_dir}/merged", f"{run_dir}/rejected")
    merged = spark.read.parquet(f"{run_dir}/merged")
    assert merged.count() == U.merge_partial_reports(spark, tables).count()
    assert merged.where("key IS NOT NULL").count() == 0


def test_strict_mode_stops_at_a_rejected_frame(spark, tables):
    from meterstream.session import new_run_dir

    run_dir = new_run_dir(spark, "strict")
    with pytest.raises(Exception, match="is rejected"):
        U.run_usage_reports(spark, f"{tables}/usage_frames.parquet", f"{run_dir}/reports", f"{run_dir}/frames", strict=True)


def test_partial_reports_hold_one_line_keyed_by_period(spark, tables, frames):
    want = Counter()
    for period_end, report in brute.reports(brute.accepted_usage(frames)).items():
        want[str(period_end)] += len(report[0]["reportList"])
    assert Counter(r.new_key for r in U.partial_reports(spark, tables).collect()) == want
