"""Audits, reconciliations and the remaining usage queries against plain-Python models."""

import json
from collections import Counter, defaultdict

import pytest

from meterstream.operators import lateness, usage
from meterstream.operators.messages import accepted_usage
from meterstream.plans import usage_jobs as U
from meterstream.sources.frames import read_frames
from tests import brute
from tests.conftest import read_rows

HOUR = 3_600_000


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def frames(tables):
    return read_rows(f"{tables}/usage_frames.parquet")


@pytest.fixture(scope="module")
def records(frames):
    return brute.accepted_usage(frames)


def test_key_collision_audit(spark, tables, records):
    by_key = defaultdict(list)
    for r in records:
        by_key[r["key"]].append(r)
    want = {}
    for key, recs in by_key.items():
        pairs = {(r["orgId"], r["project"]) for r in recs}
        mismatched = sum(brute.report_key(r["orgId"], r["project"]) != key for r in recs)
        if len(pairs) >= 2 or mismatched:
            want[key] = (len(recs), len(pairs), mismatched)
    got = {r.key: (r.records, r.pairs, r.mismatched) for r in U.key_collision_audit(spark, tables).collect()}
    assert got == want


def test_duplicate_delivery_audit(spark, tables, frames, records):
    value_of = {(r["partition"], r["offset"]): r["value"].decode() for r in brute.frames_once(frames) if r["value"] is not None}
    groups = defaultdict(list)
    for r in records:
        groups[(r["partition"], r["key"], value_of[(r["partition"], r["offset"])])].append(r)
    want = {
        g: (len(rs), (len(rs) - 1) * brute.units(rs[0]["recordNumber"], rs[0]["bytesNumber"]))
        for g, rs in groups.items()
        if len(rs) >= 2
    }
    got = {(r.partition, r.key, r.value): (r.copies, r.extra_units) for r in U.duplicate_delivery_audit(spark, tables).collect()}
    assert got == want


def test_strict_stop_points(spark, tables, frames, records):
    rejected = defaultdict(list)
    for r in brute.frames_once(frames):
        if r["key"] is not None and r["value"] is not None and (reason := brute.reason(r["value"])) != "ok":
            rejected[r["partition"]].append((r["offset"], reason))
    want = set()
    for partition, found in rejected.items():
        offset, reason = min(found)
        own = [r["offset"] for r in records if r["partition"] == partition]
        want.add((partition, offset, reason, sum(o < offset for o in own), sum(o > offset for o in own)))
    got = [tuple(r) for r in U.strict_stop_points(spark, tables).collect()]
    assert want and set(got) == want and len(got) == len(want)


def test_billing_instances_reconciliation(spark, tables):
    own, other = (
        {(r.day, r.ouId, r.propertyName): (r.usage, r.lines) for r in job(spark, tables).collect()}
        for job in (U.daily_usage_by_org_project, U.org_daily_usage_from_partials)
    )
    got = {tuple(r)[:3]: tuple(r)[3:] for r in U.billing_instances_reconciliation(spark, tables).collect()}
    assert got.keys() == own.keys() | other.keys()
    for key, (own_usage, own_lines, other_usage, other_lines, difference) in got.items():
        assert (own_usage, own_lines) == own.get(key, (0, 0))
        assert (other_usage, other_lines) == (pytest.approx(other.get(key, (0, 0))[0]), other.get(key, (0, 0))[1])
        assert difference == own_usage - other_usage


def test_units_reconciliation_adds_up(spark, tables, records):
    late = brute.late_marks(records, 0)
    want = defaultdict(lambda: [0, 0, 0])
    for r in records:
        pend = brute.period_end(brute.event_ms(r))
        u = brute.units(r["recordNumber"], r["bytesNumber"])
        row = want[pend - pend % HOUR]
        row[0] += u
        if late[(r["partition"], r["offset"])]:
            row[2] += u
        else:
            row[1] += u
    got = {r.hour_start: [r.input_units, r.reported_units, r.late_units] for r in U.units_reconciliation(spark, tables).collect()}
    assert got == dict(want)


def test_late_rows_audit(spark, tables, records):
    late0 = brute.late_marks(records, 0)
    late30 = brute.late_marks(records, 30_000)
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in records:
        pend = brute.period_end(brute.event_ms(r))
        k = (r["partition"], pend - pend % HOUR)
        row = want[k]
        row[0] += 1
        if late0[(r["partition"], r["offset"])]:
            row[1] += 1
            row[3] += brute.units(r["recordNumber"], r["bytesNumber"])
        row[2] += late30[(r["partition"], r["offset"])]
    got = {(r.partition, r.hour_start): [r.records, r.late_0, r.late_30, r.late_units_0] for r in U.late_rows_audit(spark, tables).collect()}
    assert got == dict(want)
    assert all(v[2] <= v[1] <= v[0] for v in got.values())


def test_late_marks_with_small_chunks(spark, tables, records):
    """The two-level running maximum gives the same marks whatever the chunk size."""
    recs = usage.with_period(accepted_usage(read_frames(spark, f"{tables}/usage_frames.parquet")))
    for chunk in (50, 1000):
        marked = lateness.mark_late(recs, 0, offsets_per_chunk=chunk)
        got = {(r.partition, r.offset): r.late for r in marked.collect()}
        assert got == brute.late_marks(records, 0)


def test_late_rule_reports_leave_out_late_records(spark, tables, records):
    late = brute.late_marks(records, 0)
    on_time = [r for r in records if not late[(r["partition"], r["offset"])]]
    got = {r.statistic_time: json.loads(r.report) for r in U.usage_reports_late_rule(spark, tables).collect()}
    assert got == brute.reports(on_time)


def test_daily_usage_and_lines(spark, tables, records):
    totals = brute.window_totals(records)
    want = defaultdict(lambda: [0.0, 0])
    import datetime as dt

    for (key, pend), t in totals.items():
        day = dt.datetime.fromtimestamp((pend - 1) / 1000, dt.timezone.utc).strftime("%Y-%m-%d")
        row = want[(day, t["last"]["orgId"], t["last"]["project"])]
        row[0] += float(t["units"])
        row[1] += 1
    got = {(r.day, r.ouId, r.propertyName): [r.usage, r.lines] for r in U.daily_usage_by_org_project(spark, tables).collect()}
    assert got == dict(want)
    merged = U.merge_reports(spark, tables).collect()
    assert sum(r.line_count for r in merged) == len(totals)


def test_drop_null_keys(spark, tables, frames):
    want = defaultdict(lambda: [0, 0])
    for r in brute.frames_once(frames):
        if brute.reason(r["value"]) == "ok":
            want[r["partition"]][0 if r["key"] is not None else 1] += 1
    got = {r.partition: [r.kept, r.dropped] for r in U.drop_null_keys(spark, tables).collect()}
    assert got == dict(want)


def test_approximate_usage_summaries(spark, tables, records):
    keys = defaultdict(set)
    count = Counter()
    for r in records:
        e = brute.event_ms(r)
        keys[e - e % HOUR].add(r["key"])
        count[e - e % HOUR] += 1
    for r in U.active_keys_per_hour_approx(spark, tables).collect():
        assert r.records == count[r.hour_start]
        assert abs(r.keys - len(keys[r.hour_start])) <= 0.05 * len(keys[r.hour_start])
    sizes = defaultdict(list)
    for r in records:
        sizes[r["project"]].append(r["bytesNumber"])
    for r in U.payload_size_quantiles_approx(spark, tables).collect():
        vals = sorted(sizes[r.project])
        n = len(vals)
        assert r.records == n
        for q, got in ((0.5, r.p50), (0.99, r.p99)):
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(i - q * n) for i in range(ranks[0], ranks[-1] + 1)) <= max(0.01 * n, 1)


def test_records_table_jobs(spark, tables):
    rows = read_rows(f"{tables}/usage_records.parquet")
    published = U.publish_reports(spark, tables).collect()
    assert Counter((r.key, json.dumps(json.loads(r.value), sort_keys=True)) for r in published) == Counter(
        (
            brute.report_key(r["orgId"], r["project"]),
            json.dumps({"_t": "report", **{k: r[k] for k in ("orgId", "project", "timestamp", "recordNumber", "bytesNumber")}}, sort_keys=True),
        )
        for r in rows
    )
    assert all(r.value.startswith('{"_t":"report"') for r in published)
    units = defaultdict(int)
    keys = defaultdict(set)
    for r in rows:
        if r["timestamp"] is None:
            continue
        p = brute.period_end(r["timestamp"])
        units[p] += brute.units(r["recordNumber"], r["bytesNumber"])
        keys[p].add(brute.report_key(r["orgId"], r["project"]))
    got = {r.statistic_time: (r.lines, r.units, sum(ln["usage"] for ln in json.loads(r.report)[0]["reportList"])) for r in U.usage_reports_from_records(spark, tables).collect()}
    assert got == {p: (len(keys[p]), units[p], float(units[p])) for p in units}


def test_decode_encode_round_trip(spark, tables):
    decoded = {(r.topic, r.partition, r.offset): r for r in U.decode_tagged_json(spark, tables).collect()}
    encoded = U.encode_tagged_json(spark, tables).collect()
    assert len(encoded) == len(decoded)
    for e in encoded:
        obj = json.loads(e.value)
        d = decoded[(e.topic, e.partition, e.offset)]
        assert next(iter(obj)) == "_t" and obj["_t"] == d.tag
        assert brute.reason(e.value.encode(), d.tag) == "ok"
        for k, v in obj.items():
            if k == "reportList":
                assert v == (None if d.reportList is None else [dict(_t="instanceDTO", **ln.asDict()) for ln in d.reportList])
            elif k != "_t":
                assert v == d[k]


def test_payload_time_and_windows(spark, tables, records):
    times = U.payload_time(spark, tables).collect()
    for r in times:
        assert r.event_ms is not None
    windows = {(r.partition, r.offset): (r.window_start, r.window_end) for r in U.tumbling_windows(spark, tables).collect()}
    for r in records:
        e = brute.event_ms(r)
        assert windows[(r["partition"], r["offset"])] == (e - e % 3000, e - e % 3000 + 3000)


def test_sorted_share_of_a_task_stays_the_same(spark, tables, monkeypatch):
    frames = spark.read.parquet(f"{tables}/usage_frames.parquet")
    monkeypatch.setattr(lateness, "ROWS_PER_TASK", 20)
    rows = frames.count()
    assert lateness.even_tasks(frames) == -(-rows // 20)
    assert lateness.even_tasks(frames.unionAll(frames)) == -(-2 * rows // 20)
