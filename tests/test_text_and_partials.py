import json
from collections import Counter, defaultdict

import pytest

from meterstream.plans import text_jobs as T
from meterstream.plans import usage_jobs as U
from tests import brute
from tests.conftest import read_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def lines(tables):
    rows = read_rows(f"{tables}/text_frames.parquet")
    return [r for r in brute.frames_once(rows)]


def _tokens(lines, lower):
    out = []
    for r in lines:
        if r["value"] is None:
            continue
        text = r["value"].decode("utf-8")
        for pos, w in enumerate(brute.split_words(text.lower() if lower else text)):
            out.append((r["partition"], r["offset"], pos, None if r["key"] is None else r["key"].decode(), w))
    return out


def test_line_split_and_tokens(spark, tables, lines):
    assert Counter(tuple(r) for r in T.line_split(spark, tables).collect()) == Counter(_tokens(lines, False))
    want = Counter((p, o, pos, w) for p, o, pos, _, w in _tokens(lines, True))
    assert Counter(tuple(r) for r in T.explode_tokens(spark, tables).collect()) == want


def test_word_count_and_top_words(spark, tables, lines):
    want = Counter(w for *_, w in _tokens(lines, True))
    got = {r.word: r["count"] for r in T.word_count(spark, tables).collect()}
    assert got == dict(want)
    ranked = sorted(want.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:100]
    top = [(r["rank"], r.word, r["count"]) for r in T.top_words(spark, tables).orderBy("rank").collect()]
    assert top == [(i + 1, w, c) for i, (w, c) in enumerate(ranked)]


def test_approximate_summaries(spark, tables, lines):
    counts = Counter(w for *_, w in _tokens(lines, True))
    n = sum(counts.values())
    row = T.distinct_words_approx(spark, tables).first()
    assert row.tokens == n
    assert abs(row.distinct_words - len(counts)) <= 0.05 * len(counts)
    got = {r.word: r.est_count for r in T.top_words_approx(spark, tables).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert abs(got[w] - c) <= 0.0001 * n
        if c < 0.0009 * n:
            assert w not in got


def test_count_by_value_and_lower(spark, tables, lines):
    want = Counter(r["value"].decode() for r in lines if r["value"] is not None)
    assert {r.line: r["count"] for r in T.count_by_value(spark, tables).collect()} == dict(want)
    lowered = {(r.partition, r.offset): r.line for r in T.lower_text_query(spark, tables).collect()}
    assert lowered == {(r["partition"], r["offset"]): r["value"].decode().lower() for r in lines if r["value"] is not None}


def test_sinks_round_trip(spark, tables, lines):
    want = Counter((r["key"], r["value"]) for r in lines)
    assert Counter((r.key, r.value) for r in T.pipe(spark, tables).collect()) == want
    assert Counter((r.key, r.value) for r in T.sink_text(spark, tables).collect()) == want
    counts = {r.word: r["count"] for r in T.word_count(spark, tables).collect()}
    published = {bytes(r.key).decode(): int.from_bytes(bytes(r.value), "big", signed=True) for r in T.sink_counts(spark, tables).collect()}
    assert published == counts
    assert all(len(bytes(r.value)) == 8 for r in T.sink_counts(spark, tables).collect())


# ----------------------------------------------------------- partial reports


@pytest.fixture(scope="module")
def partial_frames(tables):
    return brute.frames_once(read_rows(f"{tables}/report_frames.parquet"))


def _accepted_partials(frames):
    out = []
    for r in frames:
        if r["key"] is None or brute.reason(r["value"], "reportDTO") != "ok":
            continue
        obj, _ = brute.parse(r["value"])
        st = obj.get("statisticTime")
        ms = brute.broker_ms(r)
        out.append(
            dict(
                key=r["key"].decode(),
                partition=r["partition"],
                offset=r["offset"],
                broker_ms=ms,
                obj=obj,
                event=st if st is not None else ms,
            )
        )
    return out


def _line(d):
    return {k: (float(d.get(k)) if k in ("usage", "quota") and d.get(k) is not None else d.get(k)) for k in ("ouId", "instanceId", "propertyName", "usage", "quota")}


def _merge(accepted):
    groups = defaultdict(list)
    for a in accepted:
        groups[(a["key"], brute.period_end(a["event"]))].append(a)
    out = {}
    for g, items in groups.items():
        last = max(items, key=lambda a: (a["broker_ms"], a["partition"], a["offset"]))["obj"]
        lines = [_line(ln) for a in items for ln in (a["obj"].get("reportList") or [])]
        lines.sort(key=brute._line_sort_key)
        for ln in lines:
            ln["_t"] = "instanceDTO"
        report = [{"productId": last.get("productId"), "suitId": last.get("suitId"), "statisticTime": last.get("statisticTime"), "reportList": lines}]
        out[g] = (last.get("productId"), last.get("statisticTime"), len(lines), report)
    return out


def test_merge_partial_reports(spark, tables, partial_frames):
    got = {
        (r.key, r.period_end): (r.product_id, r.statistic_time, r.line_count, json.loads(r.report))
        for r in U.merge_partial_reports(spark, tables).collect()
    }
    assert got == _merge(_accepted_partials(partial_frames))


def test_merge_partial_reports_with_grace(spark, tables, partial_frames):
    accepted = _accepted_partials(partial_frames)
    late = brute.late_marks(accepted, 30_000)
    on_time = [a for a in accepted if not late[(a["partition"], a["offset"])]]
    got = {
        (r.key, r.period_end): (r.product_id, r.statistic_time, r.line_count, json.loads(r.report))
        for r in U.merge_partial_reports_with_grace(spark, tables).collect()
    }
    assert got == _merge(on_time)


def test_partial_report_validation_and_lines(spark, tables, partial_frames):
    got = {(r.partition, r.offset): r.reason for r in U.validate_partial_reports(spark, tables).collect()}
    assert got == {(r["partition"], r["offset"]): brute.reason(r["value"], "reportDTO") for r in partial_frames}
    flat = Counter(tuple(r) for r in U.report_lines_flat(spark, tables).collect())
    want = Counter()
    for r in partial_frames:
        if brute.reason(r["value"], "reportDTO") != "ok":
            continue
        obj, _ = brute.parse(r["value"])
        for i, ln in enumerate(obj.get("reportList") or []):
            ln = _line(ln)
            want[(r["partition"], r["offset"], i, obj.get("productId"), obj.get("statisticTime"), ln["ouId"], ln["instanceId"], ln["propertyName"], ln["usage"], ln["quota"])] += 1
    assert flat == want
