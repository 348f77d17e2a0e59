"""Streaming jobs: restarts on one checkpoint, and stream results against batch results."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterstream.operators import lateness
from meterstream.plans import text_jobs as T
from meterstream.plans import usage_jobs as U
from meterstream.session import new_run_dir
from meterstream.streaming import text_stream as TS
from meterstream.streaming import runs as R
from meterstream.streaming import usage_stream as S
from tests import brute
from tests.conftest import read_rows


@pytest.fixture(scope="module")
def tables(sf001):
    return sf001


@pytest.fixture(scope="module")
def broker_records(tables):
    """Accepted usage records with broker time as event time (payload time dropped)."""
    recs = brute.accepted_usage(read_rows(f"{tables}/usage_frames.parquet"))
    return [dict(r, timestamp=None) for r in recs]


def test_usage_stream_matches_batch_on_closed_periods(spark, tables, broker_records):
    got = {r.statistic_time: json.loads(r.report) for r in S.usage_reports_stream(spark, tables).collect()}
    batch = brute.reports(broker_records)
    frames = spark.read.parquet(f"{tables}/usage_frames.parquet")
    max_broker = frames.agg(F.max(F.unix_millis("timestamp"))).first()[0]
    for t in batch:
        if t + 33_000 <= max_broker:
            assert t in got
    for t, rep in got.items():
        assert t <= max_broker
        assert len(rep[0]["reportList"]) <= len(batch[t][0]["reportList"])
        assert sum(ln["usage"] for ln in rep[0]["reportList"]) <= sum(ln["usage"] for ln in batch[t][0]["reportList"])
    shortfall = sum(sum(ln["usage"] for ln in batch[t][0]["reportList"]) - sum(ln["usage"] for ln in got[t][0]["reportList"]) for t in got)
    total = sum(sum(ln["usage"] for ln in batch[t][0]["reportList"]) for t in got)
    assert shortfall <= 0.01 * total


def test_usage_stream_restart_gives_same_output(spark, tables):
    whole = {r.statistic_time: json.loads(r.report) for r in S.usage_reports_stream(spark, tables).collect()}
    run_dir = new_run_dir(spark, "restart_test")
    source = f"{run_dir}/source"
    frames = spark.read.parquet(f"{tables}/usage_frames.parquet")
    ms = F.unix_millis("timestamp")
    middle = frames.select(F.percentile_approx(ms, 0.5, 1_000_000).alias("m")).first().m
    frames.where(ms <= middle).write.parquet(f"{source}/a")
    S.run_usage_report_stream(R.read_frames_stream(spark, source), run_dir)
    first = spark.read.parquet(f"{run_dir}/reports").count()
    frames.where(ms > middle).write.parquet(f"{source}/b")
    S.run_usage_report_stream(R.read_frames_stream(spark, source), run_dir)
    # A third run finds no new input and must change nothing.
    S.run_usage_report_stream(R.read_frames_stream(spark, source), run_dir)
    written = spark.read.parquet(f"{run_dir}/reports").count()
    resumed = {r.statistic_time: json.loads(r.report) for r in S.read_reports(spark, run_dir).collect()}
    assert 0 < first < written
    assert written == len(resumed)
    assert resumed == whole


def test_final_results_and_held_state_cover_batch(spark, tables, broker_records):
    run_dir = new_run_dir(spark, "final_results_test")
    S.run_final_results(R.read_frames_stream(spark, tables, "usage_frames"), run_dir, grace_ms=10_800_000)
    emitted = {(r.key, r.period_end): (r.units, r.bytes) for r in spark.read.parquet(f"{run_dir}/out").collect()}
    held = {(r.key, r.period_end): (r.units, r.bytes) for r in S.held_window_state(spark, f"{run_dir}/checkpoint").collect()}
    batch = {g: (t["units"], t["bytes"]) for g, t in brute.window_totals(broker_records).items()}
    assert not (emitted.keys() & held.keys())
    assert emitted.keys() | held.keys() == batch.keys()
    assert min(p for _, p in held) > max(p for _, p in emitted)
    for g, v in {**emitted, **held}.items():
        assert v[0] <= batch[g][0]


def test_text_streams_equal_batch(spark, tables):
    assert Counter(tuple(r) for r in TS.pipe_stream(spark, tables).collect()) == Counter(tuple(r) for r in T.pipe(spark, tables).collect())
    assert Counter(tuple(r) for r in TS.line_split_stream(spark, tables).collect()) == Counter(
        tuple(r) for r in T.line_split(spark, tables).select("partition", "offset", "pos", "key", "word").collect()
    )
    assert {r.word: r["count"] for r in TS.word_count_stream(spark, tables).collect()} == {
        r.word: r["count"] for r in T.word_count(spark, tables).collect()
    }


def test_mirror_keeps_every_frame_once(spark, tables):
    rows = brute.frames_once(read_rows(f"{tables}/usage_frames.parquet"))
    got = Counter((r.key, r.value) for r in TS.pipe_usage_topic(spark, tables).collect())
    assert got == Counter((r["key"], r["value"]) for r in rows)


def test_word_count_resumes_across_runs(spark, tables):
    run_dir = new_run_dir(spark, "word_count_runs")
    frames = spark.read.parquet(f"{tables}/text_frames.parquet")
    middle = frames.approxQuantile("offset", [0.5], 0.0)[0]
    frames.where(F.col("offset") <= middle).write.parquet(f"{run_dir}/src/a")
    TS.run_word_count(R.read_frames_stream(spark, f"{run_dir}/src"), f"{run_dir}/log", f"{run_dir}/cp", label="a")
    frames.where(F.col("offset") > middle).write.parquet(f"{run_dir}/src/b")
    TS.run_word_count(R.read_frames_stream(spark, f"{run_dir}/src"), f"{run_dir}/log", f"{run_dir}/cp", label="b")
    log = TS.read_changelog(spark, f"{run_dir}/log")
    latest = {r.word: r["count"] for r in TS.latest_counts(log).collect()}
    assert latest == {r.word: r["count"] for r in T.word_count(spark, tables).collect()}
    second = log.where(F.col("label") == "b").collect()
    assert all(len(bytes(r.value)) == 8 and int.from_bytes(bytes(r.value), "big") == r["count"] for r in second)


def test_chained_stages_agree_with_report_job(spark, tables):
    """Both stages kept in state give the same periods, lines and usage as the report job."""
    chained = {r.period_end: (r.line_count, r.usage) for r in S.chained_windows(spark, tables).collect()}
    reports = {}
    for r in S.usage_reports_stream(spark, tables).collect():
        lines = json.loads(r.report)[0]["reportList"]
        reports[r.statistic_time] = (len(lines), sum(ln["usage"] for ln in lines))
    assert chained == reports


def test_stream_quarantine_holds_every_rejected_frame(spark, tables):
    run_dir = new_run_dir(spark, "quarantine_test")
    S.run_usage_report_stream(R.read_frames_stream(spark, tables, "usage_frames"), run_dir)
    got = Counter((r.partition, r.offset, r.reason) for r in S.read_quarantine(spark, run_dir).collect())
    want = Counter()
    for r in brute.frames_once(read_rows(f"{tables}/usage_frames.parquet")):
        reason = brute.reason(r["value"])
        if reason not in ("ok", "null_value") and r["key"] is not None:
            want[(r["partition"], r["offset"], reason)] += 1
    assert got == want


def test_report_job_state_scan(spark, tables, broker_records):
    run_dir = new_run_dir(spark, "report_state")
    S.run_usage_report_stream(R.read_frames_stream(spark, tables, "usage_frames"), run_dir, grace_ms=10_800_000)
    held = {(r.key, r.period_end): r.units for r in S.held_window_state(spark, f"{run_dir}/checkpoints/reports").collect()}
    batch = {g: t["units"] for g, t in brute.window_totals(broker_records).items()}
    assert held and all(batch[g] >= u for g, u in held.items())


def test_copies_in_later_batches_are_written_once(spark, tables):
    """Frames that come again in another file, batch or run appear once in the mirror and in the quarantine."""
    run_dir = new_run_dir(spark, "copies_test")
    frames = spark.read.parquet(f"{tables}/usage_frames.parquet").where("partition = 3")
    distinct = frames.select("topic", "partition", "offset").distinct().count()
    for part in "ab":
        frames.coalesce(1).write.parquet(f"{run_dir}/source/{part}")
        TS.mirror_topic(R.read_frames_stream(spark, f"{run_dir}/source", max_files_per_trigger=1), f"{run_dir}/mirror", f"{run_dir}/cp")
        S.run_usage_report_stream(R.read_frames_stream(spark, f"{run_dir}/source", max_files_per_trigger=1), f"{run_dir}/job")
    assert spark.read.parquet(f"{run_dir}/mirror").count() == distinct
    rejected = S.read_quarantine(spark, f"{run_dir}/job")
    assert rejected.count() == rejected.select("topic", "partition", "offset").distinct().count() > 0


def test_timed_trigger_keeps_running(spark, tables):
    run_dir = new_run_dir(spark, "timed_test")
    frames = spark.read.parquet(f"{tables}/usage_frames.parquet").limit(50)
    frames.write.parquet(f"{run_dir}/source/a")
    query = TS.mirror_topic(R.read_frames_stream(spark, f"{run_dir}/source"), f"{run_dir}/mirror", f"{run_dir}/cp", every="1 second")
    query.processAllAvailable()
    first = spark.read.parquet(f"{run_dir}/mirror").count()
    spark.read.parquet(f"{tables}/usage_frames.parquet").write.parquet(f"{run_dir}/source/b")
    query.processAllAvailable()
    assert query.isActive and spark.read.parquet(f"{run_dir}/mirror").count() > first > 0
    query.stop()


def test_running_word_count_takes_in_new_lines(spark, tables):
    run_dir = new_run_dir(spark, "timed_words")
    frames = spark.read.parquet(f"{tables}/text_frames.parquet")
    frames.where("partition < 4").write.parquet(f"{run_dir}/source/a")
    query = TS.run_word_count(R.read_frames_stream(spark, f"{run_dir}/source"), f"{run_dir}/log", f"{run_dir}/cp", every="1 second")
    query.processAllAvailable()
    frames.where("partition >= 4").write.parquet(f"{run_dir}/source/b")
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    latest = {r.word: r["count"] for r in TS.latest_counts(TS.read_changelog(spark, f"{run_dir}/log")).collect()}
    assert latest == {r.word: r["count"] for r in T.word_count(spark, tables).collect()}


def test_replayed_days_leave_state(spark, tables, broker_records):
    """Day by day, no record is late, and only the periods at the end of the last day stay in state."""
    emitted = {(r.key, r.period_end): (r.units, r.bytes) for r in S.final_results_only(spark, tables).collect()}
    held = {(r.key, r.period_end): (r.units, r.bytes) for r in S.scan_window_state(spark, tables).collect()}
    batch = {g: (t["units"], t["bytes"]) for g, t in brute.window_totals(broker_records).items()}
    assert {**emitted, **held} == batch
    assert len({period for _, period in held}) <= 1


@pytest.fixture(scope="module")
def part_tables(spark, tables):
    """The text and usage topics as tables of several part files each."""
    folder = new_run_dir(spark, "part_tables")
    for name in ("text_frames", "usage_frames"):
        spark.read.parquet(f"{tables}/{name}.parquet").repartition(3, "partition", "offset").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_line_split_reads_part_files(spark, tables, part_tables):
    got = Counter(tuple(r) for r in TS.line_split_stream(spark, part_tables).collect())
    assert got == Counter(tuple(r) for r in T.line_split(spark, tables).select("partition", "offset", "pos", "key", "word").collect())


def test_pipe_reads_part_files(spark, tables, part_tables):
    got = Counter(tuple(r) for r in TS.pipe_stream(spark, part_tables).collect())
    assert got == Counter(tuple(r) for r in T.pipe(spark, tables).collect())


def test_mirror_reads_part_files(spark, tables, part_tables):
    rows = brute.frames_once(read_rows(f"{tables}/usage_frames.parquet"))
    got = Counter((r.key, r.value) for r in TS.pipe_usage_topic(spark, part_tables).collect())
    assert got == Counter((r["key"], r["value"]) for r in rows)


def test_processing_time_reads_part_files(spark, part_tables, broker_records):
    got = Counter((r.partition, r.offset, r.key) for r in S.processing_time(spark, part_tables).collect())
    assert got == Counter((r["partition"], r["offset"], r["key"]) for r in broker_records)


def test_stream_quarantine_reads_part_files(spark, tables, part_tables):
    got = Counter((r.partition, r.offset, r.reason) for r in S.stream_quarantine(spark, part_tables).collect())
    assert got and got == Counter((r.partition, r.offset, r.reason) for r in U.quarantine(spark, tables).collect())


def test_word_count_reads_part_files(spark, tables, part_tables):
    got = {r.word: r["count"] for r in TS.word_count_stream(spark, part_tables).collect()}
    assert got == {r.word: r["count"] for r in T.word_count(spark, tables).collect()}


def test_replay_sizes_state_by_a_day(spark, tables, monkeypatch):
    """State partitions follow the frames of one day; the session gets its own settings back."""
    monkeypatch.setattr(lateness, "ROWS_PER_TASK", 20)
    path = f"{tables}/usage_frames.parquet"
    setting, seen = "spark.sql.shuffle.partitions", []
    before = spark.conf.get(setting)
    R.replay_by_day(spark, path, new_run_dir(spark, "sized_state"), lambda frames: seen.append(int(spark.conf.get(setting))))
    per_day = spark.read.parquet(path).count() / len(seen) / 20
    assert len(set(seen)) == 1 and per_day <= seen[0] <= per_day + 2
    assert spark.conf.get(setting) == before


def test_messages_are_parsed_after_the_shuffle(spark, tables, capsys):
    """The shuffle by frame id comes before the parse, so a topic kept in few files is still parsed by all tasks."""
    S.accepted_stream(R.read_frames_stream(spark, tables, "usage_frames"), 0).explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("Generate inline") < plan.index("StreamingDeduplicate") < plan.index("Exchange hashpartitioning")
