"""Stage 1 of the usage stream, step by step: each step adds one file and runs on the same checkpoint.

Event time is the payload time here; a 3-second period; one watermark whose
delay is the grace. Input rows are (key, ms after BASE, units); output rows are
the newly emitted (period end after BASE, key) totals after each step.
"""

import json

import pytest
from pyspark.sql import functions as F

from meterstream.schemas import FRAME_SCHEMA
from meterstream.session import new_run_dir
from meterstream.streaming import runs as R
from meterstream.streaming import usage_stream as S

BASE = 1704067200000  # 2024-01-01T00:00:00Z, a period boundary

STEPS = [
    [("a", 0, 1), ("a", 2999, 2), ("b", 1000, 5)],
    [("a", 3000, 1)],
    [("a", 500, 100), ("b", 4000, 3)],
    [("b", 3500, 7)],
    [("a", 33000, 1)],
    [("a", 600, 1000), ("a", 36000, 1)],
]

EXPECTED = {
    0: [
        {},
        {(3000, "a"): 3, (3000, "b"): 5},
        {},
        {},
        {(6000, "a"): 1, (6000, "b"): 10},
        {(36000, "a"): 1},
    ],
    30_000: [
        {},
        {},
        {},
        {},
        {(3000, "a"): 103, (3000, "b"): 5},
        {(6000, "a"): 1, (6000, "b"): 10},
    ],
}


def _frames(spark, step, rows):
    out = []
    for i, (key, ms, units) in enumerate(rows):
        # Usage messages made up for the test.
        message = {"_t": "report", "orgId": key, "project": "p", "timestamp": BASE + ms, "recordNumber": units, "bytesNumber": 0}
        out.append((f"{key}__p".encode(), json.dumps(message).encode(), "usage", 0, step * 100 + i, None))
    df = spark.createDataFrame(out, FRAME_SCHEMA)
    return df.withColumn("timestamp", F.timestamp_millis(F.lit(BASE + 40_000 + step)))


@pytest.mark.parametrize("grace", [0, 30_000])
def test_stage_one_timeline(spark, grace):
    run_dir = new_run_dir(spark, f"timeline_{grace}")
    seen = set()
    for step, rows in enumerate(STEPS):
        _frames(spark, step, rows).write.parquet(f"{run_dir}/source/step={step}")
        S.run_final_results(R.read_frames_stream(spark, f"{run_dir}/source"), run_dir, grace_ms=grace, time_source="payload")
        out = spark.read.parquet(f"{run_dir}/out").collect()
        emitted = {(r.period_end - BASE, r.key.split("__")[0]): r.units for r in out}
        new = {k: v for k, v in emitted.items() if k not in seen}
        assert new == EXPECTED[grace][step], f"step {step + 1}"
        seen |= set(emitted)
