"""Usage recovered from rejected frames against a plain-Python model."""

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meterstream.operators.recovery import repaired_message
from meterstream.plans import usage_jobs
from tests import brute
from tests.conftest import read_rows

HOUR = 3_600_000
INTEGERS = ("timestamp", "recordNumber", "bytesNumber")


def plain_repair(value: bytes) -> bytes:
    obj, _ = brute.parse(value)
    if not isinstance(obj, dict):
        return value
    kept = {k: v for k, v in obj.items() if k in ("_t", "orgId", "project", *INTEGERS)}
    if "orgId" in kept:
        kept.setdefault("_t", "report")
    for name in INTEGERS:
        v = kept.get(name)
        if isinstance(v, float) or isinstance(v, str) and re.fullmatch("-?[0-9]+", v):
            kept[name] = int(v)
    return json.dumps(kept).encode()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_unbilled_usage_recovery(spark, data_root, name):
    frames = brute.frames_once(read_rows(f"{data_root}/{name}/usage_frames.parquet"))
    billed, lines = defaultdict(int), defaultdict(list)
    for r in frames:
        accepted = brute.reason(r["value"]) == "ok"
        value = r["value"] if accepted or r["value"] is None else plain_repair(r["value"])
        if brute.reason(value) != "ok":
            continue
        record, broker = brute.decode_report(value), brute.broker_ms(r)
        at = brute.period_end(broker if record["timestamp"] is None else record["timestamp"], HOUR)
        units = brute.units(record["recordNumber"], record["bytesNumber"])
        if accepted and r["key"] is not None:
            billed[r["key"].decode(), at] += units
        else:
            key = brute.report_key(record["orgId"], record["project"]) if r["key"] is None else r["key"].decode()
            lines[key, at].append(((broker, r["partition"], r["offset"]), record["orgId"], record["project"], units))
    want = {line: (*max(rows)[1:3], len(rows), sum(r[3] for r in rows), billed[line]) for line, rows in lines.items()}
    got = {(r.key, r.period_end): tuple(r)[2:] for r in usage_jobs.unbilled_usage_recovery(spark, f"{data_root}/{name}").collect()}
    assert want and got == want


def test_repairs(spark):
    """Invented messages with faults that can be mended, and some that cannot."""
    cases = {
        '{"orgId":"a","recordNumber":"007","extra":[1]}': {"_t": "report", "orgId": "a", "recordNumber": 7},
        '{"_t":"report","bytesNumber":-2.9,"timestamp":1.5e3}': {"_t": "report", "bytesNumber": -2, "timestamp": 1500},
        '{"_t":null,"orgId":"a\\"b","recordNumber":"1x"}': {"_t": None, "orgId": 'a"b', "recordNumber": "1x"},
        '{"project":"p"}': {"project": "p"},
    }
    rows = spark.createDataFrame([(text,) for text in [*cases, "[1", ""]], "text string").select("text", repaired_message(F.col("text")).alias("mended")).collect()
    assert {r.text: json.loads(r.mended) for r in rows[:4]} == cases
    assert [r.mended for r in rows[4:]] == ["[1", ""]
