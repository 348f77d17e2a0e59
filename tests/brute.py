"""Plain-Python models of the jobs, row by row, used as test oracles.

They follow the definitions of the jobs directly (a strict JSON parser, the
``String.split`` word rule, per-record late marks by a sequential scan) so the
Spark plans can be checked against an independent, obviously-correct version
on small inputs.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

PERIOD_MS = 3000
PRODUCT_ID = 1102

REPORT = {"orgId": "text", "project": "text", "timestamp": "long", "recordNumber": "long", "bytesNumber": "long"}
REPORT_DTO = {"productId": "int", "suitId": "int", "statisticTime": "long", "reportList": "lines"}
INSTANCE = {"ouId": "text", "instanceId": "text", "propertyName": "text", "usage": "number", "quota": "number"}
SPECS = {"report": REPORT, "reportDTO": REPORT_DTO, "instanceDTO": INSTANCE}


class _Dup(Exception):
    pass


def _no_dups(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise _Dup(k)
        out[k] = v
    return out


def _reject_constant(name):
    raise ValueError(name)


def _strict_loads(text: str):
    return json.loads(text, parse_constant=_reject_constant, object_pairs_hook=_no_dups)


def _is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool)


def _kind_ok(x, kind: str) -> bool:
    if x is None:
        return True
    if kind == "text":
        return isinstance(x, str)
    if kind == "long":
        return _is_int(x) and -(2**63) <= x < 2**63
    if kind == "int":
        return _is_int(x) and -(2**31) <= x < 2**31
    if kind == "number":
        return (isinstance(x, (int, float)) and not isinstance(x, bool))
    if kind == "lines":
        return isinstance(x, list) and all(_line_ok(line) for line in x)
    raise ValueError(kind)


def _line_ok(line) -> bool:
    if not isinstance(line, dict) or line.get("_t") != "instanceDTO":
        return False
    if any(k not in ("_t", *INSTANCE) for k in line):
        return False
    return all(_kind_ok(line.get(k), kind) for k, kind in INSTANCE.items())


def parse(value: bytes | None):
    """(obj, failed) with obj the parsed dict or None."""
    if value is None:
        return None, False
    try:
        obj = _strict_loads(value.decode("utf-8"))
    except (ValueError, _Dup, UnicodeDecodeError):
        return None, True
    if not isinstance(obj, dict):
        return None, True
    return obj, False


def reason(value: bytes | None, expected: str = "report") -> str:
    """Why a message is rejected on a topic of ``expected`` records, or ok."""
    if value is None:
        return "null_value"
    obj, failed = parse(value)
    if failed:
        return "malformed"
    if "_t" not in obj:
        return "missing_tag"
    tag = obj["_t"]
    if not isinstance(tag, str) or tag not in SPECS:
        return "unknown_tag"
    spec = SPECS[tag]
    if not all(_kind_ok(obj.get(k), kind) for k, kind in spec.items()):
        return "malformed"
    allowed = {"_t", *spec} | ({"reportKey"} if tag == "report" else set())
    if any(k not in allowed for k in obj):
        return "unknown_field"
    if tag != expected:
        return "wrong_type"
    return "ok"


def decode_report(value: bytes) -> dict:
    obj, _ = parse(value)
    return {
        "orgId": obj.get("orgId"),
        "project": obj.get("project"),
        "timestamp": obj.get("timestamp"),
        "recordNumber": obj.get("recordNumber") or 0,
        "bytesNumber": obj.get("bytesNumber") or 0,
    }


def java_div(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def blocks(bytes_number: int) -> int:
    return java_div(bytes_number + 511, 512)


def units(record_number: int, bytes_number: int) -> int:
    return max(record_number, blocks(bytes_number))


def report_key(org, project) -> str:
    return f"{'null' if org is None else org}__{'null' if project is None else project}"


def period_end(ms: int, period: int = PERIOD_MS) -> int:
    return (ms // period) * period + period


def split_words(line: str) -> list[str]:
    """Java's ``line.split("\\\\W+")`` with ASCII word characters."""
    if line == "":
        return [""]
    parts = re.split(r"[^A-Za-z0-9_]+", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def frames_once(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def broker_ms(r: dict) -> int:
    ts = r["timestamp"]
    return int(round(ts.timestamp() * 1000))


def accepted_usage(rows: list[dict]) -> list[dict]:
    """Accepted usage records with a non-null key, one per frame."""
    out = []
    for r in frames_once(rows):
        if r["key"] is None or reason(r["value"], "report") != "ok":
            continue
        rec = decode_report(r["value"])
        rec.update(
            key=r["key"].decode("utf-8"),
            partition=r["partition"],
            offset=r["offset"],
            broker_ms=broker_ms(r),
        )
        out.append(rec)
    return out


def event_ms(rec: dict) -> int:
    return rec["timestamp"] if rec["timestamp"] is not None else rec["broker_ms"]


def window_totals(records: list[dict], period: int = PERIOD_MS) -> dict:
    """(key, period_end) -> dict(units, bytes, records, last)."""
    groups: dict = {}
    for rec in records:
        g = (rec["key"], period_end(event_ms(rec), period))
        t = groups.setdefault(g, {"units": 0, "bytes": 0, "records": 0, "last": None, "order": None})
        t["units"] += units(rec["recordNumber"], rec["bytesNumber"])
        t["bytes"] += rec["bytesNumber"]
        t["records"] += 1
        order = (rec["broker_ms"], rec["partition"], rec["offset"])
        if t["order"] is None or order > t["order"]:
            t["order"] = order
            t["last"] = rec
    return groups


def _line_sort_key(line: dict):
    def k(v):
        return (0, "") if v is None else (1, v)

    return (k(line["ouId"]), k(line["propertyName"]), k(line["usage"]), k(line["instanceId"]), k(line["quota"]))


def reports(records: list[dict], period: int = PERIOD_MS) -> dict[int, list]:
    """statistic_time -> parsed report JSON (a one-element list)."""
    by_period: dict = defaultdict(list)
    for (key, pend), t in window_totals(records, period).items():
        by_period[pend].append(
            {
                "_t": "instanceDTO",
                "ouId": t["last"]["orgId"],
                "instanceId": None,
                "propertyName": t["last"]["project"],
                "usage": float(t["units"]),
                "quota": None,
            }
        )
    out = {}
    for pend, lines in by_period.items():
        lines.sort(key=_line_sort_key)
        out[pend] = [{"productId": PRODUCT_ID, "suitId": None, "statisticTime": pend, "reportList": lines}]
    return out


def late_marks(records: list[dict], grace: int, period: int = PERIOD_MS) -> dict:
    """(partition, offset) -> late, by a sequential scan of each partition in offset order."""
    by_part: dict = defaultdict(list)
    for rec in records:
        by_part[rec["partition"]].append(rec)
    marks = {}
    for part, recs in by_part.items():
        stream = None
        for rec in sorted(recs, key=lambda r: r["offset"]):
            e = rec["event"] if "event" in rec else event_ms(rec)
            stream = e if stream is None else max(stream, e)
            marks[(part, rec["offset"])] = period_end(e, period) + grace <= stream
    return marks
