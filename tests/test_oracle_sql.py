"""Spark jobs against their reference SQL, run in DuckDB over the same tables."""

import json
from collections import Counter

import duckdb
import pytest

from meterstream.plans import text_jobs, text_sql, usage_jobs, usage_sql

CASES = {
    "source_reports": (usage_jobs.source_reports, usage_sql.SOURCE_REPORTS),
    "validate_tagged_json": (usage_jobs.validate_tagged_json, usage_sql.VALIDATE_TAGGED_JSON),
    "billable_units": (usage_jobs.billable_units_query, usage_sql.BILLABLE_UNITS),
    "byte_blocks": (usage_jobs.byte_blocks_query, usage_sql.BYTE_BLOCKS),
    "report_key": (usage_jobs.report_key_query, usage_sql.REPORT_KEY),
    "window_end_millis": (usage_jobs.window_end_millis, usage_sql.WINDOW_END_MILLIS),
    "window_sums": (usage_jobs.window_sums, usage_sql.WINDOW_SUMS),
    "late_no_grace": (usage_jobs.late_no_grace, usage_sql.LATE_NO_GRACE),
    "usage_reports": (usage_jobs.usage_reports, usage_sql.USAGE_REPORTS),
    "hourly_usage_reports": (usage_jobs.hourly_usage_reports, usage_sql.HOURLY_USAGE_REPORTS),
    "tumbling_windows": (usage_jobs.tumbling_windows, usage_sql.TUMBLING_WINDOWS),
    "window_last_values": (usage_jobs.window_last_values, usage_sql.WINDOW_LAST_VALUES),
    "usage_lines": (usage_jobs.usage_lines, usage_sql.USAGE_LINES),
    "late_with_grace": (usage_jobs.late_with_grace, usage_sql.LATE_WITH_GRACE),
    "bad_message_summary": (usage_jobs.bad_message_summary, usage_sql.BAD_MESSAGE_SUMMARY),
    "drop_null_keys": (usage_jobs.drop_null_keys, usage_sql.DROP_NULL_KEYS),
    "key_collision_audit": (usage_jobs.key_collision_audit, usage_sql.KEY_COLLISION_AUDIT),
    "explode_tokens": (text_jobs.explode_tokens, text_sql.EXPLODE_TOKENS),
    "usage_reports_late_rule": (usage_jobs.usage_reports_late_rule, usage_sql.USAGE_REPORTS_LATE_RULE),
    "units_reconciliation": (usage_jobs.units_reconciliation, usage_sql.UNITS_RECONCILIATION),
    "late_rows_audit": (usage_jobs.late_rows_audit, usage_sql.LATE_ROWS_AUDIT),
    "daily_usage_by_org_project": (usage_jobs.daily_usage_by_org_project, usage_sql.DAILY_USAGE_BY_ORG_PROJECT),
    "duplicate_delivery_audit": (usage_jobs.duplicate_delivery_audit, usage_sql.DUPLICATE_DELIVERY_AUDIT),
    "rekey_by_period": (usage_jobs.rekey_by_period, usage_sql.REKEY_BY_PERIOD),
    "source_text": (text_jobs.source_text, text_sql.SOURCE_TEXT),
    "validate_partial_reports": (usage_jobs.validate_partial_reports, usage_sql.VALIDATE_PARTIAL_REPORTS),
    "payload_time": (usage_jobs.payload_time, usage_sql.PAYLOAD_TIME),
    "word_count": (text_jobs.word_count, text_sql.WORD_COUNT),
    "line_split": (text_jobs.line_split, text_sql.LINE_SPLIT),
    "count_by_value": (text_jobs.count_by_value, text_sql.COUNT_BY_VALUE),
    "top_words": (text_jobs.top_words, text_sql.TOP_WORDS),
}
TABLES = ["usage_frames", "report_frames", "text_frames", "usage_records"]


def _normal(value):
    if isinstance(value, str) and value.startswith("[{"):
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _rows(rows):
    return Counter(tuple(_normal(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, tables, duck, name):
    job, sql = CASES[name]
    got = job(spark, tables)
    want = duck.execute(sql).fetchall()
    assert _rows(got.collect()) == _rows(want)
