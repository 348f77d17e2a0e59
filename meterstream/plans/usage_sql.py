"""Reference SQL (DuckDB dialect) for usage queries, used to test the Spark jobs.

Each constant states what one job returns, written independently of the
Spark plan: frames are tables ``usage_frames`` and ``usage_records`` as
views. Report JSON is compared after parsing.
"""

# Usage frames once each, as text, with broker time in epoch ms.
_FRAMES = """
frames AS (
    SELECT DISTINCT topic, "partition", "offset",
           CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS k,
           CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v,
           epoch_us("timestamp") // 1000 AS broker_ms
    FROM usage_frames
)"""

# JSON kind checks: text, 64-bit integer and number (NaN is not JSON).
_TEXT = "coalesce(json_type(v, '$.{f}') IN ('VARCHAR', 'NULL'), true)"
_LONG = (
    "coalesce(json_type(v, '$.{f}') IN ('BIGINT', 'NULL') OR (json_type(v, '$.{f}') = 'UBIGINT' "
    "AND json_extract(v, '$.{f}')::HUGEINT <= 9223372036854775807), true)"
)
_INT = (
    "coalesce(json_type(v, '$.{f}') = 'NULL' OR (json_type(v, '$.{f}') IN ('BIGINT', 'UBIGINT') "
    "AND json_extract(v, '$.{f}')::HUGEINT BETWEEN -2147483648 AND 2147483647), true)"
)


def _kind_checks(fields: dict[str, str]) -> str:
    kinds = {"text": _TEXT, "long": _LONG, "int": _INT}
    return " AND ".join(kinds[k].format(f=f) for f, k in fields.items())


_REPORT_KINDS = _kind_checks(
    {"orgId": "text", "project": "text", "timestamp": "long", "recordNumber": "long", "bytesNumber": "long"}
)
_DTO_KINDS = _kind_checks({"productId": "int", "suitId": "int", "statisticTime": "long"})
_LINE_KEYS = "['_t', 'ouId', 'instanceId', 'propertyName', 'usage', 'quota']"
_LINE_OK = f"""(json_type(l) = 'OBJECT'
    AND coalesce(json_extract_string(l, '$._t') = 'instanceDTO' AND json_type(l, '$._t') = 'VARCHAR', false)
    AND len(list_filter(json_keys(l), lambda x: NOT list_contains({_LINE_KEYS}, x))) = 0
    AND coalesce(json_type(l, '$.ouId') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(l, '$.instanceId') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(l, '$.propertyName') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(l, '$.usage') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                 AND NOT isnan(coalesce(TRY_CAST(json_extract(l, '$.usage') AS DOUBLE), 0)), true)
    AND coalesce(json_type(l, '$.quota') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                 AND NOT isnan(coalesce(TRY_CAST(json_extract(l, '$.quota') AS DOUBLE), 0)), true))"""
_LINES_OK = f"""(json_type(v, '$.reportList') IS NULL OR json_type(v, '$.reportList') = 'NULL'
    OR (json_type(v, '$.reportList') = 'ARRAY'
        AND coalesce(list_bool_and([{_LINE_OK} for l in json_extract(v, '$.reportList[*]')]), true)))"""
_INSTANCE_KINDS = _LINE_OK.replace("json_type(l)", "json_type(v)").replace("(l,", "(v,").replace(
    "json_keys(l)", "json_keys(v)"
)

def _reason(expected: str) -> str:
    """Reason a message is rejected on a topic of ``expected`` records, or ok."""
    return f"""CASE
    WHEN v IS NULL THEN 'null_value'
    WHEN NOT json_valid(v) OR json_type(v) <> 'OBJECT' THEN 'malformed'
    WHEN json_type(v, '$._t') IS NULL THEN 'missing_tag'
    WHEN json_type(v, '$._t') <> 'VARCHAR'
         OR json_extract_string(v, '$._t') NOT IN ('report', 'reportDTO', 'instanceDTO') THEN 'unknown_tag'
    WHEN json_extract_string(v, '$._t') = 'report' AND NOT ({_REPORT_KINDS}) THEN 'malformed'
    WHEN json_extract_string(v, '$._t') = 'reportDTO' AND NOT ({_DTO_KINDS} AND {_LINES_OK}) THEN 'malformed'
    WHEN json_extract_string(v, '$._t') = 'instanceDTO' AND NOT {_INSTANCE_KINDS} THEN 'malformed'
    WHEN len(list_filter(json_keys(v), lambda x: NOT list_contains(
         CASE json_extract_string(v, '$._t')
             WHEN 'report' THEN ['_t', 'orgId', 'project', 'timestamp', 'recordNumber', 'bytesNumber', 'reportKey']
             WHEN 'reportDTO' THEN ['_t', 'productId', 'suitId', 'statisticTime', 'reportList']
             ELSE {_LINE_KEYS} END, x))) > 0 THEN 'unknown_field'
    WHEN json_extract_string(v, '$._t') <> '{expected}' THEN 'wrong_type'
    ELSE 'ok' END"""


_REASON = _reason("report")

_CLASSIFIED = f"""
classified AS (
    SELECT *, {_REASON} AS reason FROM frames
)"""

_ACCEPTED = f"""WITH {_FRAMES}, {_CLASSIFIED},
accepted AS (
    SELECT k AS key, "partition", "offset", broker_ms, v AS value_text,
           json_extract_string(v, '$.orgId') AS "orgId",
           json_extract_string(v, '$.project') AS project,
           json_extract(v, '$.timestamp')::BIGINT AS "timestamp",
           coalesce(json_extract(v, '$.recordNumber')::BIGINT, 0) AS "recordNumber",
           coalesce(json_extract(v, '$.bytesNumber')::BIGINT, 0) AS "bytesNumber"
    FROM classified WHERE reason = 'ok' AND k IS NOT NULL
),
units AS (
    SELECT *, greatest("recordNumber", ("bytesNumber" + 511) // 512) AS units,
           coalesce("timestamp", broker_ms) AS event_ms
    FROM accepted
)"""

# Accepted usage records with a non-null key.
SOURCE_REPORTS = f"""{_ACCEPTED}
SELECT key, "partition", "offset", broker_ms, "orgId", project, "timestamp", "recordNumber", "bytesNumber"
FROM accepted"""

# Every usage frame once with its reason.
VALIDATE_TAGGED_JSON = f"""WITH {_FRAMES}, {_CLASSIFIED}
SELECT "partition", "offset", reason FROM classified"""

# Billable units per accepted record (DuckDB's // truncates toward zero, as required).
BILLABLE_UNITS = f"""{_ACCEPTED}
SELECT "partition", "offset", units FROM units"""

# 512-byte blocks per accepted record, truncated toward zero.
BYTE_BLOCKS = f"""{_ACCEPTED}
SELECT "partition", "offset",
       ("bytesNumber" + 511) // 512 AS blocks
FROM units"""

# Record key of every usage-record row.
REPORT_KEY = """SELECT "orgId", project,
       coalesce("orgId", 'null') || '__' || coalesce(project, 'null') AS report_key
FROM usage_records"""

# Exclusive end of the 3-second period of each accepted record.
WINDOW_END_MILLIS = f"""{_ACCEPTED}
SELECT "partition", "offset", (event_ms // 3000) * 3000 + 3000 AS period_end FROM units"""

# Units, bytes and records per key and 3-second period.
WINDOW_SUMS = f"""{_ACCEPTED}
SELECT key, (event_ms // 3000) * 3000 + 3000 AS period_end,
       sum(units)::BIGINT AS units, sum("bytesNumber")::BIGINT AS bytes, count(*) AS records
FROM units GROUP BY ALL"""

# Late marks at grace 0: running max of event time per partition by offset.
LATE_NO_GRACE = f"""{_ACCEPTED}
SELECT "partition", "offset", (event_ms // 3000) * 3000 + 3000 AS period_end,
       (event_ms // 3000) * 3000 + 3000 <= max(event_ms) OVER (
           PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS late
FROM units"""


def _reports(period_ms: int, source: str = "units", prefix: str = _ACCEPTED) -> str:
    return f"""{prefix},
lines AS (
    SELECT key, (event_ms // {period_ms}) * {period_ms} + {period_ms} AS period_end,
           arg_max({{'o': "orgId", 'p': project}}, (broker_ms, "partition", "offset")) AS last,
           sum(units)::DOUBLE AS usage
    FROM {source} GROUP BY ALL
)
SELECT period_end AS statistic_time,
       to_json([{{'productId': 1102, 'suitId': NULL, 'statisticTime': period_end,
                  'reportList': list({{'_t': 'instanceDTO', 'ouId': last.o, 'instanceId': NULL,
                                       'propertyName': last.p, 'usage': usage, 'quota': NULL}}
                                      ORDER BY last.o NULLS FIRST, last.p NULLS FIRST, usage NULLS FIRST)}}])::VARCHAR
           AS report
FROM lines GROUP BY period_end"""


# One report per 3-second period.
USAGE_REPORTS = _reports(3000)
# One report per UTC hour.
HOURLY_USAGE_REPORTS = _reports(3_600_000)

# Epoch-aligned 3-second window of each accepted record.
TUMBLING_WINDOWS = f"""{_ACCEPTED}
SELECT "partition", "offset", (event_ms // 3000) * 3000 AS window_start, (event_ms // 3000) * 3000 + 3000 AS window_end
FROM units"""

# Payload of the last arrival per key and 3-second period (a struct keeps null fields).
WINDOW_LAST_VALUES = f"""{_ACCEPTED},
last AS (
    SELECT key, (event_ms // 3000) * 3000 + 3000 AS period_end,
           arg_max({{'o': "orgId", 'p': project, 't': "timestamp"}}, (broker_ms, "partition", "offset")) AS l
    FROM units GROUP BY ALL
)
SELECT key, period_end, l.o AS "orgId", l.p AS project, l.t AS "timestamp" FROM last"""

# One usage line per key and 3-second period.
USAGE_LINES = f"""{_ACCEPTED},
last AS (
    SELECT key, (event_ms // 3000) * 3000 + 3000 AS period_end,
           arg_max({{'o': "orgId", 'p': project}}, (broker_ms, "partition", "offset")) AS l,
           sum(units)::DOUBLE AS usage
    FROM units GROUP BY ALL
)
SELECT key, period_end, l.o AS "ouId", NULL::VARCHAR AS "instanceId", l.p AS "propertyName", usage, NULL::DOUBLE AS quota
FROM last"""

# Late marks at a 30-second grace.
LATE_WITH_GRACE = f"""{_ACCEPTED}
SELECT "partition", "offset", (event_ms // 3000) * 3000 + 3000 AS period_end,
       (event_ms // 3000) * 3000 + 3000 + 30000 <= max(event_ms) OVER (
           PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS late
FROM units"""

# Rejected frames per UTC hour of broker time and reason.
BAD_MESSAGE_SUMMARY = f"""WITH {_FRAMES}, {_CLASSIFIED}
SELECT broker_ms - broker_ms % 3600000 AS hour_start, reason, count(*) AS frames
FROM classified WHERE reason <> 'ok' GROUP BY ALL"""

# Accepted usage frames kept and dropped for a null key, per partition.
DROP_NULL_KEYS = f"""WITH {_FRAMES}, {_CLASSIFIED}
SELECT "partition", count(k) AS kept, count(*) - count(k) AS dropped
FROM classified WHERE reason = 'ok' GROUP BY "partition\""""

# Keys that bill several (orgId, project) pairs or disagree with their payload.
KEY_COLLISION_AUDIT = f"""{_ACCEPTED}
SELECT key, count(*) AS records, count(DISTINCT {{'o': "orgId", 'p': project}}) AS pairs,
       count(*) FILTER (WHERE coalesce("orgId", 'null') || '__' || coalesce(project, 'null') <> key) AS mismatched
FROM accepted GROUP BY key
HAVING count(DISTINCT {{'o': "orgId", 'p': project}}) >= 2
    OR count(*) FILTER (WHERE coalesce("orgId", 'null') || '__' || coalesce(project, 'null') <> key) > 0"""


# Records with their late marks at grace 0 and 30 s (per-partition running maximum by offset).
_MARKED = f"""{_ACCEPTED},
marked AS (
    SELECT *, (event_ms // 3000) * 3000 + 3000 AS period_end,
           max(event_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
    FROM units
),
on_time AS (SELECT * FROM marked WHERE NOT period_end <= stream_ms)"""

# Reports leaving out records late at grace 0.
USAGE_REPORTS_LATE_RULE = _reports(3000, source="on_time", prefix=_MARKED)

# Hourly units received, reported and lost as late.
UNITS_RECONCILIATION = f"""{_MARKED}
SELECT period_end - period_end % 3600000 AS hour_start,
       sum(units)::BIGINT AS input_units,
       coalesce(sum(units) FILTER (WHERE NOT period_end <= stream_ms), 0)::BIGINT AS reported_units,
       coalesce(sum(units) FILTER (WHERE period_end <= stream_ms), 0)::BIGINT AS late_units
FROM marked GROUP BY ALL"""

# Records lost as late per partition and hour, at grace 0 and 30 s.
LATE_ROWS_AUDIT = f"""{_MARKED}
SELECT "partition", period_end - period_end % 3600000 AS hour_start, count(*) AS records,
       count(*) FILTER (WHERE period_end <= stream_ms) AS late_0,
       count(*) FILTER (WHERE period_end + 30000 <= stream_ms) AS late_30,
       coalesce(sum(units) FILTER (WHERE period_end <= stream_ms), 0)::BIGINT AS late_units_0
FROM marked GROUP BY ALL"""

# Daily usage per organisation and project from 3-second lines (day of period end - 1 ms, UTC).
DAILY_USAGE_BY_ORG_PROJECT = f"""{_ACCEPTED},
last AS (
    SELECT key, (event_ms // 3000) * 3000 + 3000 AS period_end,
           arg_max({{'o': "orgId", 'p': project}}, (broker_ms, "partition", "offset")) AS l,
           sum(units)::DOUBLE AS usage
    FROM units GROUP BY ALL
)
SELECT strftime(make_timestamp((period_end - 1) * 1000), '%Y-%m-%d') AS day,
       l.o AS "ouId", l.p AS "propertyName", sum(usage) AS usage, count(*) AS lines
FROM last GROUP BY ALL"""

# Messages delivered more than once at different offsets, and the units billed twice.
DUPLICATE_DELIVERY_AUDIT = f"""{_ACCEPTED}
SELECT "partition", key, value_text AS value, count(*) AS copies, (count(*) - 1) * max(units) AS extra_units
FROM units GROUP BY ALL HAVING count(*) >= 2"""

# Stage 1 totals keyed anew by their period end as decimal text.
REKEY_BY_PERIOD = f"""{_ACCEPTED}
SELECT DISTINCT key, (event_ms // 3000) * 3000 + 3000 AS period_end,
       ((event_ms // 3000) * 3000 + 3000)::VARCHAR AS new_key
FROM units"""


# Partial-report frames once each, as text, with broker time in epoch ms.
_REPORT_FRAMES = _FRAMES.replace("FROM usage_frames", "FROM report_frames")

# Every partial-report frame with its reason.
VALIDATE_PARTIAL_REPORTS = f"""WITH {_REPORT_FRAMES}
SELECT "partition", "offset", {_reason("reportDTO")} AS reason FROM frames"""

# Event time of every valid message of both usage topics.
PAYLOAD_TIME = f"""WITH {_FRAMES},
partials AS (
    SELECT DISTINCT topic, "partition", "offset",
           CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v,
           epoch_us("timestamp") // 1000 AS broker_ms
    FROM report_frames
),
valid AS (
    SELECT topic, "partition", "offset", v, broker_ms, {_reason("report")} AS reason FROM frames
    UNION ALL
    SELECT topic, "partition", "offset", v, broker_ms, {_reason("reportDTO")} AS reason FROM partials
)
SELECT topic, "partition", "offset", json_extract_string(v, '$._t') AS tag,
       CASE WHEN json_extract_string(v, '$._t') = 'reportDTO' AND json_extract(v, '$.statisticTime')::BIGINT IS NOT NULL
            THEN json_extract(v, '$.statisticTime')::BIGINT ELSE broker_ms END AS event_ms
FROM valid WHERE reason IN ('ok', 'wrong_type')"""
