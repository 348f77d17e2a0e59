import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterstream.functions import tagged_json as tj
from meterstream.functions.text import lower_text, split_words
from meterstream.functions.units import billable_units, byte_blocks, period_end, period_start, report_key
from tests import brute

UNIT_CASES = [
    (0, 0, 0, 0),
    (0, 1, 1, 1),
    (1, 512, 1, 1),
    (1, 513, 2, 2),
    (5, 1024, 2, 5),
    (1, 5000, 10, 10),
    (-5, -512, 0, 0),
    (-5, -1024, -1, -1),
]


def test_units_and_blocks(spark):
    df = spark.createDataFrame([(m, b) for m, b, _, _ in UNIT_CASES], "recordNumber bigint, bytesNumber bigint")
    got = df.select(byte_blocks().alias("b"), billable_units().alias("u")).collect()
    assert [(r.b, r.u) for r in got] == [(b, u) for _, _, b, u in UNIT_CASES]


def test_overflow_is_an_error(spark):
    df = spark.createDataFrame([(1, 2**63 - 1)], "recordNumber bigint, bytesNumber bigint")
    with pytest.raises(Exception):
        df.select(billable_units()).collect()


def test_report_key_writes_null_parts(spark):
    rows = [("o1", "MQTT"), (None, "MQTT"), (None, None), ("a__b", "c"), ("o1", "MQTT ")]
    df = spark.createDataFrame(rows, "orgId string, project string")
    got = [r.k for r in df.select(report_key().alias("k")).collect()]
    assert got == ["o1__MQTT", "null__MQTT", "null__null", "a__b__c", "o1__MQTT "]


def test_periods_floor_toward_minus_infinity(spark):
    df = spark.createDataFrame([(0,), (2999,), (3000,), (-1,), (-3000,), (1704067200000,)], "e bigint")
    got = [(r.s, r.e2) for r in df.select(period_start("e").alias("s"), period_end("e").alias("e2")).collect()]
    assert got == [(0, 3000), (0, 3000), (3000, 6000), (-3000, 0), (-3000, 0), (1704067200000, 1704067203000)]


SPLIT_CASES = [
    ("Hello, world!", ["Hello", "world"]),
    (" lead", ["", "lead"]),
    ("", [""]),
    ("!!!", []),
    ("a_b c-d 42", ["a_b", "c", "d", "42"]),
    ("it's", ["it", "s"]),
    ("café über", ["caf", "ber"]),
    ("über", ["", "ber"]),
    ("\ttab\r", ["", "tab"]),
    ('"quoted"', ["", "quoted"]),
]


def test_split_words_rule(spark):
    df = spark.createDataFrame([(s,) for s, _ in SPLIT_CASES], "line string")
    got = [r.t for r in df.select(split_words("line").alias("t")).collect()]
    assert got == [want for _, want in SPLIT_CASES]


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZ9_ ,.!-'éΣК\t\r")), max_size=12), min_size=1, max_size=20))
def test_split_words_matches_java_split(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.t for r in df.select(split_words("line").alias("t")).collect()]
    assert got == [brute.split_words(s) for s in lines]


def test_lower_text_is_unicode_default(spark):
    lines = ["ÉCOLE", "MQTT", "ΟΔΟΣ", "İstanbul"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    assert [r.l for r in df.select(lower_text("line").alias("l")).collect()] == [s.lower() for s in lines]


# Messages made up for the test: valid, damaged and borderline tagged JSON.
MESSAGES = [
    '{"_t":"report","orgId":"o1","project":"MQTT","timestamp":1704067200000,"recordNumber":1,"bytesNumber":100}',
    '{"_t":"report","orgId":"o1"}',
    '{"_t":"report","extra":1}',
    '{"orgId":"o1"}',
    '{"_t":"zzz"}',
    "{oops",
    "",
    '{"_t":"report","recordNumber":"7"}',
    '{"_t":"report","recordNumber":1.0}',
    '{"_t":"report","bytesNumber":12345678901234567890}',
    '{"_t":"report","orgId":"o1"} trailing',
    '{"_t":"report","orgId":"o1"}{"_t":"report"}',
    '  {\n  "bytesNumber": 5,\n  "_t": "report"\n}\n',
    "{'_t':'report'}",
    '{"_t":"report","reportKey":"o1__x","orgId":"o1"}',
    '{"_t":null}',
    '{"_t":5}',
    '[{"_t":"report"}]',
    '{"_t":"reportDTO","productId":1102,"suitId":null,"statisticTime":1,"reportList":[]}',
    '{"_t":"reportDTO","productId":1102,"reportList":[{"_t":"instanceDTO","ouId":"o","usage":1.5}]}',
    '{"_t":"reportDTO","productId":1102,"reportList":[{"ouId":"o","usage":1.5}]}',
    '{"_t":"reportDTO","productId":1102,"reportList":[{"_t":"instanceDTO","x":1}]}',
    '{"_t":"reportDTO","productId":1102,"reportList":[{"_t":"instanceDTO","usage":"1"}]}',
    '{"_t":"reportDTO","productId":3000000000}',
    '{"_t":"reportDTO","reportList":null,"extra":true}',
    '{"_t":"instanceDTO","ouId":"o","usage":2}',
    '{"_t":"report","orgId":"a \\"quoted\\" {brace}","project":"]"}',
    '{"_t":"report","orgId":true}',
    None,
    '{"_t":"report","orgId":"o1"} "junk"',
    '{"_t":"report","orgId":"o1"}""',
    '{"_t":"report","orgId":"o1"}\u0085',
    '{"_t":"report","orgId":"o1"}\u2028',
    '{"_t":"report","orgId":"a } b"}',
    '{"_t":"reportDTO","reportList":[]} "junk"',
    '{"_t":"report","recordNumber":007}',
    '{"_t":"report","orgId":"a\tb"}',
    '{"_t":"report","bytesNumber":9223372036854775807}',
    '{"_t":"report","orgId":"o1",}',
    '{"_t":"report","orgId":"o1"}\n',
]


@pytest.mark.parametrize("expected", ["report", "reportDTO"])
def test_reasons_match_strict_parser(spark, expected):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(MESSAGES)], "i int, value string")
    got = {r.i: r.reason for r in tj.parse_messages(df, "value", expected).select("i", "reason").collect()}
    want = {i: brute.reason(None if m is None else m.encode(), expected) for i, m in enumerate(MESSAGES)}
    assert got == want


def test_decoding_reads_absent_counters_as_zero(spark):
    df = spark.createDataFrame([(MESSAGES[1],), (MESSAGES[12],)], "value string")
    rows = tj.with_decoded(tj.parse_messages(df, "value", "report")).collect()
    assert [(r.orgId, r.recordNumber, r.bytesNumber, r.timestamp) for r in rows] == [
        ("o1", 0, 0, None),
        (None, 0, 5, None),
    ]


def test_records_decode_alike_in_any_form(spark):
    """Field order, white space and escapes change nothing; the messages are made up for the test."""
    forms = [
        '{"_t":"report","orgId":"o1","project":null,"timestamp":5,"bytesNumber":-7}',
        '{"bytesNumber":-7,"timestamp":5,"orgId":"o1","_t":"report"}',
        ' { "_t" : "report", "orgId" : "\\u006f1", "timestamp" : 5, "bytesNumber" : -7 } ',
    ]
    df = spark.createDataFrame([(m,) for m in forms], "value string")
    rows = tj.with_decoded(tj.parse_messages(df, "value", "report")).drop("value").collect()
    assert [tuple(r) for r in rows] == [("ok", "report", "o1", None, 5, 0, -7)] * 3


text_or_null = st.one_of(st.none(), st.text(max_size=8))
longs = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(text_or_null, text_or_null, longs, st.integers(-(10**12), 10**12), st.integers(-(10**12), 10**12)), min_size=1, max_size=10))
def test_encode_then_decode_round_trips(spark, rows):
    df = spark.createDataFrame(rows, "orgId string, project string, timestamp bigint, recordNumber bigint, bytesNumber bigint")
    encoded = df.select(
        tj.encode_report(F.col("orgId"), F.col("project"), F.col("timestamp"), F.col("recordNumber"), F.col("bytesNumber")).alias("value")
    )
    values = [r.value for r in encoded.collect()]
    for v in values:
        assert v.startswith('{"_t":"report",')
        assert brute.reason(v.encode()) == "ok"
    decoded = tj.with_decoded(tj.parse_messages(encoded, "value", "report"))
    got = [(r.orgId, r.project, r.timestamp, r.recordNumber, r.bytesNumber) for r in decoded.collect()]
    assert got == rows


def test_render_report_shape(spark):
    df = spark.createDataFrame(
        [(1704067203000, [("o1", None, "MQTT", 10.0, None)])],
        "t bigint, lines array<struct<ouId:string,instanceId:string,propertyName:string,usage:double,quota:double>>",
    )
    text = df.select(tj.render_report(F.lit(1102), F.lit(None), F.col("t"), F.col("lines")).alias("j")).first().j
    assert json.loads(text) == [
        {
            "productId": 1102,
            "suitId": None,
            "statisticTime": 1704067203000,
            "reportList": [
                {"_t": "instanceDTO", "ouId": "o1", "instanceId": None, "propertyName": "MQTT", "usage": 10.0, "quota": None}
            ],
        }
    ]
