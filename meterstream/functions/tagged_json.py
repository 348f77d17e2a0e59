"""Tagged JSON messages: validation, decoding, encoding and report rendering.

Every message on the usage topics is one JSON object whose ``_t`` field names
its record type:

- ``report``: a usage record (orgId, project, timestamp, recordNumber,
  bytesNumber); a ``reportKey`` field is tolerated and ignored.
- ``reportDTO``: a period report (productId, suitId, statisticTime,
  reportList), whose lines are ``instanceDTO`` objects.
- ``instanceDTO``: one usage line (ouId, instanceId, propertyName, usage,
  quota).

Usage records in their usual flat form are accepted by one pattern over the
text and decoded straight into their fields. Any other message is parsed once
into Spark's VARIANT type (``try_parse_json``) and viewed as a map of field
name to value. The JSON kind of every field then comes from
``schema_of_variant``, which tells integers (``BIGINT``) from decimals and
doubles, so numbers sent as text or with a fraction are rejected instead of
being coerced. All of it is built-in Spark expressions evaluated on the
executors; there is no Python per message.

Rejection reasons, the first that applies:
``null_value``, ``malformed`` (not exactly one JSON object with double-quoted
names and strings), ``missing_tag``, ``unknown_tag``, ``malformed`` (a field
of the named record with the wrong JSON kind; lines of a report are checked
too), ``unknown_field``, ``wrong_type`` (valid, but not the type the topic
carries), else ``ok``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterstream.config import TAG_INSTANCE_DTO, TAG_REPORT, TAG_REPORT_DTO
from meterstream.schemas import LINE_DDL

# Reasons a message is rejected, and the one for accepted messages.
NULL_VALUE = "null_value"
MALFORMED = "malformed"
MISSING_TAG = "missing_tag"
UNKNOWN_TAG = "unknown_tag"
UNKNOWN_FIELD = "unknown_field"
WRONG_TYPE = "wrong_type"
OK = "ok"

TEXT, LONG, INT, NUMBER, LINES = "text", "long", "int", "number", "lines"

# Fields of each record type and the JSON kind each accepts (null always allowed).
RECORD_FIELDS: dict[str, dict[str, str]] = {
    TAG_REPORT: {
        "orgId": TEXT,
        "project": TEXT,
        "timestamp": LONG,
        "recordNumber": LONG,
        "bytesNumber": LONG,
    },
    TAG_REPORT_DTO: {
        "productId": INT,
        "suitId": INT,
        "statisticTime": LONG,
        "reportList": LINES,
    },
    TAG_INSTANCE_DTO: {
        "ouId": TEXT,
        "instanceId": TEXT,
        "propertyName": TEXT,
        "usage": NUMBER,
        "quota": NUMBER,
    },
}
# Fields a record type tolerates on input and ignores.
IGNORED_FIELDS: dict[str, tuple[str, ...]] = {TAG_REPORT: ("reportKey",)}

# A JSON string literal, written with possessive loops so long strings cannot
# exhaust the regex engine's stack.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_SPACE = "[ \\t\\r\\n]*"


def _field(fields: Column, name: str) -> Column:
    return F.try_element_at(fields, F.lit(name))


def _kind(value: Column) -> Column:
    """JSON kind of a variant value; absent and JSON null both read VOID."""
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID"))


def _tag_of(fields: Column) -> Column:
    """The ``_t`` text of a message, or null when absent or not text."""
    t = _field(fields, "_t")
    return F.when(_kind(t) == "STRING", F.try_variant_get(t, "$", "string"))


# A number field may hold an integer, a decimal or a double; null is allowed.
_NUMBER_KIND = r"(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)|VOID)"
_TEXT_KIND = r"(STRING|VOID)"
# Kinds of a report's line list as ``schema_of_variant`` shows it: the kinds
# of all lines merged (conflicting kinds merge to VARIANT), fields sorted by
# name. Each line may hold only the tag and the five line fields.
_LINES_SCHEMA = (
    r"^ARRAY<(VOID|OBJECT<_t: STRING"
    rf"(, instanceId: {_TEXT_KIND})?(, ouId: {_TEXT_KIND})?(, propertyName: {_TEXT_KIND})?"
    rf"(, quota: {_NUMBER_KIND})?(, usage: {_NUMBER_KIND})?>)>$"
)


def _lines_ok(report_list: Column, kind: Column | None = None) -> Column:
    """A report's line list: null, or an array of tagged usage lines with fields of the right kinds.

    The merged kinds of all lines are checked at once; only the tag of each
    line is looked at one by one.
    """
    k = _kind(report_list) if kind is None else kind
    heads = F.try_variant_get(report_list, "$", "array<struct<_t:string>>")
    tagged = F.forall(heads, lambda x: x.isNotNull() & (x["_t"] == F.lit(TAG_INSTANCE_DTO)))
    return (k == "VOID") | (k.rlike(_LINES_SCHEMA) & F.coalesce(tagged, F.lit(False)))


def _balanced(brackets: Column) -> Column:
    """True when a string of brackets never closes more than it opened and ends level.

    Matched pairs are removed a few times with a regular expression, which
    settles every ordinary message; whatever deeper nesting is left is
    checked by an exact scan of its characters.
    """
    reduced = brackets
    for _ in range(_PAIR_PASSES):
        reduced = F.regexp_replace(reduced, r"\{\}|\[\]", "")
    chars = F.filter(F.split(reduced, "", -1), lambda c: c != F.lit(""))
    depth = F.aggregate(
        chars,
        F.lit(0),
        lambda acc, c: F.when(acc < 0, F.lit(-1000)).when(c.isin("{", "["), acc + 1).otherwise(acc - 1),
    )
    return (reduced == F.lit("")) | (depth == F.lit(0))


_PAIR_PASSES = 4


def single_object(text: Column) -> Column:
    """True when ``text`` is one JSON object and nothing else but white space.

    The parser reads the first value and ignores what follows, so the text
    around it is checked separately: with string literals replaced by a digit, it must
    start with ``{``, end with ``}``, and the brackets between those two must
    be balanced on their own (``{}{}`` leaves ``}{``, which is not).
    """
    skeleton = F.regexp_replace(text, _STRING_LITERAL, "0")
    brackets = F.regexp_replace(skeleton, r"[^\[\]{}]", "")
    inner = F.substring(brackets, F.lit(2), F.length(brackets) - F.lit(2))
    return (
        skeleton.rlike(r"\A" + _JSON_SPACE + r"\{")
        & skeleton.rlike(r"\}" + _JSON_SPACE + r"\z")
        & _balanced(inner)
    )


def parsed_object(text: Column) -> Column:
    """The message parsed as ``map<string, variant>``; null unless it starts with a JSON object."""
    return F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>")


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def _plainly_one_object(text: Column) -> Column:
    """Cheap sufficient test for a text the parser read as an object.

    With a single ``{``, a single ``}``, no square brackets and the ``}``
    last (white space aside), the object the parser read is the whole text.
    Flat usage records all pass it; anything else takes :func:`single_object`.
    """
    return (
        (_count(text, "{") == 1)
        & (_count(text, "}") == 1)
        & ~text.contains("[")
        & ~text.contains("]")
        & F.rtrim(text, F.lit(" \t\r\n")).endswith("}")
    )


def message_fields(text: Column, parsed: Column | None = None) -> Column:
    """Fields of a message as ``map<string, variant>``; null unless exactly one JSON object."""
    p = parsed_object(text) if parsed is None else parsed
    whole = F.when(_plainly_one_object(text), F.lit(True)).otherwise(single_object(text))
    return F.when(p.isNotNull() & whole, p)


def _all_field_names() -> list[str]:
    names = ["_t"]
    for spec in RECORD_FIELDS.values():
        names += [n for n in spec if n not in names]
    return names


def message_kinds(fields: Column) -> Column:
    """JSON kind of every known top-level field, as a struct of strings (absent or null read VOID)."""
    return F.struct(*[_kind(_field(fields, n)).alias(n) for n in _all_field_names()])


def _top_kind(kinds: Column, name: str) -> Column:
    return kinds[name]


def _kind_name_ok(k: Column, value: Column, kind: str) -> Column:
    if kind == TEXT:
        return k.isin("STRING", "VOID")
    if kind == LONG:
        return k.isin("BIGINT", "VOID")
    if kind == INT:
        return (k == "VOID") | ((k == "BIGINT") & F.try_variant_get(value, "$", "int").isNotNull())
    if kind == NUMBER:
        return k.isin("BIGINT", "DOUBLE", "VOID") | k.startswith("DECIMAL")
    if kind == LINES:
        return _lines_ok(value, k)
    raise ValueError(f"unknown field kind {kind}")


def message_tag(fields: Column, kinds: Column | None = None) -> Column:
    """The record type tag of a parsed message, or null when absent or not text."""
    if kinds is None:
        return _tag_of(fields)
    return F.when(_top_kind(kinds, "_t") == "STRING", F.try_variant_get(_field(fields, "_t"), "$", "string"))


def message_reason(
    text: Column,
    fields: Column,
    expected_tag: str,
    kinds: Column | None = None,
    tag: Column | None = None,
) -> Column:
    """Why a message is rejected on a topic carrying ``expected_tag`` records, or ``ok``.

    ``kinds`` and ``tag`` may be passed precomputed (see :func:`message_kinds`)
    so that each field's kind is taken once per message.
    """
    kinds = message_kinds(fields) if kinds is None else kinds
    tag = message_tag(fields, kinds) if tag is None else tag
    kinds_ok = F.lit(False)
    known_ok = F.lit(False)
    for t, spec in RECORD_FIELDS.items():
        ok = F.lit(True)
        for name, kind in spec.items():
            ok = ok & _kind_name_ok(_top_kind(kinds, name), _field(fields, name), kind)
        kinds_ok = F.when(tag == t, ok).otherwise(kinds_ok)
        allowed = F.array(*[F.lit(a) for a in ["_t", *spec, *IGNORED_FIELDS.get(t, ())]])
        known_ok = F.when(tag == t, F.size(F.array_except(F.map_keys(fields), allowed)) == 0).otherwise(known_ok)
    return (
        F.when(text.isNull(), F.lit(NULL_VALUE))
        .when(fields.isNull(), F.lit(MALFORMED))
        .when(~F.map_contains_key(fields, "_t"), F.lit(MISSING_TAG))
        .when(tag.isNull() | ~tag.isin(*RECORD_FIELDS), F.lit(UNKNOWN_TAG))
        .when(~F.coalesce(kinds_ok, F.lit(False)), F.lit(MALFORMED))
        .when(~F.coalesce(known_ok, F.lit(False)), F.lit(UNKNOWN_FIELD))
        .when(tag != expected_tag, F.lit(WRONG_TYPE))
        .otherwise(F.lit(OK))
    )


def _path(message: Column, name: str, sql_type: str) -> Column:
    return F.try_variant_get(message, f"$.{name}", sql_type)


def decoded_columns(message: Column) -> dict[str, Column]:
    """Typed fields of all three record types from a validated message (a VARIANT).

    Absent counters of a usage record read 0, as a primitive long would;
    other absent fields read null. Lines keep their message order.
    """
    names = {
        "orgId": "string",
        "project": "string",
        "timestamp": "bigint",
        "recordNumber": "bigint",
        "bytesNumber": "bigint",
        "ouId": "string",
        "instanceId": "string",
        "propertyName": "string",
        "usage": "double",
        "quota": "double",
        "productId": "int",
        "suitId": "int",
        "statisticTime": "bigint",
    }
    cols = {name: _path(message, name, t) for name, t in names.items()}
    cols["reportList"] = F.try_variant_get(message, "$.reportList", f"array<{LINE_DDL}>")
    return cols


# A plain usage record as text: one flat object written without white space,
# its tag first and then any of its fields in their usual order, each of its own
# kind or null. Strings have no escapes, control characters or undecodable
# bytes, and integers surely fit 64 bits.
_PLAIN_KINDS = {TEXT: r'(?:"[^"\\\x00-\x1F\uFFFD]*+"|null)', LONG: r"(?:-?(?:0|[1-9][0-9]{0,17})|null)"}


def _plain_pattern(tag: str) -> str:
    """Pattern of the plain records of ``tag``."""
    fields = "".join(f'(?:,"{name}":{_PLAIN_KINDS[kind]})?+' for name, kind in RECORD_FIELDS[tag].items())
    return rf'\A\{{"_t":"{tag}"{fields}\}}\z'


_PLAIN_PATTERNS = {TAG_REPORT: _plain_pattern(TAG_REPORT)}
_PLAIN_DDL = "orgId string, project string, timestamp bigint, recordNumber bigint, bytesNumber bigint"


def _plainly_acceptable(text: Column, expected_tag: str) -> Column:
    """Cheap sufficient test that a message is ``ok``, for the common shape of a topic.

    A single pattern over the text accepts the usual record. Anything else
    is parsed and goes through the field-by-field rules.
    """
    pattern = _PLAIN_PATTERNS.get(expected_tag)
    return F.lit(False) if pattern is None else F.coalesce(text.rlike(pattern), F.lit(False))


_STAGE_COLUMNS: dict[tuple, tuple[Column, ...]] = {}


def _stage_columns(context_id: str, text_col: str, expected_tag: str) -> tuple[Column, ...]:
    """The column expressions of :func:`parse_messages`, built once per Spark context.

    They refer to columns only by name, so one set serves every DataFrame;
    building them is thousands of calls into the JVM, which would otherwise
    be repeated by every job.
    """
    key = (context_id, text_col, expected_tag)
    if key not in _STAGE_COLUMNS:
        text = F.col(text_col)
        as_map = F.try_variant_get(F.col("_v"), "$", "map<string,variant>")
        fields, kinds = F.col("_fields"), F.col("_kinds")
        tag = F.when(F.col("_plain"), F.lit(expected_tag)).otherwise(message_tag(fields, kinds))
        reason = F.when(F.col("_plain"), F.lit(OK)).otherwise(
            message_reason(text, fields, expected_tag, kinds, F.col("_tag"))
        )
        _STAGE_COLUMNS[key] = (
            _plainly_acceptable(text, expected_tag).alias("_plain"),
            F.when(~F.col("_plain"), F.try_parse_json(text)).alias("_v"),
            F.when(F.col("_plain"), F.from_json(text, _PLAIN_DDL)).alias("_record"),
            F.when(~F.col("_plain"), message_fields(text, as_map)).alias("_fields"),
            F.when(fields.isNotNull(), message_kinds(fields)).alias("_kinds"),
            tag.alias("_tag"),
            F.inline(F.array(F.struct(reason.alias("reason"), F.col("_tag").alias("tag")))),
        )
    return _STAGE_COLUMNS[key]


def _context_id(df: DataFrame) -> str:
    """Identity of the Spark application behind ``df`` (the session itself where no context is exposed)."""
    try:
        return df.sparkSession.sparkContext.applicationId
    except Exception:
        return f"session-{id(df.sparkSession)}"


def parse_messages(df: DataFrame, text_col: str, expected_tag: str) -> DataFrame:
    """Add ``reason`` and ``tag`` for the message text in ``text_col``.

    Keeps the message in two working columns for :func:`with_decoded`, which
    drops them: ``_record`` (a struct) if it is a plain usage record, else
    ``_v`` (a VARIANT).

    The work runs in stages, each a projection whose result later stages
    reuse: a cheap test that accepts the usual record at once; the parse; and,
    only for the other messages, the one-object check, the kind of every
    field, and tag and reason by the full rules. Spark keeps a non-trivial
    column that is used more than once as its own projection, so nothing is
    evaluated twice. The results leave through a one-row generator: a later
    filter on ``reason`` then stays above it instead of being pushed down
    with the whole parse inlined, which would parse every message twice.
    """
    context_id = _context_id(df)
    plain, parsed, record, fields, kinds, tag, result = _stage_columns(context_id, text_col, expected_tag)
    keep = [F.col(c) for c in df.columns]
    staged = df.select(*keep, plain)
    staged = staged.select(*keep, "_plain", parsed, record)
    staged = staged.select(*keep, "_v", "_record", "_plain", fields)
    staged = staged.select(*keep, "_v", "_record", "_plain", "_fields", kinds)
    staged = staged.select(*keep, "_v", "_record", "_plain", "_fields", "_kinds", tag)
    return staged.select(*keep, "_v", "_record", result)


def with_decoded(parsed: DataFrame, tags: tuple[str, ...] = (TAG_REPORT,)) -> DataFrame:
    """Decode the fields of the record types in ``tags``; drop the parsed message.

    Fields of other types are null. Usage counters of a ``report`` read 0
    when absent.
    """
    cols = decoded_columns(F.col("_v"))
    wanted: list[str] = []
    for t in tags:
        wanted += [f for f in RECORD_FIELDS[t] if f not in wanted]
    out = {}
    for t in RECORD_FIELDS:
        for name in RECORD_FIELDS[t]:
            if name in wanted:
                c = cols[name]
                if t == TAG_REPORT:
                    c = F.coalesce(F.col("_record")[name], c)
                if t == TAG_REPORT and name in ("recordNumber", "bytesNumber"):
                    c = F.coalesce(c, F.lit(0).cast("bigint"))
                if len(tags) > 1:
                    c = F.when(F.col("tag") == t, c)
                out[name] = c
    return parsed.withColumns(out).drop("_v", "_record")


# ---------------------------------------------------------------- encoding

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def tagged_line(line: Column) -> Column:
    """A usage line struct with its ``instanceDTO`` tag first."""
    return F.struct(
        F.lit(TAG_INSTANCE_DTO).alias("_t"),
        line["ouId"].alias("ouId"),
        line["instanceId"].alias("instanceId"),
        line["propertyName"].alias("propertyName"),
        line["usage"].cast("double").alias("usage"),
        line["quota"].cast("double").alias("quota"),
    )


def encode_report(
    org_id: Column, project: Column, timestamp: Column, record_number: Column, bytes_number: Column
) -> Column:
    """A usage record as tagged JSON: ``_t`` first, nulls written."""
    return F.to_json(
        F.struct(
            F.lit(TAG_REPORT).alias("_t"),
            org_id.cast("string").alias("orgId"),
            project.cast("string").alias("project"),
            timestamp.cast("bigint").alias("timestamp"),
            record_number.cast("bigint").alias("recordNumber"),
            bytes_number.cast("bigint").alias("bytesNumber"),
        ),
        _JSON_OPTIONS,
    )


def encode_instance(line: Column) -> Column:
    """A usage line as tagged JSON."""
    return F.to_json(tagged_line(line), _JSON_OPTIONS)


def _report_struct(
    product_id: Column, suit_id: Column, statistic_time: Column, lines: Column, tag: bool
) -> Column:
    fields = [] if not tag else [F.lit(TAG_REPORT_DTO).alias("_t")]
    fields += [
        product_id.cast("int").alias("productId"),
        suit_id.cast("int").alias("suitId"),
        statistic_time.cast("bigint").alias("statisticTime"),
        F.transform(lines, tagged_line).alias("reportList"),
    ]
    return F.struct(*fields)


def encode_report_dto(product_id: Column, suit_id: Column, statistic_time: Column, lines: Column) -> Column:
    """A period report as tagged JSON; its lines are tagged too."""
    return F.to_json(_report_struct(product_id, suit_id, statistic_time, lines, tag=True), _JSON_OPTIONS)


def render_report(
    product_id: Column,
    suit_id: Column,
    statistic_time: Column,
    lines: Column,
    outer_tag: bool = False,
) -> Column:
    """The published form of a period report: a one-element JSON array.

    The report object carries no ``_t`` unless ``outer_tag``; every line
    carries ``"_t":"instanceDTO"``. Null fields are written.
    """
    return F.to_json(
        F.array(_report_struct(product_id, suit_id, statistic_time, lines, tag=outer_tag)),
        _JSON_OPTIONS,
    )


def null_lines_as_empty(lines: Column) -> Column:
    """A null line list read as an empty one."""
    return F.coalesce(lines, F.array().cast(f"array<{LINE_DDL}>"))
