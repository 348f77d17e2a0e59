"""Billing arithmetic, record keys and period boundaries as Spark columns.

All arithmetic is 64-bit integer arithmetic evaluated by Spark; with ANSI mode
on, an overflow raises an error instead of wrapping, which is what a billing
job wants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterstream.config import BLOCK_BYTES, KEY_SEPARATOR, PERIOD_MS


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def byte_blocks(bytes_number: Column | str = "bytesNumber", block_bytes: int = BLOCK_BYTES) -> Column:
    """Blocks of ``block_bytes`` that a payload occupies, rounded up.

    ``(bytes + block - 1) div block`` truncates toward zero, so a negative
    byte count gives zero or a negative block count; it is kept, not rejected.
    An absent byte count reads 0.
    """
    b = F.coalesce(_c(bytes_number).cast("bigint"), _long(0))
    return F.call_function("div", b + _long(block_bytes - 1), _long(block_bytes))


def billable_units(
    record_number: Column | str = "recordNumber",
    bytes_number: Column | str = "bytesNumber",
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Billable units of one record: the larger of its message count and its blocks."""
    n = F.coalesce(_c(record_number).cast("bigint"), _long(0))
    return F.greatest(n, byte_blocks(bytes_number, block_bytes))


def report_key(org_id: Column | str = "orgId", project: Column | str = "project") -> Column:
    """Record key of a usage record: ``orgId + "__" + project``, a null part written as ``null``.

    Nothing is trimmed or case-folded, so keys compare byte for byte.
    """
    def part(c: Column) -> Column:
        return F.coalesce(c, F.lit("null"))

    return F.concat(part(_c(org_id)), F.lit(KEY_SEPARATOR), part(_c(project)))


def period_start(event_ms: Column | str, period_ms: int = PERIOD_MS) -> Column:
    """Start of the half-open, epoch-aligned period holding ``event_ms``.

    ``floor(e / p) * p`` with floor toward minus infinity, in integer
    arithmetic: ``e - pmod(e, p)``.
    """
    e = _c(event_ms).cast("bigint")
    return e - F.pmod(e, _long(period_ms))


def period_end(event_ms: Column | str, period_ms: int = PERIOD_MS) -> Column:
    """Exclusive end of the period holding ``event_ms``, in epoch ms."""
    return period_start(event_ms, period_ms) + _long(period_ms)


def event_ms(payload_ms: Column | str = "timestamp", broker: Column | str = "broker_ms") -> Column:
    """Event time of a usage record: its payload time, else its broker time."""
    return F.coalesce(_c(payload_ms), _c(broker))


def millis_text(ms: Column | str) -> Column:
    """Epoch milliseconds written as decimal text (no sign, zeros or fraction for times after 1970)."""
    return _c(ms).cast("bigint").cast("string")


def utc_day(ms: Column | str) -> Column:
    """UTC date of an epoch-ms time as yyyy-MM-dd, whatever the session time zone."""
    days = F.floor(_c(ms).cast("bigint") / F.lit(86_400_000)).cast("int")
    return F.date_from_unix_date(days).cast("string")
