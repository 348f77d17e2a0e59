"""Nightly revisions of usage lines against the lines of the whole export."""

from collections import defaultdict
from datetime import date

import pytest

from meterstream.plans import nightly_billing as N
from meterstream.plans import usage_jobs as U
from meterstream.session import new_run_dir
from meterstream.sources.frames import read_frames


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_revisions_add_up_to_the_lines(spark, tables):
    lines = {(r.key, r.period_end): (r.ouId, r.propertyName, r.usage) for r in U.usage_lines(spark, tables, 3_600_000).collect()}
    revisions = defaultdict(list)
    for r in N.nightly_usage_revisions(spark, tables).collect():
        revisions[r.key, r.period_end].append(r)
    assert revisions.keys() == lines.keys()
    for line, rows in revisions.items():
        rows.sort(key=lambda r: r.run_day)
        assert [r.revision for r in rows] == list(range(1, len(rows) + 1))
        assert [r.usage for r in rows] == [sum(x.added_units for x in rows[: k + 1]) for k in range(len(rows))]
        assert (rows[-1].ouId, rows[-1].propertyName, rows[-1].usage) == lines[line]
    assert any(len(rows) > 1 for rows in revisions.values())


def test_repeated_run_changes_nothing(spark, sf001):
    frames = read_frames(spark, f"{sf001}/usage_frames.parquet")
    billing_dir = new_run_dir(spark, "repeated_night")
    days = [date(2026, 3, 2), date(2026, 3, 3)]
    for day in days:
        N.bill_day(frames, billing_dir, day)
    once = sorted(map(tuple, N.read_revisions(spark, billing_dir).collect()), key=repr)
    N.bill_day(frames, billing_dir, days[1])
    assert sorted(map(tuple, N.read_revisions(spark, billing_dir).collect()), key=repr) == once
    N.bill_day(frames, billing_dir, date(2026, 4, 1))  # a day without frames
    assert N.read_revisions(spark, billing_dir).count() == len(once) > 0
