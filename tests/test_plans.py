"""Physical plans of the batch jobs stay on the JVM and never pair rows wholesale."""

import pytest

from meterstream.plans import text_jobs, usage_jobs

JOBS = [
    usage_jobs.source_reports,
    usage_jobs.validate_tagged_json,
    usage_jobs.validate_partial_reports,
    usage_jobs.bad_message_summary,
    usage_jobs.decode_tagged_json,
    usage_jobs.encode_tagged_json,
    usage_jobs.payload_time,
    usage_jobs.drop_null_keys,
    usage_jobs.billable_units_query,
    usage_jobs.tumbling_windows,
    usage_jobs.window_sums,
    usage_jobs.window_last_values,
    usage_jobs.usage_lines,
    usage_jobs.partial_reports,
    usage_jobs.merge_reports,
    usage_jobs.usage_reports,
    usage_jobs.hourly_usage_reports,
    usage_jobs.usage_reports_late_rule,
    usage_jobs.usage_reports_from_records,
    usage_jobs.daily_usage_by_org_project,
    usage_jobs.late_rows_audit,
    usage_jobs.units_reconciliation,
    usage_jobs.key_collision_audit,
    usage_jobs.duplicate_delivery_audit,
    usage_jobs.active_keys_per_hour_approx,
    usage_jobs.payload_size_quantiles_approx,
    usage_jobs.merge_partial_reports,
    usage_jobs.merge_partial_reports_with_grace,
    usage_jobs.report_lines_flat,
    usage_jobs.render_report_json,
    usage_jobs.quarantine,
    text_jobs.word_count,
    text_jobs.line_split,
    text_jobs.count_by_value,
    text_jobs.top_words,
    text_jobs.distinct_words_approx,
    text_jobs.top_words_approx,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_pairing(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan


def test_accepted_records_push_key_filter_to_scan(spark, sf001):
    plan = _plan(usage_jobs.window_sums(spark, sf001))
    assert "PushedFilters: [IsNotNull(key)]" in plan
