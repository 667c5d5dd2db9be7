"""Plan properties of the report: no Python UDF, no cartesian product or
nested-loop join, every window partitioned, and one XML parse per event."""

import re

from events_xml import frame, raw_row

from healthlens import jobs
from healthlens.plans import report as R
from healthlens.operators import analytics as N, extract as X
from healthlens.sources import events as EV


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan(spark, data_dir):
    raw = EV.read_raw_events(spark, f"{data_dir}/sf0.001/raw_events.parquet")
    # The samples are written once, by a job of their own, and then read by the report.
    samples = _plan(X.sample_rows(raw))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in _plan(R.health_report(raw)) and banned not in samples
    assert "PushedFilters: [IsNotNull(session), IsNotNull(object_name), EqualTo(session,system_health)" in samples
    formatted = R.health_report(raw)._jdf.queryExecution().toString()
    assert "windowspecdefinition(sql_instance" in formatted


def test_events_are_parsed_once_after_their_only_shuffle(spark, data_dir):
    raw = EV.read_raw_events(spark, f"{data_dir}/sf0.001/raw_events.parquet")
    plan = _plan(X.sample_rows(raw))  # printed from the last step to the first
    assert plan.count("from_xml(") == plan.count("Exchange hashpartitioning") == 1
    assert plan.index("from_xml(") < plan.index("Exchange hashpartitioning")


def test_top_requests_limits_before_shuffle(spark, data_dir):
    raw = EV.read_raw_events(spark, f"{data_dir}/sf0.001/raw_events.parquet")
    plan = _plan(N.top_cpu_requests(X.cpu_requests(X.sample_rows(raw))))
    assert "WindowGroupLimit" in plan


def test_waits_are_paired_with_cpu_use_in_small_parts(spark, tmp_path):
    """Adaptive execution merges partitions unless their number is asked for."""
    frame(spark, [raw_row("a", '<event timestamp="2026-10-05T10:00:00.000Z"/>')]).write.parquet(f"{tmp_path}/raw_events.parquet")
    plan = _plan(jobs.cpu_leading_waits(spark, str(tmp_path)))
    for keys in (r"sql_instance#\d+, wait_type#\d+", r"sql_instance#\d+, slot#\d+L?"):
        assert re.search(rf"hashpartitioning\({keys}, \d+\), REPARTITION_BY_NUM", plan)
