"""Physical plans: the properties that keep the jobs cheap at scale."""

from __future__ import annotations

from trendlog.operators.delivery import assign_batches
from trendlog.plans import events, telemetry


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_level_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(events.filter_min_level(spark, sf_dir))
    assert "PushedFilters: [In(level" in plan or "PushedFilters: [IsNotNull(level), In(level" in plan


def test_spans_aggregate_partially_before_the_shuffle(spark, sf_dir):
    plan = _plan(telemetry.task_spans(spark, sf_dir))
    assert "partial_max" in plan and "partial_min" in plan


def test_batching_shuffles_each_event_once(spark, sf_dir):
    stored = spark.read.parquet(f"{sf_dir}/log_events.parquet")
    lines = _plan(assign_batches(stored)).splitlines()
    # Everything but the one shuffle by slice is over narrow counts, and nothing is range-partitioned.
    wide = [i for i, line in enumerate(lines) if "FileScan" in line and "properties_json" in line]
    assert len(wide) == 1
    assert sum("Exchange hashpartitioning(_time" in line for line in lines) <= 2
    assert not any(kind in line for line in lines for kind in ("rangepartitioning", "RoundRobin", "ExistingRDD"))
