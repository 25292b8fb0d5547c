"""Physical plans: no Python in the rows' path, filters at the scan, day folders pruned."""

from __future__ import annotations

import re

from mirrorline.plans import decoding, pipelines, state


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoding_runs_without_python_workers(spark, sf0001):
    plan = plan_text(decoding.decode_changes_lenient(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_change_reduces_before_the_shuffle(spark, sf0001):
    plan = plan_text(state.latest_change_per_key(spark, sf0001))
    assert "partial_max(struct(" in plan


def test_read_day_range_prunes_day_partitions(spark, sf0001):
    plan = plan_text(pipelines.read_day_range(spark, sf0001))
    assert "PartitionFilters: [isnotnull(day" in plan


def test_id_filter_reaches_the_table_scan(spark, sf0001):
    plan = plan_text(pipelines.read_customers_range(spark, sf0001))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThanOrEqual(id,1)" in pushed and "LessThanOrEqual(id,100)" in pushed


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first item is a sort key, that is, windows with no partition columns."""
    firsts = re.findall(r"windowspecdefinition\(([^,)]*)", plan)
    return [f for f in firsts if " ASC NULLS" in f or " DESC NULLS" in f]
