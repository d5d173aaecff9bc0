"""Physical plans have the shape the jobs are designed for."""

import os
import tempfile

from tidemark.operators import store as S
from tidemark.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_consumer_plan(spark, data_dir):
    plan = _plan(jobs.process_events_job(spark, os.path.join(data_dir, "sf0.01")))
    for python_node in ("PythonUDF", "ArrowEvalPython", "MapInPandas", "BatchEvalPython"):
        assert python_node not in plan
    # Hash dedup limited on the map side before its shuffle.
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # One shuffle for the story hash (plus the spreading of a single-file input)
    # and broadcasts for the small gazetteer lookups; no sort-merge join.
    assert plan.count("hashpartitioning(dedupe_hash") == 1
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_lookups_broadcast(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    assert "BroadcastHashJoin" in _plan(jobs.geocode_names_job(spark, base))
    assert "BroadcastHashJoin" in _plan(jobs.geocode_entities_job(spark, base))


def test_recent_events_prunes_and_takes_top(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    table = S.EventTable(spark, os.path.join(tempfile.mkdtemp(prefix="plan-"), "events"))
    table.append(jobs.event_rows(spark, base).drop("event_date", "write_version"))
    plan = _plan(S.recent_events(table.latest(), jobs.AS_OF, region="europe"))
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "TakeOrderedAndProject" in plan
    # Region and bucket filters reach below the latest-wins window.
    window_at = plan.index("Window")
    assert plan.find("region", window_at) > 0


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.recent_events_job(spark, os.path.join(data_dir, "sf0.01")))
    assert "PushedFilters" in plan
    plan = _plan(jobs.select_new_exports_job(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<polled_at:timestamp,body:string>" in plan
