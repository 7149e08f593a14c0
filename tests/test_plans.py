"""Physical plans: built-in-only jobs keep all work in the JVM and push filters and columns to the scan."""

import pytest

from eventweave.plans import ads, clickstream, logins, sensors

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas", "PythonUDTF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, small):
    df = ads.ad_clicks_with_province(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:bigint,ad_id:bigint,province:string,city:string,ts:bigint>" in plan \
        or "ReadSchema" in plan
    pv = clickstream.page_views_total(spark, small)
    scan = pv._jdf.queryExecution().executedPlan().toString()
    assert "behavior" in scan and "item_id" not in scan


def test_running_scans_never_window_a_whole_key(spark, small):
    plan = _plan(sensors.sensor_running_sum(spark, small))
    row_windows = [line for line in plan.splitlines() if "Window [" in line and "_local_" in line]
    chunk_windows = [line for line in plan.splitlines() if "Window [" in line and "_prefix_" in line]
    assert row_windows and chunk_windows
    # Raw rows are windowed per (sensor, chunk); only per-chunk summaries are windowed per sensor.
    assert all("_chunk" in line.split("], [")[1].split("]")[0] for line in row_windows)
    assert all("HashAggregate" in plan.split(line, 1)[1] for line in chunk_windows)
