"""Plan checks: what the physical plans of the jobs must and must not contain."""

import pytest

from kestrel.plans import  ingest, windows

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_reads_two_columns_and_splits_once(spark, sf001):
    plan = physical_plan(ingest.parse_sensor_lines(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan
    assert plan.count("split(") == 1, plan
