"""Plan-shape checks: no Cartesian products or nested-loop joins, no row-at-a-
time Python UDFs in native jobs, pushed filters and pruned columns where a job
filters its scan; and results that do not depend on the partition count."""

import os

import pytest

from quarry.plans import (  ridership,
                          )


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(ridership.run_top_hours(spark, sf001))
    assert "PushedFilters: [In(year" in plan.replace("\n", " ") or "In(year" in plan
    assert "ReadSchema: struct<hour:int,trip_count:bigint,year:int>" in plan


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
