"""Plan shape: no Python in the hot path, pruned scans, few shuffles, pre-aggregation."""

import os

import pytest

from shelfwise.operators.trend import with_trend
from shelfwise.plans import movement_jobs, trend_jobs
from shelfwise.plans.catalog import JOBS
from shelfwise.plans.common import SnapshotInputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", ["movement_summary", "rate_of_change_all_parts", "trend_curves_all_parts",
                                  "requested_trends", "events_daily_rates", "sales_ranking"])
def test_no_python_evaluation(spark, base, name):
    text = plan_text(JOBS[name](spark, base))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, base):
    df = movement_jobs.movement_summary(spark, base)
    rows_scan = [line for line in plan_text(df).splitlines() if "snapshot_rows" in line]
    assert rows_scan and all("warehouse" not in line for line in rows_scan)


def test_trend_adds_no_shuffle_over_movement(spark, base):
    moves = plan_text(movement_jobs.movement_summary(spark, base)).count("Exchange")
    trend = plan_text(trend_jobs.rate_of_change_all_parts(spark, base)).count("Exchange")
    assert trend == moves


def test_top_k_is_cut_before_its_shuffle(spark, base):
    text = plan_text(movement_jobs.top_sellers(spark, base))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("window", [7, 21])
def test_fixed_trend_parameters_are_written_out(spark, base, window):
    """No list of window places or polynomial orders is made anew for every point of a series."""
    series = SnapshotInputs(spark, base).complete
    trend = plan_text(with_trend(series, window=window).select("mean_rate"))
    assert "aggregate(" in trend and "filter(sequence(" not in trend


def test_dated_trends_are_computed_in_batches(spark, base):
    assert "ArrowEvalPython" in plan_text(trend_jobs.trend_rates_by_date_axis(spark, base))
