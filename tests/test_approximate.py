"""Approximate and sampled jobs against their exact counterparts and allowed error."""

import math
import os

import pytest

from compare import duckdb_rows
from shelfwise.plans import movement_jobs, trend_jobs
from shelfwise.plans.reference_sql import MOVEMENT_SUMMARY_SQL


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_sell_through_quantiles_within_rank_error(spark, base):
    _, movement = duckdb_rows(base, MOVEMENT_SUMMARY_SQL)
    values = {}
    for location, _, _, _, pct in movement:
        if pct is not None:
            values.setdefault(location, []).append(pct)
    for r in movement_jobs.approx_sell_through_quantiles(spark, base).collect():
        vs = values[r.location_code]
        n = len(vs)
        assert r.n_series == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            assert sum(x < v for x in vs) <= q * n + 0.01 * n
            assert sum(x <= v for x in vs) >= q * n - 0.01 * n


def test_sample_size_and_rows(spark, base):
    curves = trend_jobs.sampled_trend_curves(spark, base)
    chosen = {(r.location_code, r.part_number) for r in curves.select("location_code", "part_number").distinct().collect()}
    total = trend_jobs.rate_of_change_all_parts(spark, base).count()
    assert abs(len(chosen) - 0.01 * total) <= 4 * math.sqrt(0.01 * 0.99 * total) + 1
    again = {(r.location_code, r.part_number) for r in trend_jobs.sampled_trend_curves(spark, base)
             .select("location_code", "part_number").distinct().collect()}
    assert again == chosen
