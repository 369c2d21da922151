"""Approximate percentiles must be observed values within 1% of n ranks of the exact rank."""

import math
import os
from collections import defaultdict

import pytest

from loglens import jobs
from loglens.operators import evidence, incidents
from loglens.sources import tables
from tests.conftest import data_root

QS = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def within_rank_bound(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_hourly_quantiles_rank_bound(spark, extract):
    d = os.path.join(data_root(), extract)
    out = jobs.hourly_latency_quantiles(spark, d).collect()
    logs = tables.app_logs(spark, d).filter("latency_ms is not null").select("service", "ts", "latency_ms").collect()
    groups = defaultdict(list)
    for r in logs:
        groups[(r.service, r.ts.replace(minute=0, second=0, microsecond=0))].append(r.latency_ms)
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.service, r.hour)]
        assert r.request_count == len(vals)
        assert r.p50 <= r.p95 <= r.p99
        for name, q in QS.items():
            assert within_rank_bound(vals, getattr(r, name), q), (r, name)


def test_incident_latency_approx_rank_bound(spark, sf001):
    store = tables.incident_store(spark, sf001)
    cur = incidents.current_incidents(store, jobs.store_present(store))
    pairs = evidence.incident_logs(cur, tables.app_logs(spark, sf001)).filter("latency_ms is not null")
    values = defaultdict(list)
    for r in pairs.select("id", "latency_ms").collect():
        values[r.id].append(r.latency_ms)
    for r in jobs.incident_latency_approx(spark, sf001).collect():
        if not values[r.id]:
            assert (r.avg_latency, r.p50, r.p95, r.p99) == (0.0, 0, 0, 0)
            continue
        for name, q in QS.items():
            assert within_rank_bound(values[r.id], getattr(r, name), q)


def test_latency_window_stats_approx_rank_bound(spark, sf001):
    approx = {r.service: r for r in jobs.latency_window_stats_approx(spark, sf001).collect()}
    exact = {r.service: r for r in jobs.latency_window_stats(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for s, r in exact.items():
        assert (approx[s].request_count, approx[s].window_start) == (r.request_count, r.window_start)
        assert abs(approx[s].avg_latency - r.avg_latency) < 1e-9
