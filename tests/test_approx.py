"""Approximate jobs stay within their stated error bounds."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tests.conftest import data_root
from ticketflow.plans import reports, state


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def _within_rank(values, v, q):
    values = np.sort(values)
    n = len(values)
    lo = np.searchsorted(values, v, side="left") + 1
    hi = np.searchsorted(values, v, side="right")
    # With fewer than 100 values no integer rank may lie within 0.01*n of q*n; allow one rank.
    slack = max(0.01 * n, 1.0)
    return v in values and lo - slack <= q * n <= hi + slack


def test_resolution_quantiles_rank_error(spark, folder):
    s = state.state_of(spark, folder).toPandas()
    h = s["resolution_time_hours"]
    s = s[(h > 0) & h.notna()]
    for r in state.approx_resolution_quantiles(spark, folder).collect():
        group = s[s["sla_plan"].isna()] if r.sla_plan is None else s[s["sla_plan"] == r.sla_plan]
        vals = group["resolution_time_hours"].to_numpy()
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(vals, v, q), (r.sla_plan, q, v)


def test_distinct_customers_relative_error(spark, folder):
    s = state.state_of(spark, folder).toPandas()
    s = s[s["created_at"].notna()]
    exact = s.groupby(s["created_at"].dt.to_period("M"))["customer_id"].nunique()
    got = {r.month.strftime("%Y-%m"): r.customers_est for r in state.approx_distinct_customers(spark, folder).collect()}
    assert set(got) == {str(p) for p in exact.index}
    for p, n in exact.items():
        assert abs(got[str(p)] - n) <= 0.05 * n


def test_heavy_customers_bounds(spark, folder):
    from ticketflow.session import table

    t = table(spark, folder, "tickets").select("customer_id").toPandas()
    n = len(t)
    counts = t["customer_id"].value_counts()
    got = {r.customer_id: r.est_rows for r in reports.heavy_customers_approx(spark, folder).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert not (set(counts[counts < 0.005 * n].index) & set(got))
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.005 * n


def test_arrival_delay_quantiles_rank_error(spark, folder):
    d = state.arrival_delays(spark, folder).toPandas()
    d = d[d["delay_hours"].notna()]
    for r in state.approx_arrival_delay_quantiles(spark, folder).collect():
        group = d[d["channel"].isna()] if r.channel is None else d[d["channel"] == r.channel]
        vals = group["delay_hours"].to_numpy()
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert _within_rank(vals, v, q), (r.channel, q, v)
