"""Text jobs against brute force: every pair within a customer, and plain Python counting."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import defaultdict

import pytest

from tests.conftest import data_root, duck_views
from ticketflow.plans.reference_sql import LATEST_RAW_SQL

TERM = re.compile(r"[^\W_]+")


def _latest(folder):
    con = duck_views(folder)
    rows = con.execute(
        f"SELECT ticket_id, customer_id, try_strptime(created_at, '%Y-%m-%dT%H:%M:%S'), initial_message "
        f"FROM ({LATEST_RAW_SQL})"
    ).fetchall()
    return rows


def _terms(msg):
    return [t.lower() for t in TERM.findall(msg or "")]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def _brute_pairs(folder):
    by_customer = defaultdict(list)
    for tid, cust, created, msg in _latest(folder):
        s = set(_terms(msg))
        if cust is not None and created is not None and s:
            by_customer[cust].append((tid, created, s))
    pairs = {}
    for cust, items in by_customer.items():
        for i in range(len(items)):
            for j in range(i + 1, len(items)):
                (a, ta, sa), (b, tb, sb) = items[i], items[j]
                if abs(ta - tb) > dt.timedelta(hours=168):
                    continue
                jac = len(sa & sb) / len(sa | sb)
                if jac >= 0.8:
                    pairs[(min(a, b), max(a, b))] = (cust, round(jac, 9))
    return pairs


def test_components_of_long_chain_and_separate_groups(spark):
    from ticketflow.operators.similarity import connected_components

    # A path of 200 vertices in shuffled order, plus a separate triangle.
    order = list(range(200))
    import random

    random.Random(7).shuffle(order)
    names = [f"v{n:04d}" for n in order]
    edges = [(names[i], names[i + 1]) for i in range(len(names) - 1)] + [("x1", "x2"), ("x2", "x3"), ("x3", "x1")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(spark, df).collect()}
    assert {v: got[v] for v in names} == {v: min(names) for v in names}
    assert {got["x1"], got["x2"], got["x3"]} == {"x1"}
