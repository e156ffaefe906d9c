"""Skew-safe window helpers against brute force on a generated hot key."""

from __future__ import annotations

import datetime as dt
import random


from ticketflow.operators.prefix import running_sum
from ticketflow.operators.windows import flag_recent_predecessor


def test_predecessor_flags_with_hot_key_bursts_and_ties(spark):
    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(900):
        # One customer holds a third of the rows, mostly in bursts on a few days.
        cust = "hot" if i % 3 == 0 else f"c{rnd.randrange(40)}"
        if cust == "hot" and rnd.random() < 0.7:
            ts = base + dt.timedelta(days=rnd.choice([3, 4, 30]), minutes=rnd.randrange(600))
        else:
            ts = base + dt.timedelta(hours=rnd.randrange(24 * 120))
        rows.append((cust, f"t{i:04d}", ts.replace(second=0)))
    rows += [("tie", "b", base), ("tie", "a", base), ("tie", "c", base + dt.timedelta(hours=168)),
             ("tie", "d", base + dt.timedelta(hours=336, seconds=1))]
    df = spark.createDataFrame(rows, "customer_id string, ticket_id string, created_at timestamp")
    got = {r.ticket_id: r.rep for r in flag_recent_predecessor(
        df, "customer_id", "created_at", "ticket_id", 168, "rep").collect()}
    want = {}
    for c, t, ts in rows:
        want[t] = any(
            c2 == c and t2 != t and ((ts2 < ts and ts - ts2 <= dt.timedelta(hours=168)) or (ts2 == ts and t2 < t))
            for c2, t2, ts2 in rows
        )
    assert got == want
    assert (got["a"], got["b"], got["c"], got["d"]) == (False, True, True, False)


def test_running_sum_across_chunks(spark):
    rows = [(f, n, (n * 7 + f) % 5) for f in (1, 2) for n in range(1, 400)]
    df = spark.createDataFrame(rows, "f long, n long, v long")
    got = {(r.f, r.n): r.s for r in running_sum(df, "f", "n", "v", "s", chunk_size=16).collect()}
    want, acc = {}, {}
    for f, n, v in sorted(rows):
        acc[f] = acc.get(f, 0) + v
        want[(f, n)] = acc[f]
    assert got == want
