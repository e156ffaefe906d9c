"""Latest state on tables with repeated keys: each chosen row is one the rules allow."""

from __future__ import annotations

import os

from tests.conftest import data_root, duck_views, norm
from ticketflow.plans import state
from ticketflow.plans.reference_sql import processed_select


def test_latest_row_is_from_latest_upload(spark):
    folder = os.path.join(data_root(), "odd")
    con = duck_views(folder)
    candidates = con.execute(
        f"""
        WITH a AS (SELECT upload_id, min(event_time) AS e FROM uploads GROUP BY 1),
        r AS (SELECT t.*, a.e FROM tickets t LEFT JOIN a USING (upload_id) WHERE t.ticket_id IS NOT NULL),
        best AS (SELECT ticket_id, arg_max(upload_id, (e IS NOT NULL, e, upload_id)) AS u FROM r GROUP BY 1)
        SELECT {processed_select('r')} FROM r JOIN best ON r.ticket_id = best.ticket_id AND r.upload_id = best.u
        """
    ).fetchall()
    allowed: dict[str, set] = {}
    for row in candidates:
        allowed.setdefault(row[0], set()).add(tuple(norm(v) for v in row))
    upserted = state.ticket_state_upsert(spark, folder).collect()
    current = state.current_ticket_state(spark, folder).drop("first_seen", "last_seen", "n_versions").collect()
    for got in (upserted, current):
        assert len(got) == len(allowed)
        for row in got:
            assert tuple(norm(v) for v in row) in allowed[row.ticket_id], row.ticket_id
