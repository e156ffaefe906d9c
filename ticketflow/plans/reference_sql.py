"""Reference SQL (DuckDB dialect) for the processed rows and the latest ticket state.

These restate the pipeline rules in plain SQL over the input tables registered as views under
their names, so tests can compare each Spark job with an independent computation.
"""

from __future__ import annotations

from ticketflow.schema import CATEGORY_COLUMNS


def duck_title(col: str) -> str:
    """Title case of one text column: first character of each space-separated word upper-cased."""
    return (
        f"array_to_string(list_transform(string_split({col}, ' '), "
        f"lambda w: concat(upper(w[1]), lower(w[2:]))), ' ')"
    )


def _cleaned(src: str) -> str:
    titled = {c: duck_title(f"{src}.{c}") for c in CATEGORY_COLUMNS}
    titled["region"] = duck_title(f"coalesce({src}.region, 'Unknown')")
    return titled


def processed_select(src: str = "t") -> str:
    """Select list turning raw ticket columns of `src` into processed columns."""
    c = _cleaned(src)
    h = f"coalesce({src}.resolution_time_hours, 0.0)"
    status, plan, senti = c["status"], c["sla_plan"], c["customer_sentiment"]
    csat = f"{src}.csat_score"
    return f"""
  {src}.ticket_id AS ticket_id,
  try_strptime({src}.created_at, '%Y-%m-%dT%H:%M:%S') AS created_at,
  {c['priority']} AS priority, {status} AS status, {c['channel']} AS channel,
  {src}.customer_id AS customer_id, {c['customer_segment']} AS customer_segment,
  {plan} AS sla_plan, {c['region']} AS region, {c['product_area']} AS product_area,
  {c['issue_type']} AS issue_type, {c['platform']} AS platform,
  {h} AS resolution_time_hours, {src}.reopened AS reopened,
  coalesce({src}.resolution_summary, 'Pending') AS resolution_summary,
  {csat} AS csat_score, {senti} AS customer_sentiment,
  {src}.assigned_agent AS assigned_agent, {src}.upload_id AS upload_id,
  CASE WHEN {status} = 'Resolved' THEN 1 ELSE 0 END AS is_resolved,
  CASE WHEN ({plan} = 'Standard' AND (isnan({h}) OR {h} > 48))
         OR ({plan} = 'Gold' AND (isnan({h}) OR {h} > 24))
         OR ({plan} = 'Platinum' AND (isnan({h}) OR {h} > 8)) THEN 1 ELSE 0 END AS sla_breached,
  CASE lower({src}.customer_sentiment) WHEN 'very_negative' THEN -2 WHEN 'negative' THEN -1
       WHEN 'neutral' THEN 0 WHEN 'positive' THEN 1 WHEN 'very_positive' THEN 2 ELSE 0 END
       AS sentiment_score,
  CASE WHEN {csat} IN (1, 2) THEN 'Detractor' WHEN {csat} = 3 THEN 'Neutral'
       WHEN {csat} IN (4, 5) THEN 'Promoter' END AS csat_bucket,
  CASE WHEN isnan({h}) THEN 'Very Slow' WHEN {h} = 0 THEN 'Unresolved' WHEN {h} <= 4 THEN 'Fast'
       WHEN {h} <= 24 THEN 'Normal' WHEN {h} <= 72 THEN 'Slow' ELSE 'Very Slow' END
       AS resolution_speed"""


PROCESSED_ROWS_SQL = f"SELECT {processed_select('t')} FROM tickets t"

# Latest raw row per ticket (by notification time, then upload id), with first/last seen.
LATEST_RAW_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT t.*, s.first_seen, s.last_seen, s.n_versions,
         row_number() OVER (PARTITION BY t.ticket_id
                            ORDER BY (a.event_time IS NOT NULL) DESC, a.event_time DESC,
                                     t.upload_id DESC) AS rn
  FROM tickets t
  LEFT JOIN (SELECT upload_id, min(event_time) AS event_time FROM uploads GROUP BY upload_id) a
    USING (upload_id)
  JOIN (SELECT t2.ticket_id, min(a2.event_time) AS first_seen, max(a2.event_time) AS last_seen,
               count(DISTINCT t2.upload_id) AS n_versions
        FROM tickets t2
        LEFT JOIN (SELECT upload_id, min(event_time) AS event_time FROM uploads GROUP BY upload_id) a2
          USING (upload_id)
        WHERE t2.ticket_id IS NOT NULL GROUP BY t2.ticket_id) s
    ON s.ticket_id = t.ticket_id
  WHERE t.ticket_id IS NOT NULL
) WHERE rn = 1
"""

CURRENT_STATE_SQL = (
    f"SELECT {processed_select('l')}, l.first_seen, l.last_seen, l.n_versions "
    f"FROM ({LATEST_RAW_SQL}) l"
)
