"""ticketflow: turn raw support-ticket exports into analysis-ready tables with Spark.

The library reads ticket exports (Parquet tables, CSV files or raw CSV text), fills missing values,
normalises categories and timestamps, derives resolution, SLA, sentiment, satisfaction and speed
measures from configurable rules, and publishes Parquet tables that Spark SQL can query, in batch or
as files arrive.
"""

from ticketflow.operators.pipeline import clean_tickets, process_tickets
from ticketflow.rules import DOCUMENTED, LITERAL, Rules

__all__ = ["DOCUMENTED", "LITERAL", "Rules", "clean_tickets", "process_tickets"]
