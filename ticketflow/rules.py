"""Business rules of the ticket pipeline, kept as data.

A `Rules` value holds every constant the cleaning and derivation steps use. Two presets exist:

* `DOCUMENTED` (the default) follows the stated intent: sentiment labels match ignoring case and a
  CSAT score outside 1..5, or a missing one, gets no bucket.
* `LITERAL` reproduces the historical job exactly: sentiment labels are compared case-sensitively
  after title-casing (so the two extreme labels never match) and anything that is not a detractor
  or neutral score, missing scores included, counts as a promoter.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from ticketflow.schema import CATEGORY_COLUMNS, LONG_TEXT_COLUMNS

# A band is (comparison, bound, label); the first band whose comparison holds wins.
Band = tuple[str, object, str]


@dataclass(frozen=True)
class Rules:
    # Values that replace nulls during cleaning.
    fill_values: tuple[tuple[str, object], ...] = (
        ("region", "Unknown"),
        ("resolution_summary", "Pending"),
        ("resolution_time_hours", 0.0),
    )
    title_case_columns: tuple[str, ...] = CATEGORY_COLUMNS
    timestamp_column: str = "created_at"
    timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss"
    strict_timestamps: bool = False
    drop_columns: tuple[str, ...] = LONG_TEXT_COLUMNS
    # Status values (after title-casing) that count as resolved.
    resolved_statuses: tuple[str, ...] = ("Resolved",)
    # Resolution-time limit in hours per SLA plan; plans not listed have no limit.
    sla_limits: tuple[tuple[str, float], ...] = (
        ("Standard", 48.0),
        ("Gold", 24.0),
        ("Platinum", 8.0),
    )
    # Score per sentiment label, as in the sentiment scale table.
    sentiment_scores: tuple[tuple[str, int], ...] = (
        ("Very_Negative", -2),
        ("Negative", -1),
        ("Neutral", 0),
        ("Positive", 1),
        ("Very_Positive", 2),
    )
    sentiment_ignore_case: bool = True
    sentiment_default: int = 0
    csat_bands: tuple[Band, ...] = (
        ("in", (1, 2), "Detractor"),
        ("in", (3,), "Neutral"),
        ("in", (4, 5), "Promoter"),
    )
    csat_default: str | None = None
    speed_bands: tuple[Band, ...] = (
        ("==", 0.0, "Unresolved"),
        ("<=", 4.0, "Fast"),
        ("<=", 24.0, "Normal"),
        ("<=", 72.0, "Slow"),
    )
    speed_default: str = "Very Slow"

    def fill_value(self, column: str):
        return dict(self.fill_values).get(column)


DOCUMENTED = Rules()

LITERAL = replace(
    DOCUMENTED,
    sentiment_ignore_case=False,
    csat_bands=(("<=", 2, "Detractor"), ("==", 3, "Neutral")),
    csat_default="Promoter",
)
