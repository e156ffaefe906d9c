"""Column expressions built only from Spark's built-in functions, so they stay inside codegen."""

from ticketflow.functions.rules import bucketize, exceeds_limit, flag_in, map_labels
from ticketflow.functions.text import blank, term_array, title_case
from ticketflow.functions.time import parse_exact_timestamp

__all__ = [
    "blank",
    "bucketize",
    "exceeds_limit",
    "flag_in",
    "map_labels",
    "parse_exact_timestamp",
    "term_array",
    "title_case",
]
