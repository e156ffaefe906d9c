"""Recovery of damaged CSV files against a plain reader that starts afresh at every line."""

from __future__ import annotations

import random
import re

import pytest
from ticketflow.schema import LANDING_LINES_SCHEMA
from ticketflow.sources.csv_recovery import locate_records

FIELD = r'(?:"(?:[^"]|"")*"|[^",\n]*)'


def plain_recovery(lines: list[str]) -> list[int | None]:
    """For each line after the header, the number of its record's first line; lines count from 1."""
    columns = lines[0].count(",") + 1
    record = re.compile(rf"{FIELD}(?:,{FIELD}){{{columns - 1}}}(?=\n|$(?!\n))")
    out, at = [], 1
    while at < len(lines):
        # The shortest run of lines that is a record from end to end.
        size = next(
            (n for n in range(1, len(lines) - at + 1) if record.fullmatch("\n".join(lines[at : at + n]))), None
        )
        out += [at + 1] * size if size else [None]
        at += size or 1
    return out


@pytest.mark.parametrize("chunk_lines", [3, 7, 1000])
def test_recovery_matches_plain_reader(spark, chunk_lines):
    pick = random.Random(chunk_lines)
    # Damaged files made up for this test: stray quotes, cut-off and over-long records, open fields.
    pieces = ["a,b,c", '"x', 'y"', 'y",b,c', 'a,"b', 'c"",d', '"a,""q""",b,', "a,b", "", '"', '""', 'a"b,c,d', ',,"z"', 'p",q', 'r","s', '"a"b,c,d']
    files = {f: ["h1,h2,h3", *pick.choices(pieces, k=pick.choice([0, 1, 12, 40]))] for f in range(60)}
    rows = [(f, i, line) for f, body in files.items() for i, line in enumerate(body, 1)]
    found = locate_records(spark.createDataFrame(rows, LANDING_LINES_SCHEMA), chunk_lines).collect()
    got = {(r.upload_id, r.line_no): r.first_line for r in found}
    want = {(f, i): s for f, body in files.items() for i, s in enumerate(plain_recovery(body), 2)}
    assert got == want
