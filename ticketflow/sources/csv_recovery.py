"""Load damaged landing CSV files: keep every intact record, set aside only the damaged lines.

A normal reader is lost after one stray quote: it takes the rest of the file for one field. Here
reading starts afresh at each line. If an intact record (as many fields as the header, quotes only
around whole fields) begins there it is taken, and reading goes on behind it; otherwise that line is
damaged, and reading goes on at the next.

Where reading stands depends on all lines before, so files are cut into chunks of lines. What a line
does, at a record's start and inside a quoted field, is found by patterns. A record that is still open
at the end of a chunk ends where the first line closes it, the same for all such records. So reading
enters a chunk in one of two ways, and each chunk is read in both; the chunks' results in order then
tell which way was taken. Only line numbers and counts are sorted and leave the JVM, never the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.operators.prefix import running_sum
from ticketflow.session import run_dir
from ticketflow.sources.csv_text import header_names

# The inside of a quoted field up to its closing quote, or to the end of the line.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_INSIDE}"|[^",]*+)'
# How a line ends: with a whole field, in an open quoted field, or (neither) with misplaced quotes.
_CLOSED, _OPEN, _BROKEN = 0, 1, 2

_CHUNK = ["file", "chunk"]


def _reading(text: Column, name: str) -> list[Column]:
    """How a line read from a field's start ends, and the number of fields that end before its last."""
    leading = F.lit(rf"\G{_FIELD},")
    last = F.regexp_replace(text, leading, F.lit(""))
    end = (
        F.when(F.regexp_like(last, F.lit(f"^{_FIELD}$")), _CLOSED)
        .when(F.regexp_like(last, F.lit(f'^"{_INSIDE}$')), _OPEN)
        .otherwise(_BROKEN)
    )
    return [end.alias(f"{name}_end"), F.regexp_count(text, leading).alias(f"{name}_fields")]


def _carried(lines: pd.DataFrame) -> pd.DataFrame:
    """What a record that is open at the start of a chunk finds in it."""
    lines = lines.sort_values("line_no", ignore_index=True)
    closing = np.flatnonzero(lines["inside_end"] != _OPEN)
    last = closing[0] if len(closing) else len(lines) - 1
    return pd.DataFrame({
        "file": lines["file"][:1],
        "chunk": lines["chunk"][:1],
        "end": lines["inside_end"][last],
        "fields": lines["inside_fields"][: last + 1].sum(),
    })


def _look_ahead(chunks: pd.DataFrame) -> pd.DataFrame:
    """Per chunk of a file: how a record that is open at its end ends, and the fields it still gets."""
    chunks = chunks.sort_values("chunk", ascending=False, ignore_index=True)
    end, fields, found = _OPEN, 0, []
    for own_end, own_fields in zip(chunks["end"], chunks["fields"]):
        found.append((end, fields))
        end, fields = (end, fields + own_fields) if own_end == _OPEN else (own_end, own_fields)
    chunks[["end", "fields"]] = found
    return chunks[["file", "chunk", "end", "fields"]]


def _read(lines: pd.DataFrame) -> pd.DataFrame:
    """Read one chunk both ways; per line, the first line of the record it is part of.

    0 stands for a damaged line, -1 for a record that began in an earlier chunk. `closed_exit` and
    `open_exit` tell whether a record is open at the chunk's end.
    """
    lines = lines.sort_values("line_no", ignore_index=True)
    size, wanted = len(lines), int(lines["n_columns"][0])
    numbers, ends, fields = (lines[c].to_numpy() for c in ("line_no", "start_end", "start_fields"))
    inside = lines["inside_end"].to_numpy()
    upto = np.concatenate([[0], np.cumsum(lines["inside_fields"])])
    closing = np.flatnonzero(inside != _OPEN)
    # For each line, the first line after it that ends an open record.
    closer = np.append(closing, size)[np.searchsorted(closing, np.arange(size), side="right")]
    next_end, next_fields = int(lines["next_end"][0]), int(lines["next_fields"][0])

    def walk(at: int, record: np.ndarray) -> bool:
        while at < size:
            stop, whole, count = at, ends[at] == _CLOSED, fields[at]
            if ends[at] == _OPEN:
                stop = closer[at]
                count += upto[min(stop + 1, size)] - upto[at + 1]
                whole = (inside[stop] if stop < size else next_end) == _CLOSED
                count += next_fields if stop == size else 0
            if whole and count + 1 == wanted:
                record[at : stop + 1] = numbers[at]
                at = stop + 1
                if stop == size:
                    return True
            else:
                at += 1
        return False

    closed, opened = np.zeros(size, np.int64), np.zeros(size, np.int64)
    first = closing[0] if len(closing) else size
    opened[: first + 1] = -1
    out = lines[["file", "chunk", "line_no"]].copy()
    out["closed_exit"] = walk(0, closed)
    out["open_exit"] = first == size or walk(first + 1, opened)
    out["if_closed"], out["if_open"] = closed, opened
    return out


def _ways(chunks: pd.DataFrame) -> pd.DataFrame:
    """Which way reading enters each chunk of a file, and the record that is open there."""
    chunks = chunks.sort_values("chunk", ignore_index=True)
    is_open, record, found = False, 0, []
    columns = ("closed_exit", "open_exit", "last_if_closed", "last_if_open")
    for closed_exit, open_exit, last_if_closed, last_if_open in zip(*(chunks[c] for c in columns)):
        found.append((is_open, record))
        last = last_if_open if is_open else last_if_closed
        is_open = open_exit if is_open else closed_exit
        record = record if last == -1 else last
    return pd.DataFrame({
        "file": chunks["file"], "chunk": chunks["chunk"], "is_open": [o for o, _ in found], "record": [r for _, r in found]
    })


def first_lines(lines: DataFrame) -> DataFrame:
    """One row per file: the number of its first line and the column names there."""
    first = lines.groupBy("upload_id").agg(F.min(F.struct("line_no", "line")).alias("first"))
    return first.select("upload_id", F.col("first.line_no").alias("header_line"), header_names(F.col("first.line")).alias("header"))


def locate_records(lines: DataFrame, chunk_lines: int = 1 << 16) -> DataFrame:
    """(upload_id, line_no, first_line) of every line after the header.

    `first_line` is the number of the first line of the record that the line is part of, and null for
    a damaged line. Lines are unique in (upload_id, line_no).
    """
    heads = first_lines(lines).select("upload_id", "header_line", F.size("header").alias("n_columns"))
    body = lines.join(heads, "upload_id").where(F.col("line_no") > F.col("header_line"))
    found = body.select(
        F.col("upload_id").alias("file"),
        F.floor(F.col("line_no") / chunk_lines).alias("chunk"),
        F.col("line_no").cast("long").alias("line_no"),
        "n_columns",
        *_reading(F.col("line"), "start"),
        *_reading(F.concat(F.lit('"'), "line"), "inside"),
    )
    work = run_dir(lines.sparkSession, "line-readings")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return lines.sparkSession.read.parquet(f"{work}/{name}")

    found = kept(found, "lines")
    summary = "file long, chunk long, end int, fields long"
    ahead = found.groupBy(*_CHUNK).applyInPandas(_carried, summary).groupBy("file").applyInPandas(_look_ahead, summary)
    ahead = ahead.withColumnsRenamed({"end": "next_end", "fields": "next_fields"})
    shape = "file long, chunk long, line_no long, closed_exit boolean, open_exit boolean, if_closed long, if_open long"
    read = kept(found.join(ahead, _CHUNK).groupBy(*_CHUNK).applyInPandas(_read, shape), "records")
    chunks = read.groupBy(*_CHUNK).agg(
        F.first("closed_exit").alias("closed_exit"),
        F.first("open_exit").alias("open_exit"),
        F.max_by("if_closed", "line_no").alias("last_if_closed"),
        F.max_by("if_open", "line_no").alias("last_if_open"),
    )
    ways = chunks.groupBy("file").applyInPandas(_ways, "file long, chunk long, is_open boolean, record long")
    taken = F.when(F.col("is_open"), F.col("if_open")).otherwise(F.col("if_closed"))
    start = F.when(taken == -1, F.col("record")).otherwise(F.nullif(taken, F.lit(0)))
    return read.join(ways, _CHUNK).select(F.col("file").alias("upload_id"), "line_no", start.alias("first_line"))


def recovered_records(lines: DataFrame, located: DataFrame) -> DataFrame:
    """The texts of the intact records, numbered from 1 within their file."""
    starts = (F.col("first_line") == F.col("line_no")).cast("int")
    numbered = running_sum(located.where("first_line IS NOT NULL").withColumn("_start", starts), "upload_id", "line_no", "_start", "record_no")
    parts = lines.join(numbered.select("upload_id", "line_no", "record_no"), ["upload_id", "line_no"])
    whole = parts.groupBy("upload_id", "record_no").agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
    record = F.array_join(F.transform("_lines", lambda x: x["line"]), "\n")
    return whole.select("upload_id", F.col("record_no").cast("int").alias("record_no"), record.alias("record"))
