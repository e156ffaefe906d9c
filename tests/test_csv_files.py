"""CSV file reading: columns bound by header name, quoted fields, and a safe failure on reordering."""

from __future__ import annotations

import os
import tempfile

import pytest

from ticketflow.sources.files import export_result, header_schema, infer_schema, read_csv, read_result


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_header_schema_types_by_name_and_reads_quotes(spark):
    base = tempfile.mkdtemp(prefix="csv-")
    # A made-up export with a byte-order mark, a doubled quote and a quoted line break.
    path = _write(
        f"{base}/a.csv",
        '\ufeffcsat_score,ticket_id,initial_message,resolution_time_hours\n'
        '4,T1,"say ""hi"", ok",1.5\n'
        '2,T2,"two\nlines",NaN\n'
        ',T3, padded ,\n',
    )
    schema = header_schema(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in schema.fields] == [
        ("csat_score", "int"),
        ("ticket_id", "string"),
        ("initial_message", "string"),
        ("resolution_time_hours", "double"),
    ]
    rows = {r.ticket_id: r for r in read_csv(spark, path, schema, multi_line=True).collect()}
    assert rows["T1"].initial_message == 'say "hi", ok' and rows["T1"].csat_score == 4
    assert rows["T2"].initial_message == "two\nlines"
    assert rows["T2"].resolution_time_hours != rows["T2"].resolution_time_hours
    assert rows["T3"].csat_score is None and rows["T3"].initial_message == " padded "


def test_reordered_header_fails_instead_of_swapping(spark):
    base = tempfile.mkdtemp(prefix="csv-")
    path = _write(f"{base}/b.csv", "v,k\n1,x\n")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])
    with pytest.raises(Exception):
        read_csv(spark, path, schema).collect()


def test_infer_and_export_round_trip(spark):
    base = tempfile.mkdtemp(prefix="csv-")
    path = _write(f"{base}/c.csv", "n,empty,word\n1,,a\n2,,b\n")
    inferred = {f.name: f.dataType.simpleString() for f in infer_schema(spark, path).fields}
    assert inferred == {"n": "int", "empty": "string", "word": "string"}
    df = spark.createDataFrame([(" Gold", 3), (None, 1)], "plan string, n bigint")
    export_result(df, f"{base}/out")
    back = sorted(read_result(spark, f"{base}/out", df.schema).collect(), key=lambda r: r.n)
    assert [(r.plan, r.n) for r in back] == [(None, 1), (" Gold", 3)]
