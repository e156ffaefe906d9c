"""File sources and sinks: CSV exports in, Parquet datasets out, CSV results out."""

from __future__ import annotations

import csv

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketflow.schema import export_type

# CSV dialect of the exports: doubled quotes inside quoted fields, empty field means null.
# Blanks around values are data, so the writer must not trim them (it does by default).
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def header_schema(spark: SparkSession, path: str, **options) -> T.StructType:
    """Schema bound by header name: declared types for known columns, text for the rest.

    Only the first line is read. Declaring types by name keeps a reordered header from silently
    swapping values, which a positional schema would do.
    """
    first = spark.read.text(path).limit(1).collect()
    if not first:
        return T.StructType([])
    names = next(csv.reader([first[0][0]]), [])
    cols = [n.lstrip("\ufeff").strip() for n in names]
    return T.StructType([T.StructField(c, export_type(c), True) for c in cols])


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | None = None,
    multi_line: bool = False,
    **options,
) -> DataFrame:
    """Read CSV files with a header.

    With a schema, its names must match each file's header (`enforceSchema=false`), so a file whose
    columns are in another order fails instead of binding values to the wrong column. Quoted fields
    with line breaks need `multi_line=True`, which makes each file a single task.
    """
    opts = {**CSV_OPTIONS, "multiLine": str(multi_line).lower(), **options}
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    paths = [path] if isinstance(path, str) else list(path)
    return reader.csv(paths)


def infer_schema(spark: SparkSession, path: str, **options) -> T.StructType:
    """Schema guessed from the data; costs a full extra pass over the files."""
    opts = {**CSV_OPTIONS, "inferSchema": "true", **options}
    return spark.read.options(**opts).csv(path).schema


def _times_with_statistics(spark: SparkSession) -> None:
    """Write timestamps as INT64 microseconds: the older 96-bit form has no minimum and maximum."""
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write a Parquet dataset to a new folder.

    An existing folder is never replaced unless the caller asks for it with `mode="overwrite"`
    (the whole folder is then replaced), or adds to it with `mode="append"`.

    Timestamps are written as INT64 microseconds so their min/max statistics support pushed-down
    time filters. With `partition_by`, rows are first redistributed by the partition columns so each
    task writes few folders, and AQE splits a partition value that holds a large share of rows.
    """
    _times_with_statistics(df.sparkSession)
    out = df
    writer = None
    if partition_by:
        out = df.hint("rebalance", *partition_by)
        writer = out.write.mode(mode).partitionBy(*partition_by)
    else:
        writer = out.write.mode(mode)
    writer.parquet(path)


def write_in_order(df: DataFrame, path: str, column: str, files: int) -> None:
    """Write a new Parquet dataset of at most `files` files, each holding one range of `column`.

    The statistics of files and row groups then let a read of a range of `column` skip all others.
    The ranges hold about equally many rows, also where one value fills several files.
    """
    _times_with_statistics(df.sparkSession)
    # Equal values are told apart at random, so that a range bound may fall between them.
    rows = df.withColumn("_place", F.rand(11))
    rows.repartitionByRange(files, column, "_place").sortWithinPartitions(column).drop("_place").write.parquet(path)


def read_processed(
    spark: SparkSession,
    path: str,
    start: str | None = None,
    end: str | None = None,
    regions: Iterable[str] | None = None,
    time_column: str = "created_at",
) -> DataFrame:
    """Read a processed dataset, keeping rows with start <= time < end and region in `regions`.

    The predicates reach the Parquet scan as pushed filters, and as partition filters when the
    dataset is partitioned by region.
    """
    df = spark.read.parquet(path)
    if start is not None:
        df = df.where(F.col(time_column) >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col(time_column) < F.lit(end).cast("timestamp"))
    if regions is not None:
        df = df.where(F.col("region").isin(list(regions)))
    return df


# Exported results tell null from empty text, and keep line breaks inside values.
_RESULT_OPTIONS = {**CSV_OPTIONS, "nullValue": "\\N", "multiLine": "true"}


def export_result(df: DataFrame, path: str) -> None:
    """Save a query result as CSV with a header; the folder must be new for each export."""
    df.write.mode("errorifexists").options(**_RESULT_OPTIONS).csv(path)


def read_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported result back with its column types."""
    return spark.read.options(**_RESULT_OPTIONS).schema(schema).option("enforceSchema", "false").csv(path)
