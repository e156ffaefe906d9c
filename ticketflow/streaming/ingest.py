"""Ingest landing files as they arrive, each file once, with a checkpoint so restarts resume.

The file source records every file it has handed to a batch in its checkpoint, so a file is never
read twice (a file rewritten under the same name is not read again), and the Parquet sink's commit
log makes output exactly-once across stops and restarts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticketflow.operators.keyed_table import read_if_present
from ticketflow.operators.pipeline import process_tickets
from ticketflow.rules import DOCUMENTED, Rules
from ticketflow.schema import EXPORT_COLUMNS, PROCESSED_COLUMNS, export_type
from ticketflow.sources import csv_text
from ticketflow.sources.files import CSV_OPTIONS


def export_schema(with_file_id: str | None = "upload_id") -> T.StructType:
    """Declared schema of an export file, optionally with a partition column naming the file."""
    fields = [T.StructField(c, export_type(c), True) for c in EXPORT_COLUMNS]
    if with_file_id:
        fields.append(T.StructField(with_file_id, T.LongType(), True))
    return T.StructType(fields)


def file_id_from_path(pattern: str = r"(\d+)[^/]*$") -> Callable[[Column], Column]:
    """File id taken from the first group of `pattern` in the file path (by default, the file name's number)."""
    return lambda path: F.regexp_extract(path, pattern, 1).cast("long")


def landing_csv_stream(
    spark: SparkSession,
    raw_dir: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming rows of the CSV export files under `raw_dir` (the landing prefix only).

    The schema is declared up front, as streams require; header names must match it. Quoted fields
    may span lines, so each file is parsed whole.
    """
    reader = (
        spark.readStream.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .schema(schema or export_schema())
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(raw_dir)


def ingest_stream(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    rules: Rules = DOCUMENTED,
    schema: T.StructType | None = None,
    file_id: Callable[[Column], Column] | None = None,
) -> StreamingQuery:
    """Process each new landing file once and append its processed rows to `out_dir`.

    Runs until the files present now are processed (`availableNow`), so it can be scheduled like a
    batch job; run it again later to pick up new files. The output folder belongs to the stream,
    because its commit log would not survive a batch overwrite. When the schema has no
    `upload_id` (a partition column of the landing folders), `file_id` derives it from each row's
    file path; by default the file path itself identifies the file.
    """
    source = landing_csv_stream(spark, raw_dir, schema)
    if "upload_id" not in source.columns:
        path = F.col("_metadata.file_path")
        source = source.withColumn("upload_id", file_id(path) if file_id else path)
    rows = process_tickets(source, rules)
    return (
        rows.select(*PROCESSED_COLUMNS)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of each file from 1: (upload_id, line_no, line).

    `lines` holds, for every line, its file, the start of the part of the file that its task read
    (`block`), and its place among the lines of that task (`row`). Each part's first number follows from
    the parts before it, so a large file is never gathered in one task.
    """
    parts = lines.groupBy("upload_id", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("upload_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    line_no = F.col("row") - F.col("first") + F.col("before") + 1
    return lines.join(starts, ["upload_id", "block"]).select("upload_id", line_no.alias("line_no"), "line")


def write_once(rows: DataFrame, out_dir: str, batch_id: int) -> None:
    """Add the rows of a micro-batch to `out_dir`, unless that batch is already there.

    A batch is written to a folder of its own and counts once the log names it.
    """
    spark = rows.sparkSession
    log = read_if_present(spark, f"{out_dir}/log")
    if log is not None and log.where(F.col("batch") == batch_id).count():
        return
    path = f"{out_dir}/batches/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    entry = spark.createDataFrame([(batch_id, path)], "batch long, path string")
    entry.coalesce(1).write.mode("append").parquet(f"{out_dir}/log")


def read_written(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of all micro-batches that `write_once` has added."""
    return spark.read.parquet(*[r.path for r in spark.read.parquet(f"{out_dir}/log").collect()])


def ingest_landing_text(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    file_id: Callable[[Column], Column] | None = None,
) -> StreamingQuery:
    """Add the records of each newly landed CSV file to `out_dir`, once; `read_written` returns them.

    The stream passes lines on, not files: many tasks read one large file, and the batch parser puts
    its records together.
    """
    lines = spark.readStream.format("text").option("lineSep", "\n").load(landing_dir)
    about = F.col("_metadata")
    placed = lines.select(
        (file_id or file_id_from_path())(about["file_path"]).alias("upload_id"),
        about["file_block_start"].alias("block"),
        F.col("value").alias("line"),
    )

    def parse(batch: DataFrame, batch_id: int) -> None:
        # Places are given once and kept: the parser reads the lines more than once.
        staged = f"{out_dir}/lines/{uuid.uuid4().hex}"
        batch.withColumn("row", F.monotonically_increasing_id()).write.parquet(staged)
        records = csv_text.parse_landing(numbered_lines(batch.sparkSession.read.parquet(staged)))
        write_once(records.select("upload_id", "record_no", *EXPORT_COLUMNS), out_dir, batch_id)

    return (
        placed.writeStream.foreachBatch(parse)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
