"""Tables kept by key, merged batch by batch, and the current ticket states as one of them.

Rows are dealt to buckets by a hash of their key, one folder each. A merge reads and rewrites only the
buckets that hold keys of its batch, and then commits: one small file names the folder of every
bucket. Readers follow the last commit, so a crash before it leaves the earlier table in place. Old
folders are left for the caller to retire. There may be many readers but only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.operators.joins import shuffled_join
from ticketflow.operators.pipeline import process_tickets
from ticketflow.operators.state import arrival_key, merge_latest, upload_arrivals
from ticketflow.schema import PROCESSED_COLUMNS

STATE_COLUMNS = list(PROCESSED_COLUMNS)
_BUCKET = "key_bucket"


@dataclass(frozen=True)
class Summary:
    """Aggregates that a keyed table keeps per bucket, so that a merge renews only those it touched."""

    groups: Sequence[str | Column]
    measures: Sequence[Column]


@dataclass(frozen=True)
class KeyedTable:
    """A table below `root` with one row or more per value of `key`.

    `buckets` holds from the first merge on and should make a bucket about as large as a good file.
    """

    spark: SparkSession
    root: str
    key: str
    buckets: int = 64
    summary: Summary | None = None

    def read(self, only: Sequence[int] | None = None) -> DataFrame | None:
        """The committed rows, of all buckets or of some; None when there are none."""
        return self._parts("rows", only)

    def read_summary(self) -> DataFrame | None:
        """The aggregates of every bucket; the same group may come from several buckets."""
        return self._parts("summary")

    def merge(self, updates: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Replace the touched buckets by `combine(their rows or None, updates)`, which keeps every key.

        Merging a batch again does no harm as long as `combine` gives the same rows again.
        """
        path = f"{self.root}/versions/{uuid.uuid4().hex}"
        updates.withColumn(_BUCKET, self._bucket()).write.parquet(f"{path}/updates")
        staged = self.spark.read.parquet(f"{path}/updates")
        touched = [r[0] for r in staged.select(_BUCKET).distinct().collect()]
        if not touched:
            return
        merged = combine(self.read(touched), staged.drop(_BUCKET)).withColumn(_BUCKET, self._bucket())
        merged.repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(f"{path}/rows")
        if self.summary:
            rows = self.spark.read.parquet(f"{path}/rows")
            totals = rows.groupBy(_BUCKET, *self.summary.groups).agg(*self.summary.measures)
            totals.repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(f"{path}/summary")
        last, folders = self._last_commit()
        folders = {**folders, **{bucket: path for bucket in touched}}
        commit = self.spark.createDataFrame([(last + 1, folders)], "seq long, folders map<int, string>")
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _last_commit(self) -> tuple[int, dict[int, str]]:
        commits = read_if_present(self.spark, f"{self.root}/commits")
        last = commits.agg(F.max_by(F.struct("seq", "folders"), "seq")).first()[0] if commits else None
        return (last["seq"], last["folders"]) if last else (-1, {})

    def _parts(self, kind: str, only: Sequence[int] | None = None) -> DataFrame | None:
        folders = self._last_commit()[1]
        chosen = folders if only is None else set(only) & set(folders)
        paths = [f"{folders[b]}/{kind}/{_BUCKET}={b}" for b in sorted(chosen)]
        return self.spark.read.parquet(*paths) if paths else None


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def upsert_latest(table: KeyedTable, processed: DataFrame, uploads: DataFrame, columns: Sequence[str]) -> None:
    """Merge processed ticket rows; per ticket, the row of the upload that arrived last stays."""
    kept = [*columns, "event_time"]
    rows = processed.where(F.col("ticket_id").isNotNull()).join(upload_arrivals(uploads), "upload_id", "left")
    table.merge(
        rows.select(*kept), lambda stored, new: merge_latest(stored, new, "ticket_id", arrival_key(), kept)
    )


def insert_first(table: KeyedTable, rows: DataFrame, uploads: DataFrame) -> None:
    """Add the first row, in arrival order, of every ticket that the table does not hold yet."""

    def combine(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        unknown = new if stored is None else shuffled_join(new, stored.select("ticket_id"), "ticket_id", "left_anti")
        first = F.min_by(F.struct(*new.columns), arrival_key())
        added = unknown.groupBy("ticket_id").agg(first.alias("row")).select("row.*")
        return added if stored is None else stored.unionByName(added)

    known = rows.where(F.col("ticket_id").isNotNull())
    table.merge(known.join(upload_arrivals(uploads), "upload_id", "left"), combine)


def upsert_files(spark: SparkSession, state_dir: str, rows: DataFrame, uploads: DataFrame) -> None:
    """Merge the files in `rows` into the table of current ticket states under `state_dir`.

    Files already listed in the applied-files log are skipped, so re-running after a stop only
    applies what is new. The winner of each ticket depends only on the arrival order, so merging files
    one at a time or together gives the same table, and so does merging one again after a crash.
    """
    log = read_if_present(spark, f"{state_dir}/applied")
    pending = rows if log is None else rows.join(log, "upload_id", "left_anti")
    upsert_latest(KeyedTable(spark, state_dir, "ticket_id"), process_tickets(pending), uploads, STATE_COLUMNS)
    pending.select("upload_id").distinct().write.mode("append").parquet(f"{state_dir}/applied")


def current_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current state of every ticket merged into `state_dir`."""
    return KeyedTable(spark, state_dir, "ticket_id").read().select(*STATE_COLUMNS)
