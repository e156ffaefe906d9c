"""Publishing a dataset so readers see either the old or the complete new version.

A run writes a new version folder beside the old ones, checks the row count of what was written, and
only then points the published name at the new folder. The name is a view, and a view is replaced in
one step together with its columns: readers see the rows and the columns of one version, and the name
is never missing in between. A failed or short write leaves the previous version in place. Old
versions are left for the caller to retire.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ticketflow.sources.catalog import drop_entry
from ticketflow.sources.files import write_parquet


class PublishError(RuntimeError):
    """The new version was not published; readers still see the previous one."""


@dataclass(frozen=True)
class Published:
    table: str
    path: str
    rows: int


def switch_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Point `name` at the Parquet dataset in `path`, in one step, and return it.

    A name that is still an external table becomes a view on first use; its files stay.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        drop_entry(spark, name)
    source = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{source}`")
    return spark.table(name)


def publish(
    df: DataFrame,
    name: str,
    root: str,
    expected_rows: int | None = None,
    write: Callable[[DataFrame, str], None] = write_parquet,
) -> Published:
    """Write `df` as a new version under `root` and publish it as table `name`.

    `write(df, path)` may lay the files out in another way. The rows are counted from the footers of the written files, without reading the data again.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    try:
        write(df, path)
    except Exception as exc:
        raise PublishError(f"writing {path} failed; {name} is unchanged") from exc
    rows = spark.read.schema(df.schema).parquet(path).count()
    if expected_rows is not None and rows != expected_rows:
        raise PublishError(
            f"{path} holds {rows} rows, expected {expected_rows}; {name} is unchanged"
        )
    switch_table(spark, name, path)
    return Published(name, path, rows)
