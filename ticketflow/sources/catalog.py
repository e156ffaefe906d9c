"""Catalog tables over file datasets, so SQL can name them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = "parquet",
    partitioned: bool = False,
    **options,
) -> DataFrame:
    """Register (or re-register) an external table over `path` and return it.

    Re-registering drops only the catalog entry: an external table's files stay where they are,
    and a managed table of the same name, whose files a drop would delete, is refused. A
    partitioned table lists its partition folders only after `recoverPartitions`.
    """
    drop_entry(spark, name)
    spark.catalog.createTable(name, path=path, source=fmt, **options)
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def drop_entry(spark: SparkSession, name: str) -> None:
    """Remove a table's catalog entry, never its data: managed tables are refused."""
    if not spark.catalog.tableExists(name):
        return
    kind = (spark.catalog.getTable(name).tableType or "").upper()
    if kind == "MANAGED":
        raise ValueError(f"{name} is a managed table; dropping it would delete its data")
    spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} IF EXISTS {name}")


def refresh_table(spark: SparkSession, name: str) -> DataFrame:
    """Make files, partitions and columns that were added after registration show."""
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    if about.get("Provider", "").lower() == "parquet" and about.get("Location"):
        stored = spark.read.option("mergeSchema", "true").parquet(about["Location"]).schema
        known = {c.lower() for c in spark.table(name).columns}
        new = [f"`{f.name}` {f.dataType.simpleString()}" for f in stored if f.name.lower() not in known]
        if new:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new)})")
    return spark.table(name)


def table_columns(spark: SparkSession, name: str) -> list[tuple[int, str, str]]:
    """(ordinal, column name, SQL type name) of a registered table."""
    fields = spark.table(name).schema.fields
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]


def query(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run SQL over registered tables with named parameters (`:name` markers)."""
    return spark.sql(sql, args=params or None)
