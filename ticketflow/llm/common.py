"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.session import run_dir

#: ASCII white space, the word separator of the cleaning and near-duplicate operators.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]++"


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, also when `body` reads it inside a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores appended until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
