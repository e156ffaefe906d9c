"""Removal of repeated line runs with a distributed suffix array.

The corpus is a sequence of line ids. Prefix doubling sorts all suffixes by their first 1, 2, 4, ...
lines: the rank of a suffix at depth 2d comes from its own rank and that of the suffix d lines on,
both at depth d, by a range-partitioned sort of the distinct pairs. Suffixes whose prefix occurs
once leave the array, so the later rounds only hold what repeats.

Suffixes that share their first m lines form one longest-common-prefix interval of the array. Two
ranks at depth d (d <= m < 2d) name it: those of the suffixes at the run's first line and m - d
lines on. For every line the shortest runs that start or end there and hold `min_words` words are
looked up this way; together such runs cover every maximal repeated run of at least that many
words. The first copy in document order stays, the later ones are deleted. As a line holds at least
one word, `min_words` bounds the depth, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.llm.common import WORD, free_name, let, written
from ticketflow.session import table

_DOC = ["k1", "k2"]


def _doc_key(doc_id: str, text: str) -> list[Column]:
    """96 bits that name a document by id and text."""
    return [F.xxhash64(text, doc_id).alias("k1"), F.hash(text, doc_id).alias("k2")]


def _lines_with_words(text: Column) -> Column:
    """(index in the text, words, hash of the line) of the lines that hold a word."""
    every = F.transform(
        F.split(text, "\n", -1),
        lambda line, i: F.struct(
            i.alias("i"), F.regexp_count(line, F.lit(WORD)).alias("w"), F.xxhash64(line).alias("h"), F.hash(line).alias("g")
        ),
    )
    return F.filter(every, lambda x: x["w"] > 0)


def _ranks(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The ranks of the key tuples that occur more than once, in their sort order."""
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    return written(repeated.orderBy(*keys).select(*keys, F.monotonically_increasing_id().alias("rank")), name)


def _runs(lines: DataFrame, min_words: int) -> DataFrame:
    """(document, start, m): the shortest runs of m lines with `min_words` words from or to a line."""
    reach = min_words - 1
    total = Window.partitionBy(*_DOC).orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = Window.partitionBy(*_DOC).orderBy("before").rangeBetween(Window.currentRow, reach)
    back = Window.partitionBy(*_DOC).orderBy("upto").rangeBetween(-reach, Window.currentRow)
    counted = lines.withColumn("upto", F.sum(F.col("w").cast("long")).over(total))
    counted = counted.withColumn("before", F.col("upto") - F.col("w"))
    sized = counted.select(
        *_DOC,
        "id",
        F.array(
            F.struct(F.col("pos").alias("start"), F.count("w").over(ahead).cast("int").alias("m"), F.sum("w").over(ahead).alias("n")),
            F.struct(
                (F.col("pos") - F.count("w").over(back) + 1).cast("int").alias("start"),
                F.count("w").over(back).cast("int").alias("m"),
                F.sum("w").over(back).alias("n"),
            ),
        ).alias("runs"),
    )
    kept = F.array_distinct(F.filter("runs", lambda r: r["n"] >= min_words))
    return sized.select(*_DOC, "id", F.explode(kept).alias("r")).select(*_DOC, "id", "r.start", "r.m")


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """(k1, k2, removed): per document, the places of the lines to delete among its lines with words."""
    exploded = docs.select(
        *_doc_key(doc_id, text), F.col(doc_id).alias("id"), F.posexplode(_lines_with_words(F.col(text))).alias("pos", "x")
    )
    # Rows repeated as a whole count as one document.
    lines = written(
        exploded.groupBy(*_DOC, "pos").agg(
            F.min("id").alias("id"), F.min("x.w").alias("w"), F.min("x.h").alias("h"), F.min("x.g").alias("g")
        ),
        "lines",
    )
    runs = written(_runs(lines, min_words), "runs")
    deepest = runs.agg(F.max("m")).first()[0] or 0
    suffixes = lines.join(_ranks(lines, ["h", "g"], "ranks"), ["h", "g"]).select(*_DOC, "pos", "rank")
    found, depth = [], 1
    while depth <= deepest:
        suffixes = written(suffixes, "suffixes")
        first = suffixes.select(*_DOC, F.col("pos").alias("start"), F.col("rank").alias("a"))
        named = runs.where((F.col("m") >= depth) & (F.col("m") < 2 * depth)).join(first, [*_DOC, "start"])
        if depth == 1:
            named = named.withColumn("b", F.col("a"))
        else:
            last = suffixes.select(*_DOC, (F.col("pos") + depth).alias("stop"), F.col("rank").alias("b"))
            named = named.withColumn("stop", F.col("start") + F.col("m")).join(last, [*_DOC, "stop"])
        place = F.struct("id", *_DOC, "start")
        interval = named.groupBy("m", "a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        # With a key that the grouping lacks, the join has shuffles of its own, which can be split
        # where one run has very many copies.
        split = F.xxhash64("m", "a", "b").alias("split")
        copies = named.select("*", split).join(interval.where("first != last").select("*", split), ["m", "a", "b", "split"])
        found.append(copies.where(place > F.col("first")).select(*_DOC, "start", "m"))
        if 2 * depth <= deepest:
            ahead = suffixes.select(*_DOC, (F.col("pos") - depth).alias("pos"), F.col("rank").alias("next"))
            pairs = suffixes.join(ahead, [*_DOC, "pos"])
            pairs = pairs.withColumnRenamed("rank", "own")
            suffixes = pairs.join(_ranks(pairs, ["own", "next"], "ranks"), ["own", "next"]).select(*_DOC, "pos", "rank")
        depth *= 2
    if not found:
        return runs.select(*_DOC, F.array("start").alias("removed")).limit(0)
    later = found[0]
    for more in found[1:]:
        later = later.unionByName(more)
    covered = later.select(*_DOC, F.explode(F.sequence("start", F.col("start") + F.col("m") - 1)).alias("pos"))
    return covered.groupBy(*_DOC).agg(F.collect_set("pos").alias("removed"))


def remove_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50
) -> DataFrame:
    """`docs` with every later copy of a repeated line run of at least `min_words` words deleted.

    Adds n_removed_lines (replacing a column of that name). Blank lines neither make nor break a run
    and stay. The first copy by (id, text, line) stays, also within one text; ids that are null come
    first. Rows that repeat as a whole are treated as one document and keep the same lines. A null
    text stays null, and a document all of whose lines are copies keeps its row.
    """
    k1, k2, gone = free_name(docs, "_k1"), free_name(docs, "_k2"), free_name(docs, "_gone")
    removed = repeated_lines(docs, doc_id, text, min_words).toDF(k1, k2, gone)
    keys = _doc_key(doc_id, text)
    joined = docs.withColumn(k1, keys[0]).withColumn(k2, keys[1]).join(removed, [k1, k2], "left")
    all_lines = F.split(F.col(text), "\n", -1)

    def kept(lines: Column) -> Column:
        places = F.filter(
            F.transform(lines, lambda line, i: F.when(F.btrim(line, F.lit(" \t\n\v\f\r")) != "", i)), lambda i: i.isNotNull()
        )
        drop = F.transform(F.col(gone), lambda p: F.get(places, p))
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop)
        return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")

    new_text = F.when(F.col(gone).isNull(), F.col(text)).otherwise(let(all_lines, kept))
    count = F.coalesce(F.size(gone), F.lit(0)).cast("long")
    return joined.withColumns({text: new_text, "n_removed_lines": count}).drop(k1, k2, gone)


def keep_first_lines(docs: DataFrame) -> DataFrame:
    """`docs` without repeated line runs, in its own columns; documents left without a word go."""
    marked = free_name(docs, "n_removed_lines")
    cut = remove_repeated_lines(docs.withColumnRenamed("n_removed_lines", marked))
    cut = cut.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast("long"))
    cut = cut.drop("n_removed_lines").withColumnRenamed(marked, "n_removed_lines")
    return cut.select(*docs.columns)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the later copies of repeated line runs deleted from its text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_removed_lines", "text")
