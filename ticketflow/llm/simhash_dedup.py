"""Near-duplicate groups by SimHash with one-wildcard segment variants.

A fingerprint has one bit per position: the majority among the hashes of the text's word shingles.
Two fingerprints that differ in at most d bits are cut into d // 2 + 1 segments, fewer than exact
segment matching needs; one of them then differs in at most one bit. Every distinct fingerprint is
indexed under each segment as it is and under each variant of the segment with one bit wildcarded.
A wildcard entry joins the fingerprints with 0 in that bit to those with 1, so a pair meets once
per segment. The joined pairs are verified over all bits, and linked fingerprints form components.

Texts with equal fingerprints are one entry of the index, so thousands of copies make no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.common import free_name, written
from ticketflow.operators.joins import shuffled_join
from ticketflow.operators.similarity import connected_components
from ticketflow.session import table

SEED = 42
_CHUNK = 1 << 15


def _fingerprint(text: str | None, size: int) -> int:
    """SimHash of the `size`-word shingles of a text; A-Z count as lower case; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(size, len(words))
    digest = xxhash.xxh64_intdigest
    first, last = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(first), _CHUNK):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(first[at : at + _CHUNK], last[at : at + _CHUNK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint16)
    majority = np.packbits(2 * ones > len(first), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", size: int = 3, out: str = "fingerprint") -> DataFrame:
    """Add the 64-bit fingerprint of each text as a (signed) long."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_fingerprint(t, size) for t in texts], dtype="int64")

    return docs.withColumn(out, simhash(F.col(text)))


def _variants(value: Column, max_distance: int) -> tuple[Column, Column]:
    """Index keys of a fingerprint for the two sides of the join."""
    parts = max_distance // 2 + 1
    edges = [64 * i // parts for i in range(parts + 1)]
    exact, zeros, ones = [], [], []
    for part, (low, high) in enumerate(zip(edges, edges[1:])):
        mask = (1 << (high - low)) - 1
        segment = F.shiftrightunsigned(value, low).bitwiseAND(F.lit(mask if mask < 1 << 63 else -1))
        place = part << 7

        def entry(kind: int, key: Column) -> Column:
            return F.struct(F.lit(kind).alias("kind"), key.alias("key"))

        exact.append(entry(place, segment))
        for bit in range(high - low):
            one = 1 << bit if bit < 63 else -(1 << 63)
            is_set = segment.bitwiseAND(F.lit(one)) != 0
            zeros.append(F.when(~is_set, entry(place + bit + 1, segment)))
            ones.append(F.when(is_set, entry(place + bit + 1, segment.bitwiseXOR(F.lit(one)))))
    return F.array_compact(F.array(*exact, *zeros)), F.array_compact(F.array(*exact, *ones))


def linked_fingerprints(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs (src, dst) of the distinct fingerprints that differ in at most `max_distance` bits."""
    zeros, ones = _variants(F.col("fingerprint"), max_distance)
    left = distinct.select(F.col("fingerprint").alias("src"), F.explode(zeros).alias("v")).select("src", "v.*")
    right = distinct.select(F.col("fingerprint").alias("dst"), F.explode(ones).alias("v")).select("dst", "v.*")
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance
    once = (F.col("kind") % 128 != 0) | (F.col("src") < F.col("dst"))
    return shuffled_join(left, right, ["kind", "key"]).where(once & near).select("src", "dst")


def _components(prints: DataFrame, order: Column, max_distance: int) -> DataFrame:
    """(fingerprint, component, _first) per distinct fingerprint, with the least `order` of its rows."""
    distinct = written(prints.groupBy("fingerprint").agg(F.min(order).alias("_first")), "distinct-fingerprints")
    groups = connected_components(prints.sparkSession, linked_fingerprints(distinct, max_distance))
    return distinct.join(groups.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 3, max_distance: int = 2
) -> DataFrame:
    """(id, fingerprint, component_id) per row: the smallest id reachable over linked fingerprints.

    Texts without a word, null ones too, have fingerprint 0 and link like any other. Repeated rows
    come out repeated. Null ids are never a component id unless a component has no other.
    """
    prints = written(fingerprints(docs.select(F.col(doc_id), F.col(text)), text, size).drop(text), "fingerprints")
    labelled = _components(prints, F.col(doc_id), max_distance)
    least = labelled.groupBy("component").agg(F.min("_first").alias("component_id"))
    members = labelled.join(least, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(doc_id, "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, size: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, once.

    Rows without an id come last. Among rows that share an id, or have none, a hash of the text decides.
    """
    id_, digest = free_name(docs, "_id"), free_name(docs, "_digest")
    texts = fingerprints(docs.select("doc_id", "text"), size=size)
    prints = written(texts.select("doc_id", F.xxhash64("text").alias("digest"), "fingerprint"), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "digest")
    firsts = _components(prints, order, max_distance).groupBy("component").agg(F.min("_first").alias("_first"))
    chosen = firsts.select(F.col("_first.doc_id").alias(id_), F.col("_first.digest").alias(digest))
    same = docs["doc_id"].eqNullSafe(F.col(id_)) & (F.xxhash64(docs["text"]) == F.col(digest))
    return docs.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint (hexadecimal) and near-duplicate group of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
