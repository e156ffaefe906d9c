"""A Merkle manifest of a dataset: one hash that proves every row, and a short proof for each.

Rows are leaves in key order, one tree per group; every run of `FANOUT` nodes hashes to their parent,
and the roots of the groups form one more tree. Only every third level is stored. Between two stored
levels lie aligned subtrees of at most 512 nodes: a task hashes one upwards when the tree is built,
and hashes it again when proofs are asked for, emits the siblings of each node, and forgets the rest.
The siblings above a subtree are the same for all its nodes, so they travel once per subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.llm.common import written
from ticketflow.session import table

FANOUT = 8
#: Levels hashed in one step; only the last of them is stored.
STEP = 3
_SUBTREE = FANOUT**STEP
_SIBLINGS = "before array<string>, after array<string>"


def digest_of(parts: Iterable[Column]) -> Column:
    """SHA-256, in lower-case hexadecimal, of the parts written one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, ':' and text, a null as '-'."""
    texts = [c.cast("string") for c in columns]
    return digest_of(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)


def _hash(nodes: Iterable[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _subtree(nodes: list[str], size: int) -> list[list[str]]:
    """The levels of one subtree from `nodes` upwards; `size` is how many nodes their whole level has."""
    levels = [nodes]
    while len(levels) <= STEP and size > 1:
        below = levels[-1]
        levels.append([_hash(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def _place(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `pos`, the place of a node in its tree from 0, and `size`, the tree's number of nodes.

    Nodes are cut into ranges of (tree, order) and numbered within them, so a tree that holds most
    nodes is spread over many tasks.
    """
    ranges = nodes.repartitionByRange("tree", *order).withColumn("_range", F.spark_partition_id())
    cut = written(ranges, "manifest-ranges")
    counts = cut.groupBy("tree", "_range").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "tree", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"), F.sum("_n").over(whole).alias("size")
    )
    within = F.row_number().over(Window.partitionBy("tree", "_range").orderBy(*order))
    placed = cut.withColumn("_row", within).join(starts, ["tree", "_range"])
    return placed.withColumn("pos", F.col("_row") + F.col("_start") - 1).drop("_range", "_row", "_start")


def _with_subtree(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("subtree", F.floor(F.col("pos") / _SUBTREE))


def _stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of every tree, from the leaves to its root alone: (tree, pos, size, digest)."""

    def fold(part: pa.Table) -> pa.Table:
        part = part.sort_by("pos")
        size = part["size"][0].as_py()
        levels = _subtree(part["digest"].to_pylist(), size)
        for _ in levels[1:]:
            size = -(-size // FANOUT)
        return pa.table(
            {"tree": part["tree"][:1], "pos": part["subtree"][:1], "size": [size], "digest": levels[-1]}
        )

    stored = [leaves]
    while stored[-1].where("size > 1").limit(1).count():
        below = _with_subtree(stored[-1].select("tree", "pos", "size", "digest"))
        above = below.groupBy("tree", "subtree").applyInArrow(fold, "tree string, pos long, size long, digest string")
        stored.append(written(above, "manifest-level"))
    return stored


def _siblings(stored: list[DataFrame], above_root: DataFrame) -> DataFrame:
    """Add to every leaf its siblings at each level up to the root and, from there, those of `above_root`.

    `above_root` holds one row per tree: tree, before and after.
    """

    def extend(part: pa.Table, upper: pa.Table) -> pa.Table:
        part = part.sort_by("pos")
        before, after = [], []
        upper_before, upper_after = upper["before"][0].as_py(), upper["after"][0].as_py()
        levels = _subtree(part["digest"].to_pylist(), part["size"][0].as_py())[:-1] if len(part) else []
        sides = [
            [("".join(row[i - i % FANOUT : i]), "".join(row[i + 1 : i - i % FANOUT + FANOUT])) for i in range(len(row))]
            for row in levels
        ]
        for leaf in range(len(part)):
            steps = [side[leaf // FANOUT**height] for height, side in enumerate(sides)]
            before.append([b for b, _ in steps] + upper_before)
            after.append([a for _, a in steps] + upper_after)
        texts = pa.list_(pa.string())
        return part.append_column("before", pa.array(before, texts)).append_column("after", pa.array(after, texts))

    paths = above_root.withColumn("pos", F.lit(0).cast("long"))
    for level in reversed(stored):
        nodes = _with_subtree(level)
        parents = paths.select("tree", F.col("pos").alias("subtree"), "before", "after")
        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        keys = ["tree", "subtree"]
        paths = nodes.groupBy(*keys).cogroup(parents.groupBy(*keys)).applyInArrow(extend, f"{kinds}, {_SIBLINGS}")
    return paths.drop("subtree")


@dataclass(frozen=True)
class Manifest:
    """The stored levels of the trees, and one row per tree with its root and the siblings above it."""

    levels: list[DataFrame]
    trees: DataFrame


def build(rows: DataFrame, group: Column, order: Sequence[str]) -> Manifest:
    """Build the manifest of `rows`, which hold a `digest` each, with one tree per value of `group`.

    Leaves ascend by `order`, nulls first; leaves equal in it ascend by digest. Trees ascend by the
    text of their group in UTF-8 bytes, the null group first. Further columns stay with their leaf.
    """
    keyed = rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")))
    levels = _stored_levels(written(_place(keyed, [*order, "digest"]), "manifest-leaves"))
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    upper = _stored_levels(written(_place(subroots, ["group"]), "manifest-groups"))
    nothing = F.array().cast("array<string>")
    top = upper[-1].select("tree", F.col("digest").alias("root"), nothing.alias("before"), nothing.alias("after"))
    found = _siblings(upper, top.drop("root")).join(top.select("tree", "root"), "tree")
    trees = found.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "before", "after")
    return Manifest(levels, written(trees, "manifest-trees"))


def proofs(manifest: Manifest) -> DataFrame:
    """Every leaf with its columns, subroot, root, and the siblings that prove it.

    `before` and `after` hold, per level upwards, the digests left and right of the node on the way.
    """
    leaves = _siblings(manifest.levels, manifest.trees.select("tree", "before", "after"))
    return leaves.join(manifest.trees.select("tree", "subroot", "root"), "tree").drop("tree", "pos", "size")


def folded(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf leads to with the given siblings."""
    sides = F.arrays_zip(before.alias("before"), after.alias("after"))
    return F.aggregate(sides, leaf, lambda node, side: digest_of([side["before"], node, side["after"]]))


def tampered_documents(docs: DataFrame) -> Column:
    """The text of a document after a change that a manifest must notice.

    Every third document, by the checksum of its id, has its capital letters A to Z lower-cased.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    chosen = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    return F.when(chosen, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document against the manifest of its table, after some texts were tampered with.

    `verified` is false where the text is no longer the one in the manifest. Nulls are values of their
    own; repeated rows are leaves of their own.
    """
    docs = table(spark, tables_dir, "documents")
    about = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        "doc_id",
        "lang",
        row_digest([*about, F.col("text")]).alias("digest"),
        row_digest([*about, tampered_documents(docs)]).alias("found"),
    )
    manifest = build(written(leaves, "document-digests"), F.col("lang"), ["doc_id"])
    siblings = F.flatten(F.transform(F.arrays_zip("before", "after"), lambda s: F.array(s["before"], s["after"])))
    return proofs(manifest).select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded(F.col("found"), F.col("before"), F.col("after")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
