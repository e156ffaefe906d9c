"""Exact search for the vectors with the largest inner products, over KD-trees in shards.

Rows are dealt to shards of bounded size. Each shard is a KD-tree: nodes split at the median of their
widest dimension, and each keeps the tight box around its vectors. From a box follows the largest
score that any vector in it can reach, so a search takes nodes best first and passes over those that
cannot reach the k-th score a query already has.

A query first searches its own shard. The k-th score found there goes with it to all other shards,
where it cuts the search from the start. Every (shard, block of queries) is a task of its own.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.llm.common import written
from ticketflow.llm.vectors import matrix, on_grid
from ticketflow.session import table

_LEAF_ROWS = 512
_FOUND = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class _Node:
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: tuple[_Node, ...] = ()


def _tree(x: np.ndarray, rows: np.ndarray) -> _Node:
    """A KD-tree over the given rows of `x`; vectors that are all equal stay in one leaf."""
    part = x[rows]
    low, high = part.min(axis=0), part.max(axis=0)
    widest = int(np.argmax(high - low))
    if len(rows) <= _LEAF_ROWS or low[widest] == high[widest]:
        return _Node(rows, low, high)
    halves = np.split(rows[np.argpartition(part[:, widest], len(rows) // 2)], [len(rows) // 2])
    return _Node(rows, low, high, tuple(_tree(x, half) for half in halves))


class _Best:
    """The k best (score, id) of each query so far; equal scores prefer the smaller id."""

    def __init__(self, floors: np.ndarray, k: int):
        self.k, self.floors = k, floors
        self.query, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = (
            np.concatenate(pair) for pair in ((self.query, query), (self.ids, ids), (self.scores, scores))
        )
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.k]
        self.query, self.ids, self.scores = query[rank < self.k], ids[kept], scores[kept]
        full = query[rank == self.k - 1]
        self.floors[full] = np.maximum(self.floors[full], scores[order[rank == self.k - 1]])


def _search(x: np.ndarray, ids: np.ndarray, q: np.ndarray, q_ids: np.ndarray, floors: np.ndarray, k: int) -> _Best:
    """The k best rows of one shard for each query, of those that score at least its floor."""
    reach = np.abs(x).max(initial=0) * np.abs(q).sum(axis=1).max(initial=0)
    if reach < 1 << 53:
        # Sums of whole numbers below the mantissa's range are exact in floating point, and fast.
        kind = np.float32 if reach < 1 << 24 else np.float64
        x, q = x.astype(kind), q.astype(kind)
    best = _Best(floors, k)
    up, down = np.maximum(q, 0), np.minimum(q, 0)
    root = _tree(x, np.argsort(ids, kind="stable"))
    everyone = np.arange(len(q))
    queue = [(0, 0, root, everyone, up @ root.high + down @ root.low)] if len(q) else []
    count = 0
    while queue:
        _, _, node, who, bounds = heapq.heappop(queue)
        who = who[bounds >= best.floors[who]]
        if not len(who):
            continue
        for child in node.children:
            bounds = up[who] @ child.high + down[who] @ child.low
            count += 1
            heapq.heappush(queue, (-bounds.max(), count, child, who, bounds))
        if not node.children:
            _score_leaf(x, ids, node.rows, q, q_ids, who, best)
    return best


def _score_leaf(x, ids, rows, q, q_ids, who, best: _Best) -> None:
    """Score the vectors of one leaf, which may be many equal ones, for the queries `who`."""
    for at in range(0, len(rows), _LEAF_ROWS):
        part = rows[at : at + _LEAF_ROWS]
        scores = q[who] @ x[part].T
        own = q_ids[who][:, None] == ids[part]
        floors = best.floors[who]
        if len(part) > best.k + 1:
            # One row may be the query's own, so the next score is a floor as well.
            floors = np.maximum(floors, np.partition(scores, -best.k - 1, axis=1)[:, -best.k - 1])
        query, row = np.nonzero((scores >= floors[:, None]) & ~own)
        best.add(who[query], ids[part[row]], scores[query, row].astype(np.int64))


def _result(best: _Best, q_ids: np.ndarray) -> pa.Table:
    return pa.table({"query_id": q_ids[best.query], "vec_id": best.ids, "score": best.scores})


def top_k(vectors: DataFrame, row_id: str, k: int = 20, every: int = 20, shard_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the `k` rows with the largest inner products.

    `vectors` holds ids and whole-number vectors `x` of one length. Queries are the rows whose id is
    divisible by `every`; a query's own id is no answer to it. Equal scores rank by id, and all rows
    come back where there are fewer than `k`. Rows without an id are left out. Of rows that share an id,
    only the one with the smallest vector takes part.
    """
    usable = vectors.where(F.col(row_id).isNotNull())
    rows = written(usable.groupBy(F.col(row_id).alias("id")).agg(F.min("x").alias("x")), "search-vectors")
    is_query = F.col("id") % every == 0
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    shards, blocks = -(-n // shard_rows) or 1, -(-asked // shard_rows) or 1
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    lowest = np.iinfo(np.int64).min

    def at_home(part: pa.Table) -> pa.Table:
        x, ids = matrix(part["x"]), part["id"].to_numpy()
        chosen = ids % every == 0
        return _result(_search(x, ids, x[chosen], ids[chosen], np.full(chosen.sum(), lowest), k), ids[chosen])

    def elsewhere(part: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(part) or not len(queries):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        q_ids, floors = queries["query_id"].to_numpy(), queries["floor"].to_numpy().copy()
        return _result(_search(matrix(part["x"]), part["id"].to_numpy(), matrix(queries["q"]), q_ids, floors, k), q_ids)

    first = written(rows.groupBy("shard").applyInArrow(at_home, _FOUND), "search-own-shard")
    kth = first.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(lowest).alias("floor")
    )
    asking = rows.where(is_query).join(kth, "id", "left").fillna(lowest, ["floor"])
    block = F.pmod(F.xxhash64(F.lit("block"), F.col("id")), F.lit(blocks)).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("shard"))
    sent = asking.select(
        F.col("id").alias("query_id"), F.col("x").alias("q"), "floor", block.alias("to_block"), F.explode(others).alias("to_shard")
    )
    copies = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = copies.groupBy("shard", "block").cogroup(sent.groupBy("to_shard", "to_block"))
    rest = pairs.applyInArrow(elsewhere, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = first.unionByName(rest).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one, on a grid of 1/64."""
    embeddings = table(spark, tables_dir, "embeddings")
    return top_k(on_grid(embeddings, "vec_id", "embedding", 64), "vec_id")
