"""Mixing sources to target weights by temperature.

A source with share q of all tokens gets the weight q^a / sum(q^a). The exponent a (1 keeps the
shares, 0 makes all sources equal) is bisected until the weights reach a target entropy, or until
the most repeated source is seen `max_epochs` times for each time the least repeated one is.

The weights then become documents. The documents of a source are dealt into blocks; every epoch is
a new permutation of its blocks, and the source's token budget is filled block by block. `place`,
the share of its budget that a source has spent before a block, orders the mixture: sorting by it
interleaves all sources at their weights from start to end. Unless a budget is given, it is the
smallest with which no document is left out, so weights change by repeating, not by dropping.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.llm.common import free_name, words_of, written
from ticketflow.session import table

_GRID = 32


def _block(docs: DataFrame, blocks: int, seed: int) -> Column:
    """The block of a row, by the hash of its id and text."""
    keys = [F.col(c) for c in ("doc_id", "text") if c in docs.columns]
    return F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(blocks)).cast("int")


def _curve(totals: DataFrame, exponents: list[float]) -> list[tuple[float, float, float]]:
    """(sum of q^a, entropy of the weights, most epochs per least epochs) for each exponent."""
    parts = []
    for i, a in enumerate(exponents):
        power = F.exp(F.col("log_share") * a)
        parts += [F.sum(power).alias(f"z{i}"), F.sum(power * F.col("log_share")).alias(f"l{i}")]
    row = totals.agg(*parts, F.min("log_share").alias("low"), F.max("log_share").alias("high")).first()
    curve = []
    for i, a in enumerate(exponents):
        z = row[f"z{i}"]
        curve.append((z, math.log(z) - a * row[f"l{i}"] / z, math.exp((1 - a) * (row["high"] - row["low"]))))
    return curve


def find_exponent(totals: DataFrame, max_epochs: float | None, target_entropy: float | None) -> float:
    """The largest exponent in 0..1 that reaches the entropy, or the smallest within the epoch limit.

    `totals` has log_share, the log of each source's token share. Each pass evaluates a grid of
    exponents in one aggregation and narrows the interval to one step of it.
    """
    if (max_epochs is None) == (target_entropy is None):
        raise ValueError("give either max_epochs or target_entropy")

    def flat_enough(entropy: float, epochs: float) -> bool:
        """True on the side of small exponents."""
        return entropy >= target_entropy if target_entropy is not None else epochs > max_epochs

    low, high = 0.0, 1.0
    for _ in range(4):
        grid = [low + (high - low) * i / _GRID for i in range(_GRID + 1)]
        flat = [flat_enough(h, e) for _, h, e in _curve(totals, grid)]
        if not flat[0]:
            return low
        last = max(i for i, f in enumerate(flat) if f)
        if last == _GRID:
            return high
        low, high = grid[last], grid[last + 1]
    return low if target_entropy is not None else high


def mixing_plan(
    docs: DataFrame,
    source: str = "source",
    max_epochs: float | None = 2.0,
    target_entropy: float | None = None,
    budget: float | None = None,
    blocks: int = 256,
    seed: int = 0,
) -> DataFrame:
    """(source, block, epoch, place, weight): which blocks of each source enter the mixture, and where.

    Tokens are counted as words, at least one a document, over all documents. A null source is a
    source of its own. A source's tokens meet its budget to within half a block.
    """
    sized = docs.select(
        F.col(source).alias("source"),
        _block(docs, blocks, seed).alias("block"),
        F.greatest(F.size(words_of(F.coalesce("text", F.lit("")))), F.lit(1)).cast("long").alias("tokens"),
    )
    by_block = written(sized.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "mixing-blocks")
    sources = by_block.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    total = by_block.agg(F.sum("tokens")).first()[0] or 0
    totals = sources.withColumn("log_share", F.log(F.col("source_tokens") / F.lit(max(total, 1))))
    if total == 0:
        exponent, z, all_tokens = 1.0, 1.0, 0.0
    else:
        exponent = find_exponent(totals, max_epochs, target_entropy)
        z = _curve(totals, [exponent])[0][0]
        highest = totals.agg(F.max("log_share")).first()[0]
        all_tokens = budget if budget is not None else total * z * math.exp((1 - exponent) * highest)
    weight = F.exp(F.col("log_share") * exponent) / F.lit(z)
    quotas = totals.select(
        F.col("source").alias("_source"), "source_tokens", weight.alias("weight"), (weight * all_tokens).alias("quota")
    )
    joined = by_block.join(quotas, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    last = F.floor(F.col("quota") / F.col("source_tokens") + F.lit(1e-9)).cast("int")
    epochs = joined.withColumn("epoch", F.explode(F.sequence(F.lit(0), last)))
    order = Window.partitionBy("source", "epoch").orderBy(F.xxhash64("block", "epoch", F.lit(seed)), "block")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spent = epochs.withColumn("before", F.col("epoch") * F.col("source_tokens") + before)
    return spent.where(F.col("before") + F.col("tokens") / 2 <= F.col("quota") + 1e-6 * F.col("source_tokens")).select(
        "source", "block", "epoch", (F.col("before") / F.col("quota")).alias("place"), "weight"
    )


def mix_sources(docs: DataFrame, source: str = "source", blocks: int = 256, seed: int = 0, **target) -> DataFrame:
    """One row of `docs` for each time the mixture holds it, with epoch, place and weight.

    `target` is passed on to `mixing_plan`. Existing columns of the new names are replaced. Repeated
    rows count as documents of their own and move together. An empty table gives an empty mixture.
    """
    names = {n: free_name(docs, f"_{n}") for n in ("source", "block", "epoch", "place", "weight")}
    # Written first, the plan has a known size: a small one is sent to the texts, which then stay where they are.
    plan = written(mixing_plan(docs, source, blocks=blocks, seed=seed, **target), "mixing-plan").toDF(*names.values())
    key = free_name(docs, "_row_block")
    dealt = docs.withColumn(key, _block(docs, blocks, seed))
    on = dealt[source].eqNullSafe(plan[names["source"]]) & (dealt[key] == plan[names["block"]])
    mixed = dealt.join(plan, on).drop(key, names["source"], names["block"])
    new = {n: F.col(names[n]) for n in ("epoch", "place", "weight")}
    return mixed.withColumns(new).drop(*(names[n] for n in new))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixture in the columns of `docs`; a document stands in it once for each epoch."""
    renamed = docs.toDF(*(f"c_{c}" if c not in ("doc_id", "text", "source") else c for c in docs.columns))
    mixed = mix_sources(renamed).select(*renamed.columns)
    return mixed.toDF(*docs.columns)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mixture: every document with its epochs, and its place in the mixed stream."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "epoch", "place", "weight")
