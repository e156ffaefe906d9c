"""Near-duplicate texts within a key and time horizon, and groups of chained duplicates.

Candidate pairs come from prefix filtering, which is exact for a Jaccard threshold t: order each
term set by a global order (rarest term first), and keep its first |A| - ceil(t*|A|) + 1 terms as
its prefix; two sets with Jaccard >= t always share a prefix term. Pairs are generated only inside
(key, prefix term, time bucket) groups, where a bucket is one horizon wide and compared with the
next one, and never across a whole key. Rare terms make these groups small, so a customer with
many tickets does not produce all of its pairs. Every candidate is then checked with its exact
Jaccard similarity, and with the exact time gap.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.operators.joins import shuffled_join, split_join
from ticketflow.session import run_dir

_MICROS_PER_HOUR = 3_600_000_000


def term_sets(docs: DataFrame, terms: str) -> DataFrame:
    """Replace the term array by its distinct terms and their count; empty sets are dropped."""
    out = docs.withColumn(terms, F.array_distinct(F.col(terms)))
    return out.withColumn("_n", F.size(terms)).where(F.col("_n") > 0)


def prefix_terms(docs: DataFrame, doc_id: str, terms: str, threshold: float) -> DataFrame:
    """(doc, term) for the prefix terms of each document under the rarest-first order."""
    exploded = docs.select(doc_id, "_n", F.explode(terms).alias("_term"))
    freq = exploded.groupBy("_term").agg(F.count(F.lit(1)).alias("_df"))
    ranked = split_join(exploded, freq, ["_term"])
    w = Window.partitionBy(doc_id).orderBy("_df", "_term")
    keep = F.col("_n") - F.ceil(F.col("_n") * F.lit(threshold)) + 1
    return (
        ranked.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= keep)
        .select(doc_id, "_term")
    )


def near_duplicate_pairs(
    docs: DataFrame,
    doc_id: str,
    key: str,
    ts: str,
    terms: str,
    threshold: float = 0.8,
    horizon_hours: int = 168,
) -> DataFrame:
    """Pairs (a < b) of documents with the same key, at most `horizon_hours` apart in `ts`, and
    Jaccard similarity of their term sets at least `threshold`.

    Returns doc_a, doc_b, key and the exact similarity.
    """
    width = horizon_hours * _MICROS_PER_HOUR
    # The term sets feed four branches below; a reliable checkpoint computes them once.
    base = term_sets(docs.where(F.col(ts).isNotNull()), terms).select(
        doc_id, key, ts, terms, "_n",
        F.floor(F.unix_micros(F.col(ts)) / F.lit(width)).cast("long").alias("_bucket"),
    ).checkpoint()
    about = base.select(doc_id, key, "_bucket", "_n", F.unix_micros(F.col(ts)).alias("_t"))
    prefixes = shuffled_join(prefix_terms(base, doc_id, terms, threshold), about, doc_id)
    left = prefixes.select(
        F.col(doc_id).alias("_a"), F.col(key).alias("_k"), "_term", F.col("_bucket").alias("_b"), "_n", "_t"
    )
    # Each right-hand entry also probes the next bucket, so pairs in neighbouring buckets meet.
    right = prefixes.select(
        F.col(doc_id).alias("_c"),
        F.col(key).alias("_k"),
        "_term",
        F.posexplode(F.array(F.col("_bucket"), F.col("_bucket") + 1)).alias("_next", "_b"),
        F.col("_n").alias("_m"),
        F.col("_t").alias("_u"),
    )
    # Pairs of one bucket count from one side; sets too unlike in size cannot reach the threshold.
    once = (F.col("_a") < F.col("_c")) | ((F.col("_next") == 1) & (F.col("_a") != F.col("_c")))
    alike = F.least("_n", "_m") >= F.greatest("_n", "_m") * F.lit(threshold) - F.lit(1e-9)
    close = F.abs(F.col("_t") - F.col("_u")) <= F.lit(width)
    cands = (
        shuffled_join(left, right, ["_k", "_term", "_b"])
        .where(once & alike & close)
        .select(
            F.least("_a", "_c").alias("doc_a"), F.greatest("_a", "_c").alias("doc_b"), F.col("_k").alias(key)
        )
        .distinct()
    )
    side_a = base.select(
        F.col(doc_id).alias("doc_a"), F.col(terms).alias("_sa"), F.col("_n").alias("_na")
    )
    side_b = base.select(
        F.col(doc_id).alias("doc_b"), F.col(terms).alias("_sb"), F.col("_n").alias("_nb")
    )
    scored = shuffled_join(shuffled_join(cands, side_a, "doc_a"), side_b, "doc_b")
    common = F.size(F.array_intersect("_sa", "_sb"))
    jaccard = common / (F.col("_na") + F.col("_nb") - common)
    return (
        scored.withColumn("jaccard", jaccard.cast("double"))
        .where(F.col("jaccard") >= F.lit(threshold))
        .select("doc_a", "doc_b", key, "jaccard")
    )


def connected_components(
    spark: SparkSession,
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """Label each vertex of an undirected graph with the smallest vertex of its component.

    Every round each vertex takes the smallest label among itself and its neighbours, then jumps
    to its label's own label. Labels always name a vertex of the same component, so they only
    fall toward the component's minimum, and the jump halves long chains, so a path of n vertices
    settles in about log n rounds rather than n. Each round's labels are written as a table in the
    shared folder and read back: lineage stays short, a lost executor does not replay earlier
    rounds, and size estimates come from the files rather than compounding across rounds.
    Returns (vertex, component).
    """
    work = run_dir(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    both = written(
        edges.select(F.col(src).alias("v"), F.col(dst).alias("u"))
        .unionByName(edges.select(F.col(dst).alias("v"), F.col(src).alias("u")))
        .distinct(),
        "edges",
    )
    labels = written(both.select("v").distinct().withColumn("label", F.col("v")), "labels-0")
    for n in count(1):
        offers = shuffled_join(both, labels.withColumnRenamed("v", "u").withColumnRenamed("label", "offer"), "u")
        best = offers.groupBy("v").agg(F.min("offer").alias("offer"))
        spread = shuffled_join(labels, best, "v", "left").select(
            "v", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("_old")
        )
        parents = labels.select(F.col("v").alias("label"), F.col("label").alias("_grand"))
        jumped = written(
            shuffled_join(spread, parents, "label", "left").select(
                "v", F.least("label", F.coalesce("_grand", "label")).alias("label"), "_old"
            ),
            f"labels-{n}",
        )
        changed = jumped.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped.drop("_old")
        if not changed:
            break
    return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))
