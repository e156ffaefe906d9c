"""SimHash document fingerprints and a radius search over them with permuted block tables.

The terms of a text are its pairs of neighbouring words, weighted by how often they occur. Every
term's hash votes on each of 64 bits, for or against by its own bit; the sign of the sum is the
fingerprint's bit. Votes are sums of packed counters, so the aggregation stays in generated code
and each document leaves its scan task as one row.

Search: fingerprints within radius r, cut into b blocks, agree on b - r blocks at least. There is a
table for every choice of that many blocks, keyed by them; pairs that share a key are verified. Equal
fingerprints are one entry, so copies make no pairs.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.llm.common import words_of, written
from ticketflow.session import table

_PAIR_OF_BITS = 0x0000000100000001


def _terms(text: Column) -> Column:
    words = words_of(text)
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b"))


def fingerprint_texts(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """(keys, fingerprint as a signed long) for texts named by `keys`; 0 for texts without a word.

    Each counter pair holds the votes for bits j and j + 32 in the halves of one long.
    """
    term = F.explode_outer(_terms(F.coalesce(F.col(text), F.lit("")))).alias("_term")
    hashed = texts.select(*keys, term).select(
        *keys, F.when(F.col("_term").isNotNull(), F.xxhash64("_term")).alias("_h")
    )
    votes = [
        F.sum(F.shiftrightunsigned("_h", j).bitwiseAND(F.lit(_PAIR_OF_BITS))).alias(f"_v{j}") for j in range(32)
    ]
    counted = hashed.groupBy(*keys).agg(F.count("_h").alias("_n"), *votes)
    bits = F.lit(0).cast("long")
    for j in range(32):
        low = F.col(f"_v{j}").bitwiseAND(F.lit(0xFFFFFFFF))
        high = F.shiftrightunsigned(f"_v{j}", 32)
        for at, votes_for in ((j, low), (j + 32, high)):
            one = 1 << at if at < 63 else -(1 << 63)
            bits = bits.bitwiseOR(F.when(2 * votes_for > F.col("_n"), F.lit(one)).otherwise(F.lit(0).cast("long")))
    return counted.select(*keys, bits.alias("fingerprint"))


def near_fingerprints(distinct: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """Pairs (a < b) of the distinct `fingerprint` values that differ in 1 to `radius` bits."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in c) for c in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])
    tables = distinct.select("fingerprint", F.posexplode(keys).alias("table", "key"))
    left = tables.withColumnRenamed("fingerprint", "a")
    right = tables.withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    return left.join(right, ["table", "key"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def _count_up_to(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are at most `value`, found in steps of 100 and then one by one."""

    def among(numbers: list[int]) -> Column:
        return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<long>")

    coarse = bounds[99::100]
    whole = 100 * F.size(F.filter(among(coarse), lambda b: b <= value)) if coarse else F.lit(0)
    rest = F.slice(among(bounds), whole + 1, 100)
    return whole + F.size(F.filter(rest, lambda b: b <= value))


def with_next_document(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(place, id, text, next_id, next_text): each text with the one of the next id, the last with the first.

    Ids are dealt into at most 10,000 ranges that hold about equally many documents. The first document of a range also stands at the end of
    the range before, so every task only sorts its own. Repeated ids follow each other by text;
    nulls come first. `place` numbers the rows.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranges = max(2, min(10_000, source.count() // 1000))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(source.agg(F.percentile_approx("id", shares, 10 * ranges)).first()[0] or [0]))
    bucket = F.when(F.col("id").isNull(), -1).otherwise(_count_up_to(F.col("id"), bounds))
    heads = source.select("id", bucket.alias("bucket")).groupBy("bucket").agg(F.min("id").alias("head"))
    by_bucket = Window.partitionBy(F.lit(0)).orderBy("bucket")
    heads = heads.withColumn("before", F.lag("bucket").over(by_bucket))
    last = heads.agg(F.max("bucket")).first()[0] or 0
    heads = heads.select("head", F.coalesce("before", F.lit(last)).alias("before"))
    # At most 10,000 rows, one for each range.
    marked = source.join(F.broadcast(heads), F.col("id").eqNullSafe(F.col("head")), "left")
    copies = F.array_compact(
        F.array(
            F.struct(bucket.alias("bucket"), F.lit(0).alias("guest")),
            F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("bucket"), F.lit(1).alias("guest"))),
        )
    )
    dealt = marked.select("id", "text", F.explode(copies).alias("c")).select("id", "text", "c.*")
    order = Window.partitionBy("bucket").orderBy("guest", "id", F.xxhash64("text"))
    return (
        dealt.withColumns(
            {
                "place": F.shiftleft((F.col("bucket") + 1).cast("long"), 40) + F.row_number().over(order),
                "next_id": F.lead("id").over(order),
                "next_text": F.lead("text").over(order),
            }
        )
        .where("guest = 0")
        .select("place", "id", "text", "next_id", "next_text")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, their likeness, and near neighbours.

    The edited copy ends in the beginning of the next document in place of its own second half. It
    shows how far a fingerprint moves under a heavy edit (`near_edited`), against the likeness of
    unrelated documents (`near_next`). `n_near` counts the other documents within three bits.
    """
    pairs = with_next_document(table(spark, tables_dir, "documents"))
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half))
    named = pairs.select(
        "place", "id", n.cast("long").alias("n_chars"), F.xxhash64("text").alias("h"), F.xxhash64("next_text").alias("next_h"),
        "text", edited.alias("edited"),
    ).withColumn("edited_sha256", F.sha2("edited", 256))
    keys = ["place", "id", "n_chars", "h", "next_h", "edited_sha256"]
    both = named.select(*keys, F.posexplode(F.array("text", "edited")).alias("side", "text"))
    sides = fingerprint_texts(both, [*keys, "side"])
    prints = written(
        sides.groupBy(*keys).agg(
            F.max(F.when(F.col("side") == 0, F.col("fingerprint"))).alias("fingerprint"),
            F.max(F.when(F.col("side") == 1, F.col("fingerprint"))).alias("edited_fingerprint"),
        ),
        "document-fingerprints",
    )
    copies = written(prints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies")), "fingerprint-copies")
    near = written(near_fingerprints(copies.select("fingerprint")), "near-fingerprints")
    ends = near.select("a", "b").unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = ends.join(copies.withColumnRenamed("fingerprint", "b"), "b").groupBy("a").agg(F.sum("copies").alias("around"))
    counts = copies.join(around, copies["fingerprint"] == around["a"], "left").select(
        "fingerprint", (F.col("copies") - 1 + F.coalesce("around", F.lit(0))).alias("n_near")
    )
    following = prints.groupBy(F.col("h").alias("next_h")).agg(F.min("fingerprint").alias("next_fingerprint"))
    # Written first, these tables do not tie the joins to their own keys, so the copies of a text can be split.
    counts, following = written(counts, "near-counts"), written(following, "next-fingerprints")

    def likeness(other: str) -> Column:
        return 1 - F.bit_count(F.col("fingerprint").bitwiseXOR(F.col(other))) / F.lit(64.0)

    def shown(value: str) -> Column:
        return F.lower(F.lpad(F.hex(value), 16, "0")).alias(value)

    return (
        prints.join(following, "next_h")
        .join(counts, "fingerprint")
        .select(
            F.col("id").alias("doc_id"), "n_chars", "edited_sha256", shown("fingerprint"), shown("edited_fingerprint"),
            likeness("edited_fingerprint").alias("near_edited"), likeness("next_fingerprint").alias("near_next"), "n_near",
        )
    )
