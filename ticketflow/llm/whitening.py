"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The distinct vectors, centred, are the rows of a tall matrix X. Products with X and its transpose
alternate and build two orthonormal families, v (as long as a vector) and u (as long as the table),
in which X is bidiagonal; the singular values and right vectors of that small matrix give the
components and their deviations. Every new vector is orthogonalised against all earlier ones.

A u is never stored. It is a combination X w of the columns of X, so the driver keeps the short w,
and one pass over the table per step returns the few sums that the next step needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.common import written
from ticketflow.llm.vectors import matrix, on_grid
from ticketflow.session import table

_BLOCK_ROWS = 1 << 14
_EPS = float(np.finfo(float).eps)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: `axes` has one unit component per row, by falling variance."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _blocks(vectors: DataFrame) -> DataFrame:
    """The distinct vectors as matrices of at most 16,384 rows, in the narrowest integer type."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK_ROWS):
                x = matrix(batch.column(0).slice(at, _BLOCK_ROWS))
                low, high = int(x.min(initial=0)), int(x.max(initial=0))
                kind = np.promote_types(np.min_scalar_type(min(low, -1)), np.min_scalar_type(-high - 1))
                sums = pa.array([x.sum(axis=0).tolist()], pa.list_(pa.int64()))
                values = [[x.astype(kind).tobytes()], [kind.str], [len(x)], sums, [int((x * x).sum())]]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["x", "kind", "n", "sums", "squares"])

    schema = "x binary, kind string, n long, sums array<long>, squares long"
    return written(vectors.select("x").distinct().mapInArrow(pack, schema), "distinct-vectors")


def _sum_over(blocks: DataFrame, mean: np.ndarray, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `measure(centred rows)`, an array of one shape, over all blocks."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for values, kind in zip(batch.column(0), batch.column(1)):
                rows = np.frombuffer(values.as_buffer(), kind.as_py()).reshape(-1, len(mean))
                total = total + measure(rows - mean)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["at", "value"])

    parts = blocks.select("x", "kind").mapInArrow(totals, "at long, value double")
    return np.array([value for _, value in sorted(parts.groupBy("at").agg(F.sum("value")).collect())])


def _bidiagonalise(
    products: Callable[[np.ndarray], tuple[np.ndarray, float]], dim: int, total: float, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest singular values of X and their right vectors, as rows.

    `products(t)` returns X'(Xt) and |Xt|^2 in one pass; `total` is the sum of all squares in X. Stops
    once the wanted values have converged and what is left of `total` cannot hide a larger one, after
    `dim` steps at the latest.
    """
    rng = np.random.default_rng(7)
    scale = np.sqrt(total)
    v_all, w_all, z_all = (np.zeros((0, dim)) for _ in range(3))
    alphas, betas = [], []

    def orthogonal(r: np.ndarray) -> np.ndarray:
        for _ in range(2):
            r = r - v_all.T @ (v_all @ r)
        return r

    v = rng.standard_normal(dim)
    v, beta, w = v / np.linalg.norm(v), 0.0, np.zeros(dim)
    while True:
        direction = v - beta * w
        z, square = products(direction)
        overlap = w_all @ z
        alpha = np.sqrt(max(square - overlap @ overlap, 0.0))
        v_all = np.vstack([v_all, v])
        if alpha > dim * _EPS * scale:
            w, z = (direction - overlap @ w_all) / alpha, (z - overlap @ z_all) / alpha
        else:
            alpha, w, z = 0.0, np.zeros(dim), np.zeros(dim)
        w_all, z_all = np.vstack([w_all, w]), np.vstack([z_all, z])
        alphas.append(alpha)
        rest = orthogonal(z - alpha * v)
        beta = float(np.linalg.norm(rest))
        left, values, right = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        k = min(wanted, len(values))
        hidden = total - np.square(alphas).sum() - np.square(betas).sum()
        gaps = np.abs(np.diff(values[: k + 1], append=0.0))[:k]
        settled = k == wanted and np.all(beta * np.abs(left[-1, :k]) <= 8 * _EPS * np.minimum(gaps, values[:k]))
        if len(v_all) == dim or (settled and hidden < values[k - 1] ** 2):
            return values[:k], right[:k] @ v_all
        if beta <= dim * _EPS * scale:
            # Nothing new is reached from here: go on in a direction not seen yet.
            rest, beta = orthogonal(rng.standard_normal(dim)), 0.0
        v = rest / np.linalg.norm(rest)
        betas.append(beta)


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fit `components` whitened directions on the distinct vectors `x`; None without any row.

    Directions without variance are left out, so fewer may come back.
    """
    blocks = _blocks(vectors)
    sums = blocks.select("n", "squares", F.posexplode("sums").alias("at", "sum"))
    found = sums.groupBy("at").agg(
        F.sum("n"), F.sum(F.col("squares").cast("decimal(38,0)")), F.sum(F.col("sum").cast("decimal(38,0)"))
    )
    per_dim = sorted(found.collect())
    if not per_dim:
        return None
    n, squares, totals = per_dim[0][1], int(per_dim[0][2]), [int(r[3]) for r in per_dim]
    mean = np.array([s / n for s in totals])
    total = (n * squares - sum(s * s for s in totals)) / n

    def products(t: np.ndarray) -> tuple[np.ndarray, float]:
        def measure(rows: np.ndarray) -> np.ndarray:
            p = rows @ t
            return np.append(rows.T @ p, p @ p)

        out = _sum_over(blocks, mean, measure)
        return out[:-1], float(out[-1])

    if total == 0:
        empty = np.zeros(0)
        return Whitening(n, totals, np.zeros((0, len(mean))), empty, empty, 0.0)
    values, axes = _bidiagonalise(products, len(mean), total, min(components, len(mean)))
    real = values > len(mean) * _EPS * np.sqrt(total) * 8
    values, axes = values[real], axes[real]
    to_white = (axes / (values / np.sqrt(n))[:, None]).T
    second = _sum_over(blocks, mean, lambda rows: (rows @ to_white).T @ (rows @ to_white) / n)
    error = np.abs(second.reshape(len(values), -1) - np.eye(len(values))).max()
    return Whitening(n, totals, axes, values**2 / n, values**2 / total, float(error))


def apply(model: Whitening, vectors: DataFrame, row_id: str) -> DataFrame:
    """(id, deviation, whitened) of each vector `x`.

    `deviation` is the exact sum of (n * x - sums)^2, a decimal; `whitened` has one coordinate per component.
    """
    sums = np.array(model.sums)
    mean = np.array([s / model.n for s in model.sums])
    to_white = (model.axes / np.sqrt(model.variances)[:, None]).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1))
            flat = pa.array(((x - mean) @ to_white).ravel())
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * to_white.shape[1])
            columns = [batch.column(0), pa.array((x * x).sum(axis=1)), pa.array(x @ sums)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.ListArray.from_arrays(ends, flat)], [row_id, "_squares", "_cross", "whitened"]
            )

    kind = vectors.schema[row_id].dataType.simpleString()
    rows = vectors.select(row_id, "x").mapInArrow(
        project, f"`{row_id}` {kind}, _squares long, _cross long, whitened array<double>"
    )

    def exact(value: int):
        return F.lit(Decimal(value)).cast("decimal(38,0)")

    deviation = (
        exact(model.n**2) * F.col("_squares")
        - exact(2 * model.n) * F.col("_cross")
        + exact(sum(s * s for s in model.sums))
    )
    return rows.select(row_id, deviation.cast("decimal(38,0)").alias("deviation"), "whitened")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened coordinates of every embedding, one row each, with how good the fit is.

    Entries are taken on a grid of 1/256. A deviation that needs more than 64 bits is null. Without usable
    vectors, or without any variance, there are no rows.
    """
    vectors = on_grid(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 256)
    model = fit(vectors)
    shape = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return spark.createDataFrame([], shape)
    rows = apply(model, vectors, "vec_id").select("*", F.posexplode("whitened").alias("_at", "_value"))
    shares = F.array(*[F.lit(float(e)) for e in model.explained])
    return rows.select(
        "vec_id",
        (F.col("_at") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"),
        F.col("_value").alias("whitened"),
        F.element_at(shares, F.col("_at") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
