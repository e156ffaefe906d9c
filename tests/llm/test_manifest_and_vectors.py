"""Manifest, whitening and exact search against plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketflow.llm import merkle_manifest, top_k_search, whitening
from ticketflow.llm.vectors import on_grid

VECTORS = "vec_id long, embedding array<float>, label int, component int, x string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root over runs of eight, and for each node the siblings on its way there."""
    level, at, paths = nodes, list(range(len(nodes))), [[] for _ in nodes]
    while len(level) > 1:
        for path, i in zip(paths, at):
            path.append(("".join(level[i - i % 8 : i]), "".join(level[i + 1 : i - i % 8 + 8])))
        level, at = [sha(*level[i : i + 8]) for i in range(0, len(level), 8)], [i // 8 for i in at]
    return level[0], paths


@pytest.mark.parametrize("sizes", [[1], [8, 9, 1], [513, 65, 3, 2, 7, 1, 1, 1, 1, 4]])
def test_proofs_match_plain_python(spark, sizes):
    groups = [None, "", *"zéab🙂cd="][: len(sizes)]
    rows = [(i, g, sha(str(i), str(g))) for g, size in zip(groups, sizes) for i in range(size)]
    frame = spark.createDataFrame(rows[::-1], "doc_id long, lang string, digest string")
    got = merkle_manifest.proofs(merkle_manifest.build(frame, F.col("lang"), ["doc_id"])).collect()
    in_order = sorted(set(groups), key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([r[2] for r in rows if r[1] == g]) for g in in_order}
    root, above = climb([trees[g][0] for g in in_order])
    assert len(got) == len(rows)
    for r in got:
        subroot, paths = trees[r.lang]
        assert (r.root, r.subroot) == (root, subroot)
        assert list(zip(r.before, r.after)) == paths[r.doc_id] + above[in_order.index(r.lang)]


def test_manifest_of_odd_documents_notices_changes(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars int, tree string, pos int"
    docs = [(i, "Some Text" if i % 2 else None, "en", None, None, "x", i) for i in range(40)]
    docs += [docs[3], docs[3], (None, "No Id", None, "web", 5, None, None), (77, "", "de", "", 0, "", 0)]
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    got = merkle_manifest.document_manifest(spark, str(tmp_path)).collect()
    assert len(got) == len(docs) and {r.root for r in got} == {got[0].root}
    for r in got:
        changed = r.doc_id is not None and r.doc_id % 2 and r.doc_id < 77 and zlib.crc32(str(r.doc_id).encode()) % 3 == 0
        assert r.verified == (not changed)
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert merkle_manifest.document_manifest(spark, f"{tmp_path}/none").count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else list(map(float, v)), 0, i, "x") for i, v in rows], VECTORS)


ODD = [(900, None), (901, [1, math.nan, 0]), (902, [1, math.inf, 0]), (903, [1.0])]


@pytest.mark.parametrize("kind", ["plain", "tied", "flat", "few"])
def test_whitening_matches_eigenvectors(spark, kind):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 6)) * [9, 5, 3, 2, 1, 1]
    if kind == "tied":  # four directions of equal variance
        x = np.vstack([s * 4 * np.eye(6)[i] for i in range(4) for s in (1, -1)] + [np.eye(6)[4], -np.eye(6)[4]])
    elif kind == "flat":  # two directions only
        x[:, 2:] = 1
    elif kind == "few":
        x = x[:3]
    rows = [*enumerate(x), *((1000 + i, v) for i, v in enumerate(x[:2]))]
    frame = on_grid(vectors(spark, rows + ODD[:3]), "vec_id", "embedding", 16)
    model = whitening.fit(frame)
    whole = np.unique(np.floor(16 * x.astype(np.float32).astype(float)), axis=0)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    top = values[::-1][:4][values[::-1][:4] > 1e-9]
    assert np.allclose(model.variances, top, rtol=1e-9) and model.identity_error < 1e-9
    assert np.allclose(model.axes @ model.axes.T, np.eye(len(top)), atol=1e-9)
    got = {r.vec_id: r for r in whitening.apply(model, frame, "vec_id").collect()}
    assert len(got) == len(rows)
    for i, v in rows[:5]:
        y = np.floor(16 * v.astype(np.float32).astype(float))
        assert int(got[i].deviation) == int(((len(whole) * y - whole.sum(axis=0)) ** 2).sum())
        if kind == "plain":
            want = (y - whole.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(top)
            assert np.allclose(np.abs(got[i].whitened), np.abs(want), atol=1e-8)


def test_whitening_without_variance_or_rows(spark, tmp_path):
    for name, rows in {"none": [], "odd": ODD[:3], "equal": [(1, [1, 2]), (2, [1, 2])]}.items():
        vectors(spark, rows).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert whitening.whitened_embeddings(spark, f"{tmp_path}/{name}").count() == 0


def test_top_k_matches_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-3, 4, size=(1500, 3))
    x[200:900] = [2, 1, -1]  # one vector in nearly half of the rows
    got = top_k_search.top_k(on_grid(vectors(spark, [*enumerate(x), *ODD]), "vec_id", "embedding", 2), "vec_id", 5, 50, 400)
    ids = np.array([*range(1500), 903])
    x = 2 * np.vstack([x, [1, 0, 0]])
    want = []
    seen = {}
    for at, i in enumerate(ids.tolist()):  # of rows that share an id, the smallest vector takes part
        if i not in seen or tuple(x[at]) < tuple(x[seen[i]]):
            seen[i] = at
    for i in (i for i in seen if i % 50 == 0):
        scored = sorted((-int(x[seen[i]] @ x[at]), j) for j, at in seen.items() if j != i)[:5]
        want += [(i, rank, j, -s) for rank, (s, j) in enumerate(scored, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_top_k_of_few_or_no_rows(spark):
    few = on_grid(vectors(spark, [(0, [1, 2]), (1, [3, 4]), (None, [1, 1])]), "vec_id", "embedding", 64)
    assert [r.vec_id for r in top_k_search.top_k(few, "vec_id").collect()] == [1]
    assert top_k_search.top_k(on_grid(vectors(spark, []), "vec_id", "embedding", 64), "vec_id").count() == 0
