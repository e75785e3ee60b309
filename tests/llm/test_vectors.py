from __future__ import annotations

import numpy as np
import pytest

from tabloom.llm import lattice_dedup, queries, topk


@pytest.fixture(scope="module")
def odd_vectors(spark):
    """Clusters of near vectors, equal ones, and rows that can't be compared."""
    draw = np.random.default_rng(3)
    rows = []
    for _ in range(40):
        centre = draw.normal(size=32)
        for spread in (0, 0.1, 0.2, 0.3):
            rows.append((centre + spread * draw.normal(size=32)) * draw.uniform(0.1, 9))
    rows += [rows[0], rows[0] * 3, rows[5], np.zeros(32), [float("nan")] * 32, [float("inf")] + [0.0] * 31]
    rows = [[float(x) for x in r] for r in rows] + [None, [None] + [1.0] * 31]
    return spark.createDataFrame([(i, r, i % 3) for i, r in enumerate(rows)],
                                 "vec_id long, embedding array<float>, n_links int")


def usable(df):
    rows = [(r.vec_id, r.embedding) for r in df.select("vec_id", "embedding").collect()]
    good = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    return [i for i, _ in rows], [i for i, _ in good], np.array([v for _, v in good], dtype=float)


def check_links(df, found, recall=1.0):
    every, ids, vectors = usable(df)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    links = dict(zip(ids, near.sum(axis=1) - 1))
    got = {r.vec_id: r for r in found.collect()}
    assert sorted(got) == sorted(every)
    assert all(got[i].n_links <= links.get(i, 0) for i in every)
    assert sum(r.n_links for r in got.values()) >= recall * sum(links.values())
    if recall == 1:
        low = {i: i for i in every}
        for _ in range(len(ids)):
            new = {i: min(low[ids[j]] for j in np.flatnonzero(near[k])) for k, i in enumerate(ids)}
            if all(low[i] == x for i, x in new.items()):
                break
            low |= new
        assert {i: r.component_id for i, r in got.items()} == low
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_links_match_brute_force(odd_vectors):
    check_links(odd_vectors, lattice_dedup.link_near_vectors(odd_vectors))
    assert lattice_dedup.link_near_vectors(odd_vectors.limit(0)).count() == 0


def test_links_of_stored_vectors(spark, small, odd):
    for tables in (small, odd):
        check_links(spark.read.parquet(f"{tables}/embeddings.parquet"), queries.near_vectors(spark, tables), 0.9)


def test_recall_at_the_threshold():
    """Pairs with a cosine of just 0.95 nearly always share a cell in some table."""
    draw = np.random.default_rng(4)
    a, b = draw.normal(size=(2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    own, other = (lattice_dedup.cells(x, 8, 0.5, 8) for x in (a, 0.95 * a + np.sqrt(1 - 0.95**2) * b))
    met = (own == other[:, :, :1]).any(axis=(1, 2)) | (other == own[:, :, :1]).any(axis=(1, 2))
    assert met.mean() > 0.95


def test_e8_points_are_nearest():
    """The minimal vectors of E8 lead to all neighbours; none is nearer."""
    draw = np.random.default_rng(5)
    points = draw.normal(0, 2, size=(500, 8))
    near = lattice_dedup.nearest_e8(points)[0] / 2
    assert ((near.sum(axis=1) % 2 == 0) & ((near % 1 == 0).all(axis=1) | (near % 1 == 0.5).all(axis=1))).all()
    whole = [s * np.eye(8)[i] + t * np.eye(8)[j] for i in range(8) for j in range(i) for s in (1, -1) for t in (1, -1)]
    half = [np.array([1 - 2 * (m >> i & 1) for i in range(8)]) / 2 for m in range(256) if m.bit_count() % 2 == 0]
    assert len(whole + half) == 240
    best = ((points - near) ** 2).sum(axis=1)
    for step in whole + half:
        assert (((points - near - step) ** 2).sum(axis=1) >= best - 1e-9).all()


def brute_top(ids, vectors, k):
    scores = vectors @ vectors.T
    for i, own in enumerate(ids):
        if own % 20 == 0:
            others = sorted((-s, j) for j, s in zip(ids, scores[i].tolist()) if j != own)[:k]
            yield from ((own, rank, j, -s) for rank, (s, j) in enumerate(others, 1))


def test_top_matches_of_stored_vectors(spark, small, odd):
    for tables in (small, odd):
        _, ids, vectors = usable(spark.read.parquet(f"{tables}/embeddings.parquet"))
        wanted = sorted(brute_top(ids, np.floor(64 * vectors).astype(np.int64), 20))
        assert sorted(map(tuple, queries.best_matches(spark, tables).collect())) == wanted


def test_search_stops_early_and_keeps_ties():
    draw = np.random.default_rng(6)
    rows = np.vstack([draw.integers(-9, 9, size=(3000, 3)), np.full((500, 3), 7)]).astype(float)
    ids = draw.permutation(len(rows))
    found = topk.threshold_search(ids, rows, ids[:50], rows[:50], 10)
    for q, (best, scores) in enumerate(found):
        others = sorted((-s, i) for i, s in zip(ids, rows @ rows[q]) if i != ids[q])[:10]
        assert [(-s, i) for i, s in zip(best, scores)] == others


def test_fewer_rows_than_asked_for(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (20, [3, 4])], "vec_id long, vector array<long>")
    asked = rows.filter("vec_id = 20")
    assert [tuple(r) for r in topk.top_matches(rows, asked, 5).collect()] == [(20, 1, 1, 11)]
    assert topk.top_matches(rows.limit(0), asked.limit(0), 5).count() == 0
