from __future__ import annotations

import numpy as np
import pytest

from tabloom.llm import hard_negatives as mining

SCHEMA = "vec_id long, label long, vector array<long>, score int"


def expected(rows: list[tuple], every: int) -> list[tuple]:
    usable = [r for r in rows if None not in r[:3] and None not in r[2]]
    out = []
    for key, label, vector, _ in (a for a in usable if a[0] % every == 0):
        own = next(i for i, r in enumerate(usable) if r[0] == key)
        scored = sorted((-int(np.dot(vector, r[2])), r[0], r[1]) for i, r in enumerate(usable) if i != own)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            out += [(key, positive, i, n, -score, -s) for i, (s, n, _) in enumerate(near, 1)]
    return sorted(out)


def made(draw: np.random.Generator, n: int, size: int = 6) -> list[tuple]:
    """Clustered vectors; a third of them are copies of one."""
    centres = draw.integers(-40, 40, (5, size))
    vectors = centres[draw.integers(0, 5, n)] + draw.integers(-9, 9, (n, size))
    vectors[: n // 3] = vectors[0]
    return [(i, int(draw.integers(0, 3)), v.tolist(), 0) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("sample_rows", [40, 16_384])
def test_matches_a_full_comparison(spark, monkeypatch, sample_rows):
    monkeypatch.setattr(mining, "_LEAF_ROWS", 32)  # many leaves, and crowded ones
    rows = made(np.random.default_rng(sample_rows), 700)
    rows += [(None, 1, [1] * 6, 0), (9000, None, [1] * 6, 0), (9010, 1, None, 0), (9020, 1, [1, None, 1, 1, 1, 1], 0)]
    found = mining.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0", sample_rows=sample_rows)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10)


def test_leaves_out_of_reach_hold_no_row_of_the_window():
    draw = np.random.default_rng(3)
    rows = np.array([r[2] for r in made(draw, 2000)], dtype=float)
    length = float(np.sqrt((rows**2).sum(axis=1).max()))
    lifted = mining._lifted(rows, length)
    tree, count = mining.grow_tree(lifted[::4], 20)
    leaf = mining.place(tree, lifted, learn=True)
    anchor = np.hstack([rows[:50], np.zeros((50, 1))])
    apart = mining._distances(anchor, lifted)
    inner, outer = np.percentile(apart, [2, 5], axis=1)
    reach = mining.leaves_in_reach(tree, anchor, inner, outer, 1e-6 * length)
    skipped = 0
    for number in range(count):
        at = reach[number] if number < len(reach) else []
        for i in set(range(50)) - set(at):
            skipped += 1
            own = apart[i, leaf == number]
            assert not ((own >= inner[i]) & (own <= outer[i])).any()
    assert skipped > 0


def test_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mining.mine_hard_negatives(none, "vec_id % 10 = 0").count() == 0
    # Rows that share a key stay rows of their own: each finds the other as its positive.
    twice = spark.createDataFrame([(0, 1, [2, 2], 0), (0, 1, [2, 2], 0), (3, 2, [2, 2], 0)], SCHEMA)
    found = mining.mine_hard_negatives(twice, "vec_id = 0").collect()
    assert sorted(map(tuple, found)) == [(0, 0, 1, 3, 8, 8)] * 2
