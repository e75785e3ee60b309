"""Hard negatives for training embeddings, mined with a multiway hyperplane tree.

An anchor's positives are the rows of its label that score highest against it. Its hard
negatives are rows of other labels that score almost as high as a positive, within a window.

Scores are inner products. One more dimension gives all rows the same length, which turns a
window of scores into an annulus of distances around the anchor. Each node of the tree has
several split points and sends a row to the nearest one; for each pair of split point and
sibling subtree it knows the range of distances between them. A subtree is searched only if
these ranges leave room for the annulus. Leaves are searched exactly.

The tree's split points come from a bounded sample, its ranges from all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloom.config import materialize

_WAYS = 16
_LEAF_ROWS = 8192
_ASKED_AT_ONCE = 2048
_ROUNDING = 1e-6  # of the rows' common length: more than any distance is off


@dataclass
class Node:
    """Split points (with the added dimension) and, for each, a child: a node or a leaf number.
    ``near[i, j]`` and ``far[i, j]`` bound the distances from point i to the rows of child j."""

    points: np.ndarray
    below: list[Node | int]
    near: np.ndarray
    far: np.ndarray


def _lifted(rows: np.ndarray, length: float) -> np.ndarray:
    """Rows with one more number, after which all have this length."""
    rest = np.sqrt(np.maximum(length**2 - (rows**2).sum(axis=1), 0.0))
    return np.hstack([rows, rest[:, None]])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0.0))


def grow_tree(sample: np.ndarray, leaf: int) -> tuple[Node | int, int]:
    """A tree over lifted sample rows whose leaves hold up to ``leaf`` of them, and its number
    of leaves. Split points are chosen far from each other. Equal rows cannot be split."""
    count = 0

    def grow(rows: np.ndarray) -> Node | int:
        nonlocal count
        if len(rows) > leaf:
            chosen, gap = [0], _distances(rows, rows[:1])[:, 0]
            same = _ROUNDING * np.linalg.norm(rows[0])
            while len(chosen) < _WAYS and gap.max() > same:
                chosen.append(int(gap.argmax()))
                gap = np.minimum(gap, _distances(rows, rows[chosen[-1:]])[:, 0])
            if len(chosen) > 1:
                points = rows[chosen]
                own = _distances(rows, points).argmin(axis=1)
                size = (len(chosen), len(chosen))
                return Node(points, [grow(rows[own == i]) for i in range(len(chosen))],
                            np.full(size, np.inf), np.full(size, -np.inf))
        count += 1
        return count - 1

    return grow(sample), count


def _nodes(tree: Node | int) -> Iterator[Node]:
    if isinstance(tree, Node):
        yield tree
        for child in tree.below:
            yield from _nodes(child)


def place(tree: Node | int, rows: np.ndarray, learn: bool = False) -> np.ndarray:
    """The leaf of every lifted row. With ``learn``, the nodes' ranges take the rows in."""
    out = np.zeros(len(rows), dtype=np.int32)

    def descend(node: Node | int, at: np.ndarray) -> None:
        if not len(at):
            return
        if not isinstance(node, Node):
            out[at] = node
            return
        apart = _distances(rows[at], node.points)
        own = apart.argmin(axis=1)
        for j, child in enumerate(node.below):
            inside = apart[own == j]
            if learn and len(inside):
                node.near[:, j] = np.minimum(node.near[:, j], inside.min(axis=0))
                node.far[:, j] = np.maximum(node.far[:, j], inside.max(axis=0))
            descend(child, at[own == j])

    descend(tree, np.arange(len(rows)))
    return out


def leaves_in_reach(tree: Node | int, anchor: np.ndarray, inner: np.ndarray, outer: np.ndarray,
                    slack: float) -> list[np.ndarray]:
    """For each leaf, which anchors (lifted, with 0) may have rows there whose distance lies
    between ``inner`` and ``outer``."""
    found: dict[int, np.ndarray] = {}

    def descend(node: Node | int, at: np.ndarray) -> None:
        if not isinstance(node, Node):
            found[node] = at
            return
        apart = _distances(anchor[at], node.points)[:, :, None]
        least = np.maximum(np.maximum(apart - node.far, node.near - apart), 0.0).max(axis=1)
        most = (apart + node.far).min(axis=1)
        open_ = (least <= outer[at, None] + slack) & (most >= inner[at, None] - slack)
        for j, child in enumerate(node.below):
            descend(child, at[open_[:, j]])

    descend(tree, np.arange(len(anchor)))
    return [found.get(i, np.zeros(0, dtype=int)) for i in range(max(found, default=-1) + 1)]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _best(scores: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller key."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((keys[at], -scores[at]))[:k]]


def _window(scores: np.ndarray, usable: np.ndarray, keys: np.ndarray, low: float, high: float,
            k: int) -> np.ndarray:
    at = np.flatnonzero(usable & (scores >= low) & (scores <= high))
    return at[_best(scores[at], keys[at], k)]


_ROW = "row long, key long, label long, vector array<double>"


class _Search:
    """Windows of scores around anchors, answered from the tree's leaves."""

    def __init__(self, rows: DataFrame, sample_rows: int):
        spark = rows.sparkSession
        size = rows.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda n, x: n + x * x))).first()
        self.length = float(size[1] or 0.0) ** 0.5
        share = min(1.0, 1.2 * sample_rows / max(1, size[0]))
        drawn = (rows.filter(F.pmod(F.xxhash64("row", F.lit("sample")), F.lit(2**30)) < round(share * 2**30))
                 .limit(sample_rows).toArrow())
        columns = [drawn.column(i).combine_chunks() for i in range(4)]
        vectors = _matrix(columns[3])
        leaf = max(8, len(drawn) * _LEAF_ROWS // max(1, size[0]))
        tree, self.leaves = grow_tree(_lifted(vectors, self.length), leaf) if len(drawn) else (0, 1)
        self.shared = spark.sparkContext.broadcast(
            (self._with_ranges(rows, tree), [c.to_numpy() for c in columns[:3]], vectors))
        self.rows = self._in_blocks(rows)

    def _with_ranges(self, rows: DataFrame, tree: Node | int) -> Node | int:
        """Every task takes its rows in; what reaches the driver has one row for each node,
        split point and child."""
        length = self.length

        def measure(batches):
            for batch in batches:
                if batch.num_rows:
                    place(tree, _lifted(_matrix(batch.column(0)), length), learn=True)
            for number, node in enumerate(_nodes(tree)):
                i, j = np.nonzero(node.far >= 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(i), number)), pa.array(i), pa.array(j), pa.array(node.near[i, j]),
                     pa.array(node.far[i, j])], ["node", "i", "j", "near", "far"])

        found = (rows.select("vector").mapInArrow(measure, "node long, i long, j long, near double, far double")
                 .groupBy("node", "i", "j").agg(F.min("near"), F.max("far")).collect())
        nodes = list(_nodes(tree))
        for number, i, j, near, far in found:
            nodes[number].near[i, j], nodes[number].far[i, j] = near, far
        return tree

    def _in_blocks(self, rows: DataFrame) -> DataFrame:
        """All rows with their leaf; a large leaf, such as one of many equal rows, is cut into
        blocks for tasks of their own."""
        shared, length = self.shared, self.length

        def assign(batches):
            for batch in batches:
                leaf = (place(shared.value[0], _lifted(_matrix(batch.column(3)), length))
                        if batch.num_rows else np.zeros(0, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(leaf, pa.int32()), *batch.columns],
                                                 ["leaf", *batch.schema.names])

        placed = materialize(rows.mapInArrow(assign, f"leaf int, {_ROW}"))
        sizes = placed.groupBy("leaf").agg(F.ceil(F.count("*") / _LEAF_ROWS).cast("int").alias("n")).collect()
        self.blocks = {r["leaf"]: r["n"] for r in sizes}
        n = F.get(F.lit([self.blocks.get(i, 1) for i in range(self.leaves)]), F.col("leaf"))
        return placed.withColumn("block", F.pmod(F.xxhash64("row"), n).cast("int"))

    def run(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """(anchor, high, key, score): for every row of ``anchors`` (row, key, label, vector, low,
        high), the k highest scores from ``low`` to ``high``, both included, among the other rows of
        the same label or of other labels. Ties go to the smaller key."""
        shared, length, blocks = self.shared, self.length, self.blocks

        def route(batches):
            tree, (ids, keys, labels), sample = shared.value
            for whole in batches:
                for first in range(0, whole.num_rows, _ASKED_AT_ONCE):
                    batch = whole.slice(first, _ASKED_AT_ONCE)
                    own, label = batch.column(0).to_numpy(), batch.column(2).to_numpy()
                    vectors = _matrix(batch.column(3))
                    low, high = (batch.column(i).to_numpy(zero_copy_only=False).copy() for i in (4, 5))
                    # The sample's k-th best score is a bound that all other rows have to reach.
                    scores = vectors @ sample.T
                    usable = ((labels == label[:, None]) == same_label) & (ids != own[:, None])
                    for i in range(len(own)):
                        best = _window(scores[i], usable[i], keys, low[i], high[i], k)
                        if len(best) == k:
                            low[i] = scores[i, best[-1]]
                    square = (vectors**2).sum(axis=1) + length**2
                    inner, outer = (np.sqrt(np.maximum(square - 2 * x, 0.0)) for x in (high, low))
                    lifted = np.hstack([vectors, np.zeros((len(own), 1))])
                    bounded = pa.RecordBatch.from_arrays(
                        [*batch.columns[:4], pa.array(low), batch.column(5)], batch.schema.names)
                    for leaf, at in enumerate(leaves_in_reach(tree, lifted, inner, outer, _ROUNDING * length)):
                        for block in range(blocks.get(leaf, 0) if len(at) else 0):
                            part = bounded.take(pa.array(at))
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(at), x, dtype=np.int32)) for x in (leaf, block)]
                                + part.columns, ["leaf", "block", *part.schema.names])

        def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
            out = [[], [], [], []]
            if len(rows) and len(asked):
                own, keys, labels = (rows[c].to_numpy() for c in ("row", "key", "label"))
                vectors = _matrix(rows["vector"].combine_chunks())
                for first in range(0, len(asked), _ASKED_AT_ONCE):
                    part = asked.slice(first, _ASKED_AT_ONCE)
                    scores = _matrix(part["vector"].combine_chunks()) @ vectors.T
                    each = zip(*(part[c].to_pylist() for c in ("row", "label", "low", "high")))
                    for i, (anchor, label, low, high) in enumerate(each):
                        usable = ((labels == label) == same_label) & (own != anchor)
                        best = _window(scores[i], usable, keys, low, high, k)
                        for column, values in zip(out, ([anchor] * len(best), [high] * len(best),
                                                        keys[best], scores[i, best])):
                            column.extend(values)
            return pa.table({"anchor": pa.array(out[0], pa.int64()), "high": pa.array(out[1], pa.float64()),
                             "key": pa.array(out[2], pa.int64()), "score": pa.array(out[3], pa.float64())})

        asked = anchors.mapInArrow(route, f"leaf int, block int, {_ROW}, low double, high double")
        found = self.rows.groupBy("leaf", "block").cogroup(asked.groupBy("leaf", "block")).applyInArrow(
            search, "anchor long, high double, key long, score double")
        order = Window.partitionBy("anchor", "high").orderBy(F.desc("score"), "key")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5,
                        least_share: float = 0.8, key: str = "vec_id", label: str = "label",
                        vector: str = "vector", sample_rows: int = 16_384) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row
    of ``vectors`` where the SQL condition ``anchors`` holds.

    Its positives are the ``positives`` other rows of its label with the highest inner products.
    For each, the ``negatives`` highest rows of other labels follow whose score is at most the
    positive's and at least ``least_share`` of it; a negative positive score has none. Ties go to
    the smaller key; ``rank`` counts from 1.

    Keys and labels are longs; vectors have equal lengths and hold whole numbers, with scores below
    2^53. Rows with a null key, label, vector or number take no part. Every row counts for itself,
    also if its key repeats. The split points come from at most ``sample_rows`` rows.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = materialize(vectors.withColumn("_asks", F.coalesce(F.expr(anchors), F.lit(False))).select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").cast("long").alias("key"),
        F.col(f"`{label}`").cast("long").alias("label"), F.col(f"`{vector}`").cast("array<double>").alias("vector"),
        "_asks").filter(F.col("key").isNotNull() & F.col("label").isNotNull() & usable & (F.size("vector") > 0)))
    search = _Search(rows.drop("_asks"), sample_rows)
    asking = rows.filter("_asks").drop("_asks")
    best = materialize(search.run(asking.withColumns({"low": F.lit(float("-inf")), "high": F.lit(float("inf"))}),
                                  True, positives).select("anchor", F.col("key").alias("positive"), "score"))
    # Positives with equal scores share a window.
    windows = best.filter("score >= 0").select("anchor", F.col("score").alias("high")).distinct()
    asked = asking.join(windows, F.col("row") == F.col("anchor")).select(
        "row", "key", "label", "vector", F.ceil(F.round(F.col("high") * least_share, 6)).cast("double").alias("low"),
        "high")
    near = search.run(asked, False, negatives).select(
        "anchor", "high", "rank", F.col("key").alias("negative"), F.col("score").alias("negative_score"))
    return (best.join(near, [best["anchor"] == near["anchor"], F.col("score") == F.col("high")])
            .join(asking.select("row", F.col("key").alias("anchor_id")), best["anchor"] == F.col("row"))
            .select("anchor_id", F.col("positive").alias("positive_id"), "rank",
                    F.col("negative").alias("negative_id"), F.col("score").cast("long").alias("positive_score"),
                    F.col("negative_score").cast("long").alias("negative_score")))
