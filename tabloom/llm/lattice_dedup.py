"""Near-duplicate vectors by hashing to points of the E8 lattice.

A random projection takes each unit vector to two groups of eight numbers; each group is
decoded to its nearest point of E8, the densest lattice in eight dimensions. Vectors with
the same pair of points share a cell. Several tables with other projections, and the
second nearest points of each vector, catch pairs that a cell border separates. Cosines
verify every candidate, and links are then counted exactly within each component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.config import materialize
from tabloom.llm.groups import connected_components, group_bounds, spanning_links, whole_groups

_BLOCK = 2048


def nearest_even(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest integer points with an even sum, and the squared distances."""
    near = np.rint(x)
    off = x - near
    odd = near.sum(axis=-1) % 2 != 0
    worst = np.abs(off).argmax(axis=-1)
    rows = np.flatnonzero(odd)
    near[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
    return near, ((x - near) ** 2).sum(axis=-1)


def nearest_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest point of E8 to each row, doubled to be whole, and the nearest one of
    the other half of the lattice (E8 is the even points and the same moved by 1/2)."""
    whole, d0 = nearest_even(x)
    half, d1 = nearest_even(x - 0.5)
    first = (d0 <= d1)[:, None]
    half += 0.5
    return (2 * np.where(first, whole, half)).astype(np.int64), \
        (2 * np.where(first, half, whole)).astype(np.int64)


def cells(vectors: np.ndarray, tables: int, scale: float, seed: int) -> np.ndarray:
    """Cell numbers, [vector, table, 0 own | 1, 2 neighbours]; one group moves to its
    second nearest point for each neighbour."""
    draw = np.random.default_rng(seed)
    weights = draw.integers(1, 2**63, size=(16,), dtype=np.uint64) | np.uint64(1)
    out = np.empty((len(vectors), tables, 3), dtype=np.uint64)
    for table in range(tables):
        turned = vectors @ draw.normal(0, scale, size=(vectors.shape[1], 16))
        codes = [[(point.astype(np.uint64) * weights[8 * g : 8 * g + 8]).sum(axis=1)
                  for point in nearest_e8(turned[:, 8 * g : 8 * g + 8])] for g in (0, 1)]
        for at, (a, b) in enumerate(((0, 0), (1, 0), (0, 1))):
            mixed = (codes[0][a] ^ (codes[1][b] << np.uint64(31) | codes[1][b] >> np.uint64(33)))
            out[:, table, at] = mixed * np.uint64(2 * table + 1) + np.uint64(table)
    return out


def _unit(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vector: str):
    v = F.col(vector)
    return F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(v, lambda x: x != 0), F.lit(False))


def link_near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                      cosine: float = 0.95, tables: int = 8, scale: float = 0.5,
                      seed: int = 8) -> DataFrame:
    """(``key``, n_links, component_id, kept) for every row of ``vectors``.

    Two rows link if their cosine is at least ``cosine``. ``component_id`` is the smallest
    key that can be reached over links; ``kept`` marks its row. Vectors that are null, zero
    or hold null or non-finite numbers, or whose row has no key, link with nothing. All
    vectors must have the same length. Equal vectors are compared once and counted in full.
    A component is found if hashing finds links that connect it; all links within a
    component are then counted exactly.
    """
    rows = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector"))
    usable = rows.filter(_usable("vector") & F.col("key").isNotNull())
    distinct = materialize(usable.groupBy("vector").agg(F.min("key").alias("id"),
                                                        F.count("*").alias("copies")))

    def hash_cells(batches):
        for batch in batches:
            if batch.num_rows:
                found = cells(_unit(batch.column(1)), tables, scale, seed).reshape(batch.num_rows, -1)
                n = found.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.ravel().view(np.int64)),
                     pa.array(np.tile(np.arange(n) % 3 == 0, batch.num_rows)),
                     pa.array(np.repeat(batch.column(0).to_numpy(), n))], ["cell", "own", "id"])

    spread = distinct.select("id", "vector").mapInArrow(hash_cells, "cell long, own boolean, id long")
    shared = (spread.groupBy("cell").agg(F.count("*").alias("n"), F.max("own").alias("own"))
              .filter("n > 1 AND own").select("cell", F.ceil(F.col("n") / _BLOCK).alias("n")))
    # A crowded cell is cut into blocks, and every two blocks of it meet in a task.
    blocks = spread.join(shared, "cell").withColumn("block", F.pmod(F.xxhash64("id"), F.col("n")))
    together = (blocks.select("id", F.explode(F.expr(
                    "transform(sequence(0L, n - 1), j -> "
                    "xxhash64(cell, least(block, j), greatest(block, j)))")).alias("cell"))
                .join(distinct.select("id", "vector"), "id").select("cell", "id", "vector")
                .repartition("cell").sortWithinPartitions("cell"))

    def link(batches):
        for table in whole_groups(batches):
            ids, units = table.column(1).to_numpy(), None
            links = []
            for a, b in group_bounds(table.column(0).to_numpy()):
                if units is None:
                    units = _unit(table.column(2).combine_chunks())
                own = units[a:b]
                links += [(ids[a + i], ids[a + j]) for i, j in spanning_links(
                    b - a, lambda i, others: own[others] @ own[i] >= cosine)]
            made = np.array(links, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(made[:, 0]), pa.array(made[:, 1])],
                                             ["a", "b"])

    reached = connected_components(together.mapInArrow(link, "a long, b long"))
    members = materialize(distinct.join(reached, F.col("id") == F.col("node"))
                          .select("component", "id", "copies", "vector"))
    counted = _count_links(members, cosine)
    found = (distinct.select("vector", "id", "copies")
             .join(members.select("id", "component"), "id", "left")
             .join(counted, "id", "left")
             .select(F.col("vector"), F.coalesce("component", "id").alias("component_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    linked = usable.join(found, "vector").select("key", "n_links", "component_id")
    alone = rows.filter(~_usable("vector") | F.col("key").isNull()).select(
        "key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return linked.union(alone).select(
        F.col("key").alias(key), "n_links", "component_id",
        F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))


def _count_links(members: DataFrame, cosine: float) -> DataFrame:
    """(id, links): how many rows of other vectors link with each vector. Components are
    cut into blocks, and each task compares two blocks of one component."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("n"))
    blocked = members.join(sizes, "component").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("n")).cast("int"))
    # Block i meets all blocks: as the counted side of (i, j) and the other side of (j, i).
    meeting = blocked.select(
        "id", "copies", "vector", F.explode(F.expr(
            "flatten(transform(sequence(0, n - 1), j -> array("
            "struct(xxhash64(component, block, j) AS cell, true AS counted),"
            "struct(xxhash64(component, j, block) AS cell, false AS counted))))")).alias("at")
    ).select("at.cell", "at.counted", "id", "copies", "vector")

    def count(batches):
        for table in whole_groups(batches):
            counted = table.column(1).to_numpy()
            ids, copies = table.column(2).to_numpy(), table.column(3).to_numpy()
            units = _unit(table.column(4).combine_chunks())
            found = np.zeros(len(ids), dtype=np.int64)
            for a, b in group_bounds(table.column(0).to_numpy()):
                left, right = a + np.flatnonzero(counted[a:b]), a + np.flatnonzero(~counted[a:b])
                near = units[left] @ units[right].T >= cosine
                near &= ids[left][:, None] != ids[right][None, :]
                found[left] = near @ copies[right]
            yield pa.RecordBatch.from_arrays([pa.array(ids[counted]), pa.array(found[counted])],
                                             ["id", "links"])

    return (meeting.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links")))
