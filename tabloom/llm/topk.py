"""Exact top-k search by inner product with Fagin's threshold algorithm.

Every dimension has a sorted list of the rows. The lists are read from both ends in step;
each row met is scored in full. No row that is still unread can score more than the
threshold, the inner product of the query with the best values left in each list. A
query stops as soon as its k-th score beats that threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BLOCK = 8192
_QUERY_BLOCK = 4096


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def threshold_search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray,
                     queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, the ids and scores of the k best rows other than its own."""
    n = len(rows)
    lists = np.argsort(rows, axis=0, kind="stable")
    ordered = np.take_along_axis(rows, lists, axis=0)
    depth = np.full(n, n)
    place = np.minimum(np.arange(n), np.arange(n)[::-1])
    for column in lists.T:
        depth[column] = np.minimum(depth[column], place)
    met = np.argsort(depth, kind="stable")
    depth = depth[met]

    found = [(ids[:0], rows[:0, 0])] * len(queries)
    active, start, read = np.arange(len(queries)), 0, max(k, n // 64)
    while len(active) and start < n:
        end = int(np.searchsorted(depth, read))
        new, start = met[start:end], end
        scores = queries[active] @ rows[new].T
        least = np.full(len(active), -np.inf)
        for i, q in enumerate(active):
            other = ids[new] != query_ids[q]
            all_ids = np.concatenate((found[q][0], ids[new][other]))
            all_scores = np.concatenate((found[q][1], scores[i][other]))
            best = _best(all_scores, all_ids, k)
            found[q] = all_ids[best], all_scores[best]
            if len(best) == k:
                least[i] = all_scores[best[-1]]
        if start < n:
            left = queries[active]
            threshold = np.maximum(left * ordered[read], left * ordered[n - 1 - read]).sum(axis=1)
            # At a tie an unread row with a smaller id could still enter.
            active = active[least <= threshold]
        read *= 4
    return found


def top_matches(rows: DataFrame, queries: DataFrame, k: int, key: str = "vec_id",
                vector: str = "vector") -> DataFrame:
    """(query_id, rank, ``key``, score): for every row of ``queries``, the ``k`` rows with
    the highest inner product among those of ``rows`` with another key. Ties go to the
    smaller key. ``vector`` holds whole numbers; all have the same length, none is null,
    and scores fit into 53 bits.

    Rows and queries are cut into blocks. Each task searches one block of rows for one
    block of queries and returns k rows a query.
    """
    row_blocks = max(1, -(-rows.count() // _ROW_BLOCK))
    query_blocks = max(1, -(-queries.count() // _QUERY_BLOCK))

    def dealt(df: DataFrame, asks: bool) -> DataFrame:
        own, others = (query_blocks, row_blocks) if asks else (row_blocks, query_blocks)
        block = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(own))
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other")
        split = df.select(F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").alias("vector"),
                          block.alias("block"), other)
        cell = (F.col("other") * query_blocks + F.col("block") if asks
                else F.col("block") * query_blocks + F.col("other"))
        return split.select(cell.alias("cell"), F.lit(asks).alias("asks"), "id", "vector")

    def search(table: pa.Table) -> pa.Table:
        asks = np.array(table["asks"].to_pylist())
        ids = table["id"].to_numpy()
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        values = flat.astype(np.float64).reshape(len(ids), -1)
        found = threshold_search(ids[~asks], values[~asks], ids[asks], values[asks], k) \
            if asks.any() and not asks.all() else []
        sizes = [len(x) for x, _ in found]
        return pa.table({
            "query_id": np.repeat(ids[asks][: len(found)], sizes),
            "id": np.concatenate([ids[:0], *[x for x, _ in found]]),
            "score": np.concatenate([ids[:0], *[s.astype(np.int64) for _, s in found]])})

    each = (dealt(rows, False).union(dealt(queries, True)).groupBy("cell")
            .applyInArrow(search, "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (each.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
