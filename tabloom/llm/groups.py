"""Sparse links between many rows: candidates that share a key, and components.

Rows that share a key are compared inside tasks. Only links that join parts not yet
joined leave the task, so a group of n near copies gives n - 1 links, not n squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.config import materialize


def whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches, sorted by their first column, so that no group is cut."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or last != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray, least: int = 2) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal keys with at least ``least`` rows."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    ends = np.append(starts[1:], len(keys))
    large = ends - starts >= least
    return zip(starts[large].tolist(), ends[large].tolist())


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple]:
    """Links (i, j) that connect all of ``count`` items which ``near(i, others)`` connects.
    An item is compared only with items not reached yet."""
    links: list[tuple] = []
    waiting = np.arange(count)
    while len(waiting) > 1:
        front, waiting = [int(waiting[0])], waiting[1:]
        while front and len(waiting):
            item = front.pop()
            found = near(item, waiting)
            if found.any():
                reached = waiting[found].tolist()
                links += [(item, other) for other in reached]
                front += reached
                waiting = waiting[~found]
    return links


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``), where
    ``component`` is the smallest node that can be reached.

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, over to its smallest neighbour. Path lengths shrink at least
    by half each time, and the number of links never grows.
    """
    now = materialize(links.filter("a != b").select(F.greatest("a", "b").alias("a"),
                                                    F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (both.filter("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a")
        now = materialize(smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
                          .filter("a != b").union(least.select("a", "low")).distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
