"""Placing rows in shards by a hierarchical weighted hash tree.

The tree has regions, racks and shards. At each level every child draws a number from
the row's key and the child's name, shortened in proportion to its weight, and the
smallest draw wins. A child wins in proportion to its weight, and when weights change,
rows move only into or out of the subtrees whose weights changed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.llm.offsets import add_totals_before

# region -> rack -> shard number -> weight
Topology = Mapping[str, Mapping[str, Mapping[int, float]]]


def even_topology(shards: int, racks: int = 2, shards_a_rack: int = 2) -> Topology:
    """Shards 0 to ``shards`` - 1 of weight 1, filled up rack by rack and region by region.

    One more shard takes rows only into itself if it opens a region, as the ninth does after eight.
    Otherwise its rack and region gain weight, and some of the rows they win go to their old shards.
    """
    tree: dict = {}
    for shard in range(shards):
        rack = shard // shards_a_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else float(node)


def _literal(name: str, node) -> Column:
    fields = [F.lit(name).alias("name"), F.lit(_weight(node)).alias("weight")]
    if isinstance(node, Mapping):
        below = [_literal(f"{name}/{k}", v) for k, v in node.items() if _weight(v) > 0]
        fields.append(F.array(*below).alias("below"))
    else:
        fields.append(F.lit(int(name.rsplit("/", 1)[1])).alias("shard"))
    return F.struct(*fields)


def _drawn(key: Column, children: Column) -> Column:
    """The child with the smallest draw, -log(u) / weight with u uniform in (0, 1)."""
    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child.alias("child"))

    return F.array_min(F.transform(children, draw))["child"]


def shard_of(key: Column, topology: Topology) -> Column:
    """The shard (int) of a key. It depends only on the key and the topology; all null
    keys share a shard."""
    if not _weight(topology) > 0:
        raise ValueError("the topology has no weight")
    return _drawn(key, _drawn(key, _drawn(key, _literal("", topology)["below"])["below"])["below"])["shard"]


def place_rows(rows: DataFrame, topology: Topology, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard: 0, 1, 2 and so on without
    gaps. Rows with equal keys share a shard and follow each other. Columns of these names
    are replaced."""
    placed = rows.withColumns({"shard": shard_of(F.col(f"`{key}`"), topology), "_one": F.lit(1)})
    return add_totals_before(placed.drop("slot"), "shard", key, "_one", "slot").drop("_one")
