"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

The words of each source, documents in hashed order, are cut into blocks of equal size.
A source's target says how many blocks it gives: whole passes over all its blocks, then a
permuted part of one more. A binary tree splits these exact quotas among the output
shards: each half gets a fair random share of every source, as if all drawn blocks had
been dealt like cards. A shard takes the next stretch of each source's permuted blocks,
so shards never share a draw, and shuffles what it got.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.offsets import add_totals_before
from tabloom.llm.words import row_slices, text_chunks, word_spans

# Large blocks cut few documents; at least so many blocks keep each source near its target.
# Very large corpora get larger blocks, so that exact draws stay within NumPy's range.
_LARGE_BLOCK = 8192
_LEAST_BLOCKS = 128
_MOST_DRAWS = 900_000_000


def fill_targets(sizes: Sequence[int], weights: Sequence[float], total: float,
                 most: float) -> list[float]:
    """Share ``total`` by weight, no source above ``most`` times its size; what a source
    cannot take goes to the others by weight, until none is above."""
    targets = [0.0] * len(sizes)
    open_, left = [i for i, n in enumerate(sizes) if n > 0 and weights[i] > 0], float(total)
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * share > most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * share
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Quotas by [source, shard]: each node of the tree hands half its shards a
    multivariate-hypergeometric draw of its blocks."""
    if shards == 1:
        return quotas[:, None]
    left, half, rest = shards // 2, np.zeros_like(quotas), int(quotas.sum())
    wanted = rest * left // shards
    for i, n in enumerate(quotas):
        rest -= int(n)
        half[i] = rng.hypergeometric(int(n), rest, wanted) if wanted else 0
        wanted -= int(half[i])
    return np.hstack([split_quotas(half, left, rng),
                      split_quotas(quotas - half, shards - left, rng)])


@dataclass(frozen=True)
class Recipe:
    """How much the mix takes: ``total`` times all words; sources in code-point order, null
    last, weigh ``weights`` in turn; no source gives more than ``most`` times its words."""

    weights: tuple[float, ...] = (3, 1, 2)
    total: float = 1.5
    most: float = 2.0
    shards: int = 16
    seed: int = 42


def _plan(sizes: list[tuple[str | None, int]], recipe: Recipe) -> list[tuple]:
    sizes = sorted(sizes, key=lambda x: (x[0] is None, x[0] or ""))
    words = [n for _, n in sizes]
    weights = [recipe.weights[i % len(recipe.weights)] for i in range(len(sizes))]
    targets = fill_targets(words, weights, recipe.total * sum(words), recipe.most)
    large = max(_LARGE_BLOCK, math.ceil(recipe.total * sum(words) / _MOST_DRAWS))
    block = [min(large, max(1, -(-n // _LEAST_BLOCKS))) for n in words]
    blocks = [-(-n // b) for n, b in zip(words, block)]
    quotas = [min(round(t / b), math.floor(recipe.most * n))
              for t, b, n in zip(targets, block, blocks)]
    rng = np.random.default_rng(recipe.seed)
    ends = split_quotas(np.array(quotas, dtype=np.int64), recipe.shards, rng).cumsum(axis=1)
    rows = []
    for i, (source, n) in enumerate(sizes):
        # A multiplier without common factors permutes the blocks; products fit 63 bits.
        room = max(1, min(blocks[i], 2**62 // max(1, blocks[i])))
        step = int(rng.integers(1, room, endpoint=True))
        while math.gcd(step, max(1, blocks[i])) > 1:
            step = step + 1 if step < room else 1
        rows.append((source, n, targets[i], block[i], max(1, blocks[i]), quotas[i], step,
                     int(rng.integers(0, max(1, blocks[i]))), ends[i].tolist()))
    return rows


def draw_blocks(docs: DataFrame, size: str, source: str = "source", key: str = "doc_id",
                recipe: Recipe = Recipe()) -> DataFrame:
    """Add ``source_size``, ``target`` (words, both of the row's source) and ``draws``, what
    the mix takes of the document: array<struct<shard, turn, first, words>>, where ``first``
    counts words from 0 and ``turn`` is the draw's place in its source.

    ``size`` is a column with the document's number of words. Rows with equal keys stay rows
    of their own. The recipe needs one row a source on the driver, not more. The same rows
    and recipe give the same mix, however the table is stored.
    """
    sizes = [(r[0], r[1]) for r in docs.groupBy(source).agg(F.sum(size)).collect()]
    plan = docs.sparkSession.createDataFrame(
        _plan(sizes, recipe), "_source string, source_size long, target double, _block long, "
        "_blocks long, _quota long, _step long, _shift long, _ends array<long>")
    placed = add_totals_before(docs, source, key, size, "_before").join(
        plan, F.col(f"`{source}`").eqNullSafe(F.col("_source")))
    # Draw t of a source is pass t / _blocks; its permuted block is t % _blocks.
    draws = f"""filter(transform(flatten(transform(
        sequence(0L, greatest(0L, (_quota - 1) div _blocks)), pass -> transform(
        sequence(_before div _block, (_before + `{size}` - 1) div _block), at -> struct(at,
            pass * _blocks + (at * _step + _shift + pass * (_blocks div 2)) % _blocks AS turn)))),
        x -> struct(cast(size(filter(_ends, e -> e <= x.turn)) AS int) AS shard, x.turn AS turn,
            greatest(0L, x.at * _block - _before) AS first,
            least(`{size}`, (x.at + 1) * _block - _before)
                - greatest(0L, x.at * _block - _before) AS words)),
        x -> x.turn < _quota)"""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("source_size", "target", "draws")]
    return placed.select(*kept, "source_size", "target",
                         F.when(F.col(size) > 0, F.expr(draws)).otherwise(F.array()).alias("draws"))


def write_out_draws(drawn: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 42) -> DataFrame:
    """One row for each stretch of text the mix takes, shard by shard, shuffled in each. A
    large shard spans several partitions that follow each other.

    Blocks of a document that follow each other and fall into the same pass and shard stay
    together, with their white space. All columns but ``draws`` are kept; ``shard`` is added.
    """
    names = [c for c in drawn.columns if c not in (text, "draws", "shard")]
    laid_out = drawn.filter(F.size("draws") > 0).select(*[F.col(f"`{c}`") for c in names],
                                                        F.col(f"`{text}`"), "draws")

    def cut(batches):
        for batch in row_slices(batches):
            rows, out, shards = [], [], []
            for first, end, data, offsets in text_chunks(batch.column(batch.num_columns - 2)):
                starts, ends, words = word_spans(data, offsets)
                for i in range(end - first):
                    joined: list[list[int]] = []
                    for d in batch.column(batch.num_columns - 1)[first + i].as_py():
                        if joined and joined[-1][0] == d["shard"] and joined[-1][2] == d["first"]:
                            joined[-1][2] += d["words"]
                        else:
                            joined.append([d["shard"], d["first"], d["first"] + d["words"]])
                    for shard, a, b in joined:
                        rows.append(first + i)
                        shards.append(shard)
                        out.append(data[starts[words[i] + a] : ends[words[i] + b - 1]].tobytes().decode())
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns[:-2], pa.array(out, pa.string()), pa.array(shards, pa.int32())],
                [*batch.schema.names[:-1], "shard"])

    pieces = laid_out.mapInArrow(cut, laid_out.drop("draws").schema.add("shard", "integer"))
    order = ["shard", F.xxhash64(F.lit(seed), F.col(f"`{key}`"), F.col(f"`{text}`"))]
    return pieces.repartitionByRange(*order).sortWithinPartitions(*order)
