"""SimHash near-duplicates, found by pigeonring filtering.

Two fingerprints that differ in at most 4 of 64 bits are cut into a ring of five
segments. Some segment starts a chain whose first segment does not differ, whose first
two differ in at most one bit, whose first three in at most two, and so on: budgets in
proportion to the chain's length. The first two budgets make the join key, the longer
chains prune candidates, and the full distance decides.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.config import materialize
from tabloom.llm.groups import connected_components, group_bounds, spanning_links, whole_groups

_BITS = 64
_SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """A bit is set if more than half the hashes of the text's shingles have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: max(0, len(words) - shingle)]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], _SEED)
                       for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :])],
                      dtype="<u8")
    count = np.zeros(_BITS, dtype=np.int64)
    for first in range(0, len(hashes), 65536):
        part = hashes[first : first + 65536]
        count += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """Replace ``text`` by ``fingerprint``, 64 bits as a signed long. Texts without words
    (null ones too) get 0."""
    kept = [f"`{c}`" for c in docs.columns if c not in (text, "fingerprint")]
    laid_out = docs.selectExpr(*kept, f"`{text}`")

    def convert(batches):
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            made = np.array([fingerprint(x.as_py(), shingle) for x in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(made.view(np.int64))],
                                             [*batch.schema.names[:-1], "fingerprint"])

    return laid_out.mapInArrow(convert, laid_out.drop(text).schema.add("fingerprint", "long"))


def _ring(distance: int) -> list[tuple[int, int, int]]:
    """(first segment, first two, first three) as bit masks, for each start on the ring."""
    cuts = [round(i * _BITS / (distance + 1)) for i in range(distance + 2)]
    segments = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    n = len(segments)
    return [tuple(sum({segments[(i + k) % n] for k in range(length)}) for length in (1, 2, 3))
            for i in range(n)]


def _candidate_keys(prints: DataFrame, distance: int) -> DataFrame:
    """One row for each chain start and each value that the first two segments may take
    within their budgets: no bit in the first, one bit in the second."""
    ring = _ring(distance)

    def expand(batches):
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for at, (one, two, _) in enumerate(ring):
                flips = [0] + [1 << b for b in range(_BITS) if (two & ~one) >> b & 1]
                keys = (own[:, None] & np.uint64(two)) ^ np.array(flips, dtype=np.uint64)
                # Turned so that the two segments come last, every key has its first four bits
                # free. They tell the chain starts apart.
                turn = (one & -one).bit_length() - 1
                keys = keys >> np.uint64(turn) | keys << np.uint64(-turn % _BITS)
                keys |= np.uint64(at << _BITS - 4)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)),
                     pa.array(np.full(keys.size, at, dtype=np.int32)),
                     pa.array(np.repeat(own, len(flips)).view(np.int64))],
                    ["key", "start", "fingerprint"])

    return prints.mapInArrow(expand, "key long, start int, fingerprint long")


def near_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (one long column) which differ
    in at most ``distance`` bits, directly or over others."""
    if not 2 <= distance <= 15:
        raise ValueError("distance must be from 2 to 15 bits")
    ring = _ring(distance)
    spread = (_candidate_keys(prints, distance).repartition("key")
              .sortWithinPartitions("key"))

    def link(batches):
        for table in whole_groups(batches):
            keys, starts, prints = (table.column(i).to_numpy() for i in range(3))
            prints = prints.view(np.uint64)
            links = []
            for a, b in group_bounds(keys):
                own, chain = np.unique(prints[a:b]), np.uint64(ring[starts[a]][2])

                def near(i, others):
                    apart = own[others] ^ own[i]
                    close = np.bitwise_count(apart & chain) <= 3 * distance // (distance + 1)
                    close[close] = np.bitwise_count(apart[close]) <= distance
                    return close

                links += [(own[i], own[j]) for i, j in spanning_links(len(own), near)]
            made = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(made[:, 0]), pa.array(made[:, 1])],
                                             ["a", "b"])

    return spread.mapInArrow(link, "a long, b long")


def _grouped(docs: DataFrame, key: Column, text: str, shingle: int,
             distance: int) -> tuple[DataFrame, DataFrame]:
    """(key, fingerprint) of every row, and (fingerprint, least, component) of every distinct
    fingerprint, where ``least`` is its smallest key. Equal fingerprints are compared once."""
    prints = materialize(add_fingerprints(
        docs.select(key.alias("key"), F.col(f"`{text}`").alias("text")), "text", shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("least"))
    reached = connected_components(near_fingerprints(distinct.select("fingerprint"), distance))
    return prints, distinct.join(reached, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicate_texts(docs: DataFrame, text: str = "text", key: str = "doc_id",
                         shingle: int = 4, distance: int = 4) -> DataFrame:
    """(``key``, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key that can be reached over fingerprints at most
    ``distance`` bits apart. A null key stays null and never names a component, unless no
    row of it has a key.
    """
    prints, grouped = _grouped(docs, F.col(f"`{key}`"), text, shingle, distance)
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    found = grouped.join(named, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(F.col("key").alias(key), "fingerprint",
                                                    "component_id")


def keep_one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id",
                     shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of each group of near-duplicates, all columns unchanged: the one with the
    smallest key, null last, and among equal keys the smallest hash of the text. Keys may be
    null or repeat; only rows that agree in key and text count as the same row."""
    own, digest = F.col(f"`{key}`"), F.xxhash64(F.col(f"`{text}`"))
    rank = F.struct(own.isNull().alias("missing"), own.alias("key"), digest.alias("digest"))
    _, grouped = _grouped(docs, rank, text, shingle, distance)
    chosen = grouped.groupBy("component").agg(F.min("least").alias("least")).select(
        F.col("least.key").alias("_chosen"), F.col("least.digest").alias("_digest"))
    return (docs.join(chosen, own.eqNullSafe(F.col("_chosen")) & (digest == F.col("_digest")))
            .drop("_chosen", "_digest").dropDuplicates([key, text]))
