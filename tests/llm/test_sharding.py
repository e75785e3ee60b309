from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from tabloom.llm import queries, sharding


def test_documents(spark, small, odd):
    for tables in (small, odd):
        texts = spark.read.parquet(f"{tables}/documents.parquet").collect()
        rows = queries.sharded_documents(spark, tables).collect()
        assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(
            (r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in texts)
        for shard, n in Counter(r.shard for r in rows).items():
            assert 0 <= shard < 8
            assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
        assert all(r.grown_shard in (r.shard, 8) for r in rows)


def test_rows_move_only_within_changed_subtrees(spark):
    tree = {"north": {"r1": {0: 1, 1: 2}, "r2": {2: 1}}, "south": {"r3": {3: 4}, "r4": {4: 0}}}
    more = {"north": {"r1": {0: 1, 1: 2}, "r2": {2: 1}}, "south": {"r3": {3: 4}, "r4": {4: 2}}}
    rows = spark.range(40_000).select(sharding.shard_of(F.col("id"), tree).alias("a"),
                                      sharding.shard_of(F.col("id"), more).alias("b")).collect()
    share = Counter(r.a for r in rows)
    for shard, weight in {0: 1, 1: 2, 2: 1, 3: 4}.items():
        assert abs(share[shard] / 40_000 - weight / 8) < 0.01
    assert share[4] == 0
    # The south grew: rows leave the north for it, or the south's old rack for the new one.
    assert {(r.a, r.b) for r in rows if r.a != r.b} <= {(a, b) for a in (0, 1, 2) for b in (3, 4)} | {(3, 4)}


def test_odd_rows(odd_docs, no_docs):
    placed = sharding.place_rows(odd_docs.withColumn("slot", F.lit("old")), sharding.even_topology(3))
    assert placed.count() == odd_docs.count()
    assert sharding.place_rows(no_docs, sharding.even_topology(3)).count() == 0
