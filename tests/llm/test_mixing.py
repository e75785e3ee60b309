from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tabloom.llm import mixing, queries


def test_targets_stop_at_the_cap():
    assert mixing.fill_targets([100, 100, 100], [3, 1, 2], 450, 2) == [200, 250 / 3, 500 / 3]
    assert mixing.fill_targets([10, 0, 1000], [3, 1, 2], 600, 2) == [20, 0, 580]
    assert mixing.fill_targets([10, 10], [1, 1], 100, 2) == [20, 20]


def test_tree_keeps_all_quotas():
    quotas = np.array([1000, 0, 7, 333])
    split = mixing.split_quotas(quotas, 6, np.random.default_rng(1))
    assert (split.sum(axis=1) == quotas).all() and (split >= 0).all()
    assert np.ptp(split.sum(axis=0)) <= 3


def test_documents_near_their_targets(spark, small, odd):
    for tables in (small, odd):
        rows = queries.mixed_documents(spark, tables).collect()
        texts = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
        assert sorted((r.doc_id, r.size) for r in rows) == sorted(
            (r.doc_id, len((r.text or "").encode().split())) for r in texts)
        assert all(0 <= r.taken <= 2 * r.size for r in rows)
        total = sum(r.size for r in rows)
        by = {}
        for r in rows:
            taken = by.setdefault((r.target, r.source_size), [0, 0])
            taken[0] += r.taken
            taken[1] += r.size
        for (target, size), (taken, own) in by.items():
            if own == size:  # sources that share a target are not told apart here
                assert abs(taken - target) <= 0.02 * size
        assert abs(sum(r.taken for r in rows) - 1.5 * total) < 0.01 * total
        again = queries.mixed_documents(spark, tables).repartition(3).collect()
        assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_written_text_is_what_was_drawn(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i}_{j}" for j in range(i)), "ab"[i % 2], i)
                                  for i in range(60)], "doc_id long, text string, source string, size long")
    drawn = mixing.draw_blocks(docs, "size", recipe=mixing.Recipe(shards=3))
    turns = [(r.source, d.turn) for r in drawn.collect() for d in r.draws]
    assert {s for s, _ in turns} == {"a", "b"}
    taken = {r.doc_id: sum(d.words for d in r.draws) for r in drawn.collect()}
    written: dict = {}
    for r in mixing.write_out_draws(drawn).collect():
        words = r.text.split()
        written[r.doc_id] = written.get(r.doc_id, 0) + len(words)
        assert f" {r.text} " in f" {' '.join(f'w{r.doc_id}_{j}' for j in range(r.doc_id))} "
    assert written == {i: n for i, n in taken.items() if n}


def test_odd_rows(odd_docs, no_docs):
    sized = odd_docs.withColumn("size", queries.word_count("text"))
    drawn = mixing.draw_blocks(sized, "size")
    assert drawn.count() == odd_docs.count()
    assert mixing.write_out_draws(drawn).count() > 0
    assert mixing.draw_blocks(no_docs.withColumn("size", queries.word_count("text")), "size").count() == 0


def test_a_shard_spans_partitions_in_order(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "concat('w', id) AS text", "'a' AS source", "1L AS size")
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        rows = (mixing.write_out_draws(mixing.draw_blocks(docs, "size", recipe=mixing.Recipe(shards=2)))
                .select("shard", F.xxhash64(F.lit(42), "doc_id", "text"), F.spark_partition_id()).collect())
    finally:
        spark.conf.unset(merge)
    assert [r[:2] for r in rows] == sorted(r[:2] for r in rows)
    assert all(len({r[2] for r in rows if r.shard == shard}) > 1 for shard in (0, 1))


def test_a_corpus_of_many_trillion_words_is_dealt_exactly():
    recipe = mixing.Recipe(shards=4)
    rows = mixing._plan([("a", 6 * 10**13), ("b", 10**13), (None, 10**9)], recipe)
    for _, size, target, block, _, quota, _, _, ends in rows:
        assert ends[-1] == quota and abs(quota * block - target) <= max(block, 0.02 * size)
