from __future__ import annotations

from collections import Counter

import numpy as np

import corpus_pipeline
from tabloom.llm import bpe


def test_all_stages_from_documents_to_ids(spark, small, ranks):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = corpus_pipeline.run(spark, small).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    known = bpe.encoder(open(ranks, "rb").read(), bpe.SPLIT_PATTERN)
    taken, size = Counter(), Counter()
    for row in rows:
        text = known.decode(row["token_ids"]).decode()
        assert len(np.frombuffer(row["token_ids"], "<u4")) and row["n_chars"] == len(text)
        # Each stretch consists of words of its document, in order.
        words = iter((texts[row["doc_id"]]).split())
        assert all(word in words for word in text.split())
        taken[row["doc_id"]] += len(text.split())
        size[row["doc_id"]] = len(texts[row["doc_id"]].split())
    assert all(n <= 2 * size[key] for key, n in taken.items())
    assert len(taken) > 0.7 * len(texts)


def test_stages_on_odd_tables(spark, odd_docs, no_docs):
    for docs in (odd_docs.withColumn("n_chars", odd_docs["score"].cast("long")), no_docs.selectExpr(
            "*", "CAST(0 AS long) AS n_chars")):
        for _, stage in corpus_pipeline.STAGES:
            docs = spark.createDataFrame(stage(spark, docs, "").collect(), stage(spark, docs, "").schema)
