from __future__ import annotations

import hashlib
from collections import Counter

from tabloom.llm import queries, substrings


def brute_force(texts, window):
    """(words, kept words) of each text."""
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = {j for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1
                for j in range(i, i + window)}
        out.append((len(words), b" ".join(w for j, w in enumerate(words) if j not in gone)))
    return out


def test_small_texts(spark):
    texts = ["a b c d e", "x a b c y", "q q q q", "b c d e", None, "", "lone", "a b c\nd  e f"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in substrings.remove_repeats(docs, window=3).collect()}
    for i, (n, kept) in enumerate(brute_force(texts, 3)):
        assert rows[i].n_words == n
        assert (rows[i].text or "").encode().split() == kept.split()
    assert [tuple(x) for x in rows[1].removed] == [(1, 4)]
    assert rows[4].text is None and rows[6].text == "lone"


def test_documents_match_brute_force(spark, small, odd):
    for tables in (small, odd):
        docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
        wanted = sorted((r.doc_id, n, n - len(kept.split()), hashlib.sha256(kept).hexdigest())
                        for r, (n, kept) in zip(docs, brute_force([r.text for r in docs], 35)))
        got = queries.documents_without_repeats(spark, tables)
        assert sorted(map(tuple, got.collect())) == wanted


def test_odd_rows(odd_docs, no_docs):
    assert substrings.remove_repeats(odd_docs, window=5).count() == odd_docs.count()
    assert substrings.remove_repeats(no_docs, window=5).count() == 0


def test_partitions_that_start_with_the_same_row(spark):
    rows = [(None, "a b c d"), (1, "p q r p q r"), (None, "a b c d"), (2, "s t u v w")]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    got = substrings.remove_repeats(docs, window=3).collect()
    assert sorted((r.n_words, r.text.encode()) for r in got) == sorted(brute_force([t for _, t in rows], 3))


def test_a_text_longer_than_a_chunk(spark):
    long = " ".join(f"w{i % 70_000}" for i in range(200_000)) + " " + "y" * 700_000
    texts = [long, "w5 w6 w7 w8", "a b c"]
    got = substrings.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), window=3)
    assert sorted((r.n_words, b" ".join(r.text.encode().split())) for r in got.collect()) == sorted(brute_force(texts, 3))
