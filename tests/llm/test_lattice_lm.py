from __future__ import annotations

import base64
import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tabloom.llm import lattice_lm, queries

TOKENS = [bytes([b]) for b in range(256)] + [b"ab", b"abc", b"bc", b" a", b" ab"]


def paths(word, tokens):
    """All ways to write a word."""
    if not word:
        yield ()
    for t in tokens:
        if word.startswith(t):
            yield from ((t, *rest) for rest in paths(word[len(t):], tokens))


def test_lattice_sums_all_segmentations():
    draw = np.random.default_rng(7)
    share = draw.dirichlet(np.ones(len(TOKENS)))
    lattice = lattice_lm.Lattice(TOKENS, np.log(share))
    words, n = [b" abcab", b" b", b"abc", b" aabbcc", b"abcabcabc", b"x"], np.array([3.0, 1, 2, 5, 1, 4])
    worth = dict(zip(TOKENS, share))
    used, totals = Counter(), []
    for word, count in zip(words, n):
        ways = [(p, math.prod(worth[t] for t in p)) for p in paths(word, TOKENS)]
        totals.append(sum(w for _, w in ways))
        for way, weight in ways:
            for t in way:
                used[t] += count * weight / totals[-1]
    assert np.allclose(lattice.word_scores(words), np.log(totals))
    assert np.allclose(lattice.expected_counts(words, n), [used[t] for t in TOKENS])


def test_documents(spark, small, odd):
    for tables in (small, odd):
        docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
        split = {r.doc_id: (r.text or "").encode().lower().split() + ["end"] for r in docs}
        taught = {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 7 != 2 for r in docs}
        seen = Counter(w for i, words in split.items() if taught[i] for w in words)
        n, v = sum(seen.values()), len(seen)
        rows = queries.document_scores(spark, tables).collect()
        held_out = [r for r in rows if r.held_out]
        # New words cost more than in the word model, whose guesses for them add up to over 1.
        assert sum(r.score for r in held_out) > 1.5 * sum(r.base_score for r in held_out)
        assert len(rows) == len(docs)
        for r in rows:
            words = split[r.doc_id]
            assert (r.held_out, r.n_tokens, r.train_tokens) == (not taught[r.doc_id], len(words), n)
            assert r.n_known == sum(seen[w] > 0 for w in words)
            assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
            assert r.score < 0


def test_odd_rows(odd_docs, no_docs, ranks):
    found = lattice_lm.score_texts(odd_docs, ranks, F.col("doc_id") > 2)
    assert found.count() == odd_docs.count() and found.filter("score IS NULL OR isnan(score)").count() == 0
    assert lattice_lm.score_texts(no_docs, ranks, F.lit(True)).count() == 0
    assert lattice_lm.score_texts(odd_docs, ranks, F.lit(False)).filter("n_known > 0").count() == 0


def test_scores_are_probabilities_of_whole_texts(spark, tmp_path):
    """Against the formula, with a vocabulary of single bytes and a few pairs."""
    ranks = tmp_path / "ranks"
    ranks.write_bytes(b"\n".join(base64.b64encode(t) + f" {i}".encode() for i, t in enumerate(TOKENS)))
    texts = ["ab abc ab", "abc b", "", None, "AB bc", "cab new"]
    docs = spark.createDataFrame([(i, t, i < 4) for i, t in enumerate(texts)], "doc_id int, text string, known boolean")
    split = [(t or "").lower().encode().split() for t in texts]
    seen = Counter(w for words in split[:4] for w in words)
    n, v = sum(seen.values()) + 4, len(seen) + 1
    lattice = lattice_lm.Lattice(TOKENS, lattice_lm.fit_scores(
        spark.createDataFrame([(w, c) for w, c in seen.items()], "word binary, n long"), TOKENS))
    end = 1 / (v + 2)
    for row in lattice_lm.score_texts(docs, str(ranks), F.col("known")).collect():
        want = math.log10((4 + (v + 1) * end) / (n + v + 1))
        for word in split[row["doc_id"]]:
            new = math.exp(lattice.word_scores([b" " + word])[0]) * (1 - end)
            want += math.log10((seen[word] + (v + 1) * new) / (n + v + 1))
        assert math.isclose(row["score"], want, rel_tol=1e-9)


def test_rows_keep_their_scores_after_a_shuffle(spark, ranks):
    rows = [(i, " ".join(["word", "other", f"w{i}"][: i % 3 + 1])) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(7).groupBy("doc_id").agg(
        F.first("text").alias("text"))
    found = lattice_lm.score_texts(docs, ranks, F.col("doc_id") % 2 == 0).collect()
    assert sorted((r["doc_id"], r["n_tokens"]) for r in found) == [(i, i % 3 + 2) for i in range(1000)]
