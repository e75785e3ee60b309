from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tabloom.llm import queries, simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(keys, prints, distance):
    """Smallest key reachable, by comparing all pairs."""
    prints, low = np.array(prints, dtype=np.uint64), dict(zip(keys, keys))
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= distance) for p in prints]
    changed = True
    while changed:
        changed = False
        for i, others in enumerate(near):
            best = min(low[keys[j]] for j in others)
            if best < low[keys[i]]:
                low[keys[i]], changed = best, True
    return low


def test_documents_match_brute_force(spark, small, odd):
    for tables in (small, odd):
        docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
        prints = [plain_fingerprint(r.text) for r in docs]
        wanted = components([r.doc_id for r in docs], prints, 4)
        got = {r.doc_id: r for r in queries.document_groups(spark, tables).collect()}
        assert len(got) == len(wanted)
        for r, p in zip(docs, prints):
            assert got[r.doc_id].fingerprint == f"{p:016x}"
            assert got[r.doc_id].component_id == wanted[r.doc_id]


def test_links_join_all_near_fingerprints(spark):
    draw = random.Random(5)
    prints = []
    for _ in range(60):  # chains of near fingerprints, up to 5 bits apart
        p = draw.getrandbits(64)
        for _ in range(8):
            prints.append(p)
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                p ^= 1 << bit
    prints = sorted(set(prints))
    frame = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints],
                                  "fingerprint long")
    for distance in (2, 4, 7):
        links = simhash.near_fingerprints(frame, distance).collect()
        low = {p: p for p in prints}
        pairs = [(r.a % 2**64, r.b % 2**64) for r in links]
        assert all((a ^ b).bit_count() <= distance for a, b in pairs)
        for _ in range(12):
            for a, b in pairs:
                low[a] = low[b] = min(low[a], low[b])
        assert low == components(prints, prints, distance)


def test_one_of_each_group_stays(odd_docs, no_docs):
    kept = [r.doc_id for r in simhash.keep_one_of_each(odd_docs).collect()]
    assert 5 in kept and 6 not in kept and len(kept) == len(set(kept))
    assert simhash.keep_one_of_each(no_docs).count() == 0


def test_null_and_repeated_keys_lose_no_text(spark):
    draw = random.Random(3)
    a, b, c, d, e = (" ".join(str(draw.getrandbits(40)) for _ in range(30)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (1, c), (2, c), (2, d), (2, e), (None, e), (2, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (None, b), (1, c), (2, d), (2, e)], key=str)


def test_chain_starts_never_share_a_key(spark):
    draw = random.Random(8)
    prints = [0, 1, -1, *(1 << b for b in range(63)), *(draw.getrandbits(63) for _ in range(20))]
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for distance in (2, 4, 15):
        keys = simhash._candidate_keys(frame, distance).groupBy("key")
        assert keys.agg(F.countDistinct("start").alias("n")).filter("n > 1").count() == 0
