from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from tabloom.llm import bpe, queries

PARTS = ["a", "e", "t", "th", "ing", "é", "ß", " ", "\n", "1", "日本", "_", "A", "aaaa", "--", "ñ", "\t", "😀"]


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return bpe.Vocabulary(open(ranks, "rb").read())


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks,
                             special_tokens={})


def random_text(draw, most=40):
    return "".join(draw.choices(PARTS, k=draw.randint(0, most)))


def test_same_ids_as_tiktoken(ranks, reference):
    encoder, draw = bpe.Encoder(open(ranks, "rb").read(), bpe.SPLIT_PATTERN), random.Random(1)
    for text in [random_text(draw) for _ in range(3000)] + ["a" * 5000, " " * 300, "é" * 200]:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_appends_and_edits_give_the_encoding_of_the_result(vocabulary):
    draw = random.Random(2)
    for _ in range(300):
        whole, more = random_text(draw, 60).encode(), random_text(draw).encode()
        prefixes = bpe.Prefixes(vocabulary, whole)
        prefixes.append(more)
        assert prefixes.last == bpe.Prefixes(vocabulary, whole + more).last
        start = draw.randint(0, len(prefixes.piece))
        stop = draw.randint(start, len(prefixes.piece))
        edited = prefixes.piece[:start] + b"new" + prefixes.piece[stop:]
        prefixes.replace(start, stop, b"new")
        assert (prefixes.piece, prefixes.last) == (edited, bpe.Prefixes(vocabulary, edited).last)


def test_odd_rows(odd_docs, no_docs, ranks):
    ids = bpe.encode_texts(odd_docs, ranks, ids="score")
    assert ids.columns == ["doc_id", "lang", "source", "score"]
    back = bpe.decode_texts(ids, ranks, ids="score").collect()
    wanted = sorted((r.text or "").encode() for r in odd_docs.collect())
    assert sorted(bytes(r.text) for r in back) == wanted
    assert bpe.encode_texts(no_docs, ranks).count() == 0


def test_documents_of_the_small_table(spark, small, reference):
    import hashlib
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for row in queries.encoded_documents(spark, small).collect():
        ids = np.array(reference.encode_ordinary(texts[row.doc_id]), dtype="<u4")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
