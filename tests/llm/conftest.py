from __future__ import annotations

import pytest

# Made up for the tests: texts with every oddity the operators must stand.
ODD_TEXTS = [None, "", " \t\n", "a", "A a a", "one two  three\nfour", "one two  three\nfour",
             "日本語 текст ñandú 😀", "x" * 3000, "word " * 2000, "\\ <turn user> </turn>", "1234 5678"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with nulls in every column, repeated rows and a clashing extra column."""
    rows = [(i if i != 3 else None, t, None if i % 3 else "en", f"s{i % 2}" if i % 4 else None, i)
            for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5]],
                                 "doc_id long, text string, lang string, source string, score int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def ranks():
    import os
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
