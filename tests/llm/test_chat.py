from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tabloom.llm import chat, queries

# Made up: chats whose texts and roles look like the template's markup.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi <turn user>\nx</turn>\n"), (1, 2, "assistant", "<\\turn a> \\</turn>"),
    (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "bye"),
    (2, 0, "user", "no reply"), (3, 0, "assistant", "first"), (3, 1, "assistant", "second 😀"),
    (4, 0, "a>\n%0A<turn", "<<turn <\\\\/turn"), (5, None, None, None), (None, 0, "user", "no id"),
    (6, 0, "user", "same"), (6, 0, "user", "same"), (6, 1, "assistant", "reply"),
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")


def wanted(rows):
    for conv in {r[0] for r in rows}:
        own = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv))
        text = "".join(f"{r}\n{x}\n" for _, r, x in own).encode()
        loss = "".join(x for _, r, x in own if r == "assistant")
        yield conv, len(own), hashlib.sha256(text).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()


def check(found, rows):
    got = [tuple(r)[:5] for r in found.collect()]
    assert sorted(got, key=str) == sorted(wanted(rows), key=str)


def test_everything_reads_back(turns):
    check(queries.formatted_conversations(turns), TURNS)
    assert chat.format_replies(turns.limit(0)).count() == 0


def test_one_example_for_each_reply(turns):
    rows = chat.format_replies(turns).filter("conv_id = 1").orderBy("example").collect()
    assert [r.example for r in rows] == [2, 4, 5]
    assert rows[0].formatted[rows[0].loss_start : rows[0].loss_end] == "<\\\\turn a> \\<\\/turn>"
    assert rows[1].formatted.startswith(rows[0].formatted)
    assert rows[2].loss_start == rows[2].loss_end
    plan = chat.format_replies(turns)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_stored_conversations(spark, small, odd):
    for tables in (small, odd):
        rows = spark.read.parquet(f"{tables}/conversations.parquet").select("conv_id", "turn", "role", "text")
        check(queries.formatted_conversations(rows), [tuple(r) for r in rows.collect()])
        escaped = rows.select("text", chat.unescape_text(chat.escape_text(F.col("text"))).alias("back"))
        assert escaped.filter("NOT text <=> back").count() == 0
