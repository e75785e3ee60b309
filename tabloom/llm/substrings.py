"""Removal of word sequences that occur more than once in a corpus.

Every window of a fixed number of words gets a Rabin-Karp hash. The hashes are dealt
out to buckets by value and counted there. Hashes seen at least twice go back to the
documents that hold them, where overlapping windows merge into maximal intervals.

Tasks send hashes packed (7 bytes a window and about one for its document), and a hash
that repeats within one batch of documents only once, so a passage that a third of all
documents share does not fill its bucket. A hash's first byte follows from its bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tabloom.llm.words import row_slices, span_hashes, text_chunks, word_hashes, word_spans

_ARROW = pa.schema([("bucket", pa.int32()), ("batch", pa.int64()), ("keys", pa.binary()),
                    ("rows", pa.binary()), ("hashes", pa.binary())])
_PACKED = "batch long, keys binary, rows binary, hashes binary"
_KEPT_BITS = np.uint64(2**56 - 1)
# Text whose windows one bucket holds: about 4 million hashes, sorted within one task.
_BUCKET_BYTES = 24 << 20


def _window_hashes(column: pa.Array, window: int):
    """Per chunk of whole texts: first row, the words' bytes, and the hash of every
    window with the number of windows before each text."""
    for first, end, data, offsets in text_chunks(column):
        starts, ends, words = word_spans(data, offsets)
        each = word_hashes(data, starts, ends)
        count = np.maximum(np.diff(words) - window + 1, 0)
        before = np.concatenate(([0], np.cumsum(count)))
        at = np.arange(before[-1]) + np.repeat(words[:-1] - before[:-1], count)
        yield first, data, starts, ends, words, span_hashes(each, at, at + window), before


def _narrow(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def _wide(packed: bytes) -> np.ndarray:
    """Hashes without their first byte."""
    out = np.zeros((len(packed) // 7, 8), dtype=np.uint8)
    out[:, :7] = np.frombuffer(packed, np.uint8).reshape(-1, 7)
    return out.view("<u8")[:, 0]


def _packed(rows: np.ndarray, hashes: np.ndarray) -> list[bytes]:
    """Hashes with the row numbers of their documents, which never fall. Most steps between
    them fit one byte; the other three bytes are stored apart, where they compress away."""
    steps = np.diff(rows, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4)
    return [steps.T.tobytes(), _narrow(hashes)]


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    steps = np.frombuffer(row["rows"], np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0]
    return np.cumsum(steps, dtype=np.int64), _wide(row["hashes"])


def _repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur more than once, and which come first among equal ones."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    repeated, first = np.zeros((2, len(hashes)), dtype=bool)
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    first[order] = np.concatenate(([True], ~same))[: len(hashes)]
    return repeated, first


def repeated_windows(docs: DataFrame, text: str, key: str, window: int) -> DataFrame:
    """(key, hashes): for each key with such windows, the packed hashes of its windows that
    occur more than once in all of ``docs``. ``key`` is a column of longs."""
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    bits = max(8, (int(size) // _BUCKET_BYTES).bit_length())
    dealt = StructType.fromDDL(f"bucket int, {_PACKED}")

    def deal(batches):
        for batch in batches:
            keys = batch.column(0).to_numpy()
            # Hashes are dealt to buckets chunk by chunk, and equal ones are looked for in one
            # bucket at a time: besides 12 bytes a window, only small arrays are held.
            chunks = []
            for first, *_, each, before in _window_hashes(batch.column(1), window):
                bucket = (each >> np.uint64(64 - bits)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                own = np.repeat(np.arange(first, first + len(before) - 1, dtype=np.int32), np.diff(before))
                names, starts = np.unique(bucket[order], return_index=True)
                chunks.append((dict(zip(names.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(each)]))),
                               own[order], each[order]))
            named = sorted({name for chunk, *_ in chunks for name in chunk})
            if not named:
                continue
            # The same if the task runs again; batches that only start alike differ.
            name = int(np.uint64(xxhash.xxh64_intdigest(keys.tobytes())).view(np.int64))
            within = [], []
            for bucket in named:
                parts = [(own[slice(*chunk[bucket])], each[slice(*chunk[bucket])])
                         for chunk, own, each in chunks if bucket in chunk]
                own, hashes = (np.concatenate(x) for x in zip(*parts))
                repeated, first = _repeats(hashes)
                within[0].append(own[repeated])
                within[1].append(hashes[repeated])
                yield message([bucket, name, None, *_packed(own[first], hashes[first])])
            own, hashes = (np.concatenate(x) for x in within)
            order = np.argsort(own, kind="stable")
            # The row with the keys also has the hits found within the batch.
            yield message([name % 2**bits, name, keys.tobytes(), *_packed(own[order], hashes[order])])

    def message(row: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(dealt.names, row))], _ARROW)

    def count(table: pa.Table) -> pa.Table:
        """The hits of one bucket, for each batch of documents."""
        rows = table.to_pylist()
        parts = [_unpacked(row) for row in rows]
        sizes = [len(hashes) for _, hashes in parts]
        hit = np.repeat([row["keys"] is not None for row in rows], sizes)
        hit[~hit] = _repeats(np.concatenate([hashes for _, hashes in parts])[~hit])[0]
        out = []
        for row, (at, hashes), own in zip(rows, parts, np.split(hit, np.cumsum(sizes)[:-1])):
            if own.any() or row["keys"] is not None:
                found = [row["batch"], row["keys"], *_packed(at[own], hashes[own])]
                out.append(dict(zip(dealt.names[1:], found)))
        return pa.Table.from_pylist(out, pa.schema(list(_ARROW)[1:]))

    def gather(table: pa.Table) -> pa.Table:
        """All hits of one batch of documents, for each key."""
        rows = table.to_pylist()
        # Batches with the same rows share a name. Their documents then get each other's
        # hashes too: all of these do repeat, but not each is a window of the document.
        listed = [np.frombuffer(row["keys"], np.int64) for row in rows if row["keys"] is not None]
        at, hashes = (np.concatenate(x) for x in zip(*map(_unpacked, rows)))
        out: dict[int, bytes] = {}
        for keys in listed:
            inside = at < len(keys)
            order = np.argsort(at[inside], kind="stable")
            found, first = np.unique(at[inside][order], return_index=True)
            for row, own in zip(found, np.split(hashes[inside][order], first[1:])):
                out[int(keys[row])] = out.get(int(keys[row]), b"") + _narrow(own)
        return pa.table({"key": pa.array(out.keys(), pa.int64()),
                         "hashes": pa.array(out.values(), pa.binary())})

    return (docs.select(F.col(key), F.col(text)).mapInArrow(deal, dealt)
            .groupBy("bucket").applyInArrow(count, _PACKED)
            .groupBy("batch").applyInArrow(gather, "key long, hashes binary")
            .dropDuplicates(["key"]))  # equal rows in two batches have equal hits


def remove_repeats(docs: DataFrame, window: int, text: str = "text",
                   key: str = "doc_id") -> DataFrame:
    """Cut every word covered by a window of ``window`` words that also starts anywhere
    else, in the same document or another. All copies lose it; windows are judged on the
    input. ``text`` moves to the end, followed by ``n_words`` (of the input) and
    ``removed``, the maximal intervals of removed words (first, end).

    What remains on both sides of a cut is joined by a space; all other white space, and
    a text without repeats, stays as it was. Null texts stay null and have no words.
    ``key`` only helps to tell rows apart; it may be null or repeat.
    """
    made = ("n_words", "removed")
    names = [c for c in docs.columns if c not in (text, *made)]
    # Rows that agree in this key have the same text, and so the same repeats.
    keyed = docs.select(*[F.col(f"`{c}`") for c in names], F.col(f"`{text}`"),
                        F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`")).alias("_key"))
    found = repeated_windows(keyed.select("_key", F.col(f"`{text}`").alias("_text")),
                             "_text", "_key", window).toDF("_found", "_repeats")
    joined = keyed.join(found, F.col("_key") == F.col("_found"), "left").drop("_key", "_found")

    def cut(batches):
        for batch in row_slices(batches):
            texts, repeats = batch.columns[-2:]
            out, sizes, spans = texts.to_pylist(), [], []
            for first, data, starts, ends, words, hashes, before in _window_hashes(texts, window):
                for i in range(len(words) - 1):
                    a, b = words[i], words[i + 1]
                    sizes.append(int(b - a))
                    spans.append([])
                    packed = repeats[first + i].as_py()
                    if not packed:
                        continue
                    own = hashes[before[i] : before[i + 1]]
                    hit = np.isin(own & _KEPT_BITS, _wide(packed))
                    at = np.flatnonzero(hit)
                    if not len(at):  # hashes of another document with an equal key
                        continue
                    gap = np.flatnonzero(np.diff(at) > window)
                    low, high = at[np.append(0, gap + 1)], at[np.append(gap, -1)] + window
                    spans[-1] = [{"first": int(x), "end": int(y)} for x, y in zip(low, high)]
                    kept = zip(np.append(0, high).tolist(), np.append(low, b - a).tolist())
                    out[first + i] = b" ".join(
                        data[starts[a + x] : ends[a + y - 1]].tobytes()
                        for x, y in kept if x < y).decode()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(out, pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))],
                [*batch.schema.names[:-1], *made])

    interval = StructType().add("first", "long").add("end", "long")
    schema = joined.drop("_repeats").schema.add("n_words", "long").add("removed", ArrayType(interval))
    return joined.mapInArrow(cut, schema)
