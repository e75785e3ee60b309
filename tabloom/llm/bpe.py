"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every byte prefix of a piece has exactly one last token in its encoding. A token
``t`` ending at a prefix is that last token if and only if merging would leave the
border between ``t`` and the last token of the rest alone. Storing the last token of
each prefix therefore encodes a piece in one pass, makes appending exact (earlier
entries never change), and lets an edit redo only the prefixes near it.
"""

from __future__ import annotations

import base64
import functools
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# The split pattern published with the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
_NEVER = 1 << 40
_SHARED_PREFIX = 48
_CACHED = 200_000
_PACK = struct.Struct("<I").pack


class Vocabulary:
    """Byte strings and their ranks, as in a ``.tiktoken`` file (base64, rank)."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, rank_lines.splitlines()) if token}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        if any(bytes([b]) not in self.ranks for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.longest = max(map(len, self.ranks))
        self._edges: dict[int, tuple[list, list] | None] = {}
        self._borders: dict[int, bool] = {}
        self._last: dict[bytes, int] = {}

    def _merged(self, piece: bytes, until: int) -> list[bytes]:
        """Plain merging of the lowest rank first, down to ``until`` parts."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > until:
            rank, at = min((self.ranks.get(a + b, _NEVER), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _token_edges(self, token: int) -> tuple[list, list] | None:
        """For both edges of a token, the parts that touch the edge while it is built,
        each with the rank of the merge that ends it. None: merging never builds it."""
        if token not in self._edges:
            text = self.tokens[token]
            left, right = [(text, _NEVER)], [(text, _NEVER)]
            halves = self._merged(text, 2)
            if len(text) > 1:
                if len(halves) != 2:
                    self._edges[token] = None
                    return None
                for own, half, side in ((left, halves[0], 0), (right, halves[1], 1)):
                    inner = self._token_edges(self.ranks[half])
                    own += [(part, min(end, token)) for part, end in inner[side]]
            self._edges[token] = (left, right)
        return self._edges[token]

    def border_holds(self, before: int, after: int) -> bool:
        """Whether merging leaves the border between two neighbouring tokens alone."""
        known = self._borders.get(before << 32 | after)
        if known is None:
            a, b = self._token_edges(before), self._token_edges(after)
            known = a is not None and b is not None and not any(
                # On a tie the merge further left comes first.
                (rank := self.ranks.get(x + y, _NEVER)) < x_end and rank <= y_end
                and rank < _NEVER
                for x, x_end in a[1] for y, y_end in b[0])
            if len(self._borders) >= _CACHED:
                self._borders.clear()
            self._borders[before << 32 | after] = known
        return known

    def last_token(self, prefix: bytes) -> int:
        """The last token of a short prefix, remembered for every piece that has it."""
        found = self._last.get(prefix)
        if found is None:
            for start in range(max(0, len(prefix) - self.longest), len(prefix)):
                found = self.ranks.get(prefix[start:])
                if found is None:
                    continue
                if not start:
                    if self._token_edges(found) is not None:
                        break
                    continue
                before = self.last_token(prefix[:start])
                holds = self._borders.get(before << 32 | found)
                if self.border_holds(before, found) if holds is None else holds:
                    break
            if len(self._last) >= _CACHED:
                self._last.clear()
            self._last[prefix] = found
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:  # a piece that is itself a token is never merged
            return [whole]
        if len(piece) > _SHARED_PREFIX:
            return Prefixes(self, piece).tokens()
        out = []
        while piece:
            out.append(self.last_token(piece))
            piece = piece[: -len(self.tokens[out[-1]])]
        return out[::-1]


class Prefixes:
    """The last token of every byte prefix of one piece."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary, self.piece, self.last = vocabulary, b"", [-1]
        self.append(piece)

    def _last_at(self, end: int) -> int:
        piece, last, v = self.piece, self.last, self.vocabulary
        for start in range(max(0, end - v.longest), end):
            token = v.ranks.get(piece[start:end])
            if token is not None and (v._token_edges(token) is not None if start == 0
                                      else v.border_holds(last[start], token)):
                return token
        raise AssertionError("single bytes are checked when the vocabulary is read")

    def append(self, more: bytes) -> None:
        self.piece += more
        for end in range(len(self.last), len(self.piece) + 1):
            self.last.append(self._last_at(end))

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Edit the piece; prefixes before the edit stay, and so do those after it once
        as many neighbouring entries as the longest token has bytes are unchanged."""
        old, rest = self.last, self.piece[stop:]
        shift = start + len(new) - stop
        self.piece, self.last = self.piece[:start] + new + rest, old[: start + 1]
        same = 0
        for end in range(start + 1, len(self.piece) + 1):
            self.last.append(self._last_at(end))
            before = end - shift
            same = same + 1 if before > stop and self.last[end] == old[before] else 0
            if same > self.vocabulary.longest:
                self.last += old[before + 1 :]
                break

    def tokens(self) -> list[int]:
        whole = self.vocabulary.ranks.get(self.piece)
        if whole is not None:  # a piece that is itself a token is never merged
            return [whole]
        out, end = [], len(self.piece)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class Encoder(dict):
    """Texts to token ids and back. As a dict it remembers the packed ids of pieces."""

    def __init__(self, rank_lines: bytes, pattern: str):
        super().__init__()
        self.vocabulary, self.split = Vocabulary(rank_lines), regex.compile(pattern).findall

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join(map(_PACK, self.vocabulary.encode_piece(piece.encode())))
        if len(self) >= _CACHED:
            self.clear()
        if len(piece) <= _SHARED_PREFIX:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__,
                            np.frombuffer(ids, dtype="<u4").tolist()))


@functools.lru_cache(maxsize=2)
def encoder(rank_lines: bytes, pattern: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(rank_lines, pattern)


def _slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace column ``text`` by ``ids``: the text's token ids, packed as little-endian
    unsigned 32-bit integers.

    Null texts are encoded as empty ones. Every other column stays, even one called
    ``ids``, which the new column then replaces. The rank file (under 1 MB) is read once
    and sent to the executors.
    """
    lines = docs.sparkSession.sparkContext.broadcast(_read(rank_file))
    return _converted(docs, lines, pattern, text, ids, to_ids=True)


def decode_texts(docs: DataFrame, rank_file: str, ids: str = "token_ids", text: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace column ``ids`` by ``text``: the exact bytes of the encoded text (binary,
    because a cut sequence need not be valid UTF-8). Null ids give no bytes."""
    lines = docs.sparkSession.sparkContext.broadcast(_read(rank_file))
    return _converted(docs, lines, pattern, ids, text, to_ids=False)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _converted(docs: DataFrame, lines, pattern: str, source: str, target: str,
               to_ids: bool) -> DataFrame:
    kept = [f"`{c}`" for c in docs.columns if c not in (source, target)]
    laid_out = docs.selectExpr(*kept, f"`{source}`")

    def convert(batches):
        known = encoder(lines.value, pattern)
        run, empty = (known.encode, "") if to_ids else (known.decode, b"")
        for batch in _slices(batches):
            made = [run(x or empty) for x in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(made, pa.binary())],
                [*batch.schema.names[:-1], target])

    schema = laid_out.drop(source).schema.add(target, "binary")
    return laid_out.mapInArrow(convert, schema)
