"""Byte-level BPE encoding and decoding by a table of merge ranks."""

from __future__ import annotations

import base64
import functools
import heapq
import os
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.text_pieces import piece_starts

#: Memory for pieces met before, after which a worker starts afresh, and what an
#: entry takes besides its bytes.
CACHE_BYTES, ENTRY_BYTES = 48 << 20, 180
#: Texts encoded at a time, so that a batch's texts and ids are not held twice.
TEXTS_AT_ONCE = 256
#: Pieces of more bytes than this are merged with a queue.
LONG_PIECE = 256


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Merges(dict):
    """Token ids of pieces (as little-endian 32-bit integers), made on demand."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.held = ranks, 0

    def __missing__(self, piece: bytes) -> bytes:
        if self.held > CACHE_BYTES:
            self.clear()
            self.held = 0
        whole = self.ranks.get(piece)
        ids = [whole] if whole is not None else [self.ranks[part] for part in merged(piece, self.ranks)]
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        self.held += len(piece) + len(packed) + ENTRY_BYTES
        return packed


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge neighbours of the lowest rank, leftmost first, while any can be."""
    if len(piece) > LONG_PIECE:
        return _merged_long(piece, ranks)
    get, never = ranks.get, len(ranks) + 1
    cuts = list(range(len(piece) + 1))
    pairs = [get(piece[i : i + 2], never) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) != never:
        i = pairs.index(lowest)
        del cuts[i + 1], pairs[i]
        if i:
            pairs[i - 1] = get(piece[cuts[i - 1] : cuts[i + 1]], never)
        if i < len(pairs):
            pairs[i] = get(piece[cuts[i] : cuts[i + 2]], never)
    return [piece[a:b] for a, b in pairwise(cuts)]


def _merged_long(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The same with a queue, in n log n steps.

    Queued pairs go stale when a neighbour merges; they are told by their
    length, which only grows.
    """
    after = list(range(1, len(piece) + 1))
    before = list(range(-1, len(piece) - 1))
    get, queue = ranks.get, []
    for i in range(len(piece) - 1):
        if (rank := get(piece[i : i + 2])) is not None:
            queue.append((rank, i, i + 2))
    heapq.heapify(queue)
    n = len(piece)
    while queue:
        _, i, end = heapq.heappop(queue)
        middle = after[i]
        if middle <= i or middle >= n or after[middle] != end:
            continue
        after[i] = end
        after[middle] = -1
        if end < n:
            before[end] = i
            if (rank := get(piece[i : after[end]])) is not None:
                heapq.heappush(queue, (rank, i, after[end]))
        if (left := before[i]) >= 0 and (rank := get(piece[left:end])) is not None:
            heapq.heappush(queue, (rank, left, end))
    parts, i = [], 0
    while i < n:
        parts.append(piece[i : after[i]])
        i = after[i]
    return parts


@functools.lru_cache(maxsize=2)
def _codec(table: bytes) -> tuple[Merges, list[bytes]]:
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in table.splitlines() if line)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Merges(ranks), tokens


class ByteBpe:
    """Encoder and decoder for one table of ranks, usable inside tasks.

    The file is read once, where this is made, and travels with the tasks.
    """

    def __init__(self, ranks_path: str | None = None):
        with open(ranks_path or default_ranks(), "rb") as file:
            self.table = file.read()

    def __getstate__(self) -> dict:
        return {"table": self.table}

    @functools.cached_property
    def codec(self) -> tuple[Merges, list[bytes]]:
        return _codec(self.table)

    def encode(self, text: str) -> np.ndarray:
        merges, _ = self.codec
        data = text.encode()
        pieces = [data[a:b] for a, b in pairwise(piece_starts(text).tolist())]
        return np.frombuffer(b"".join(map(merges.__getitem__, pieces)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        _, tokens = self.codec
        return b"".join(map(tokens.__getitem__, ids.tolist()))

    @property
    def size(self) -> int:
        """The first id that no token uses."""
        return len(self.codec[1])


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids", bpe: ByteBpe | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text as ``ids_col``.

    A null or empty text has no ids.  Strings of special tokens are ordinary
    text.  An existing column of that name is replaced.
    """
    bpe = bpe or ByteBpe()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        def part(start: int) -> pa.Array:
            return int_lists([bpe.encode(text) if text else np.zeros(0, "<u4") for text in texts.slice(start, TEXTS_AT_ONCE).to_pylist()])

        return pa.concat_arrays([part(start) for start in range(0, max(1, len(texts)), TEXTS_AT_ONCE)])

    # Spark repeats a deterministic function in every expression on its result.
    return docs.withColumn(ids_col, encode.asNondeterministic()(F.col(text_col)))


def decode_ids(ids: Column, bpe: ByteBpe | None = None) -> Column:
    """The bytes that an array of token ids stands for; null for null."""
    bpe = bpe or ByteBpe()

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([None if ids is None else bpe.decode(ids) for ids in int_arrays(lists)], pa.binary())

    return decode(ids)


def int_lists(rows: list[np.ndarray]) -> pa.Array:
    """An Arrow column of integer lists from one array per row."""
    offsets = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


def int_arrays(lists: pa.Array) -> list[np.ndarray | None]:
    """One array per row of an Arrow column of integer lists; None for null."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
    valid = lists.is_valid().to_pylist()
    return [values[a:b] if ok else None for (a, b), ok in zip(pairwise(offsets.tolist()), valid, strict=True)]
