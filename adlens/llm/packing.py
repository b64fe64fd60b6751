"""Packing tokenised documents into sequences of a fixed length.

Each partition packs its documents as they come, with a fixed number of open
windows. A piece goes into the fullest window that still has room for it. If none
has, a new window is opened, and once too many are open, the fullest is closed.
What is open at the end of a partition is merged: the leftovers of a few dozen
partitions are laid end to end and cut at the window length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import settle, text_of
from adlens.llm.tokens import ID_BYTES, word_tokenizer

WINDOW = 2048
OPEN_WINDOWS = 64
END_ID = 1
PARTITIONS_PER_MERGE = 32
ROWS_AT_ONCE = 500

Piece = tuple  # doc_id, start, ids, doc_tokens

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
ARROW_SCHEMA = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())]
)


class OpenWindows:
    """At most ``most`` windows that wait for more pieces."""

    def __init__(self, window: int, most: int):
        self.window, self.most = window, most
        self._free: list[tuple[int, int]] = []  # room and number of each open window, fullest first
        self._pieces: dict[int, list[Piece]] = {}
        self._opened = 0

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place a piece; returns the pieces of a window that this closes."""
        size = len(piece[2]) // ID_BYTES
        at = bisect_left(self._free, (size, -1))
        if at < len(self._free):
            room, number = self._free.pop(at)
        else:
            room, number = self.window, self._opened
            self._opened += 1
            self._pieces[number] = []
        self._pieces[number].append(piece)
        if room == size:
            return self._pieces.pop(number)
        insort(self._free, (room - size, number))
        if len(self._free) > self.most:
            return self._pieces.pop(self._free.pop(0)[1])
        return None

    def rest(self) -> Iterator[list[Piece]]:
        yield from self._pieces.values()


def _rows(pieces: list[Piece], sequence: int | None) -> list[tuple]:
    rows, offset = [], 0
    for doc_id, start, ids, doc_tokens in pieces:
        length = len(ids) // ID_BYTES
        rows.append((doc_id, start, length, doc_tokens, sequence, offset, ids))
        offset += length
    return rows


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(ARROW_SCHEMA)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARROW_SCHEMA, strict=True)], schema=ARROW_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    open_windows: int = OPEN_WINDOWS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Each document is its token ids and then ``end_id``. Returns one row per piece:
    ``doc_id``; ``start`` and ``length``, in tokens of its document; ``doc_tokens``;
    ``sequence_id`` and ``offset``, its place; and ``ids``, its tokens as
    little-endian 32-bit integers.

    - Documents longer than a window are cut into full windows and a rest.
    - A null text is packed like an empty one, as its end alone.
    - Rows that repeat an id are packed as documents of their own.
    - A sequence is short by what its pieces leave free, which is for padding.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer).encode
        end = end_id.to_bytes(ID_BYTES, "little")
        task = TaskContext.get().partitionId()
        number = task << 32
        full = window * ID_BYTES
        opened = OpenWindows(window, open_windows)
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                part, rows = batch.slice(i, ROWS_AT_ONCE), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = encode(text) + end
                    tokens = len(ids) // ID_BYTES
                    for at in range(0, len(ids), full):
                        piece = (doc_id, at // ID_BYTES, ids[at : at + full], tokens)
                        closed = [piece] if len(piece[2]) == full else opened.add(piece)
                        if closed:
                            rows += _rows(closed, number)
                            number += 1
                yield _batch(rows)
        for pieces in opened.rest():
            yield _batch(_rows(pieces, None)).set_column(4, "sequence_id", pa.array([-1 - task] * len(pieces), pa.int64()))

    packed = settle(docs.select(F.col(key).cast("long").alias("doc_id"), text_of(text).alias("text")).mapInArrow(pack, PIECE_SCHEMA), "packed")

    def merge(group: tuple, left: pd.DataFrame) -> pd.DataFrame:
        """Lay leftover pieces end to end in new sequences."""
        rows, number, used = [], (1 << 62) + (int(group[0]) << 32), 0
        left = left.sort_values(["doc_id", "start", "sequence_id", "offset"])
        for doc_id, start, ids, tokens in zip(left["doc_id"], left["start"], left["ids"], left["doc_tokens"], strict=True):
            at = 0
            while at < len(ids):
                take = min(len(ids) - at, (window - used) * ID_BYTES)
                length = take // ID_BYTES
                rows.append((doc_id, start + at // ID_BYTES, length, tokens, number, used, ids[at : at + take]))
                at, used = at + take, used + length
                if used == window:
                    number, used = number + 1, 0
        return pd.DataFrame(rows, columns=ARROW_SCHEMA.names)

    group = F.floor((-1 - F.col("sequence_id")) / PARTITIONS_PER_MERGE).alias("group")
    merged = packed.where("sequence_id < 0").groupBy(group).applyInPandas(merge, PIECE_SCHEMA)
    return packed.where("sequence_id >= 0").unionByName(merged)
