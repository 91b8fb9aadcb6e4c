"""Pack tokenized documents into training rows of a fixed length.

Each task gathers documents up to a token budget and packs them by best-fit
decreasing: the longest piece first, into the fullest row that still has room,
found by a segment tree over the free lengths.  Documents longer than a row are
split into pieces that keep their order and lose no token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.bpe import encoder, tokenizer_definition
from ledgerloom.sources.tables import read_table

ROW_TOKENS = 2048
BUDGET_TOKENS = 1 << 21
SCHEMA = pa.schema([
    ("shard", pa.int32()), ("row", pa.int64()), ("ids", pa.binary()), ("positions", pa.binary()),
    ("cumulative_lengths", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())), ("doc_offsets", pa.list_(pa.int64())),
])
SPARK_SCHEMA = (
    "shard int, row long, ids binary, positions binary, cumulative_lengths array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)


class FreeLengths:
    """Open rows by free length, with a search for the smallest that suffices."""

    def __init__(self, longest: int):
        self.size = 1 << longest.bit_length()
        self.counts = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(self.size)]

    def _add(self, free: int, change: int) -> None:
        node = free + self.size
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        self._add(free, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (free length, row) of the tightest row, if any has room."""
        node = length + self.size
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.size
        self._add(free, -1)
        return free, self.rows[free].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows as lists of item numbers; every length is between 1 and the capacity."""
    rows: list[list[int]] = []
    open_rows = FreeLengths(capacity)
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = open_rows.take(lengths[item])
        if found is None:
            found = capacity, len(rows)
            rows.append([])
        free, row = found
        rows[row].append(item)
        if free > lengths[item]:
            open_rows.put(free - lengths[item], row)
    return rows


def packed_rows(docs: DataFrame, definition: str, row_tokens: int = ROW_TOKENS, pad_id: int = 0) -> DataFrame:
    """One row per packed sequence of the documents' (doc_id, text).

    ``ids`` and ``positions`` are little-endian arrays of ``row_tokens``
    numbers, 16-bit where the vocabulary and the row length allow and else
    32-bit; stacked, they form the id matrix and the position matrix.  Segment
    i of a row spans ``cumulative_lengths[i]`` to ``[i + 1]``, holds tokens of
    ``doc_ids[i]`` from token ``doc_offsets[i]`` on, and its positions restart
    at 0.  The rest of the row is padding.  Texts that are null or have no
    token take no place; repeated documents are packed as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        id_type = "<u2" if max(len(own.names), pad_id + 1) <= 1 << 16 else "<u4"
        position_type = "<u2" if row_tokens <= 1 << 16 else "<u4"
        counting = np.arange(row_tokens, dtype=position_type)
        shard, made = TaskContext.get().partitionId(), 0

        def rows(pieces: list[tuple[int | None, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            nonlocal made
            packed = best_fit_decreasing([len(p[2]) for p in pieces], row_tokens)
            for start in range(0, len(packed), 1024):
                out = []
                for members in packed[start : start + 1024]:
                    ids = np.full(row_tokens, pad_id, dtype=id_type)
                    positions = np.zeros(row_tokens, dtype=position_type)
                    ends = [0]
                    for item in members:
                        piece = pieces[item][2]
                        end = ends[-1] + len(piece)
                        ids[ends[-1] : end] = piece
                        positions[ends[-1] : end] = counting[: len(piece)]
                        ends.append(end)
                    out.append((shard, made, ids.tobytes(), positions.tobytes(), ends, [pieces[i][0] for i in members], [pieces[i][1] for i in members]))
                    made += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), SCHEMA)], schema=SCHEMA)

        waiting, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(own.encode(text.as_py()), dtype="<u4").astype(id_type)
                for at in range(0, len(ids), row_tokens):
                    waiting.append((doc_id, at, ids[at : at + row_tokens]))
                tokens += len(ids)
                if tokens >= BUDGET_TOKENS:
                    yield from rows(waiting)
                    waiting, tokens = [], 0
        if waiting:
            yield from rows(waiting)

    return docs.select("doc_id", "text").mapInArrow(pack, SPARK_SCHEMA)


def write_packed(packed: DataFrame, path: str) -> None:
    """Write packed rows as Parquet to a new folder; an existing one is an error."""
    packed.write.parquet(path)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document, tokenized and packed into rows of 2,048 tokens."""
    return packed_rows(read_table(spark, root, "documents"), tokenizer_definition())
