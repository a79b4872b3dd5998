"""Packing documents into training sequences of several context lengths.

Documents are cut into full windows of the longest context; what is left of each is
routed to the shortest context that holds it. Contexts are packed from the longest
piece down. The gap that a piece leaves in its window is filled with the longest
waiting pieces of the shorter contexts that fit, and the last ids of a gap are cut from
the shortest piece left. So windows are full, and only the last one of a task can need
padding. Windows of one context are then dealt to step groups of equal size in a
snake by attention cost (the sum of squared piece lengths), which evens out steps.

Each task packs its own documents as they stream by and keeps a bounded pool of
pieces: no shuffle, no sort, and a rerun of a lost task gives the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import tables
from tripcast.llm.encoding import encoded_batches, tokenizer_json

CONTEXTS = (128, 256, 512, 1024)
POOL_TOKENS = 2_000_000
STEP_TOKENS = 65_536

Piece = tuple[int, int, int]  # document's place in the pool, start, length


class Pool:
    """Waiting pieces by length; finds the longest one that fits in constant time."""

    def __init__(self, longest: int) -> None:
        self.by_length: list[list[Piece]] = [[] for _ in range(longest + 1)]
        self.filled = 0

    def add(self, piece: Piece) -> None:
        self.by_length[piece[2]].append(piece)
        self.filled |= 1 << piece[2]

    def take(self, length: int) -> Piece:
        piece = self.by_length[length].pop()
        if not self.by_length[length]:
            self.filled ^= 1 << length
        return piece

    def longest(self, most: int) -> int:
        """Length of the longest piece of at most ``most`` ids, or 0."""
        return max(0, (self.filled & ((2 << most) - 1)).bit_length() - 1)

    def shortest(self) -> int:
        return (self.filled & -self.filled).bit_length() - 1


def fill_window(pool: Pool, contexts: tuple[int, ...]) -> tuple[int, list[Piece]]:
    """Take the longest waiting piece and fill its window; returns the context and its pieces."""
    window = [pool.take(pool.longest(contexts[-1]))]
    context = next(size for size in contexts if size >= window[0][2])
    gap = context - window[0][2]
    while gap and pool.filled:
        if length := pool.longest(gap):
            window.append(pool.take(length))
        else:
            doc, start, length = pool.take(pool.shortest())
            window.append((doc, start, gap))
            pool.add((doc, start + gap, length - gap))
        gap -= window[-1][2]
    return context, window


def pack_pieces(lengths: list[int], contexts: tuple[int, ...], pool: Pool | None = None,
                last: bool = True) -> list[tuple[int, list[Piece]]]:
    """Windows ``(context, pieces)`` for documents of these lengths.

    If ``last`` is false, a window that could not be filled goes back to ``pool``.
    """
    pool, full = pool or Pool(contexts[-1]), contexts[-1]
    windows = []
    for doc, length in enumerate(lengths):
        windows += [(full, [(doc, start, full)]) for start in range(0, length - full + 1, full)]
        if length % full:
            pool.add((doc, length - length % full, length % full))
    while pool.filled:
        context, window = fill_window(pool, contexts)
        used = sum(piece[2] for piece in window)
        if used == context:
            windows.append((context, window))
        elif not last:
            for piece in window:
                pool.add(piece)
            break
        elif used < contexts[0]:
            windows.append((full, window))
        else:  # shorter windows hold most of the rest without padding
            part = max(size for size in contexts if size <= used)
            head: list[Piece] = []
            for doc, start, length in window:
                cut = min(length, part)
                if cut:
                    head.append((doc, start, cut))
                if length > cut:
                    pool.add((doc, start + cut, length - cut))
                part -= cut
            windows.append((sum(piece[2] for piece in head), head))
    return windows


def step_groups(windows: list[tuple[int, list[Piece]]], step_tokens: int) -> list[int]:
    """A step group for each window: one context per group, equal sizes, even attention cost."""
    groups, base = [0] * len(windows), 0
    for context in sorted({context for context, _ in windows}):
        own = [i for i, window in enumerate(windows) if window[0] == context]
        own.sort(key=lambda i: -sum(piece[2] ** 2 for piece in windows[i][1]))
        count = -(-len(own) * context // step_tokens)
        for rank, i in enumerate(own):
            lap, at = divmod(rank, count)
            groups[i] = base + (count - 1 - at if lap % 2 else at)
        base += count
    return groups


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
                   contexts: tuple[int, ...] = CONTEXTS, pool_tokens: int = POOL_TOKENS,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Pack the token ids of all documents; one row per piece.

    ``tokenizer`` is the content of a tokenizer file. Each document gets ``end_id``
    appended, so null and empty texts have one id. Columns: the id, ``start`` and
    ``length`` of the piece in its document, ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence, ``context`` (its padded length), ``step_group`` and ``ids``, the piece's ids as
    little-endian unsigned 32-bit integers. Every id lies in exactly one piece. Rows
    that repeat an id, or have none, are packed as documents of their own.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    config = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        sequences = groups = 0
        keys: list = []
        tokens: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequences, groups
            windows = pack_pieces([len(ids) for ids in tokens], contexts)
            steps = step_groups(windows, step_tokens)
            rows = []
            for (context, window), step in zip(windows, steps):
                offset = 0
                for doc, start, length in window:
                    rows.append((keys[doc], start, length, len(tokens[doc]), task + sequences, offset, context,
                                 task + groups + step, tokens[doc][start:start + length].tobytes()))
                    offset += length
                sequences += 1
            groups += max(steps, default=-1) + 1
            keys.clear()
            tokens.clear()
            columns = list(zip(*rows))
            types = [key_type, *[pa.int64()] * 7, pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "context", "step_group", "ids"]
        key_type, held = pa.int64(), 0

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal key_type
            for batch in batches:
                key_type = batch.schema.types[0]
                yield batch

        for ids, found in encoded_batches(typed(), config.value):
            for key, one in zip(ids, found):
                keys.append(key)
                tokens.append(np.append(one, np.uint32(end_id)).astype("<u4"))
                held += len(tokens[-1])
                if held >= pool_tokens:
                    yield from flush()
                    held = 0
        if keys:
            yield from flush()

    schema = (f"id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, "
              "context long, step_group long, ids binary")
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of the ``documents`` table lies in sequences of at most 1024 ids."""
    pieces = pack_documents(tables.read(spark, data_dir, "documents"), tokenizer_json("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "context", "step_group")
