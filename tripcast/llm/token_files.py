"""Token-id files from which single documents can be read.

A file holds the ids of consecutive documents in independent zstandard frames of whole
documents. Two skippable frames follow, which any zstandard tool ignores: an index of
the documents, and a seek table with each frame's compressed size, full size and
checksum (xxHash64, low 32 bits), in the layout of the public seekable format. A reader
fetches the end of a file and then only the frames that hold the documents it wants.

Ids take two bytes if the vocabulary allows it, else four, little-endian.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripcast.llm import tables
from tripcast.llm.encoding import encoded_batches, tokenizer_json
from tripcast.session import work_dir

FRAME_IDS = 131_072
INDEX_MAGIC, TABLE_MAGIC, END_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
MANIFEST = "file string, first_id long, docs long, tokens long"


def skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class TokenWriter:
    """Writes one file; documents arrive in the order in which they are stored."""

    def __init__(self, stream, width: int) -> None:
        self.stream, self.type = stream, np.dtype(f"<u{width}")
        self.packer = zstandard.ZstdCompressor(level=3)
        self.waiting: list[np.ndarray] = []
        self.frames: list[tuple[int, int, int]] = []
        self.docs: list[tuple[int, int, int]] = []
        self.held = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append((doc_id, len(ids), len(self.frames)))
        self.waiting.append(ids.astype(self.type))
        self.held += len(ids)
        if self.held >= FRAME_IDS:
            self.end_frame()

    def end_frame(self) -> None:
        if self.held:
            content = np.concatenate(self.waiting).tobytes()
            packed = self.packer.compress(content)
            self.stream.write(packed)
            self.frames.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
            self.waiting, self.held = [], 0

    def close(self) -> None:
        self.end_frame()
        index = self.packer.compress(np.array(self.docs, "<i8").reshape(-1, 3).tobytes())
        self.stream.write(skippable(INDEX_MAGIC, struct.pack("<B", self.type.itemsize) + index))
        table = b"".join(struct.pack("<III", *frame) for frame in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0x80, END_MAGIC)
        self.stream.write(skippable(TABLE_MAGIC, table))


class TokenReader:
    """Reads an index and single frames of one file."""

    def __init__(self, stream) -> None:
        self.stream, self.unpacker = stream, zstandard.ZstdDecompressor()
        size = stream.seek(0, io.SEEK_END)
        stream.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", stream.read(9))
        if magic != END_MAGIC:
            raise ValueError("not a token file, or cut short")
        table = size - 9 - 12 * count
        stream.seek(table)
        self.frames = np.frombuffer(stream.read(12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.starts = np.cumsum(self.frames[:, 0]) - self.frames[:, 0]
        # The index lies between the last frame and the seek table.
        stream.seek(int(self.frames[:, 0].sum()) + 8)
        index = stream.read(table - 8 - stream.tell())
        self.type = np.dtype(f"<u{index[0]}")
        self.docs = np.frombuffer(self.unpacker.decompress(index[1:]), "<i8").reshape(-1, 3)

    def frame(self, number: int) -> np.ndarray:
        packed, size, checksum = self.frames[number]
        self.stream.seek(int(self.starts[number]))
        content = self.unpacker.decompress(self.stream.read(int(packed)), max_output_size=int(size))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return np.frombuffer(content, self.type)

    def read(self, wanted: set[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
        """``(doc_id, ids before it in the file, ids)``; without ``wanted``, of all documents."""
        counts, before = self.docs[:, 1], np.cumsum(self.docs[:, 1]) - self.docs[:, 1]
        rows = range(len(self.docs)) if wanted is None else np.flatnonzero(np.isin(self.docs[:, 0], list(wanted)))
        current, content, base = -1, np.zeros(0, self.type), 0
        for row in rows:
            number = int(self.docs[row, 2])
            if number != current:
                current, content = number, self.frame(number)
                base = before[np.searchsorted(self.docs[:, 2], number)]
            at = before[row] - base
            yield int(self.docs[row, 0]), int(before[row]), content[at:at + counts[row]]


def file_system(folder: str) -> tuple[FileSystem, str]:
    """The store of a folder and the path there, also for the forms of a path that only Hadoop knows."""
    scheme, found, rest = folder.partition(":/")
    if found and scheme in ("s3a", "s3n"):
        return FileSystem.from_uri(f"s3:/{rest}")
    if found and scheme == "dbfs":  # mounted on every machine
        return FileSystem.from_uri(f"/dbfs/{rest.lstrip('/')}")
    return FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Write the ids of all documents under ``folder`` in ascending order of their integer id.

    ``tokenizer`` is the content of a tokenizer file; ``end_id`` closes every document, so
    null and empty texts have one id. Rows that repeat an id are stored one after the
    other; rows without an id come first, as id -1. Returns the manifest, one row per
    file: ``(file, first_id, docs, tokens)``. A repeated task writes the same file again
    under a name of its own and then puts it in place, so readers never see a part of one.
    """
    config = docs.sparkSession.sparkContext.broadcast(tokenizer)
    width = 2 if max(Tokenizer.from_str(tokenizer).get_vocab_size() - 1, end_id) < 65536 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        name = f"{root}/tokens-{TaskContext.get().partitionId():06d}.zst"
        part = f"{name}.{uuid.uuid4().hex}.part"
        tokens = count = 0
        first = writer = None
        for keys, found in encoded_batches(batches, config.value):
            for key, ids in zip(keys, found):
                if writer is None:
                    stream, first = files.open_output_stream(part), key
                    writer = TokenWriter(stream, width)
                writer.add(key, np.append(ids, np.uint32(end_id)))
                tokens, count = tokens + len(ids) + 1, count + 1
        if writer:
            writer.close()
            stream.close()
            files.move(part, name)
            yield pa.RecordBatch.from_pylist([{"file": name, "first_id": first, "docs": count, "tokens": tokens}])

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"), text_col)
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    return tables.materialise(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of the documents in the files of a manifest.

    ``start`` counts the ids of all documents before this one in all files; ``ids`` are
    unsigned 32-bit integers. With ``wanted (doc_id)``, only the frames that hold
    those documents are fetched and unpacked.
    """
    # One row per file: a running sum over the manifest stays small.
    placed = manifest.withColumn("before", F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens"))
    placed = placed.select("file", "before").repartition(max(1, manifest.count()))
    schema = "doc_id long, start long, n_tokens long, ids binary"

    def stored(file: str, before: int, only: set[int] | None) -> Iterator[pa.RecordBatch]:
        files, _ = file_system(folder)
        with files.open_input_file(file) as stream:
            rows, held = [], 0
            for key, start, ids in TokenReader(stream).read(only):
                rows.append((key, before + start, len(ids), ids.astype("<u4").tobytes()))
                held += len(ids)
                if held > 16 * FRAME_IDS:
                    yield batch(rows)
                    rows, held = [], 0
            if rows:
                yield batch(rows)

    def batch(rows: Iterable[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          ["doc_id", "start", "n_tokens", "ids"])

    def everything(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                yield from stored(row["file"], row["before"], None)

    if wanted is None:
        return placed.mapInArrow(everything, schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = file_system(folder)
        for rows in batches:
            for row in rows.to_pylist():
                with files.open_input_file(row["file"]) as stream:
                    docs = TokenReader(stream).docs
                    yield pa.RecordBatch.from_arrays([
                        pa.array(docs[:, 0]), pa.array([row["file"]] * len(docs)),
                        pa.array(np.full(len(docs), row["before"]))], ["doc_id", "file", "before"])

    def some(rows: pd.DataFrame) -> pd.DataFrame:
        found = stored(rows["file"].iloc[0], int(rows["before"].iloc[0]), set(rows["doc_id"]))
        return pd.concat([one.to_pandas() for one in found])

    asked = wanted.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    return (placed.mapInArrow(index, "doc_id long, file string, before long").distinct()
            .join(asked, "doc_id").groupBy("file").applyInPandas(some, schema))


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and describe what they hold."""
    folder = work_dir(spark, "token-files")
    manifest = write_token_files(tables.read(spark, data_dir, "documents"), folder,
                                 tokenizer_json("word_bpe_49k.json"), end_id=2)
    return read_token_files(manifest, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
