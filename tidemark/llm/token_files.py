"""Binary token files that are read in parts: independent Zstandard frames with a seek table.

A file holds the token ids of whole documents in order, as little-endian unsigned 32-bit
numbers, cut into frames of a fixed number of ids. Two skippable frames follow: an index
of the documents, and the seek table of the Zstandard seekable format, with each frame's
sizes and a checksum of its content. Any Zstandard tool can unpack the ids; a reader
that wants some documents unpacks only the frames they lie in.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.llm import text as tx
from tidemark.llm import tokens as tk
from tidemark.sources.fs import fresh_dir

FRAME_TOKENS = 1 << 16
_SEEK_MAGIC, _INDEX_MAGIC, _END_MAGIC = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")  # number of frames, descriptor, end magic
_SKIPPABLE = struct.Struct("<II")  # magic, length
_CHECKSUMS = 0x80
_NO_KEY = np.iinfo(np.int64).min


def _open(path: str):
    """The file system and inner path of a path or URI, as Spark names them."""
    if "://" not in path and not path.startswith("file:"):
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path.replace("file:/", "file:///", 1)
                                    if path.startswith("file:/") and "://" not in path else path)


class TokenFileWriter:
    """Writes documents one after the other; holds one frame and the index in memory."""

    def __init__(self, stream, frame_tokens: int = FRAME_TOKENS):
        self.stream, self.frame_tokens = stream, frame_tokens
        self.zstd = zstandard.ZstdCompressor(level=3)
        self.waiting, self.n_waiting = [], 0
        self.frames: list[tuple[int, int, int]] = []
        self.keys, self.lengths = [], []

    def write(self, keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents; ``ids`` holds all their ids."""
        self.keys.append(keys.astype("<i8"))
        self.lengths.append(lengths.astype("<i8"))
        self.waiting.append(ids.astype("<u4"))
        self.n_waiting += len(ids)
        if self.n_waiting >= self.frame_tokens:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % self.frame_tokens
            for at in range(0, whole, self.frame_tokens):
                self._frame(ids[at:at + self.frame_tokens])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _frame(self, ids: np.ndarray) -> None:
        body = ids.tobytes()
        packed = self.zstd.compress(body)
        self.stream.write(packed)
        self.frames.append((len(packed), len(body), xxhash.xxh64_intdigest(body) & 0xFFFFFFFF))

    def close(self) -> None:
        if self.n_waiting:
            self._frame(np.concatenate(self.waiting))
        none = np.empty(0, "<i8")
        index = self.zstd.compress(np.concatenate([none, *self.keys, *self.lengths]).tobytes())
        self.stream.write(_SKIPPABLE.pack(_INDEX_MAGIC, len(index)) + index)
        table = np.array(self.frames, "<u4").tobytes()
        self.stream.write(_SKIPPABLE.pack(_SEEK_MAGIC, len(table) + _FOOTER.size) + table
                          + _FOOTER.pack(len(self.frames), _CHECKSUMS, _END_MAGIC))


class TokenFileReader:
    """Reads documents by their place in the file, unpacking only the frames they touch."""

    def __init__(self, stream):
        self.stream = stream
        self.zstd = zstandard.ZstdDecompressor()
        size = stream.size()
        n, descriptor, magic = _FOOTER.unpack(self._bytes(size - _FOOTER.size, _FOOTER.size))
        if magic != _END_MAGIC or descriptor != _CHECKSUMS:
            raise ValueError("not a token file: it has no seek table with checksums")
        at = size - _FOOTER.size - 12 * n
        self.frames = np.frombuffer(self._bytes(at, 12 * n), "<u4").reshape(n, 3).astype(np.int64)
        self.places = np.concatenate([[0], np.cumsum(self.frames[:, 0])])
        self.begins = np.concatenate([[0], np.cumsum(self.frames[:, 1] // 4)])
        _, length = _SKIPPABLE.unpack(self._bytes(int(self.places[-1]), _SKIPPABLE.size))
        index = self.zstd.decompress(self._bytes(int(self.places[-1]) + _SKIPPABLE.size, length))
        self.keys, self.lengths = np.frombuffer(index, "<i8").reshape(2, -1)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self._last = (-1, np.empty(0, "<u4"))

    def _bytes(self, at: int, length: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(length)

    def _frame(self, i: int) -> np.ndarray:
        if self._last[0] != i:
            packed, size, checksum = self.frames[i].tolist()
            body = self.zstd.decompress(self._bytes(int(self.places[i]), packed), max_output_size=size)
            if len(body) != size or xxhash.xxh64_intdigest(body) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {i} is damaged")
            self._last = (i, np.frombuffer(body, "<u4"))
        return self._last[1]

    def document(self, i: int) -> np.ndarray:
        """The ids of the ``i``-th document of the file."""
        start, stop = self.starts[i:i + 2]
        frames = range(int(np.searchsorted(self.begins, start, "right")) - 1,
                       int(np.searchsorted(self.begins, stop, "left")))
        parts = [self._frame(f)[max(start - self.begins[f], 0):stop - self.begins[f]] for f in frames]
        return parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, "<u4"), *parts])

    def documents(self) -> Iterator[np.ndarray]:
        return (self.document(i) for i in range(len(self.keys)))


_FILE = StructType([StructField("shard", IntegerType()), StructField("path", StringType()),
                    StructField("n_docs", LongType()), StructField("n_tokens", LongType())])


def write_token_files(docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text",
                      end_id: int = 2, folder: str | None = None,
                      frame_tokens: int = FRAME_TOKENS) -> DataFrame:
    """Write the token ids of all documents in ascending order of ``key``; returns the list of files.

    ``folder`` must be reachable by all executors; by default it is a new one under
    ``spark.checkpoint.dir``. The result has a row for each file, in order: ``shard``,
    ``path``, ``n_docs``, ``n_tokens`` and ``start``, the number of ids in the files
    before it. ``end_id`` follows each text; a null or empty text is that id alone. Null
    keys come first; documents with equal keys follow one another, ordered by a hash of
    their text. An empty table gives no files.

    A task that runs again writes a new file, and the list names only the files of tasks
    that ended well.
    """
    spark = docs.sparkSession
    folder = folder or fresh_dir(spark, "tokens")
    files, root = _open(folder)
    files.create_dir(root, recursive=True)
    spec = spark.sparkContext.broadcast(tk.read_tokenizer(tokenizer))
    source = (docs.select(F.col(f"`{key}`").cast("long").alias("key"),
                          F.col(f"`{text}`").cast("string").alias("text"))
              .repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text")))

    def run(batches):
        encoder, writer = tk.Encoder(spec.value), None
        shard = TaskContext.get().partitionId()
        path = f"{folder}/{shard:06d}-{uuid.uuid4().hex[:8]}.tokens.zst"
        n_docs = n_tokens = 0
        for batch in batches:
            keys = batch.column(0).fill_null(_NO_KEY).to_numpy(zero_copy_only=False)
            for chunk in tx.chunks(batch.column(1)):
                if writer is None:
                    store, inner = _open(path)
                    stream = store.open_output_stream(inner, compression=None)
                    writer = TokenFileWriter(stream, frame_tokens)
                ids, at = encoder.encode(chunk, end_id)
                rows = len(at) - 1
                writer.write(keys[chunk.first_row:chunk.first_row + rows], np.diff(at), ids)
                n_docs, n_tokens = n_docs + rows, n_tokens + len(ids)
        if writer:
            writer.close()
            stream.close()
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "path": path, "n_docs": n_docs, "n_tokens": n_tokens}],
                schema=pa.schema([("shard", pa.int32()), ("path", pa.string()),
                                  ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    written = sorted(source.mapInArrow(run, _FILE).collect())  # a row for each file
    before, rows = 0, []
    for r in written:
        rows.append((*r, before))
        before += r.n_tokens
    return spark.createDataFrame(rows, StructType([*_FILE.fields, StructField("start", LongType())]))


_DOCUMENT = StructType([StructField("doc_id", LongType()), StructField("start", LongType()),
                        StructField("n_tokens", LongType()), StructField("ids_crc32", LongType())])


def read_token_digests(files: DataFrame) -> DataFrame:
    """Each document as the files have it: its key, place, length, and a checksum of its ids.

    ``start`` counts the ids of all documents before it, over all files. A null key stays null.
    """
    n = max(files.count(), 1)

    def run(batches):
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                store, inner = _open(path)
                with store.open_input_file(inner) as stream:
                    reader = TokenFileReader(stream)
                    sums = [zlib.crc32(ids.tobytes()) for ids in reader.documents()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(reader.keys, mask=reader.keys == _NO_KEY),
                         pa.array(reader.starts[:-1] + before), pa.array(reader.lengths),
                         pa.array(sums, pa.int64())], _DOCUMENT.names)

    return files.select("path", "start").repartition(n).mapInArrow(run, _DOCUMENT)
