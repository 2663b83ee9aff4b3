"""Token ids in files of fixed-width bit-packed blocks.

A file holds blocks of ``BLOCK`` ids, each id in as many bits as the vocabulary needs, then an Arrow
table with each document's id and end position, the block offsets, and a fixed trailer. Every block
starts at a known byte, so any range of tokens is read and unpacked with numpy without the rest.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopline.llm.encoding import encoder
from hopline.llm.storage import open_store
from hopline.session import stored

BLOCK = 1 << 16
MAGIC = b"TOKBITS1"
_TRAILER = struct.Struct("<QQIIQQ8s")  # tokens, documents, bits, block, index offset and size, magic


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """The ids in ``bits`` bits each, lowest bit first, padded to whole bytes."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(raw, axis=1, count=bits, bitorder="little"), bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    each = np.unpackbits(np.frombuffer(data, np.uint8), count=bits * count, bitorder="little").reshape(count, bits)
    raw = np.packbits(each, axis=1, bitorder="little")
    return np.pad(raw, ((0, 0), (0, 4 - raw.shape[1]))).view("<u4").ravel()


class TokenWriter:
    """Writes one file, a block at a time."""

    def __init__(self, path: str, bits: int) -> None:
        fs, at = open_store(path)
        fs.create_dir(at.rpartition("/")[0], recursive=True)
        self._out, self._bits = fs.open_output_stream(at), bits
        self._rest, self._waiting, self.tokens = [], 0, 0
        self._docs, self._ends, self._offsets = [], [], []

    def add(self, doc, ids: np.ndarray) -> None:
        self.tokens += len(ids)
        self._docs.append(doc)
        self._ends.append(self.tokens)
        self._rest.append(ids)
        self._waiting += len(ids)
        if self._waiting >= BLOCK:
            rest = np.concatenate(self._rest)
            whole = len(rest) // BLOCK * BLOCK
            for i in range(0, whole, BLOCK):
                self._block(rest[i : i + BLOCK])
            self._rest, self._waiting = [rest[whole:]], len(rest) - whole

    def _block(self, ids: np.ndarray) -> None:
        self._offsets.append(self._out.tell())
        self._out.write(pack_bits(ids, self._bits))

    def close(self, doc_type: pa.DataType) -> None:
        if self._waiting:
            self._block(np.concatenate(self._rest))
        index = pa.table({"doc_id": pa.array(self._docs, doc_type), "end": pa.array(self._ends, pa.int64())})
        index = index.replace_schema_metadata({"block_offsets": ",".join(map(str, self._offsets))})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as writer:
            writer.write_table(index)
        at, data = self._out.tell(), sink.getvalue()
        self._out.write(data)
        self._out.write(_TRAILER.pack(self.tokens, len(self._docs), self._bits, BLOCK, at, data.size, MAGIC))
        self._out.close()


class TokenReader:
    """Random access to the tokens and documents of one file."""

    def __init__(self, path: str) -> None:
        fs, at = open_store(path)
        self._file = fs.open_input_file(at)
        size = self._file.size()
        trailer = self._file.read_at(_TRAILER.size, size - _TRAILER.size)
        self.tokens, _, self._bits, self._size, start, length, magic = _TRAILER.unpack(trailer)
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.index = pa.ipc.open_stream(self._file.read_at(length, start)).read_all()
        self._offsets = [int(x) for x in self.index.schema.metadata[b"block_offsets"].split(b",") if x]

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file."""
        parts = []
        for block in range(start // self._size, -(-stop // self._size) if stop > start else 0):
            first = block * self._size
            count = min(self._size, self.tokens - first)
            ids = unpack_bits(self._file.read_at(-(-count * self._bits // 8), self._offsets[block]), self._bits, count)
            parts.append(ids[max(start - first, 0) : stop - first])
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)

    def documents(self, window: int = 16 * BLOCK) -> Iterator[tuple[object, np.ndarray]]:
        """Each document's id and tokens in file order; reads about ``window`` ids at a time."""
        ends = self.index["end"].to_numpy()
        at, ids, begin = 0, np.empty(0, np.uint32), 0
        for doc, end in zip(self.index["doc_id"], ends):
            if end > at + len(ids):
                at, ids = begin, self.read(begin, min(max(int(end), begin + window), self.tokens))
            yield doc.as_py(), ids[begin - at : end - at]
            begin = int(end)


def write_tokens(
    docs: DataFrame, folder: str, vocabulary: bytes, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all texts into token files below ``folder``; returns one row per file.

    Files are ranges of ascending document ids: ``file``, ``start`` (tokens in all files before
    it), ``n_tokens`` and ``n_docs``. A NULL text counts as empty; each document ends with
    ``end_id``. Documents without an id come first. An empty table writes no file. A task that
    runs again writes a new file, and only files of completed tasks are listed.
    """
    open_store(folder)
    doc_type = dict(docs.dtypes)[id_col]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, writer, first = encoder(vocabulary), None, None
        bits = max(words.size - 1, end_id).bit_length()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                if writer is None:
                    path, first = f"{folder}/tokens-{uuid.uuid4().hex}.bin", doc.as_py()
                    writer, kind, n_docs = TokenWriter(path, bits), batch.schema.types[0], 0
                writer.add(doc.as_py(), np.frombuffer(words.encode(text.as_py()) + end, "<u4"))
                n_docs += 1
        if writer is not None:
            writer.close(kind)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([first], kind), pa.array([writer.tokens]), pa.array([n_docs])],
                ["file", "first_doc", "n_tokens", "n_docs"],
            )

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(write, f"file string, first_doc {doc_type}, n_tokens long, n_docs long")
    files = stored(written, "token-files")
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens", "n_docs")


def read_documents(files: DataFrame, id_type: str = "long") -> DataFrame:
    """Each document of the listed token files: its id, place, length and the CRC-32 of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenReader(path)
                ends = file.index["end"].to_numpy()
                begins = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids.tobytes()) for _, ids in file.documents()]
                columns = [file.index["doc_id"].combine_chunks(), begins + start, ends - begins, np.array(sums, np.int64)]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    listed = files.select("file", "start").repartition(max(1, files.count()))
    return listed.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
