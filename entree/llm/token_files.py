"""Files of token ids as independent zstandard frames with a seek table, so that readers decompress only what they need.

Layout of a file: data frames, one frame with the directory of documents, and the seek table of the public
seekable zstandard format in a skippable frame. Each frame carries its own checksum. A data frame holds the
ids (little-endian unsigned 32-bit) of neighbouring documents; the directory has, per document, its id, its
frame, and its place and length there in ids. Any zstandard tool can decompress the whole file.
"""

from __future__ import annotations

import struct
import uuid

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from entree.llm.shared import shared_folder, written
from entree.llm.token_ids import encoded

#: Magic numbers of the seekable format: the skippable frame and the end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<II"), struct.Struct("<IBI")
DIRECTORY = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("frame", "<u4"), ("at", "<u8"), ("n", "<u8")])


class TokenFileWriter:
    """Writes one file; frames end after the document that fills ``frame_bytes``."""

    def __init__(self, out, frame_bytes: int = 1 << 20, level: int = 3):
        self.out, self.frame_bytes = out, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=level, write_checksum=True, write_content_size=True)
        self.frames: list[tuple[int, int]] = []
        self.buffer, self.docs = bytearray(), []
        self.n_tokens = 0

    def _end_frame(self, content: bytes) -> None:
        packed = self.compressor.compress(content)
        self.out.write(packed)
        self.frames.append((len(packed), len(content)))
        self.buffer = bytearray()

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id or 0, doc_id is not None, len(self.frames), len(self.buffer) // 4, len(ids) // 4))
        self.buffer += ids
        self.n_tokens += len(ids) // 4
        if len(self.buffer) >= self.frame_bytes:
            self._end_frame(bytes(self.buffer))

    def close(self) -> None:
        if self.buffer:
            self._end_frame(bytes(self.buffer))
        self._end_frame(np.array(self.docs, dtype=DIRECTORY).tobytes())
        table = b"".join(ENTRY.pack(*frame) for frame in self.frames) + FOOTER.pack(len(self.frames), 0, SEEKABLE)
        self.out.write(ENTRY.pack(SKIPPABLE, len(table)) + table)


class TokenFileReader:
    """Reads documents of one file by position or id; ``source`` is a seekable binary file."""

    def __init__(self, source, size: int):
        self.source, self.open = source, (-1, b"")
        source.seek(size - FOOTER.size)
        count, _, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError("not a seekable zstandard file")
        source.seek(size - FOOTER.size - count * ENTRY.size)
        sizes = np.frombuffer(source.read(count * ENTRY.size), dtype="<u4").reshape(-1, 2)[:, 0]
        self.ends = np.cumsum(sizes, dtype=np.int64)
        self.starts = self.ends - sizes
        self.directory = np.frombuffer(self.frame(count - 1), dtype=DIRECTORY)

    def frame(self, k: int) -> bytes:
        if self.open[0] != k:
            self.source.seek(int(self.starts[k]))
            packed = self.source.read(int(self.ends[k] - self.starts[k]))
            self.open = k, zstandard.ZstdDecompressor().decompress(packed)
        return self.open[1]

    def ids(self, position: int) -> bytes:
        entry = self.directory[position]
        at, n = int(entry["at"]), int(entry["n"])
        return self.frame(int(entry["frame"]))[4 * at : 4 * (at + n)]

    def find(self, doc_id: int) -> list[bytes]:
        """The ids of every document of this file with that id."""
        return [self.ids(k) for k in np.flatnonzero((self.directory["doc_id"] == doc_id) & (self.directory["has_id"] == 1))]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every text and write the ids in ascending ``doc_id`` order; returns a row per file.

    Files follow each other by ``part``, which has gaps where no rows fell. ``start`` is the number of ids in
    the files before. ``folder`` is any folder that all executors reach; it is a new shared one if not given.
    A task that runs again replaces its own file. A null ``doc_id`` comes first; a null text is empty, and
    ``end_id`` ends each document. Repeated rows are written as often as they occur.
    """
    folder = folder or shared_folder(docs.sparkSession)

    def write(batches):
        part = TaskContext.get().partitionId()
        files, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        writer = None
        for doc_ids, texts in encoded(batches, tokenizer, end_id):
            if writer is None:
                files.create_dir(root, recursive=True)
                draft = f"{root}/draft-{part:07d}-{uuid.uuid4().hex}"
                out = files.open_output_stream(draft)
                writer = TokenFileWriter(out)
            for doc_id, ids in zip(doc_ids.to_pylist(), texts):
                writer.add(doc_id, ids)
        if writer:
            writer.close()
            out.close()
            name = f"tokens-{part:07d}.zst"
            files.move(draft, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [f"{folder}/{name}"], "n_docs": [len(writer.docs)], "n_tokens": [writer.n_tokens]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = written(rows.mapInArrow(write, "part long, file string, n_docs long, n_tokens long"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """All documents of the files: (doc_id, start, n_tokens, ids), where ``start`` counts over all files."""

    def read(batches):
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                system, path = fs.FileSystem.from_uri(file) if "://" in file or file.startswith("file:") else (fs.LocalFileSystem(), file)
                with system.open_input_file(path) as source:
                    reader = TokenFileReader(source, source.size())
                    entries = reader.directory
                    starts = start + np.cumsum(entries["n"], dtype=np.int64) - entries["n"].astype(np.int64)
                    for at in range(0, len(entries), 256):
                        some = entries[at : at + 256]
                        ids = [reader.ids(k) for k in range(at, at + len(some))]
                        doc_ids = pa.array(some["doc_id"], mask=some["has_id"] == 0)
                        columns = [doc_ids, pa.array(starts[at : at + 256]), pa.array(some["n"].astype(np.int64)), pa.array(ids, pa.binary())]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    spread = files.select("file", "start").repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
