"""Token ids in seekable zstandard files, from which single documents can be read.

A file holds documents in ascending order of ``doc_id``.  Its first frame lists
their ids as little-endian 64-bit integers; then each document is a frame of its
own with its token ids as little-endian unsigned 32-bit integers.  Frames are
independent.  The file ends in the seek table of the zstandard seekable format,
a frame that ordinary decoders skip: compressed size, plain size and the low half
of the plain bytes' XXH64 for every frame, then the number of frames, a
descriptor and a magic number.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstar.llm.texts import document_texts
from airstar.llm.tokens import encoded, vocabulary
from airstar.session import work_dir
from airstar.sources.tables import read_table

END_ID = 2
DOCUMENTS_PER_FILE = 5_000
SKIPPABLE_MAGIC, SEEKABLE_MAGIC, WITH_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY, FOOTER = struct.Struct("<III"), struct.Struct("<IBI")
WRITTEN = "file long, name string, documents long, tokens long"
READ = "doc_id long, start long, n_tokens long, ids_crc32 long"


class TokenFileWriter:
    """Writes one file; it appears under its name only when closed."""

    def __init__(self, folder: str, name: str):
        self.files, root = FileSystem.from_uri(folder)
        self.files.create_dir(root, recursive=True)
        self.path, self.unfinished = f"{root}/{name}", f"{root}/.{name}-{uuid.uuid4().hex}"
        self.docs: list[int] = []
        self.frames: list[bytes] = []
        self.entries: list[bytes] = []
        self.tokens = 0
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def _frame(self, data: bytes) -> tuple[bytes, bytes]:
        frame = self.compressor.compress(data)
        return frame, ENTRY.pack(len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF)

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        frame, entry = self._frame(ids.astype("<u4").tobytes())
        self.docs.append(doc_id)
        self.frames.append(frame)
        self.entries.append(entry)
        self.tokens += len(ids)

    def close(self) -> None:
        index, entry = self._frame(np.array(self.docs, "<i8").tobytes())
        table = b"".join([entry, *self.entries, FOOTER.pack(len(self.entries) + 1, WITH_CHECKSUMS, SEEKABLE_MAGIC)])
        with self.files.open_output_stream(self.unfinished) as out:
            for part in (index, *self.frames, struct.pack("<II", SKIPPABLE_MAGIC, len(table)), table):
                out.write(part)
        self.files.move(self.unfinished, self.path)


class TokenFile:
    """Reads a file's table and index at once, documents on request."""

    def __init__(self, folder: str, name: str):
        files, root = FileSystem.from_uri(folder)
        self.file = files.open_input_file(f"{root}/{name}")
        size = self.file.size()
        count, _, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{name} doesn't end in a seek table")
        table = self.file.read_at(count * ENTRY.size, size - FOOTER.size - count * ENTRY.size)
        self.entries = np.frombuffer(table, "<u4").reshape(count, 3)
        self.offsets = np.append(0, np.cumsum(self.entries[:, 0], dtype=np.int64))
        self.decompressor = zstandard.ZstdDecompressor()
        self.doc_ids = np.frombuffer(self._frame(0), "<i8")

    def _frame(self, number: int) -> bytes:
        packed, plain, checksum = self.entries[number].tolist()
        data = self.decompressor.decompress(self.file.read_at(packed, int(self.offsets[number])), max_output_size=plain)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return data

    def ids_at(self, place: int) -> np.ndarray:
        """Token ids of the document at a place in the file."""
        return np.frombuffer(self._frame(place + 1), "<u4")

    def ids(self, doc_id: int) -> np.ndarray:
        """Token ids of one document; only its frame is read and decompressed."""
        place = int(np.searchsorted(self.doc_ids, doc_id))
        if place == len(self.doc_ids) or self.doc_ids[place] != doc_id:
            raise KeyError(doc_id)
        return self.ids_at(place)


def _write(definition: str, end_id: int, folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, own = None, None

        def closed() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pylist([{"file": own, "name": f"{own:08d}.zst", "documents": len(writer.docs),
                                                "tokens": writer.tokens}])

        for batch in batches:
            files, docs = batch.column("file").to_pylist(), batch.column("doc_id").to_pylist()
            for row, ids in encoded(definition, batch.column("text"), end_id):
                if files[row] != own:
                    if writer:
                        yield closed()
                    own = files[row]
                    writer = TokenFileWriter(folder, f"{own:08d}.zst")
                writer.add(docs[row], ids)
        if writer:
            yield closed()
    return run


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int = END_ID,
                      per_file: int = DOCUMENTS_PER_FILE) -> DataFrame:
    """Encode all documents into numbered files below ``folder``; one row per file.

    Files follow each other in ascending order of ``doc_id``, about ``per_file``
    documents each.  Every document ends in ``end_id``; a null or empty text has
    only that.  Rows without a ``doc_id`` are left out.  Rows with the same one
    stand next to each other, in the order of their texts.  An empty table gives no
    files.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    docs = document_texts(docs).where("doc_id is not null")
    count = -(-docs.count() // per_file)
    # Quantiles of the ids alone; a range exchange would sample whole texts.
    bounds = docs.approxQuantile("doc_id", [k / count for k in range(1, count)], 0.1 / count) if count > 1 else []
    bounds = sorted({int(x) for x in bounds})
    files = F.size(F.filter(F.lit(bounds) if bounds else F.array().cast("array<long>"), lambda x: x <= F.col("doc_id")))
    rows = (docs.withColumn("file", files.cast("long")).repartition(max(len(bounds) + 1, 1), "file")
            .sortWithinPartitions("file", "doc_id", "text"))
    manifest = f"{folder}/_files"
    rows.mapInArrow(_write(definition, end_id, folder), WRITTEN).write.parquet(manifest)
    return spark.read.parquet(manifest)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Each document of the files with its place among all token ids and their checksum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("name").to_pylist(), batch.column("start").to_pylist()):
                file, rows = TokenFile(folder, name), []
                for place, doc_id in enumerate(file.doc_ids.tolist()):
                    ids = file.ids_at(place)
                    rows.append({"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids)})
                    start += len(ids)
                yield pa.RecordBatch.from_pylist(rows)

    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    count = max(files.count(), 1)  # a file is little to Spark but much to read, so tasks mustn't be joined
    return starts.repartition(count, "file").select("name", "start").mapInArrow(run, READ)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back."""
    folder = work_dir(spark, "token-files")
    files = write_token_files(read_table(spark, data_dir, "documents"), folder, vocabulary())
    return read_token_files(files, folder)
