"""Token ids in Arrow files of equal-length sequences, for training jobs that map them into memory."""

import functools
import os
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from martlake.llm.storage import new_path, save

SEQUENCES = 256
CACHED_WORDS = 300_000
MANIFEST = "path string, first_doc_id long, n_docs long, n_tokens long"


class WordEncoder:
    """Encodes whole texts word by word, each different word once while it is remembered.

    This gives the ids of the whole text for tokenizers that drop white space and so never
    join characters across it. The string of a special token in a text becomes that token.
    After ``CACHED_WORDS`` words the ones not met since as many words before are forgotten,
    so that frequent words stay.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str | None) -> np.ndarray:
        words = (text or "").replace("\n", " ").split(" ")
        if missing := {w for w in words if w not in self.known}:
            if len(self.known) > CACHED_WORDS:
                self.known, self.older, missing = {}, self.known, set(words)
            self.known.update((w, self.older[w]) for w in missing if w in self.older)
            new = [w for w in missing if w not in self.known]
            # The fast call leaves out the places of tokens in the text.
            found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.known.update((w, array(self.dtype.char, e.ids).tobytes()) for w, e in zip(new, found))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), self.dtype)


@functools.cache
def encoder_of(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that each profits from the words of those before."""
    return WordEncoder(tokenizer_file)


class SequenceWriter:
    """Writes documents' ids end to end as sequences of ``length`` ids, in batches of bounded size.

    ``tokens`` are the ids, ``mask`` tells ids from filling, ``ends`` marks each document's
    last id, and ``doc_ids`` names the documents that end in the sequence.
    """

    def __init__(self, sink, length: int, dtype: np.dtype):
        self.length, self.dtype = length, dtype
        self.schema = pa.schema({
            "tokens": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length),
            "ends": pa.list_(pa.bool_(), length), "doc_ids": pa.list_(pa.int64())})
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting, self.held = [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Add a document of at least one id."""
        self.waiting.append((doc_id, ids, True))
        self.held += len(ids)
        if self.held >= SEQUENCES * self.length:
            self._write(self.held // (SEQUENCES * self.length) * SEQUENCES)

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length))
        self.file.close()

    def _write(self, sequences: int) -> None:
        size = sequences * self.length
        tokens = np.concatenate([ids for _, ids, _ in self.waiting])
        stops = np.cumsum([len(ids) for _, ids, _ in self.waiting])
        done = int(np.searchsorted(stops, size, "right"))
        ends = np.zeros(size, bool)
        ends[stops[:done] - 1] = True
        counts = np.searchsorted(stops[:done] - 1, np.arange(sequences + 1) * self.length)
        mask, rest = np.arange(size) < len(tokens), tokens[size:]
        tokens = np.pad(tokens[:size], (0, max(0, size - len(tokens))))
        doc_ids = pa.array([d for d, _, _ in self.waiting[:done]], pa.int64())
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (tokens, mask, ends)]
        batch = pa.RecordBatch.from_arrays([*lists, pa.ListArray.from_arrays(pa.array(counts, pa.int32()), doc_ids)], schema=self.schema)
        for k in range(0, sequences, SEQUENCES):
            self.file.write_batch(batch.slice(k, SEQUENCES))
        self.waiting = [(self.waiting[done][0], rest[:stops[done] - size], True), *self.waiting[done + 1:]] if done < len(self.waiting) else []
        self.held = len(rest)


class SequenceFile:
    """Random access to a file's sequences; on a local disk they are views of the mapped file."""

    def __init__(self, path: str):
        system, name = FileSystem.from_uri(path)
        self.source = pa.memory_map(name) if isinstance(system, LocalFileSystem) else system.open_input_file(name)
        self.file = pa.ipc.open_file(self.source)

    def __getitem__(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and mask of sequence k, counted from 0."""
        batch, row = self.file.get_batch(k // SEQUENCES), k % SEQUENCES
        return batch["tokens"][row].values.to_numpy(), batch["mask"][row].values.to_numpy(zero_copy_only=False)

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Each document's doc_id and ids, in the order of the file."""
        begun: list[np.ndarray] = []
        for k in range(self.file.num_record_batches):
            batch = self.file.get_batch(k)
            tokens, mask, ends = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("tokens", "mask", "ends"))
            start = 0
            for doc_id, end in zip(batch["doc_ids"].flatten().to_pylist(), np.flatnonzero(ends).tolist()):
                yield doc_id, np.concatenate([*begun, tokens[start:end + 1]])
                begun, start = [], end + 1
            begun.append(tokens[start:][mask[start:]].copy())


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, length: int = 2048, end_id: int = 2) -> DataFrame:
    """Write all texts' token ids to Arrow files in ``folder``, in ascending doc_id order.

    Every document is its text's ids and ``end_id``; null and empty texts are ``end_id``
    alone. A file holds a range of doc_ids. Returns one row per file: ``path``,
    ``first_doc_id``, ``n_docs`` and ``n_tokens``. ``folder`` is in storage that all machines
    share; files that a lost or repeated task has left there are in no row.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder, path = encoder_of(tokenizer_file), f"{folder}/{uuid.uuid4().hex}.arrow"
        system, name = FileSystem.from_uri(path)
        n_docs = n_tokens = 0
        with system.open_output_stream(name) as sink:
            writer = SequenceWriter(sink, length, encoder.dtype)
            for batch in (b for part in ([first], batches) for b in part):
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    ids = np.append(encoder.encode(text.as_py()), encoder.dtype.type(end_id))
                    writer.add(doc_id, ids)
                    n_docs, n_tokens = n_docs + 1, n_tokens + len(ids)
            writer.close()
        yield pa.RecordBatch.from_pylist([{"path": path, "first_doc_id": first["doc_id"][0].as_py(), "n_docs": n_docs, "n_tokens": n_tokens}],
                                         pa.schema({"path": pa.string(), "first_doc_id": pa.int64(), "n_docs": pa.int64(), "n_tokens": pa.int64()}))

    system, name = FileSystem.from_uri(folder)
    system.create_dir(name)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return save(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    ``ids_crc32`` is the checksum of the document's ids as little-endian unsigned 32-bit
    integers, to compare copies of the files by.
    """
    # One row per file, so the running total is over a short table.
    before = Window.orderBy(F.col("first_doc_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                rows = []
                for doc_id, ids in SequenceFile(path).documents():
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (placed.select("path", "before").repartition(max(1, files.count()), "path")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_index(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the documents' token files to the shared folder and return their index, as read from the files."""
    return read_token_files(write_token_files(docs, tokenizer_file, new_path(docs.sparkSession, "tokens")))
