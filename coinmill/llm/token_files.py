"""Arrow files of fixed-length token sequences that trainers can memory-map for zero-copy access.

Documents are concatenated in ascending ``doc_id`` order and packed into sequences, one per row:

- ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit ids for a larger vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
- ``doc_ids`` and ``doc_starts``: the documents that start in the sequence, and their offsets.

Documents never span files, and every batch in a file except the last has the same row count. The
folder's ``_manifest`` is written last; it lists the files in order with their global token offsets.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinmill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_text_batches,
    to_binary,
)
from coinmill.llm.corpus import select_texts
from coinmill.llm.encoding import Encoder
from coinmill.llm.shared_files import create, open_arrow
from coinmill.sources.storage import Storage

_FILE_SCHEMA = "file_no long, file string, n_docs long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    sequence_length: int = 2048,
    batch_rows: int = 512,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize all documents into a new shared ``folder`` and return its manifest.

    Each task streams one ``doc_id`` range into one file, so ``spark.sql.shuffle.partitions``
    controls the file size. Every row is written, including duplicates: null ids sort first, and
    ties are broken by text hash. A null or empty text is encoded as just ``end_id``, and a long
    text spans as many sequences as needed. Other columns are ignored, and empty input produces
    an empty manifest.
    """
    if Storage(docs.sparkSession, folder).names(folder):
        raise FileExistsError(f"{folder} is not empty")
    id_dtype = (
        np.uint16
        if max(encoder.vocabulary_size - 1, end_id, pad_id) < 1 << 16
        else np.uint32
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = slice_text_batches(batches, 4 << 20)
        if (first_chunk := next(chunks, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06d}.arrow"
        buffer = _SequenceBuffer(id_dtype, sequence_length, batch_rows)
        with create(f"{folder}/{file_name}") as stream, pa.ipc.new_file(
            stream, buffer.schema
        ) as writer:
            for chunk in chain([first_chunk], chunks):
                buffer.add(chunk["doc_id"], *encoder.encode(chunk["text"], end_id))
                for batch in buffer.full_batches():
                    writer.write(batch)
            for batch in buffer.last_batch(pad_id):
                writer.write(batch)
        counts = {"n_docs": buffer.n_docs, "n_tokens": buffer.n_tokens}
        yield pa.RecordBatch.from_pylist(
            [{"file_no": partition_id, "file": file_name, **counts}]
        )

    sort_keys = F.col("doc_id"), F.xxhash64("text")
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files = sorted_docs.mapInArrow(write_partition, _FILE_SCHEMA)
    token_offset = F.sum("n_tokens").over(Window.orderBy("file_no")) - F.col("n_tokens")
    files.withColumn("first_token", token_offset).write.parquet(
        f"{folder}/_manifest/files"
    )
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its name, document and token counts, and ``first_token`` offset."""
    return spark.read.schema(f"{_FILE_SCHEMA}, first_token long").parquet(
        f"{folder}/_manifest/files"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document, with its token ``ids`` as little-endian 32-bit integers.

    ``start`` is the document's global token offset, excluding padding.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from TokenFile(f"{folder}/{entry['file']}").documents(
                entry["first_token"]
            )

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = read_manifest(spark, folder).repartitionById(
        n_partitions, F.col("file_no").cast("int")
    )
    return files.mapInArrow(read_partition, _DOCUMENT_SCHEMA)


class TokenFile:
    """Random-access reader for the sequences in one token file."""

    def __init__(self, path: str):
        self._file = open_arrow(path)
        self._batch_rows = self._file.get_batch(0).num_rows

    def __len__(self) -> int:
        last_index = self._file.num_record_batches - 1
        return last_index * self._batch_rows + self._file.get_batch(last_index).num_rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the memory-mapped file."""
        batch_index, row_index = divmod(range(len(self))[index], self._batch_rows)
        batch = self._file.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Stream the file's documents, buffering at most one batch plus one document at a time."""
        doc_ids = pa.array([], pa.int64())
        starts = np.empty(0, int)
        token_ids = np.empty(0, np.uint32)
        n_batches = self._file.num_record_batches
        for batch_index in range(n_batches):
            batch = self._file.get_batch(batch_index)
            doc_starts = batch["doc_starts"]
            row_indices = offsets_to_row_indices(
                lengths_to_offsets(doc_starts.value_lengths().to_numpy())
            )
            batch_offsets = (
                row_indices * batch["input_ids"].type.list_size
                + doc_starts.flatten().to_numpy()
            )
            n_real = batch["attention_mask"].flatten().true_count
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
            starts = np.concatenate([starts, len(token_ids) + batch_offsets])
            token_ids = np.concatenate(
                [token_ids, batch["input_ids"].flatten().to_numpy()[:n_real]]
            )
            offsets = (
                np.append(starts, len(token_ids))
                if batch_index == n_batches - 1
                else starts
            )
            n_complete = len(offsets) - 1
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[:n_complete],
                    "start": first_token + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary(token_ids, offsets),
                }
            )
            consumed = int(offsets[-1])
            doc_ids = doc_ids[n_complete:]
            starts = starts[n_complete:] - consumed
            token_ids = token_ids[consumed:]
            first_token += consumed


class _SequenceBuffer:
    """Buffers tokenized documents and packs them into batches of fixed-length sequences."""

    def __init__(self, id_dtype: type, length: int, batch_rows: int):
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            }
        )
        self.n_docs = self.n_tokens = 0
        self._length = length
        self._batch_tokens = length * batch_rows
        self._ids = np.empty(0, id_dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.empty(0, int)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._starts = np.concatenate([self._starts, len(self._ids) + offsets[:-1]])
        self._ids = np.concatenate([self._ids, token_ids.astype(self._ids.dtype)])
        self.n_docs += len(doc_ids)
        self.n_tokens += len(token_ids)

    def full_batches(self) -> Iterator[pa.RecordBatch]:
        while len(self._ids) >= self._batch_tokens:
            yield self._take(self._batch_tokens, n_real=self._batch_tokens)

    def last_batch(self, pad_id: int) -> Iterable[pa.RecordBatch]:
        n_real = len(self._ids)
        self._ids = np.pad(
            self._ids, (0, -n_real % self._length), constant_values=pad_id
        )
        return [self._take(len(self._ids), n_real)] if n_real else []

    def _take(self, n_tokens: int, n_real: int) -> pa.RecordBatch:
        list_offsets = np.searchsorted(
            self._starts, np.arange(0, n_tokens + 1, self._length)
        ).astype(np.int32)
        n_docs = int(list_offsets[-1])
        columns = [
            pa.FixedSizeListArray.from_arrays(self._ids[:n_tokens], self._length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(n_tokens) < n_real, self._length
            ),
            pa.ListArray.from_arrays(list_offsets, self._doc_ids[:n_docs]),
            pa.ListArray.from_arrays(
                list_offsets, (self._starts[:n_docs] % self._length).astype("i4")
            ),
        ]
        self._ids, self._doc_ids = self._ids[n_tokens:], self._doc_ids[n_docs:]
        self._starts = self._starts[n_docs:] - n_tokens
        return pa.record_batch(columns, schema=self.schema)
