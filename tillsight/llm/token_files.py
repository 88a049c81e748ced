"""Store token ids as Arrow files of fixed-length sequences for zero-copy random access.

A folder holds `part-*.arrow` files and a Parquet `manifest` that defines their order. Each file is
an uncompressed Arrow IPC stream followed by the file format's footer, which indexes its batches.
Documents are concatenated, and each row is one sequence:

    input_ids       fixed-size list of ids, 16 bits wide if the vocabulary allows, else 32
    attention_mask  fixed-size list of booleans, false for the padding at the end of a file
    doc_ids         the documents that start in this sequence
    doc_lengths     their token counts
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillsight.llm.batches import (
    broadcast,
    to_list_array,
    sizes_to_offsets,
    to_record_batch,
    slice_text_batch,
)
from tillsight.llm.memo import TEXT_BYTES_PER_CALL, TokenCache
from tillsight.operators.ordering import with_running_totals
from tillsight.session import get_shuffle_partitions
from tillsight.storage import (
    ensure_dir,
    matching_paths,
    materialize,
    resolve_output_dir,
)

_FILES_SCHEMA = "task int, number int, file string, n_documents long, n_sequences long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"

_SEQUENCES_PER_BATCH = 256
_DOCUMENTS_PER_BATCH = 512

# Sentinel word, rare in real text, that delimits the token ids of adjacent words.
_MARKER = " \x01 "
_WORDS_PER_TEXT = 32


class DocumentEncoder:
    """Encodes documents with a tokenizer file from `tokenizers`, appending `end_id` to each.

    Set `by_word` if the tokenizer splits on whitespace and discards it. The token ids are the
    same, but each distinct word is tokenized only once.
    """

    def __init__(
        self, tokenizer_file: str | Path, end_id: int, by_word: bool = False
    ) -> None:
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._end = np.uint32(end_id).tobytes()
        self._memo = TokenCache()
        max_token_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.uint16 if max_token_id < 1 << 16 else np.uint32

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text."""
        decoded = [text.decode(errors="replace") for text in texts]
        if self._by_word:
            words = pc.ascii_split_whitespace(pa.array(decoded, pa.string()))
            packed = self._memo.joined(words, self._encode_together)
        else:
            packed = self._encode_each(decoded)
        return [
            np.frombuffer(ids + self._end, np.uint32).astype(self.id_type)
            for ids in packed
        ]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        # An Encoding object is far larger than its ids, so keep only one in memory at a time.
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [array("I", encode([text])[0].ids).tobytes() for text in texts]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode words in chunks for speed, or individually if the marker's id is ambiguous."""
        chunks = [
            words[i : i + _WORDS_PER_TEXT]
            for i in range(0, len(words), _WORDS_PER_TEXT)
        ]
        marker, *encoded_chunks = self._encode_each(
            [_MARKER, *[_MARKER.join([*chunk, ""]) for chunk in chunks]]
        )
        packed = b"".join(encoded_chunks)
        is_marker = np.isin(
            np.frombuffer(packed, np.uint32), np.frombuffer(marker, np.uint32)
        )
        stops = (4 * np.flatnonzero(is_marker)).tolist()
        if len(marker) != 4 or len(stops) != len(words):
            return self._encode_each(words)
        return [
            packed[previous + 4 : stop] for previous, stop in pairwise([-4, *stops])
        ]


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    sequence_length: int = 2048,
    file_tokens: int = 1 << 23,
) -> DataFrame:
    """Tokenize documents, write them to a new folder in `doc_id` order, and return the manifest.

    A file is closed after the document that brings it to `file_tokens`, so documents never span
    files. Null and empty texts encode to just the end id. Null ids sort first, rows with the same
    id are all written in a deterministic order, and other columns are ignored. Empty input produces
    no token files.

    Tasks commit each file by renaming it, so a retry overwrites the earlier attempt. The manifest
    is written last and marks the folder as complete.
    """
    spark = docs.sparkSession
    folder = resolve_output_dir(spark, folder)
    if matching_paths(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    ensure_dir(spark, folder)
    broadcast_encoder = broadcast(spark, encoder)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_FILES_SCHEMA))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Avoid oversubscribing the CPU: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        partition_id = TaskContext.get().partitionId()
        encoded_docs = (
            document
            for batch in batches
            for texts, doc_ids in slice_text_batch(
                batch.columns, max_bytes=TEXT_BYTES_PER_CALL
            )
            for document in zip(
                doc_ids.to_pylist(), broadcast_encoder.value.encode(texts)
            )
        )
        for file_index, (doc_ids, token_ids) in enumerate(
            _split_into_files(encoded_docs, file_tokens)
        ):
            filename = f"part-{partition_id:06}-{file_index:04}.arrow"
            sequences = _pack_sequences(doc_ids, token_ids, sequence_length)
            _commit_file(sequences, folder, filename)
            entry = (
                partition_id,
                file_index,
                filename,
                len(token_ids),
                len(sequences),
                sum(map(len, token_ids)),
            )
            yield to_record_batch([[value] for value in entry], arrow_schema)

    sort_keys = ["doc_id", F.xxhash64("text")]
    input_df = docs.selectExpr("string(text) AS text", "bigint(doc_id) AS doc_id")
    sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files_df = materialize(sorted_df.mapInArrow(write_files, _FILES_SCHEMA))
    totals = {
        "rank": F.lit(1),
        "sequences": F.col("n_sequences"),
        "tokens": F.col("n_tokens"),
    }
    with_running_totals(files_df, ["task", "number"], totals).selectExpr(
        "rank - 1 AS position",
        "file",
        "n_documents",
        "n_sequences",
        "n_tokens",
        "sequences - n_sequences AS first_sequence",
        "tokens - n_tokens AS first_token",
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    `token_ids` is a binary value of little-endian unsigned 32-bit integers. Padding is excluded
    from all ids, counts and offsets.
    """
    folder = resolve_output_dir(spark, folder)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_DOCUMENTS_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                for columns in _unpack_documents(
                    folder, entry["file"], entry["first_token"]
                ):
                    yield to_record_batch(columns, arrow_schema)

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    partitioned_df = manifest_df.repartitionById(
        get_shuffle_partitions(spark), F.col("position").cast("int")
    )
    return partitioned_df.mapInArrow(read_files, _DOCUMENTS_SCHEMA)


class TokenSequences:
    """Random-access dataset of a folder's sequences for training. Requires no Spark session.

    `sequences[i]` returns the token ids and attention mask as Arrow arrays. On a mounted filesystem
    these are views of the memory-mapped file; on remote storage, one batch is fetched.
    """

    def __init__(self, folder: str | Path) -> None:
        self._folder = str(folder)
        fs, path = _resolve_path(self._folder, "manifest")
        manifest = pq.read_table(path, filesystem=fs).sort_by("position")
        self._files = manifest["file"].to_pylist()
        self._starts = sizes_to_offsets(manifest["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._starts[-1])

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        index = range(len(self))[index]
        file_index = np.searchsorted(self._starts, index, "right") - 1
        batch_index, row_index = divmod(
            index - self._starts[file_index], _SEQUENCES_PER_BATCH
        )
        fs, path = _resolve_path(self._folder, self._files[file_index])
        with fs.open_input_file(path) as source:
            batch = pa.ipc.open_file(source).get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values,
            batch["attention_mask"][row_index].values,
        )


def _split_into_files(
    encoded_docs: Iterable[tuple[int | None, np.ndarray]], file_tokens: int
) -> Iterator[tuple[list, list[np.ndarray]]]:
    doc_ids, token_ids, n_tokens = [], [], 0
    for doc_id, doc_tokens in encoded_docs:
        doc_ids.append(doc_id)
        token_ids.append(doc_tokens)
        n_tokens += len(doc_tokens)
        if n_tokens >= file_tokens:
            yield doc_ids, token_ids
            doc_ids, token_ids, n_tokens = [], [], 0
    if token_ids:
        yield doc_ids, token_ids


def _pack_sequences(
    doc_ids: list, token_ids: list[np.ndarray], sequence_length: int
) -> pa.Table:
    """Concatenate documents and split them into fixed-length sequences, padding the last."""
    offsets = sizes_to_offsets([len(doc_tokens) for doc_tokens in token_ids])
    padded = np.concatenate(
        [*token_ids, np.zeros(-offsets[-1] % sequence_length, token_ids[0].dtype)]
    )
    mask = np.ones(len(padded), bool)
    mask[offsets[-1] :] = False
    doc_counts = np.bincount(
        offsets[:-1] // sequence_length, minlength=len(padded) // sequence_length
    )
    return pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, sequence_length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, sequence_length),
            "doc_ids": to_list_array(doc_counts, pa.array(doc_ids, pa.int64())),
            "doc_lengths": to_list_array(doc_counts, np.diff(offsets)),
        }
    )


def _commit_file(sequences: pa.Table, folder: str, filename: str) -> None:
    fs, path = _resolve_path(folder, filename)
    _, temp_path = _resolve_path(folder, f".{filename}.{uuid.uuid4().hex}")
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, sequences.schema
    ) as writer:
        writer.write_table(sequences, max_chunksize=_SEQUENCES_PER_BATCH)
    fs.move(temp_path, path)


def _unpack_documents(folder: str, filename: str, token_offset: int) -> Iterator[list]:
    """Yield one file's documents in batches, as columns matching `_DOCUMENTS_SCHEMA`."""
    fs, path = _resolve_path(folder, filename)
    with fs.open_input_file(path) as source:
        sequences = pa.ipc.open_file(source).read_all()
    token_ids, mask, doc_ids, lengths = (
        column.combine_chunks().flatten() for column in sequences
    )
    token_ids, offsets = token_ids.filter(mask).to_numpy(), sizes_to_offsets(lengths)
    for batch_start in range(0, len(lengths), _DOCUMENTS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _DOCUMENTS_PER_BATCH)
        starts, stops = offsets[:-1][batch_slice], offsets[1:][batch_slice]
        packed = [
            token_ids[start:stop].astype("<u4").tobytes()
            for start, stop in zip(starts, stops)
        ]
        yield [
            doc_ids[batch_slice],
            token_offset + starts,
            lengths[batch_slice],
            packed,
        ]


def _resolve_path(folder: str, filename: str) -> tuple[FileSystem, str]:
    """Resolve a file in a Spark-style folder URI to an Arrow filesystem and path."""
    normalized_folder = re.sub("^file:/+", "/", folder)
    if "://" in normalized_folder:
        return FileSystem.from_uri(re.sub("^s3a:", "s3:", f"{folder}/{filename}"))
    return LocalFileSystem(use_mmap=True), f"{normalized_folder}/{filename}"
