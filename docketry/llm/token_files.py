"""Compressed binary token id files with random access by document.

A directory contains `manifest.json` and one `.ids` file per `doc_id` range. The manifest lists the files in order, each
with its global token offset. It is written last, so its presence marks the output as complete. File layout:

    the concatenated token ids of all documents, in `pfor` blocks
    the byte offset of each block, plus the end offset of the last block
    the `doc_id` of each document, ascending
    the token offset of each document within the file, plus the total token count
    the block count, the document count, and the eight magic bytes `PFORIDS1`

All numbers after the blocks are little-endian 64-bit integers.
"""

from __future__ import annotations

import json
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from docketry.llm import pfor
from docketry.llm.batches import (
    Batches,
    to_binary_column,
    split_by_size,
    sizes_to_offsets,
    rebatch_by_text_size,
)
from docketry.llm.corpus import select_document_texts
from docketry.llm.vocabulary import Encoder, Vocabulary
from docketry.sources.storage import (
    Location,
    exists,
    open_filesystem,
    qualify_uri,
    staging_area,
)

_MAGIC = b"PFORIDS1"
_MANIFEST_PATH = "/manifest.json"
_TEXT_BYTES_PER_BATCH = 24 * 2**20
_IDS_PER_BATCH = 1024 * pfor.BLOCK_SIZE


def write_token_files(
    docs: DataFrame,
    output_dir: Location,
    vocabulary: Vocabulary,
    end_id: int = 0,
    percentile: float = 90,
) -> None:
    """Tokenize each document, append `end_id`, and write the token ids to a new directory, sorted by `doc_id`.

    Each block's bit width is chosen to fit `percentile` percent of its ids. Null or empty text encodes to just
    `end_id`, and an empty DataFrame produces an empty manifest. See `corpus` for other edge cases. Files are moved into
    place once complete and named after their first document, so a retried task overwrites its own output.
    """
    root = qualify_uri(docs.sparkSession, output_dir)
    if exists(root + _MANIFEST_PATH):
        raise FileExistsError(f"{root} already holds token files")
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def write_partition(batches: Batches) -> Batches:
        chunks = rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH)
        if (first_chunk := next(chunks, None)) is None:
            return
        first_doc_id = first_chunk["doc_id"][0].as_py()
        encoder = Encoder(broadcast_vocabulary.value)
        with staging.writer().create(f"/{_file_name(first_doc_id)}") as stream:
            writer = _TokenFileWriter(stream, percentile)
            for chunk in chain([first_chunk], chunks):
                ids, offsets = encoder.encode_texts(chunk["text"])
                terminated_ids = np.insert(ids.astype(np.uint32), offsets[1:], end_id)
                writer.add(
                    chunk["doc_id"].to_numpy().copy(),
                    np.diff(offsets) + 1,
                    terminated_ids,
                )
            n_ids = writer.finish()
        yield pa.record_batch({"first_doc_id": [first_doc_id], "n_ids": [n_ids]})

    sorted_docs = (
        select_document_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    with staging_area(root) as staging:
        files = sorted(
            sorted_docs.mapInArrow(
                write_partition, "first_doc_id long, n_ids long"
            ).collect()
        )
        starts = accumulate((file.n_ids for file in files), initial=0)
        manifest = [
            {"name": _file_name(file.first_doc_id), "start": start}
            for file, start in zip(files, starts)
        ]
        staging.writer().put(_MANIFEST_PATH, json.dumps(manifest).encode())


def read_token_files(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Return `doc_id`, `start` (global token offset) and `ids` (little-endian uint32) for each document."""
    root = qualify_uri(spark, input_dir)
    filesystem, path = open_filesystem(root)
    with filesystem.open_input_stream(path + _MANIFEST_PATH) as stream:
        manifest = spark.sparkContext.broadcast(json.loads(stream.read()))

    def read_files(batches: Batches) -> Batches:
        for entry in (
            manifest.value[i] for batch in batches for i in batch["id"].to_pylist()
        ):
            task_filesystem, task_path = open_filesystem(f"{root}/{entry['name']}")
            with task_filesystem.open_input_file(task_path) as source:
                file = TokenFile(source)
                for first, stop in split_by_size(file.doc_offsets, _IDS_PER_BATCH):
                    offsets = file.doc_offsets[first : stop + 1]
                    ids = to_binary_column(
                        file.read(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    starts = entry["start"] + offsets[:-1]
                    yield pa.record_batch(
                        {
                            "doc_id": file.doc_ids[first:stop],
                            "start": starts,
                            "ids": ids,
                        }
                    )

    n_files = len(manifest.value)
    file_indices = spark.range(n_files, numPartitions=max(n_files, 1))
    return file_indices.mapInArrow(read_files, "doc_id long, start long, ids binary")


class TokenFile:
    """Random-access reader for a single `.ids` file."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        index_end = source.size() - 16 - len(_MAGIC)
        trailer = source.read_at(16 + len(_MAGIC), max(index_end, 0))
        if trailer[16:] != _MAGIC:
            raise ValueError("not a complete token file")
        n_blocks, n_docs = np.frombuffer(trailer, "<i8", 2).tolist()
        index_size = 8 * (n_blocks + 2 * n_docs + 2)
        index = np.frombuffer(source.read_at(index_size, index_end - index_size), "<i8")
        self._block_offsets, self.doc_ids, self.doc_offsets = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_docs]
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `stop`), reading only the blocks that contain them."""
        first_block, offset_in_block = divmod(start, pfor.BLOCK_SIZE)
        offsets = self._block_offsets[first_block : (stop - 1) // pfor.BLOCK_SIZE + 2]
        data = np.frombuffer(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return pfor.unpack(data, offsets - offsets[0])[
            offset_in_block : offset_in_block + stop - start
        ]


class _TokenFileWriter:
    def __init__(self, stream: pa.NativeFile, percentile: float):
        self._stream = stream
        self._percentile = percentile
        self._unpacked = np.empty(0, np.uint32)
        self._block_sizes = []
        self._doc_ids = []
        self._doc_sizes = []

    def add(self, doc_ids: np.ndarray, doc_sizes: np.ndarray, ids: np.ndarray) -> None:
        self._doc_ids.append(doc_ids)
        self._doc_sizes.append(doc_sizes)
        for start in range(0, len(ids), _IDS_PER_BATCH):
            pending = np.concatenate(
                [self._unpacked, ids[start : start + _IDS_PER_BATCH]]
            )
            full_blocks, self._unpacked = np.split(
                pending, [len(pending) // pfor.BLOCK_SIZE * pfor.BLOCK_SIZE]
            )
            self._write_blocks(full_blocks)

    def finish(self) -> int:
        """Flush the last block, write the index, and return the token count."""
        self._write_blocks(self._unpacked)
        block_sizes, doc_ids, doc_sizes = map(
            np.concatenate, (self._block_sizes, self._doc_ids, self._doc_sizes)
        )
        index = [
            sizes_to_offsets(block_sizes),
            doc_ids,
            sizes_to_offsets(doc_sizes),
            [len(block_sizes), len(doc_ids)],
        ]
        self._stream.write(np.concatenate(index).astype("<i8").tobytes() + _MAGIC)
        return int(doc_sizes.sum())

    def _write_blocks(self, ids: np.ndarray) -> None:
        data, offsets = pfor.pack(ids, self._percentile)
        self._stream.write(data)
        self._block_sizes.append(np.diff(offsets))


def _file_name(first_doc_id: int) -> str:
    return f"from-{first_doc_id:020d}.ids"
