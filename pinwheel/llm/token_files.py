"""Token ids of a corpus as flat binary files, written and read in parallel.

Each file holds a run of documents in the order of their ids. ``<name>.tokens`` has their token ids as unsigned 16-bit or
32-bit little-endian integers and nothing else; ``<name>.index`` has, as signed 64-bit integers, the ids of its n documents
and then the n + 1 places where they start and end in the token file. Both can be memory-mapped as they are.

A table of files (``write_token_files``) says which files make up the corpus and how many ids come before each. A task that
is run again writes new files and leaves its old ones out of that table, so lost executors do no harm.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinwheel.llm.tables import settled
from pinwheel.llm.tokenizing import crc32_of, text_encoder
from pinwheel.sources.tables import read_table
from pinwheel.storage import run_folder

# A null document id in an index file.
NO_ID = np.iinfo(np.int64).min

FILES = "part int, path string, width int, documents bigint, tokens bigint"


def write_token_files(df: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode every whole text of ``df`` (``doc_id``, ``text``) in ascending order of ids into files under ``folder``.

    ``end_id`` follows each document's ids; a null text has no ids but that one. Rows that share an id stand next to each
    other, ordered by a hash of their texts. ``folder`` is a path or URI that every executor can write to, and is made if
    need be. Returned is the table of files: ``path`` (without its ending), ``width`` (bytes of an id), ``documents``,
    ``tokens`` and ``start``, the ids in all files before. An empty table gives no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = text_encoder(tokenizer)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        store, path = fs.FileSystem.from_uri(_uri(folder))
        part, path = TaskContext.get().partitionId(), f"{path}/{uuid.uuid4().hex}"
        ids, sizes = [], []
        tokens = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if tokens is None:
                store.create_dir(os.path.dirname(path), recursive=True)
                tokens = store.open_output_stream(f"{path}.tokens")
            for flat, bounds in encoder.encode(batch.column("text")):
                tokens.write(np.insert(flat, bounds[1:], end_id).astype(f"<u{width}").tobytes())
                sizes.append(np.diff(bounds) + 1)
            ids.append(batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy())
        if tokens is not None:
            tokens.close()
            ends = np.cumsum(np.concatenate(sizes))
            with store.open_output_stream(f"{path}.index") as index:
                index.write(np.concatenate([*ids, [0], ends]).astype("<i8").tobytes())
            row = [[part], [path], [width], [len(ends)], [int(ends[-1])]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(row, [pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64()])],
                names=["part", "path", "width", "documents", "tokens"],
            )

    ordered = (
        df.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    files = settled(ordered.mapInArrow(write, FILES), "token-files")
    # One row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _uri(folder: str) -> str:
    return f"file://{folder}" if folder.startswith("/") else folder


def _opened(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A flat file as an array: memory-mapped where the store is a file system of this machine, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype=dtype)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the unsigned CRC-32 of its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(_uri(folder))
        for file in (row for batch in batches for row in batch.to_pylist()):
            index = _opened(store, f"{file['path']}.index", "<i8")
            tokens = _opened(store, f"{file['path']}.tokens", f"<u{file['width']}")
            n = file["documents"]
            ids, bounds = np.array(index[:n]), np.array(index[n:])
            digests = [crc32_of(tokens[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, mask=ids == NO_ID),
                    pa.array(bounds[:-1] + file["start"]),
                    pa.array(np.diff(bounds)),
                    pa.array(digests, pa.int64()),
                ],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    count = max(files.count(), 1)
    return files.repartition(count).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to binary files and list the documents as read back from them."""
    folder = run_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return read_token_files(write_token_files(documents, tokenizer, 2, folder), folder)
