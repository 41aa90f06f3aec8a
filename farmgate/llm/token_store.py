"""On-disk token ID storage in a format that a training data loader can memory-map.

A store is a directory of shards, range-partitioned by doc_id:

- ``<shard>.bin``: concatenated token IDs, little-endian, 16-bit if they fit and 32-bit otherwise.
- ``<shard>.idx``: a header followed by the document offsets and doc_ids, both Elias-Fano encoded.
  This takes about two bytes per document, compared with sixteen for 64-bit arrays.
- ``manifest``: a Parquet table listing the shards and their order.

Each task attempt writes to unique file names, and Spark commits the manifest row of only one
attempt. Failed or duplicate attempts cannot corrupt a store; at worst they leave orphaned files.
"""

from __future__ import annotations

import io
import os
import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from farmgate import filesystem
from farmgate.llm.corpus import select_id_and_text, limit_arrow_batch_size
from farmgate.llm.elias_fano import EliasFano
from farmgate.llm.encoding import BatchEncoder
from farmgate.llm.words import lengths_to_offsets, chunk_by_offsets, chunk_by_bytes
from farmgate.session import eager_shuffle_cleanup, get_shuffle_partitions

_MAGIC = b"EFTOKEN1"
# Magic bytes, bytes per token ID, and the base doc_id that stored doc_ids are relative to.
_HEADER_FORMAT = "<8sBq"
_MANIFEST_SCHEMA = "place bigint, shard string, n_documents bigint, n_tokens bigint"
_ENCODE_BATCH_BYTES = 4 << 20
_IDS_PER_READ = 1 << 21


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def write_tokens(
    docs: DataFrame, store_dir: str, tokenizer_path: str | Path, eos_id: int
) -> None:
    """Tokenize each row of ``docs`` (doc_id, text), append ``eos_id``, and write in doc_id order.

    ``tokenizer_path`` is a Hugging Face tokenizers file and is only read on the driver.
    ``store_dir`` must not already contain a store and must be on a file system PyArrow supports.

    Null text is treated as empty and produces only the EOS token. Rows with duplicate doc_ids are
    all kept, ordered by text hash, and null doc_ids sort last. Empty input produces no shards.
    Text is never truncated, and other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    token_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    uri = filesystem.ensure_directory(spark, store_dir)
    # Workers reuse the broadcast value across tasks, which preserves the encoder's word cache.
    worker_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        shard_name = f"shard-{partition_id:06d}-{uuid.uuid4().hex}"
        fs, path = FileSystem.from_uri(f"{uri}/{shard_name}")
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = BatchEncoder(
                worker_state.value["definition"]
            )
        encoder = worker_state.value["encoder"]
        doc_ids = []
        lengths = []
        with fs.open_output_stream(f"{path}.bin") as out:
            for batch in chain([first_batch], batches):
                doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
                for row_slice in chunk_by_bytes(batch["text"], _ENCODE_BATCH_BYTES):
                    token_ids, offsets = encoder.encode(batch["text"][row_slice])
                    out.write(
                        np.insert(token_ids.astype(token_dtype), offsets[1:], eos_id)
                    )
                    lengths.append(np.diff(offsets) + 1)
        offsets = lengths_to_offsets(np.concatenate(lengths))
        with fs.open_output_stream(f"{path}.idx") as out:
            _write_index(out, token_dtype.itemsize, offsets, np.concatenate(doc_ids))
        entry = {
            "place": partition_id,
            "shard": shard_name,
            "n_documents": len(offsets) - 1,
        }
        yield pa.RecordBatch.from_pylist([{**entry, "n_tokens": offsets[-1]}])

    sort_keys = (col("doc_id").asc_nulls_last(), col("text_hash"))
    sorted_docs = (
        select_id_and_text(docs)
        .withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with eager_shuffle_cleanup(spark), limit_arrow_batch_size(spark):
        sorted_docs.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
            f"{store_dir}/manifest"
        )


def read_tokens(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read a store as one row per document: doc_id, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` are little-endian unsigned 32-bit
    integers, regardless of their width on disk.
    """
    uri = filesystem.absolute_uri(spark, store_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from TokenShard(f"{uri}/{entry['shard']}").batches(entry["start"])

    # The unpartitioned window is safe because the manifest has only one small row per shard.
    shard_offset = F.sum("n_tokens").over(Window.orderBy("place")) - col("n_tokens")
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{store_dir}/manifest")
        .select("shard", shard_offset.alias("start"))
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(
            read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )
    )


class TokenShard:
    """Random-access reader for a shard URI (no extension). ``shard[i]`` returns document i."""

    def __init__(self, uri: str) -> None:
        fs, path = FileSystem.from_uri(uri)
        with fs.open_input_stream(f"{path}.idx") as file:
            index = io.BytesIO(file.read())
        header = index.read(struct.calcsize(_HEADER_FORMAT))
        magic, id_width, self._first_doc_id = struct.unpack(_HEADER_FORMAT, header)
        if magic != _MAGIC:
            raise ValueError(f"{uri}.idx is not a token index")
        self._id_type = np.dtype(f"<u{id_width}")
        self._offsets = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)
        self._ids = fs.open_input_file(f"{path}.bin")
        if (
            self._ids.size()
            != id_width * self._offsets.select(len(self), len(self) + 1)[0]
        ):
            raise ValueError(
                f"{uri}.bin does not have the length that its index records"
            )

    def __len__(self) -> int:
        return self._offsets.n_values - 1

    def __getitem__(self, place: int) -> np.ndarray:
        return self._read(*self._offsets.select(place, place + 2).tolist())

    def batches(self, shard_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches of a few MB, adding ``shard_offset`` to their offsets."""
        offsets = self._offsets.select(0, len(self) + 1).astype(np.int64)
        non_null_ids = (
            self._doc_ids.select(0, self._doc_ids.n_values).view(np.int64)
            + self._first_doc_id
        )
        doc_ids = pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
            ]
        )
        for row_slice in chunk_by_offsets(offsets, _IDS_PER_READ):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            token_ids = self._read(bounds[0], bounds[-1]).astype("<u4")
            doc_bytes = [
                doc.tobytes() for doc in np.split(token_ids, bounds[1:-1] - bounds[0])
            ]
            columns = [
                doc_ids[row_slice],
                shard_offset + bounds[:-1],
                np.diff(bounds),
                doc_bytes,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def _read(self, start: int, stop: int) -> np.ndarray:
        id_width = self._id_type.itemsize
        buffer = self._ids.read_at((stop - start) * id_width, start * id_width)
        return np.frombuffer(buffer, self._id_type)


def _write_index(
    out: BinaryIO, id_width: int, offsets: np.ndarray, doc_ids: np.ndarray
) -> None:
    first_doc_id = doc_ids[0] if len(doc_ids) else 0
    out.write(struct.pack(_HEADER_FORMAT, _MAGIC, id_width, first_doc_id))
    EliasFano.encode(offsets).write(out)
    EliasFano.encode((doc_ids - first_doc_id).view(np.uint64)).write(out)
