"""Binary storage for a tokenized corpus: one concatenated token id array with Elias-Fano encoded document boundaries.

The array is split into shards at document boundaries. Each shard consists of two files:

    NAME.ids    unsigned little-endian token ids with no header, so that a trainer can memory-map the file
    NAME.index  `_HEADER`, the encoded boundaries, and the encoded document ids as offsets from the minimum id

The `manifest` Parquet table lists the shards with their offsets in the full array. Each task attempt writes
to unique file names, and Spark commits the manifest rows of only one attempt, so files from a lost executor are
never listed. The folder can be on any file system accessible to both Spark and PyArrow.
"""

import struct
import uuid
from collections.abc import Iterator
from io import BytesIO
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.arrays import lengths_to_offsets, chunk_by_size
from blotter.llm.elias_fano import EliasFano
from blotter.llm.frames import (
    Batches,
    select_id_and_text,
    map_batches,
    materialize,
    get_shuffle_partitions,
)
from blotter.llm.tokens import Vocabulary
from blotter.operators.ranking import with_running_totals
from blotter.sources import storage

SHARD_TOKENS = 2**27
SHARD_DOCUMENTS = 2**21

_MAGIC = b"EFTOKEN1"
# Magic number, bytes per token id, number of documents with a null id (stored first), minimum document id.
_HEADER = struct.Struct("<8sIIq")
_TOKENS_PER_READ = 2**21


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Write each text's token ids followed by `end_id` to a new `folder`, and return the manifest.

    Documents are sorted by id, ascending with nulls first. Rows with duplicate ids are all written, ordered by a
    hash of their text. A null or empty text produces only `end_id`, and a text is never split across shards. An
    empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = storage.qualify_path(spark, folder)
    if not storage.is_empty(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")

    def write_shards(batches: Batches):
        encoded_batches = vocabulary.encode_batches(batches, end_id)
        for shard_index, first_batch in enumerate(encoded_batches):
            name = f"part-{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}"
            n_documents, n_tokens = _write_shard(
                folder, name, chain([first_batch], encoded_batches), shard_tokens
            )
            yield [name], [n_documents], [n_tokens]

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs, id_col, text_col)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = materialize(
        map_batches(
            sorted_docs, write_shards, "name string, n_documents long, n_tokens long"
        ),
        "shards",
    )
    totals = with_running_totals(shards, [], ["name"], ["n_documents", "n_tokens"])
    manifest = totals.select(
        *shards.columns,
        (F.col("running_n_documents") - F.col("n_documents")).alias("first_document"),
        (F.col("running_n_tokens") - F.col("n_tokens")).alias("first_token"),
    )
    manifest.write.parquet(f"{folder}/manifest")
    storage.discard(shards)
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: `doc_id`, global `start` offset, `n_tokens`, and `ids` as little-endian uint32."""
    folder = storage.qualify_path(spark, folder)

    def read_shards(batches: Batches):
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = ShardReader(folder, manifest_row["name"])
            doc_ids = shard.doc_ids()
            offsets = shard.offsets(np.arange(len(shard) + 1))
            for chunk in chunk_by_size(np.diff(offsets), _TOKENS_PER_READ):
                chunk_offsets = offsets[chunk.start : chunk.stop + 1]
                ids_per_doc = np.split(
                    shard.tokens(chunk_offsets[0], chunk_offsets[-1]).astype("<u4"),
                    chunk_offsets[1:-1] - chunk_offsets[0],
                )
                yield doc_ids[chunk], manifest_row["first_token"] + chunk_offsets[
                    :-1
                ], np.diff(chunk_offsets), [ids.tobytes() for ids in ids_per_doc]

    manifest = spark.read.parquet(f"{folder}/manifest").repartition(
        get_shuffle_partitions(spark)
    )
    return map_batches(
        manifest, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class ShardReader:
    """Random access to one shard's documents, with or without Spark. Only the encoded index is held in memory."""

    def __init__(self, folder: str, name: str):
        self.system, self.path = _resolve_shard_path(folder, name)
        with self.system.open_input_stream(f"{self.path}.index") as file:
            index = BytesIO(file.read())
        magic, self.id_bytes, self.n_unnamed, self.smallest_id = _HEADER.unpack(
            index.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError(f"{self.path}.index is no index of token ids.")
        self.boundaries = EliasFano.read(index)
        self.id_steps = EliasFano.read(index)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens(*self.offsets([index, index + 1]))

    def offsets(self, indices) -> np.ndarray:
        return self.boundaries.take(indices).astype(np.int64)

    def tokens(self, start: int, end: int) -> np.ndarray:
        n_bytes = int(end - start) * self.id_bytes
        with self.system.open_input_file(f"{self.path}.ids") as file:
            content = file.read_at(n_bytes, int(start) * self.id_bytes)
        if len(content) != n_bytes:
            raise EOFError(f"{self.path}.ids is shorter than its index says.")
        return np.frombuffer(content, f"<u{self.id_bytes}")

    def doc_ids(self) -> pa.Array:
        non_null_ids = (
            self.id_steps.take(np.arange(len(self.id_steps))).astype(np.int64)
            + self.smallest_id
        )
        return pa.concat_arrays(
            [pa.nulls(self.n_unnamed, pa.int64()), pa.array(non_null_ids)]
        )


def _resolve_shard_path(folder: str, name: str) -> tuple[pyarrow.fs.FileSystem, str]:
    is_local = folder.startswith("file:") and not folder.startswith("file://")
    filesystem, path = pyarrow.fs.FileSystem.from_uri(
        folder.removeprefix("file:") if is_local else folder
    )
    return filesystem, f"{path}/shards/{name}"


def _write_shard(
    folder: str, name: str, encoded_batches: Iterator[tuple], shard_tokens: int
) -> tuple[int, int]:
    """Write encoded batches until the shard is full, and return its document and token counts."""
    filesystem, path = _resolve_shard_path(folder, name)
    filesystem.create_dir(path.rpartition("/")[0])
    doc_ids = []
    lengths = []
    n_documents = 0
    n_tokens = 0
    with filesystem.open_output_stream(f"{path}.ids") as file:
        for batch, ids, offsets in encoded_batches:
            file.write(ids.tobytes())
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
            lengths.append(np.diff(offsets))
            n_documents, n_tokens = n_documents + len(batch), n_tokens + len(ids)
            if n_tokens >= shard_tokens or n_documents >= SHARD_DOCUMENTS:
                break
    non_null_ids = np.concatenate(doc_ids)
    min_doc_id = non_null_ids[0] if len(non_null_ids) else 0
    with filesystem.open_output_stream(f"{path}.index") as file:
        file.write(
            _HEADER.pack(
                _MAGIC, ids.itemsize, n_documents - len(non_null_ids), min_doc_id
            )
        )
        file.write(
            EliasFano.encode(lengths_to_offsets(np.concatenate(lengths))).to_bytes()
        )
        file.write(
            EliasFano.encode((non_null_ids - min_doc_id).astype(np.uint64)).to_bytes()
        )
    return n_documents, n_tokens
