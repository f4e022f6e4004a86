"""Store a tokenized corpus as binary files that support random access by document.

Each document's token ids are serialized as little-endian integers and compressed as one zstandard frame. Small
frames compress poorly on their own, so they all share a dictionary trained on a sample. Corpus folder layout::

    manifest.json            the current generation, the token id dtype, and the SHA-256 of the dictionary
    <generation>/dictionary  the zstandard dictionary
    <generation>/frames/     one file per shard, with frames sorted by document id
    <generation>/index/      Parquet: each document's file, byte offset, byte length and token count
    <generation>/shards/     Parquet: the number of tokens preceding each shard

Tasks access the folder through ``pyarrow.fs``, so it must be on a shared mount or a store that PyArrow supports.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattmend.errors import InvalidInput
from wattmend.functions.values import zero_if_null
from wattmend.llm.arrays import lengths_to_offsets, slice_by_size, find_run_offsets
from wattmend.llm.columns import sanitize_text
from wattmend.llm.texts import to_binary_array
from wattmend.llm.token_encoder import TokenEncoder
from wattmend.scaling.joins import look_up
from wattmend.sources import files
from wattmend.sources.tables import write_table

_INDEX_SCHEMA = "doc_id long, shard int, file string, offset long, length long, n_tokens long, start long"
_MAX_BATCH_BYTES = 4 << 20
_SHORT_DOCUMENT_BYTES = 4096
_DICTIONARY_BYTES = 112_640
_SAMPLE_BUCKETS = 1 << 40


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read a corpus folder."""

    generation: str
    id_type: str
    end_id: int
    shards: int
    dictionary_sha256: str
    tokenizer_sha256: str


@dataclass(frozen=True)
class _Serializer:
    """Tokenizes texts and serializes the ids for compression. Each Python worker caches its encoder across tasks."""

    tokenizer: Broadcast
    end_id: int
    id_type: str

    def of(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, list[bytes]]]:
        """Yield the document ids and serialized token ids for each chunk of the input."""
        cache = self.tokenizer.value
        if "encoder" not in cache:
            cache["encoder"] = TokenEncoder(cache["definition"])
        encoder = cache["encoder"]
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _MAX_BATCH_BYTES
            ):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
                    self.id_type
                )
                yield batch["doc_id"][row_slice], to_binary_array(
                    terminated_ids, offsets + np.arange(len(offsets))
                ).to_pylist()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    *,
    shards: int | None = None,
    dictionary_sample: int = 2000,
    level: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> TokenFiles:
    """Tokenize each text, append ``end_id``, and write the corpus to ``folder`` in ascending ``key`` order.

    The texts are shuffled once, into ``shards`` range partitions (default: the session's shuffle partitions). The
    compression dictionary is trained on a sample of at most ``dictionary_sample`` documents, excluding long ones,
    and is empty if there are too few samples. It only affects file size.

    A null or empty text is encoded as just ``end_id``, and a very long text is still a single frame. Null keys sort
    first. Rows with duplicate keys are all written, ordered by a hash of their text. Other columns are not stored.

    Each task attempt writes a uniquely named file that is referenced only by the index Spark commits, so failed
    and retried tasks are safe. The manifest is written last. Until then readers see the previous generation,
    which is never deleted.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": tokenizer_json})
    serializer = _Serializer(
        tokenizer_broadcast, end_id, "<u2" if max_token_id < 1 << 16 else "<u4"
    )
    texts_df = docs.select(
        F.col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )

    generation = f"generation-{uuid4().hex}"
    generation_dir = f"{files.qualified(spark, folder)}/{generation}"
    dictionary = _train_dictionary(texts_df, serializer, dictionary_sample, level)
    files.write_bytes(spark, f"{generation_dir}/dictionary", dictionary)

    # The serial number lets duplicate rows spread across range partitions, which avoids skew.
    sort_cols = ["doc_id", "tie", "serial"]
    keyed_df = texts_df.withColumns(
        {"tie": F.xxhash64("text"), "serial": F.monotonically_increasing_id()}
    )
    partitioned_df = (
        keyed_df.repartitionByRange(shards, *sort_cols)
        if shards
        else keyed_df.repartitionByRange(*sort_cols)
    )
    write_shard = _make_shard_writer(
        f"{generation_dir}/frames", serializer, dictionary, level
    )
    index_df = write_table(
        partitioned_df.sortWithinPartitions(*sort_cols).mapInArrow(
            write_shard, _INDEX_SCHEMA
        ),
        f"{generation_dir}/index",
    )

    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_tokens = zero_if_null(F.sum(F.sum("n_tokens")).over(preceding_window))
    shard_offsets_df = write_table(
        index_df.groupBy("shard").agg(preceding_tokens.alias("before")),
        f"{generation_dir}/shards",
    )

    hashes = _sha256(dictionary), _sha256(tokenizer_json.encode())
    manifest = Manifest(
        generation, serializer.id_type, end_id, shard_offsets_df.count(), *hashes
    )
    files.write_json(spark, f"{folder}/manifest.json", asdict(manifest))
    return TokenFiles(spark, folder)


def _train_dictionary(
    texts_df: DataFrame, serializer: _Serializer, sample_size: int, level: int
) -> bytes:
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, payloads in serializer.of(batches):
            yield pa.record_batch({"ids": payloads})

    bucket_threshold = _SAMPLE_BUCKETS * min(
        1.0, sample_size / max(texts_df.count(), 1)
    )
    sampled_df = texts_df.where(
        F.pmod(F.xxhash64("doc_id"), _SAMPLE_BUCKETS) < bucket_threshold
    )
    short_docs_df = sampled_df.where(
        F.octet_length("text") <= _SHORT_DOCUMENT_BYTES
    ).limit(sample_size)
    samples = sorted(
        bytes(row.ids)
        for row in short_docs_df.mapInArrow(serialize, "ids binary").collect()
    )
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _make_shard_writer(
    frames_folder: str, serializer: _Serializer, dictionary: bytes, level: int
):
    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, dict_data=compression_dict, write_checksum=True, write_dict_id=False
        )
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        file_name = f"{shard:06d}-{uuid4().hex}.zst"
        filesystem, path = _resolve_filesystem(frames_folder)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{file_name}", compression=None
        ) as stream:
            for doc_ids, payloads in serializer.of(chain([first_batch], batches)):
                frames = list(map(compressor.compress, payloads))
                frame_lengths = np.fromiter(map(len, frames), np.int64)
                token_counts = (
                    np.fromiter(map(len, payloads), np.int64)
                    // np.dtype(serializer.id_type).itemsize
                )
                index_entries = {
                    "doc_id": doc_ids,
                    "shard": np.full(len(frames), shard, np.int32),
                    "file": pa.repeat(file_name, len(frames)),
                    "offset": stream.tell() + lengths_to_offsets(frame_lengths)[:-1],
                    "length": frame_lengths,
                    "n_tokens": token_counts,
                    "start": tokens_written + lengths_to_offsets(token_counts)[:-1],
                }
                stream.write(b"".join(frames))
                tokens_written += token_counts.sum()
                yield pa.record_batch(index_entries)

    return write_shard


class TokenFiles:
    """Reader for a corpus written by :func:`write_token_files`. Opening fails on a dictionary checksum mismatch.

    ``index`` has one row per document: ``doc_id``, ``n_tokens``, ``start`` (the total token count of all preceding
    documents), and the ``shard``, ``file``, ``offset`` and ``length`` of its frame.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.manifest = Manifest(**files.read_json(spark, f"{folder}/manifest.json"))
        self.home = f"{files.qualified(spark, folder)}/{self.manifest.generation}"
        self.dictionary = files.read_bytes(spark, f"{self.home}/dictionary")
        if _sha256(self.dictionary) != self.manifest.dictionary_sha256:
            raise InvalidInput(
                [
                    f"{self.home}/dictionary is not the dictionary that the frames were written with"
                ]
            )
        index_df = spark.read.parquet(f"{self.home}/index")
        shard_offsets_df = spark.read.parquet(f"{self.home}/shards")
        joined_df = look_up(
            index_df,
            shard_offsets_df,
            ["shard"],
            table_rows=self.manifest.shards,
            spread_by="offset",
        )
        self.index = joined_df.withColumn(
            "start", F.col("start") + F.col("before")
        ).drop("before")

    def read(
        self, entries: DataFrame | None = None, *, packed: bool = False
    ) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``token_ids`` for all documents, or for ``entries``, a subset of the index.

        Only the requested frames are fetched. If ``packed``, the ids are returned as little-endian 32-bit binary.
        """
        if entries is None:
            entries = self.index.repartitionById(max(self.manifest.shards, 1), "shard")
        frames_folder = f"{self.home}/frames"
        dictionary = self.dictionary
        id_type = self.manifest.id_type

        def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            decompress = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            ).decompress
            filesystem, path = _resolve_filesystem(frames_folder)
            for batch in batches:
                for row_slice in slice_by_size(
                    4 * batch["n_tokens"].to_numpy(), _MAX_BATCH_BYTES
                ):
                    arrays = [
                        np.frombuffer(decompress(frame), id_type)
                        for frame in _fetch_frames(filesystem, path, batch[row_slice])
                    ]
                    ids = np.concatenate(arrays).astype("<i4")
                    offsets = lengths_to_offsets([len(array) for array in arrays])
                    token_ids = (
                        to_binary_array(ids, offsets).cast(pa.binary())
                        if packed
                        else _to_list_array(ids, offsets)
                    )
                    yield batch[row_slice].select(["doc_id", "start"]).append_column(
                        "token_ids", token_ids
                    )

        schema = (
            f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}"
        )
        return entries.sortWithinPartitions("shard", "offset").mapInArrow(
            read_entries, schema
        )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Spark URI. Spark omits the percent-encoding PyArrow requires."""
    return FileSystem.from_uri(quote(folder, safe=":/@"))


def _fetch_frames(
    filesystem: FileSystem, folder: str, entries: pa.RecordBatch
) -> Iterator[bytes]:
    """Yield the compressed frame for each index entry. Contiguous frames are fetched in a single request."""
    offsets = entries["offset"].to_numpy()
    bounds = lengths_to_offsets(entries["length"].to_numpy())
    for run_start, run_end in pairwise(
        find_run_offsets(entries["shard"].to_numpy(), offsets - bounds[:-1])
    ):
        with filesystem.open_input_file(
            f"{folder}/{entries['file'][run_start]}"
        ) as source:
            data = source.read_at(
                bounds[run_end] - bounds[run_start], offsets[run_start]
            )
        yield from (
            data[start:end]
            for start, end in pairwise(
                bounds[run_start : run_end + 1] - bounds[run_start]
            )
        )


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
