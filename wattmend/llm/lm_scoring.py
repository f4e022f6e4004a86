"""Score documents with a backoff n-gram model trained on the corpus itself.

The model retains every n-gram of every training text, so it grows with the corpus and is never held on one machine.

1. The texts are materialized in blocks of bounded size.
2. Each block counts its distinct n-grams and hash-partitions them into shards. This avoids skew: a block emits each
   n-gram once regardless of its frequency, and the n-grams that follow a frequent word are spread over all shards.
3. Each shard sums its counts and responds to every block with the totals of the n-grams it requested.
4. Each block uses the responses to build the part of the automaton reachable from its texts, then scores them.

The counts of a trusted corpus can also be saved. They then enter step 2 as if they came from one additional block.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmend.functions.values import holds
from wattmend.llm.arrays import (
    lengths_to_offsets,
    slice_by_size,
    find_run_offsets,
    segment_sums,
)
from wattmend.llm.automaton import (
    BackoffAutomaton,
    NgramIndex,
    DirichletSmoothing,
    is_unigram,
)
from wattmend.llm.columns import sanitize_text
from wattmend.llm.packing import pack, unpack
from wattmend.sources.artifacts import load_artifact, save_artifact
from wattmend.sources.scratch import stage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BLOCK_BYTES = 6 << 20
_NO_BLOCK_ID = -1
_COUNT_REQUEST_SCHEMA = "shard long, block long, size long, keys binary, counts binary"
_COUNT_RESPONSE_SCHEMA = (
    "shard long, block long, size long, totals binary, tokens long, words long"
)
_SCORE_SCHEMA = "is_training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts of a corpus of size ``text_bytes``, for scoring other corpora. ``table`` has a row per hash range."""

    table: DataFrame
    order: int
    text_bytes: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        *,
        order: int = 3,
        block_bytes: int = _BLOCK_BYTES,
        text: str = "text",
    ) -> NgramCounts:
        """Count n-grams in all rows, as :func:`score_documents` does for training rows. Empty input has no n-grams."""
        _validate_order(order)
        input_df = docs.select(
            F.lit(True).alias("is_training"), sanitize_text(text).alias("text")
        )
        blocks, total_bytes = _materialize_text_blocks(input_df, block_bytes)
        requests = _build_count_requests(
            blocks, order, _compute_shard_count(total_bytes, block_bytes)
        )
        return cls(
            requests.groupBy("shard")
            .applyInArrow(_merge_count_requests, _COUNT_REQUEST_SCHEMA)
            .drop("shard", "block"),
            order,
            total_bytes,
        )

    def save(self, folder: str) -> None:
        save_artifact(folder, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramCounts:
        return cls(**load_artifact(spark, folder))


def score_documents(
    docs: DataFrame,
    is_training: Column,
    *,
    order: int = 3,
    earlier: NgramCounts | None = None,
    smoothing: DirichletSmoothing = DirichletSmoothing(),
    block_bytes: int = _BLOCK_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Train an ``order``-gram model on the rows where ``is_training`` is true, and score every row with it.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Each output row has
    ``key``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (the corpus-wide
    total), and two base-10 log-probabilities: ``base_score`` from an add-one smoothed unigram model, and the n-gram
    model's ``score``. Other input columns are ignored.

    Precomputed counts passed as ``earlier`` are merged into the model and must be of at least the same order. If
    there are no training rows, the model is built from those counts alone.

    A null or empty text consists of only the end token. A null ``is_training`` is treated as false, and rows with null
    keys are scored normally. Duplicate rows are each counted and scored. With no training data, both scores are 0.
    ``block_bytes`` bounds memory per task, except that a longer text forms its own block; it does not affect the
    result. N-grams are identified by their hashes.
    """
    _validate_order(order)
    if earlier and earlier.order < order:
        raise ValueError(
            f"counts of order {earlier.order} cannot make a model of order {order}"
        )
    input_df = docs.select(
        F.col(key).alias("key"),
        holds(is_training).alias("is_training"),
        sanitize_text(text).alias("text"),
    )
    blocks, total_bytes = _materialize_text_blocks(input_df, block_bytes)
    shards = _compute_shard_count(
        total_bytes + (earlier.text_bytes if earlier else 0), block_bytes
    )
    requests = _build_count_requests(blocks, order, shards)
    if earlier:
        requests = requests.union(
            earlier.table.mapInArrow(
                partial(_reshard_counts, shards=shards), _COUNT_REQUEST_SCHEMA
            )
        )
    with _eager_shuffle_cleanup(docs.sparkSession):
        responses = stage(
            requests.groupBy("shard").applyInArrow(
                _build_count_responses, _COUNT_RESPONSE_SCHEMA
            ),
            "gram-counts",
        )
    train_tokens, vocab_size = (
        total or 0 for total in responses.agg(F.sum("tokens"), F.sum("words")).first()
    )

    def score_group(block: pa.Table, group_responses: pa.Table) -> pa.Table:
        return _score_block(
            _unpack_block(block["rows"][0]),
            group_responses,
            order,
            smoothing,
            train_tokens,
            vocab_size,
        )

    block_responses = responses.where(F.col("block") != _NO_BLOCK_ID).drop(
        "tokens", "words"
    )
    cogrouped = blocks.groupBy("block").cogroup(block_responses.groupBy("block"))
    scored_df = cogrouped.applyInArrow(
        score_group,
        f"key {input_df.schema['key'].dataType.simpleString()}, {_SCORE_SCHEMA}",
    )
    return scored_df.withColumnRenamed("key", key)


def _validate_order(order: int) -> None:
    if order < 1:
        raise ValueError("the order must be at least 1")


def _materialize_text_blocks(df: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Stage the rows as blocks with unique IDs, and return the blocks and their total size in bytes."""
    packed_df = df.mapInArrow(
        partial(_pack_blocks, block_bytes=block_bytes), "size long, rows binary"
    )
    blocks = stage(
        packed_df.withColumn("block", F.monotonically_increasing_id()), "text-blocks"
    )
    return blocks, blocks.agg(F.sum("size")).first()[0] or 0


def _compute_shard_count(text_bytes: int, block_bytes: int) -> int:
    """Use one shard per full block, so each shard receives about as many n-grams as one block emits."""
    return max(1, ceil(text_bytes / block_bytes))


def _build_count_requests(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, data in zip(batch["block"].to_pylist(), batch["rows"]):
                ngrams = _build_ngram_index(_unpack_block(data), order)
                yield _shard_ngram_counts(
                    block_id, ngrams.keys(), ngrams.counts, shards
                )

    return blocks.mapInArrow(emit_requests, _COUNT_REQUEST_SCHEMA)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete an action's shuffle files when it finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _build_ngram_index(rows: pa.Table, order: int) -> NgramIndex:
    return NgramIndex(
        rows["text"].combine_chunks(), rows["is_training"].to_numpy(), order
    )


def _shard_ngram_counts(
    block_id: int, keys: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Range-partition a block's n-gram keys and counts by key, packing them into one row per shard."""
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    counts = counts[sort_order]
    shard_ids = ((keys >> 32) * shards >> 32).view(np.int64)
    offsets = find_run_offsets(shard_ids)
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    packed = {
        "size": np.diff(offsets),
        "keys": pack(deltas, offsets),
        "counts": pack(counts, offsets),
    }
    return pa.record_batch(
        {
            "shard": shard_ids[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block_id),
            **packed,
        }
    )


def _unpack_count_requests(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode rows produced by :func:`_shard_ngram_counts` into keys, counts and row offsets."""
    offsets = lengths_to_offsets(questions["size"].to_numpy())
    deltas = unpack(questions["keys"], offsets)
    keys = np.cumsum(deltas)
    keys -= np.repeat((keys - deltas)[offsets[:-1]], np.diff(offsets))
    return keys.view(np.uint64), unpack(questions["counts"], offsets), offsets


def _merge_count_requests(questions: pa.Table) -> pa.Table:
    """Merge one shard's count requests into a single row, summing the counts per n-gram."""
    keys, counts, _ = _unpack_count_requests(questions)
    sort_order = np.argsort(keys)
    run_starts = find_run_offsets(keys[sort_order])[:-1]
    return pa.table(
        _shard_ngram_counts(
            _NO_BLOCK_ID,
            keys[sort_order[run_starts]],
            np.add.reduceat(counts[sort_order], run_starts),
            shards=1,
        )
    )


def _reshard_counts(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Repartition rows produced by :func:`_merge_count_requests` into ``shards`` shards, one row at a time."""
    for batch in batches:
        for row_idx in range(len(batch)):
            keys, counts, _ = _unpack_count_requests(pa.table(batch.slice(row_idx, 1)))
            yield _shard_ngram_counts(_NO_BLOCK_ID, keys, counts, shards)


def _build_count_responses(questions: pa.Table) -> pa.Table:
    """Return the n-gram totals for each count request in one shard.

    The first row also carries the shard's contribution to the corpus token count and vocabulary size.
    """
    keys, counts, offsets = _unpack_count_requests(questions)
    sort_order = np.argsort(keys)
    run_offsets = find_run_offsets(keys[sort_order])
    sums = np.add.reduceat(counts[sort_order], run_offsets[:-1])
    totals = np.empty(len(keys), np.int64)
    totals[sort_order] = np.repeat(sums, np.diff(run_offsets))

    unigram_counts = sums[is_unigram(keys[sort_order[run_offsets[:-1]]])]
    is_first = np.arange(len(questions)) == 0
    columns = {
        "totals": pack(totals, offsets),
        "tokens": is_first * unigram_counts.sum(),
        "words": is_first * np.count_nonzero(unigram_counts),
    }
    return pa.table(
        {name: questions[name] for name in ("shard", "block", "size")} | columns
    )


def _score_block(
    rows: pa.Table,
    responses: pa.Table,
    order: int,
    smoothing: DirichletSmoothing,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    ngrams = _build_ngram_index(rows, order)
    add_one_total = train_tokens + vocab_size + 1
    counts = np.empty(len(ngrams.counts), np.int64)
    responses = responses.sort_by("shard")
    counts[np.argsort(ngrams.keys())] = unpack(
        responses["totals"], lengths_to_offsets(responses["size"].to_numpy())
    )
    token_log_probs = BackoffAutomaton(
        ngrams, counts, add_one_total, smoothing
    ).traverse(ngrams.tokens)
    token_counts = counts[ngrams.tokens]
    scores = {
        "n_tokens": np.diff(ngrams.offsets),
        "n_known": segment_sums(token_counts > 0, ngrams.offsets, np.int64),
        "train_tokens": np.full(len(rows), train_tokens),
        "base_score": segment_sums(
            np.log10((token_counts + 1) / add_one_total), ngrams.offsets, np.float64
        ),
        "score": segment_sums(token_log_probs, ngrams.offsets, np.float64),
    }
    return pa.table({"key": rows["key"], "is_training": rows["is_training"], **scores})


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition into blocks of about ``block_bytes`` and serialize each as a compressed Arrow stream."""

    def serialize_block(rows: pa.Table) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        codec = pa.Codec("zstd", compression_level=3)
        with pa.ipc.new_stream(
            sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=codec)
        ) as stream:
            stream.write_table(rows.combine_chunks())
        return pa.record_batch(
            {"size": [rows.nbytes], "rows": [sink.getvalue().to_pybytes()]}
        )

    pending: list[pa.Table] = []
    for batch in filter(len, batches):
        rows = pa.concat_tables([*pending, pa.table(batch)])
        *full_blocks, remainder = (
            rows[row_slice]
            for row_slice in slice_by_size(
                pc.binary_length(rows["text"]).to_numpy() + 16, block_bytes
            )
        )
        pending = [remainder]
        yield from map(serialize_block, full_blocks)
    yield from map(serialize_block, pending)


def _unpack_block(data: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(data.as_buffer()).read_all()
