"""Detect and remove benchmark contamination in training documents.

The benchmark is broadcast and its word windows (n-grams) are indexed by hash. Documents are scanned without a
shuffle, and every hash match is verified word by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.errors import InvalidInput
from wattmend.llm.arrays import (
    group_into_lists,
    lengths_to_offsets,
    find_sequence_indices,
    ranges,
    to_struct_array,
    scrambled,
)
from wattmend.llm.columns import (
    replace_spans,
    sanitize_text,
    temp_column_name,
    with_computed_columns,
)
from wattmend.llm.texts import Words, extract_lowercase_words, to_utf8_bytes
from wattmend.sources.scratch import stage

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# The first split budgets this many bytes per word, and each further split shrinks the chunks by this factor.
_CHUNK_SHRINK_FACTOR = 64
_SPAN_TYPE = "struct<start:int,end:int,first_word:int,end_word:int>"
_RESULT_TYPE = f"struct<n_words:long,spans:array<{_SPAN_TYPE}>,item_ids:array<string>>"
_NO_WORD_ID = -1


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for overlap with ``benchmark``, a DataFrame with ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of an item; a shorter item is a single window, and an item without words has
    none. A document word is a hit if it is part of a matching window. Null and empty texts have no words and are
    clean. Duplicate documents are each scanned, while duplicate items count once. An item with a null id produces
    hits but is not listed in ``item_ids``.

    At most ``max_broadcast_bytes`` of the benchmark are broadcast at a time. A larger benchmark is partitioned and
    applied in one pass over the documents per partition, with the same result. An oversized item is first split into
    chunks that overlap by ``window_words - 1`` words. ``InvalidInput`` is raised only if a single window exceeds
    the limit.
    """

    benchmark: DataFrame
    window_words: int = 10
    max_broadcast_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if self.window_words < 1:
            raise ValueError("a window needs at least one word")

    def scan(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``n_words``, ``n_hit``, ``item_ids`` (the matching ids as sorted strings) and ``hit_spans``.

        A span is a run of matched words, with offsets in code points (``start``, ``end``) and in words
        (``first_word``, ``end_word``).
        """
        scanned_df, result_col = self._with_findings(docs, text)
        result = F.col(result_col)
        hit_count = F.aggregate(
            result["spans"],
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end_word"] - span["first_word"],
        )
        new_columns = {
            "n_words": result["n_words"],
            "n_hit": hit_count,
            "item_ids": result["item_ids"],
            "hit_spans": result["spans"],
        }
        return scanned_df.withColumns(new_columns).drop(result_col)

    def drop_documents(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Drop documents that match the benchmark and return the rest unchanged."""
        scanned_df, result_col = self._with_findings(docs, text)
        return scanned_df.where(F.size(F.col(result_col)["spans"]) == 0).drop(
            result_col
        )

    def remove_spans(
        self, docs: DataFrame, mask: str = "", text: str = "text"
    ) -> DataFrame:
        """Return all documents, with each run of matched words replaced by ``mask``."""
        scanned_df, result_col = self._with_findings(docs, text)
        spans = F.transform(
            F.col(result_col)["spans"], lambda span: span.withField("mask", F.lit(mask))
        )
        return replace_spans(scanned_df, text, spans).drop(result_col)

    def _with_findings(self, docs: DataFrame, text: str) -> tuple[DataFrame, str]:
        """Add a temporary column of scan results and return the DataFrame and the column name."""
        merged_col = None
        for items in self._parts():
            result_col = temp_column_name()
            build_index = partial(BenchmarkWindowIndex, items, self.window_words)
            docs = with_computed_columns(
                stage(docs, "scanned") if merged_col else docs,
                f"{result_col} {_RESULT_TYPE}",
                build_index,
                sanitize_text(text),
            )
            if merged_col:
                docs = docs.withColumn(
                    result_col, _merge_results(F.col(merged_col), F.col(result_col))
                ).drop(merged_col)
            merged_col = result_col
        return docs, merged_col

    def _parts(self) -> Iterator[pa.Table]:
        items_df = self.benchmark.select(
            F.col("item_id").cast("string"), sanitize_text("text").alias("text")
        ).distinct()
        item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
        num_partitions, windows_per_chunk = 1, self.max_broadcast_bytes
        while True:
            partition_id = F.pmod(F.xxhash64("item_id", "text"), num_partitions)
            sizes_df = items_df.groupBy(partition_id).agg(
                F.sum(item_bytes).alias("part"), F.max(item_bytes).alias("item")
            )
            max_partition_bytes, max_item_bytes = (
                size or 0 for size in sizes_df.agg(F.max("part"), F.max("item")).first()
            )
            if max_partition_bytes <= self.max_broadcast_bytes:
                return (
                    items_df.where(partition_id == i).toArrow()
                    for i in range(num_partitions)
                )
            if max_item_bytes <= self.max_broadcast_bytes:
                num_partitions = (
                    num_partitions * max_partition_bytes // self.max_broadcast_bytes + 1
                )
            elif windows_per_chunk > 1:
                windows_per_chunk = max(windows_per_chunk // _CHUNK_SHRINK_FACTOR, 1)
                items_df = self._cut(
                    items_df, item_bytes > self.max_broadcast_bytes, windows_per_chunk
                )
            else:
                raise InvalidInput(
                    [
                        f"one window has {max_item_bytes} bytes; raise max_broadcast_bytes to fit it"
                    ]
                )

    def _cut(
        self, items_df: DataFrame, is_oversized: Column, windows_per_chunk: int
    ) -> DataFrame:
        """Split oversized items into chunks of ``windows_per_chunk`` windows, preserving all ids and windows."""
        words_df = items_df.where(is_oversized).select(
            "item_id",
            F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0).alias("words"),
        )
        last_start = F.greatest(F.size("words") - self.window_words + 1, F.lit(1))
        chunk_starts = F.sequence(F.lit(1), last_start, F.lit(windows_per_chunk))
        chunk_length = windows_per_chunk + self.window_words - 1
        chunk_texts = F.transform(
            chunk_starts,
            lambda start: F.array_join(F.slice("words", start, chunk_length), " "),
        )
        chunks_df = words_df.select(
            "item_id", F.explode_outer(chunk_texts).alias("text")
        )
        return stage(
            items_df.where(~is_oversized).union(chunks_df).distinct(),
            "benchmark-pieces",
        )


def _merge_results(earlier: Column, later: Column) -> Column:
    """Combine the scan results of two benchmark partitions, merging overlapping or adjacent spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended_span = last_span.withField(
            "end", F.greatest(last_span["end"], span["end"])
        )
        extended_span = extended_span.withField(
            "end_word", F.greatest(last_span["end_word"], span["end_word"])
        )
        merged_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(
            span["first_word"] <= last_span["end_word"], merged_spans
        ).otherwise(F.array_append(acc, span))

    sorted_spans = F.sort_array(F.concat(earlier["spans"], later["spans"]))
    spans = F.aggregate(
        sorted_spans, F.array().cast(f"array<{_SPAN_TYPE}>"), merge_span
    )
    item_ids = F.sort_array(F.array_union(earlier["item_ids"], later["item_ids"]))
    return later.withField("spans", spans).withField("item_ids", item_ids)


class BenchmarkWindowIndex:
    """A hash index of the distinct windows in a set of benchmark items. Call it to scan a batch of texts.

    Words are encoded as ids from the items' vocabulary. A *stream* is the concatenated word ids of several texts,
    with the ``_NO_WORD_ID`` sentinel after each text and in place of each out-of-vocabulary word. Windows never
    cross a sentinel.
    """

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = extract_lowercase_words(
            *to_utf8_bytes(items["text"].combine_chunks()), _SEPARATORS
        )
        self._vocabulary = pd.Index(
            words.values.unique().to_numpy(zero_copy_only=False)
        )
        self._stream, offsets = self._stream_of(words)
        item_window_lengths = np.minimum(np.diff(words.offsets), window_words)
        self._lengths = set(item_window_lengths.tolist()) - {0}

        # Reseed until there are no hash collisions, since only one window per hash is stored to verify matches.
        for self._seed in count():
            window_blocks = [np.zeros((3, 0), np.int64)]
            for length, starts, hashes in self._windows(self._stream):
                is_full_window = (
                    item_window_lengths[find_sequence_indices(starts, offsets)]
                    == length
                )
                window_blocks.append(
                    np.stack([hashes, starts, np.full(len(starts), length)])[
                        :, is_full_window
                    ]
                )
            hashes, starts, lengths = np.concatenate(window_blocks, axis=1)
            unique_hashes, first_indices, windows = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            self._hashes = pd.Index(unique_hashes)
            self._starts = starts[first_indices]
            self._sizes = lengths[first_indices]
            length_groups = (
                (starts[lengths == length], windows[lengths == length], length)
                for length in self._lengths
            )
            if all(self._agree(self._stream, *group).all() for group in length_groups):
                break

        self._item_ids = items["item_id"].drop_null().unique().sort()
        item_indices = (
            pc.index_in(items["item_id"], self._item_ids)
            .fill_null(-1)
            .to_numpy()[find_sequence_indices(starts, offsets)]
        )
        windows, self._items = _distinct_pairs(
            windows[item_indices >= 0], item_indices[item_indices >= 0]
        )
        self._item_offsets = lengths_to_offsets(
            np.bincount(windows, minlength=len(unique_hashes))
        )

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        data, text_offsets = to_utf8_bytes(texts)
        words = extract_lowercase_words(data, text_offsets, _SEPARATORS)
        stream, offsets = self._stream_of(words)
        is_hit = np.zeros(len(stream), bool)
        matches = [np.zeros((2, 0), np.int64)]
        for length, starts, hashes in self._windows(stream):
            windows = self._hashes.get_indexer(hashes)
            candidates = np.stack([starts, windows])[:, windows >= 0]
            matches.append(candidates[:, self._agree(stream, *candidates, length)])
            for shift in range(length):
                is_hit[matches[-1][0] + shift] = True

        starts, windows = np.concatenate(matches, axis=1)
        doc_indices, windows = _distinct_pairs(
            find_sequence_indices(starts, offsets), windows
        )
        item_counts = self._item_offsets[windows + 1] - self._item_offsets[windows]
        doc_indices, item_indices = _distinct_pairs(
            np.repeat(doc_indices, item_counts),
            self._items[ranges(self._item_offsets[windows], item_counts)],
        )
        item_ids = group_into_lists(
            self._item_ids.take(item_indices), doc_indices, len(texts)
        )
        spans = _spans(is_hit, offsets, words, data, text_offsets)
        return [
            to_struct_array(
                n_words=np.diff(words.offsets), spans=spans, item_ids=item_ids
            )
        ]

    def _stream_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        encoded = words.values.dictionary_encode()
        word_ids = self._vocabulary.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        stream = np.insert(
            word_ids[encoded.indices.to_numpy()], words.offsets[1:], _NO_WORD_ID
        )
        return stream, words.offsets + np.arange(len(words.offsets))

    def _windows(
        self, stream: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each indexed window length with the start positions and hashes of the stream's windows."""
        starts = np.flatnonzero(stream != _NO_WORD_ID)
        hashes = np.full(len(starts), self._seed + 1 << 32, np.uint64)
        for length in range(1, max(self._lengths, default=0) + 1):
            last_word_ids = stream[starts + (length - 1)]
            valid_indices = np.flatnonzero(last_word_ids != _NO_WORD_ID)
            starts = starts[valid_indices]
            hashes = scrambled(
                hashes[valid_indices] + last_word_ids[valid_indices].view(np.uint64)
            )
            if length in self._lengths:
                yield length, starts, hashes.view(np.int64)

    def _agree(
        self, stream: np.ndarray, starts: np.ndarray, windows: np.ndarray, length: int
    ) -> np.ndarray:
        """Return a mask of whether the ``length`` words at each start exactly match the indexed window."""
        is_match = self._sizes[windows] == length
        indexed_starts = self._starts[windows]
        for shift in range(length):
            is_match &= stream[starts + shift] == self._stream.take(
                indexed_starts + shift, mode="clip"
            )
        return is_match


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.sort(pd.unique(left << 32 | right)), 1 << 32)


def _spans(
    is_hit: np.ndarray,
    offsets: np.ndarray,
    words: Words,
    data: bytes,
    text_offsets: np.ndarray,
) -> pa.Array:
    """Return the spans of consecutive matched words in each text."""
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    )
    doc_indices = find_sequence_indices(run_starts, offsets)
    byte_offsets = np.stack(
        [
            text_offsets[doc_indices],
            words.starts[run_starts - doc_indices],
            words.ends[run_ends - 1 - doc_indices],
        ]
    )
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    doc_start, start, end = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    word_bounds = {
        "first_word": run_starts - offsets[doc_indices],
        "end_word": run_ends - offsets[doc_indices],
    }
    return group_into_lists(
        to_struct_array(start=start - doc_start, end=end - doc_start, **word_bounds),
        doc_indices,
        len(offsets) - 1,
    )
