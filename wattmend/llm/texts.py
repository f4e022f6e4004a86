"""Helpers to flatten a batch of texts into one array of bytes or code points and split it into words."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattmend.llm.arrays import lengths_to_offsets


class Words(NamedTuple):
    """The words in a batch, their start and end positions in the flat array, and each text's word offsets."""

    values: pa.LargeBinaryArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def to_utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the per-text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the per-text offsets."""
    code_points = np.frombuffer(
        to_utf8_bytes(texts)[0].decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def classify_code_points(
    code_points: np.ndarray, classify: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Classify every code point via a lookup table, calling ``classify`` only once per distinct value."""
    distinct_points = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    lookup_table = np.zeros(distinct_points[-1] + 1, dtype)
    lookup_table[distinct_points] = [
        classify(chr(code_point)) for code_point in distinct_points
    ]
    return lookup_table.take(code_points)


def to_binary_array(code_units: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap a flat array and its offsets as an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets * code_units.itemsize),
        pa.py_buffer(code_units),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_words(
    code_units: np.ndarray, word_mask: np.ndarray, offsets: np.ndarray
) -> Words:
    """Extract the runs of ``code_units`` where ``word_mask`` is true. Words never cross text boundaries."""
    padded_mask = np.pad(word_mask, 1)
    word_before = padded_mask[:-1]
    word_after = padded_mask[1:]
    is_boundary = word_before != word_after
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & word_after)
    ends = np.flatnonzero(is_boundary & word_before)
    values = to_binary_array(code_units[word_mask], lengths_to_offsets(ends - starts))
    return Words(values, starts, ends, np.searchsorted(starts, offsets))


def extract_lowercase_words(
    data: bytes, offsets: np.ndarray, separators: bytes
) -> Words:
    """Split bytes into words on ASCII ``separators``, lowercasing ASCII letters only."""
    word_mask = data.translate(bytes(byte not in separators for byte in range(256)))
    return extract_words(
        np.frombuffer(data.lower(), np.uint8), np.frombuffer(word_mask, bool), offsets
    )
