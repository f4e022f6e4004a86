"""Byte-level byte-pair encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmend.llm.arrays import lengths_to_offsets
from wattmend.llm.columns import BatchFunction, sanitize_text, with_computed_columns

# Pre-tokenization pattern. BPE merges are applied within each match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Unicode whitespace, as in the split pattern. Python's whitespace class also matches four control characters.
_SPACE = r"[^\S\x1c-\x1f]"
_NOT_SPACE = r"[\S\x1c-\x1f]"
# A pre-token always ends at the start of a whitespace run, before the run's last character, and between a letter
# and a digit or punctuation mark.
_SAFE_BOUNDARY_PATTERN = re.compile(
    rf"(?<={_NOT_SPACE})(?={_SPACE})|(?={_SPACE}{_NOT_SPACE})|(?<=[A-Za-zぁ-ん一-龥])(?=[0-9.,;!?。、，])"
)
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_SPACE})({_SPACE}{{1024,}})(?!{_NOT_SPACE})"
)


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of the vocabulary file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def split_at_safe_boundaries(text: str, chunk_size: int) -> Iterator[str]:
    """Split text at the first safe boundary after every ``chunk_size`` characters, preserving its tokenization."""
    start = 0
    while len(text) - start > chunk_size:
        boundary = _SAFE_BOUNDARY_PATTERN.search(text, start + chunk_size)
        stop = boundary.start() if boundary else len(text)
        yield from _LONG_WHITESPACE_PATTERN.split(text[start:stop])
        start = stop
    yield text[start:]


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE tokenizer defined by a mapping from byte strings to merge ranks.

    Texts longer than ``chunk_chars`` are chunked with :func:`split_at_safe_boundaries` before encoding.
    """

    ranks: dict[bytes, int] = field(repr=False)
    chunk_chars: int = 32_768

    @classmethod
    def load(cls, path: str | Path, chunk_chars: int = 32_768) -> BytePairCodec:
        """Load a rank file with one base64 token and its rank per line. Executors do not need the file."""
        lines = map(
            bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines())
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, chunk_chars
        )

    def encode(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``token_ids`` column, without special tokens. Requires no shuffle.

        Null or empty text produces an empty array. Chunking a long text does not change its token IDs, and
        duplicate rows are encoded independently.
        """
        return with_computed_columns(
            docs_df, "token_ids array<int>", self._encoder, sanitize_text(text_col)
        )

    def decode(self, encoded_df: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Add a ``decoded`` column of raw bytes, which are not valid UTF-8 if the token IDs end mid-character.

        The result is empty for an empty array, and null if the array is null or contains a null or
        out-of-vocabulary ID.
        """
        return with_computed_columns(
            encoded_df, "decoded binary", self._decoder, F.col(ids_col)
        )

    def encode_checked(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Like :meth:`encode`, but also add ``round_trips``: whether decoding in the same task restores the input bytes."""

        def build_batch_fn() -> BatchFunction:
            encoding = self._encoding(SPLIT_PATTERN)
            encode = self._encoder(encoding)
            decode = self._decoder(encoding)

            def encode_and_verify(texts: pa.Array) -> list[pa.Array]:
                [ids] = encode(texts)
                return [ids, pc.equal(*decode(ids), texts.cast(pa.binary()))]

            return encode_and_verify

        return with_computed_columns(
            docs_df,
            "token_ids array<int>, round_trips boolean",
            build_batch_fn,
            sanitize_text(text_col),
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    def _encoder(
        self, default_encoding: tiktoken.Encoding | None = None
    ) -> BatchFunction:
        default_encoding = default_encoding or self._encoding(SPLIT_PATTERN)
        # The split pattern's lookahead overflows tiktoken's stack on very long whitespace runs.
        get_whitespace_encoding = cache(lambda: self._encoding(r"\s+"))

        def encode_text(text: str) -> np.ndarray:
            chunks = split_at_safe_boundaries(text, self.chunk_chars)
            pairs = (
                (
                    (
                        get_whitespace_encoding()
                        if _LONG_WHITESPACE_PATTERN.fullmatch(chunk)
                        else default_encoding
                    ),
                    chunk,
                )
                for chunk in chunks
            )
            return np.concatenate(
                [
                    encoding.encode_to_numpy(chunk, disallowed_special=())
                    for encoding, chunk in pairs
                ]
            )

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = [encode_text(text) for text in texts.to_pylist()]
            offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64)).astype(
                np.int32
            )
            return [
                pa.ListArray.from_arrays(offsets, np.concatenate(ids).view(np.int32))
            ]

        return encode_batch

    def _decoder(self, encoding: tiktoken.Encoding | None = None) -> BatchFunction:
        encoding = encoding or self._encoding(SPLIT_PATTERN)

        def decode_ids(ids: np.ndarray) -> bytes | None:
            try:
                return encoding.decode_bytes(ids.tolist())
            except (KeyError, OverflowError):
                return None

        def decode_batch(id_lists: pa.ListArray) -> list[pa.Array]:
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            decoded = [decode_ids(ids[start:stop]) for start, stop in pairwise(offsets)]
            return [
                pa.array(
                    decoded,
                    pa.binary(),
                    mask=id_lists.is_null().to_numpy(zero_copy_only=False),
                )
            ]

        return decode_batch
