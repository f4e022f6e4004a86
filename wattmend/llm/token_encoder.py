"""Token ids from the tokenizers library, without encoding the same word over and over."""

import json
from itertools import chain, islice, pairwise
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wattmend.llm.arrays import lengths_to_offsets, ranges
from wattmend.llm.texts import to_binary_array, to_utf8_bytes

# The bytes with which a white-space character can begin in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"
_IS_SPACE_OR_NEWLINE = bytes(byte in b"\n " for byte in range(256))
_IS_NON_WHITESPACE = bytes(byte not in _WHITESPACE_LEAD_BYTES for byte in range(256))
_IS_ALPHANUMERIC = bytes(chr(byte) in ascii_letters + digits for byte in range(256))
_IS_PUNCTUATION = bytes(chr(byte) in punctuation for byte in range(256))
_WORDS_PER_CALL = 64


class TokenEncoder:
    """Encodes batches of texts by a tokenizer's JSON ``definition``. Special tokens in a text are ordinary text.

    A plain byte-level tokenizer never merges across the blank that precedes a word, nor into the punctuation after
    it. With one, only words that are not among about ``remembered_words`` earlier ones go to the library. Any other
    tokenizer is given whole texts.
    """

    def __init__(self, definition: str, remembered_words: int = 500_000) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}
        self._remembered_words = remembered_words

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and their offsets."""
        if not self._by_word:
            return self._ask_library(texts.to_pylist())
        data, offsets = to_utf8_bytes(texts)
        cuts = _find_safe_boundaries(data)
        # What follows a text's last blank belongs to the next text, and so does not make a word of it.
        cuts[offsets - 1] = False
        cuts[offsets] = True
        cuts = np.flatnonzero(cuts)
        words = to_binary_array(np.frombuffer(data, np.uint8), cuts).dictionary_encode()
        packed = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())

        lengths = np.fromiter(map(len, packed), np.int64) // 4
        used = words.indices.to_numpy()
        ids = np.frombuffer(b"".join(packed), np.uint32)[
            ranges(lengths_to_offsets(lengths)[used], lengths[used])
        ]
        return ids, lengths_to_offsets(lengths[used])[np.searchsorted(cuts, offsets)]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, packed as 32-bit integers."""
        if len(self._known) > self._remembered_words:
            # Frequent words turn up early, so the older half stays.
            self._known = dict(islice(self._known.items(), self._remembered_words // 2))
        packed = list(map(self._known.get, words))
        new = [word for word, ids in zip(words, packed) if ids is None]
        learned = self._encode_words(new)
        self._known.update(zip(new, learned))
        in_turn = iter(learned)
        return [ids or next(in_turn) for ids in packed]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Each call to the library has its price, so words are strung together and their ids told apart by length."""
        data = b"".join(words)
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        begins_call = ~_find_safe_boundaries(data)[offsets]
        # A lone blank only looks like the start of a word because of the one that is strung on after it.
        begins_call[:-1] |= np.diff(offsets) == 1
        begins_call[::_WORDS_PER_CALL] = True
        ids, _ = self._ask_library(
            [
                data[start:stop].decode()
                for start, stop in pairwise(offsets[begins_call])
            ]
        )
        packed = ids.tobytes()
        bounds = 4 * np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return [packed[start:stop] for start, stop in pairwise(bounds.tolist())]

    def _ask_library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """One text at a time keeps the library on the task's own core."""
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


def _find_safe_boundaries(data: bytes) -> np.ndarray:
    """For every position and the end, whether it is safe to cut there.

    It is at a space or line break that no white space follows, and at punctuation that follows a letter or digit.
    """

    def marked(table: bytes) -> np.ndarray:
        return np.frombuffer(data.translate(table), bool)

    found = np.zeros(len(data) + 1, bool)
    found[:-2] = marked(_IS_SPACE_OR_NEWLINE)[:-1] & marked(_IS_NON_WHITESPACE)[1:]
    found[1:-1] |= marked(_IS_ALPHANUMERIC)[:-1] & marked(_IS_PUNCTUATION)[1:]
    return found


def _is_plain_byte_level(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        splitter.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not definition.get("normalizer")
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in definition["added_tokens"])
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
