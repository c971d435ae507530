"""Encode text with a ``tokenizers`` file, caching token ids per distinct word when that gives the same result.

A byte-level BPE tokenizer splits before every space that starts a word, and no token spans such a
split. Most words in a corpus are repeats, so caching their ids avoids most of the work.
"""

import json
import re
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from firmpulse.llm.batches import to_utf8_bytes, sizes_to_offsets, slice_by_size

_REMEMBERED_BYTES = 32 * 2**20
_BYTES_PER_CALL = 2**12
# In UTF-8, non-ASCII whitespace starts with one of these four bytes.
_NEVER_STARTS_WHITE_SPACE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def read_tokenizer_definition(tokenizer_file: str) -> str:
    """Read and validate the tokenizer JSON on the driver, so executors do not need a copy of the file."""
    definition = Path(tokenizer_file).read_text("utf-8")
    Tokenizer.from_str(definition)
    return definition


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array with one element per slice of ``values`` between consecutive ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def binary_to_numpy(column: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    """Return the concatenated values of a binary column as a flat ``dtype`` array. The column must have no nulls."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(column.buffers()[2][offsets[0] : offsets[1]], dtype)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._dtype = np.min_scalar_type(max(vocabulary.values()))
        self._by_words = _splits_at_spaces(json.loads(definition))
        # In a byte-level vocabulary, each character represents one byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = self._word_ids = pa.array([], pa.binary())

    @staticmethod
    @lru_cache(maxsize=1)
    def of(definition: str) -> "Encoder":
        """Return one cached encoder per Python worker, so its tasks share the word cache."""
        return Encoder(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, in the smallest dtype that fits any id, and each text's end offset."""
        raw = to_utf8_bytes(texts)
        if not self._by_words:
            return self._tokenize(raw)
        data = np.frombuffer(b"".join(raw), np.uint8)
        text_offsets = sizes_to_offsets(list(map(len, raw)))
        is_boundary = _word_start_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        word_ids = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = (
            sizes_to_offsets(pc.binary_length(word_ids).to_numpy())
            // self._dtype.itemsize
        )
        return (
            binary_to_numpy(word_ids, self._dtype),
            token_offsets[np.searchsorted(word_offsets, text_offsets[1:])],
        )

    def _tokenize(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call: the batch API would start a thread per core in every task on the executor.
        ids = [
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            for text in texts
        ]
        return (
            np.fromiter(chain.from_iterable(ids), self._dtype),
            sizes_to_offsets(list(map(len, ids)))[1:],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct ``words``, tokenizing only the cache misses."""
        if self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            self._words, self._word_ids = (
                self._words[: len(self._words) // 2],
                self._word_ids[: len(self._words) // 2],
            )
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)

        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._learn(new_words.to_pylist())]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_idx)

    def _learn(self, words: list[bytes]) -> pa.Array:
        """Tokenize words in batches where tokens cannot span them, then split the ids per word by byte offset."""
        words = [word.decode(errors="replace").encode() for word in words]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        joined = b"".join(words)
        offsets = sizes_to_offsets(sizes)
        is_batch_start = ~_word_start_mask(np.frombuffer(joined, np.uint8))[offsets]
        is_batch_start[
            [batch.start for batch in slice_by_size(sizes, _BYTES_PER_CALL)]
        ] = True
        ids, _ = self._tokenize(
            [
                joined[start:end]
                for start, end in pairwise(offsets[is_batch_start].tolist())
            ]
        )
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark each space that precedes a visible character in UTF-8 ``data``. The mask includes the end position."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (data[:-1] == ord(" ")) & _NEVER_STARTS_WHITE_SPACE[data[1:]]
    is_start[0] = False
    return is_start


def _splits_at_spaces(definition: dict) -> bool:
    """Return whether this is plain byte-level BPE with the default split regex and no spaces in special tokens."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in definition["added_tokens"]
        )
    )
