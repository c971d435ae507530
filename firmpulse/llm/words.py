"""Vectorized word tokenization that represents words as byte offsets and 64-bit hashes instead of Python strings."""

import string
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from firmpulse.llm.batches import sizes_to_offsets, enumerate_runs, run_start_mask

SPACE = ord(" ")
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def _build_separator_table(separators: str) -> bytes:
    return bytes.maketrans(separators.encode(), b" " * len(separators))


# Translation tables that map every separator byte to a space and optionally lowercase A-Z.
CASE_SENSITIVE_TABLE = _build_separator_table(string.whitespace)
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
LOWERCASE_ALNUM_TABLE = _build_separator_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that maps similar inputs to uncorrelated outputs."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to bucket indices in a table of ``2 ** bits`` entries."""
    return (hashes >> (64 - bits)).view(np.int64)


def count_by_group(
    groups: np.ndarray, values: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (group, value) pairs and their counts. Values must be below ``2 ** bits``."""
    pairs = np.sort(groups << bits | values)
    run_starts = np.flatnonzero(run_start_mask(pairs))
    distinct = pairs[run_starts]
    return (
        distinct >> bits,
        distinct & 2**bits - 1,
        np.diff(run_starts, append=len(pairs)),
    )


class TokenizedTexts:
    """A batch of texts split into words.

    Word ``i`` is ``folded[starts[i]:ends[i]]``; text ``t`` contains words ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(
        self, texts: Sequence[bytes], translation_table: bytes = LOWERCASE_ALNUM_TABLE
    ):
        # Pad the buffer so an eight-byte read from any word stays in bounds.
        self.raw = b"\n".join([*texts, b" " * 8])
        self.folded = self.raw.translate(translation_table)
        self.inside = np.frombuffer(self.folded, np.uint8) != SPACE
        boundaries = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = sizes_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed as the sum of its mixed eight-byte chunks."""
        lengths = self.ends - self.starts
        hashes = mix64(self._eight_bytes(self.starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        run_idx, chunk_idx = enumerate_runs((lengths[long_words] - 1) // 8)
        word_idx = long_words[run_idx]
        offsets = 8 * (chunk_idx + 1)
        chunks = self._eight_bytes(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(
            hashes, word_idx, mix64(chunks + offsets.view(np.uint64) * ODD_MULTIPLIER)
        )
        return hashes

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        windows = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
