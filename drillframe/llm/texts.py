"""Utilities for text normalization, n-gram hashing and size-bounded batching."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = ord(" ")
# Odd multiplier for Fibonacci hashing (2 ** 32 / golden ratio), which disperses nearby values.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Characters outside the Basic Multilingual Plane are not normalized.
_FOLDED_PLANE = 1 << 16


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def iter_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most ``max_bytes`` plus one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def iter_overlapping_windows(
    items: Sequence, size: int, overlap: int
) -> Iterator[Sequence]:
    """Yield sliding windows so that each span of ``overlap + 1`` items is in exactly one."""
    for start in range(0, max(len(items) - overlap, 1), size):
        yield items[start : start + size + overlap]


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate a numeric array, several times faster than ``np.unique``."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values.compress(is_first)


def iter_ngram_hashes(codes: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield character n-gram hashes for n = 1 to ``max_length``; the high bits are best mixed."""
    hashes = codes * HASH_MULTIPLIER
    yield hashes
    for length in range(1, max_length):
        hashes = hashes[:-1] ^ codes[length:]
        hashes *= HASH_MULTIPLIER
        yield hashes


class TextNormalizer:
    """Lowercases text and collapses runs of anything but letters, marks and digits to one space."""

    def __init__(self) -> None:
        self._table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._table[:_FOLDED_PLANE] = [
            ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else SPACE
            for char in map(chr, range(_FOLDED_PLANE))
        ]

    def fold(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized code points and their original positions in ``text``."""
        codes = self._table.take(code_points(text))
        keep_mask = codes != SPACE
        keep_mask[1:] |= codes[:-1] != SPACE
        positions = np.flatnonzero(keep_mask)
        return codes.take(positions), positions
