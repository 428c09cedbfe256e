"""Find exact, whole-word matches of short phrases in a task's normalized texts."""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from drillframe.llm.qgram_search import GAP_SENTINEL
from drillframe.llm.texts import SPACE, iter_ngram_hashes

# Unicode character name prefixes of scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    *(
        "CJK",
        "IDEOGRAPHIC",
        "HIRAGANA",
        "KATAKANA",
        "HALFWIDTH KATAKANA",
        "BOPOMOFO",
        "YI ",
    ),
    *(
        "THAI",
        "LAO",
        "KHMER",
        "MYANMAR",
        "TIBETAN",
        "TAI ",
        "NEW TAI",
        "JAVANESE",
        "BALINESE",
    ),
)
_FILTER_BITS = 20


class PhraseIndex:
    """Index of distinct phrases with a hash prefilter that rejects most text positions."""

    def __init__(self, phrases: Sequence[np.ndarray]) -> None:
        self._numbers = {
            phrase.tobytes(): phrase_id for phrase_id, phrase in enumerate(phrases)
        }
        lengths = np.array([len(phrase) for phrase in phrases])
        self._lengths = set(lengths.tolist())
        self.reach = int(lengths.max())
        self._is_known = np.zeros(1 << _FILTER_BITS, bool)
        starts = np.cumsum(lengths) - lengths
        for length, hashes in enumerate(
            iter_ngram_hashes(np.concatenate(phrases), self.reach), start=1
        ):
            self._is_known[hashes[starts[lengths == length]] >> (32 - _FILTER_BITS)] = (
                True
            )

    def search(self, codepoints: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(phrase_id, start, end, 0)`` for each match.

        ``codepoints`` must be padded at both ends with ``reach`` copies of ``GAP_SENTINEL``.
        """
        chars = np.where(codepoints == GAP_SENTINEL, SPACE, codepoints)
        is_boundary = _find_word_boundaries(chars)
        starts = np.flatnonzero(is_boundary & (chars != SPACE))
        for length, hashes in enumerate(
            iter_ngram_hashes(codepoints, self.reach), start=1
        ):
            if length not in self._lengths:
                continue
            candidates = starts[
                self._is_known.take(hashes.take(starts) >> (32 - _FILTER_BITS))
            ]
            for start in candidates[is_boundary[candidates + length]].tolist():
                phrase_id = self._numbers.get(
                    codepoints[start : start + length].tobytes()
                )
                if phrase_id is not None:
                    yield phrase_id, start, start + length, 0


def _find_word_boundaries(codepoints: np.ndarray) -> np.ndarray:
    """Return a mask of the characters immediately preceded by a possible word boundary."""
    lookup = np.bincount(codepoints) > 0
    unique_codepoints = np.flatnonzero(lookup)
    lookup[unique_codepoints] = list(
        map(_is_word_joining_char, unique_codepoints.tolist())
    )
    is_joining = lookup.take(codepoints)
    return np.append(True, ~(is_joining[:-1] & is_joining[1:]))


@cache
def _is_word_joining_char(code: int) -> bool:
    """Return whether a code point is a letter, mark or number outside the unspaced scripts.

    Two such characters always belong to the same word when adjacent.
    """
    is_word_char = unicodedata.category(chr(code))[0] in "LMN"
    return is_word_char and not unicodedata.name(chr(code), "").startswith(
        _UNSPACED_SCRIPTS
    )
