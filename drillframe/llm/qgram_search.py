"""Find approximate matches of item passages in a task's texts, within a maximum edit distance.

By the q-gram lemma, a passage of n characters that matches with at most e edits retains at least
``n + 1 - q (e + 1)`` of its q-grams, and they lie on ``e + 1`` adjacent diagonals, where a diagonal
is the text position minus the item position. Hits in each band are counted in a sliding window
over the item. Only passages that reach this threshold are aligned, with no false negatives.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from drillframe.llm.texts import distinct, iter_ngram_hashes

# Padding between texts; not a valid code point.
GAP_SENTINEL = np.uint32(0xFFFFFFFF)

_WINDOW_CHARS = 1 << 16
_MAX_HITS = 1 << 22
_BAND_HITS_PER_BATCH = 1 << 17
_ALIGNMENTS_PER_BATCH = 1 << 13
_SHORT_Q = 3


def min_shared_qgrams(length: np.ndarray, max_edits: np.ndarray, q: int) -> np.ndarray:
    """Return the minimum number of q-grams a passage retains after ``max_edits`` edits."""
    return length + 1 - q * (max_edits + 1)


class PassageIndex:
    """Inverted index of item q-grams, keyed by hash, that stores each occurrence once.

    ``lengths`` and ``max_edits`` have one column per item and one row per passage length. A passage
    may start at any offset of its item. If ``lengths`` is omitted, only whole items are matched.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        max_edits: np.ndarray,
        q: int,
        lengths: np.ndarray | None = None,
    ) -> None:
        item_lengths = np.array([len(item) for item in items])
        self._q = q
        self._budgets = np.atleast_2d(max_edits)
        self._lengths = np.atleast_2d(item_lengths if lengths is None else lengths)
        self._bounds = min_shared_qgrams(self._lengths, self._budgets, q)
        self._margin, self._least = int(self._budgets.max()), int(self._bounds.min())
        # Maximum match length, and thus the number of ``GAP_SENTINEL`` values needed between texts.
        self.reach = int(self._lengths.max()) + self._margin

        # Items are concatenated, and offsets index into the concatenated array.
        self._items = np.concatenate(items)
        self._item_ends = np.cumsum(item_lengths)
        self._item_starts = self._item_ends - item_lengths
        self._is_repeat = np.concatenate(
            list(
                map(
                    _mark_duplicate_passages,
                    items,
                    self._lengths.min(0).tolist(),
                    self._lengths.max(0).tolist(),
                )
            )
        )
        # Each item gets its own range of diagonals, spaced so that no band spans two items.
        spacing = _WINDOW_CHARS + 2 * self.reach
        self._first_diagonals = self._item_starts + spacing * np.arange(len(items))
        self._shifts = self._first_diagonals + self._item_ends

        qgram_counts = item_lengths - q + 1
        offsets = _expand_ranges(self._item_starts, qgram_counts)
        self._bits = min(len(offsets).bit_length() + 3, 23)
        buckets = self._slots(self._items)[offsets]
        # A hit key packs the diagonal into the high bits and the window position into the low bits.
        self._place_bits = spacing.bit_length()
        diagonals = np.repeat(self._shifts, qgram_counts) - offsets
        self._keys = diagonals[np.argsort(buckets, kind="stable")] << self._place_bits
        self._sizes = np.bincount(buckets, minlength=1 << self._bits).astype(np.int32)
        self._ends = np.cumsum(self._sizes, dtype=np.int32)

    def search(self, codepoints: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(item, start, end, edits)``; ``codepoints`` must begin and end with a gap.

        Overlapping matches of the same item may be merged, keeping the lowest edit distance.
        """
        pending = np.empty((3, 0), np.int64)
        for candidates in self._candidates(codepoints):
            exact_matches, fuzzy_candidates = self._sift(codepoints, candidates)
            yield from _merge_overlapping_matches(exact_matches)
            pending = np.hstack([pending, fuzzy_candidates])
            while pending.shape[1] >= _ALIGNMENTS_PER_BATCH:
                batch, pending = np.hsplit(pending, [_ALIGNMENTS_PER_BATCH])
                yield from _merge_overlapping_matches(self._align(codepoints, *batch))
        if pending.size:
            yield from _merge_overlapping_matches(self._align(codepoints, *pending))

    def _slots(self, codepoints: np.ndarray) -> np.ndarray:
        *_, hashes = iter_ngram_hashes(codepoints, self._q)
        return hashes >> (32 - self._bits)

    def _candidates(self, codepoints: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of alignment candidates as rows of items, offsets and text positions."""
        for window_start in range(0, len(codepoints), _WINDOW_CHARS):
            for start, hits in self._hits(codepoints, window_start, _WINDOW_CHARS):
                for bands in self._dense_bands(hits >> self._place_bits):
                    items, offsets, positions = self._dense_passages(hits, *bands)
                    is_new = ~self._is_repeat[offsets]
                    if is_new.any():
                        yield np.stack([items, offsets, positions + start]).compress(
                            is_new, axis=1
                        )

    def _hits(
        self, codepoints: np.ndarray, start: int, size: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield a window's start and sorted hit keys, halving windows that have too many hits."""
        buckets = self._slots(codepoints[start : start + size + self.reach])
        hit_counts = self._sizes.take(buckets)
        positions = np.flatnonzero(hit_counts != 0)
        hit_counts = hit_counts.take(positions)
        if hit_counts.sum() > _MAX_HITS and size > self.reach:
            yield from self._hits(codepoints, start, size // 2)
            yield from self._hits(codepoints, start + size // 2, size - size // 2)
        elif len(positions):
            keys = self._keys.take(
                _expand_ranges(
                    self._ends.take(buckets.take(positions)) - hit_counts, hit_counts
                )
            )
            yield start, np.sort(
                keys
                + np.repeat((positions << self._place_bits) + positions, hit_counts)
            )

    def _dense_bands(self, diagonals: np.ndarray) -> list[np.ndarray]:
        """Return the item, first diagonal, first hit and hit count of each band with enough hits.

        A band starts at every diagonal, so bands overlap. With hits sorted, a band has at least n
        hits if and only if it also contains the hit n - 1 positions after its first.
        """
        lookahead = diagonals[self._least - 1 :]
        min_diagonals = diagonals[: len(lookahead)]
        min_diagonals = distinct(
            min_diagonals[lookahead - min_diagonals <= self._margin]
        )
        items = np.searchsorted(self._first_diagonals, min_diagonals, "right") - 1
        max_diagonals = min_diagonals + self._budgets[:, items].max(0)
        first_hits = np.searchsorted(diagonals, min_diagonals)
        hit_counts = np.searchsorted(diagonals, max_diagonals, "right") - first_hits
        is_dense = hit_counts >= self._bounds[:, items].min(0)
        bands = np.stack([items, min_diagonals, first_hits, hit_counts])[:, is_dense]
        split_idx = (
            np.flatnonzero(
                np.diff(np.cumsum(hit_counts[is_dense]) // _BAND_HITS_PER_BATCH)
            )
            + 1
        )
        return np.split(bands, split_idx, axis=1) if bands.size else []

    def _dense_passages(
        self,
        hits: np.ndarray,
        items: np.ndarray,
        min_diagonals: np.ndarray,
        first_hits: np.ndarray,
        hit_counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item, offset and text position of each passage with enough hits in one band.

        With a band's hits sorted by item offset, a passage contains n of them if and only if it
        starts at or before some hit and covers the hit n - 1 positions later.
        """
        bands = np.repeat(np.arange(len(items)), hit_counts)
        diagonals, positions = np.divmod(
            hits[_expand_ranges(first_hits, hit_counts)], 1 << self._place_bits
        )
        # These keys pack the band into the high 32 bits and the offset into the low 32 bits.
        keys = (bands << 32) + positions - diagonals + self._shifts[items[bands]]
        order = np.argsort(keys)
        keys = keys[order]
        diagonal_deltas = diagonals[order] - min_diagonals[bands]
        ranges = []
        for lengths, max_edits, min_hits in zip(
            self._lengths, self._budgets, self._bounds
        ):
            band_keys = keys[diagonal_deltas <= max_edits[items[bands]]]
            item = items[band_keys >> 32]
            band_prefix = band_keys >> 32 << 32
            last_hits = np.arange(len(band_keys)) + min_hits[item] - 1
            min_start = band_keys.take(last_hits, mode="clip") + self._q - lengths[item]
            min_start = np.maximum(min_start, band_prefix + self._item_starts[item])
            max_start = np.minimum(
                band_keys, band_prefix + self._item_ends[item] - lengths[item]
            )
            is_dense = (last_hits < len(band_keys)) & (min_start <= max_start)
            ranges.append(np.stack([min_start, max_start + 1])[:, is_dense])
        bands, offsets = np.divmod(_union_ranges(*np.hstack(ranges)), 1 << 32)
        return (
            items[bands],
            offsets,
            (min_diagonals - self._shifts[items])[bands] + offsets,
        )

    def _sift(
        self, codepoints: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact matches and the candidates that still need alignment.

        A single shared phrase can pass a band's threshold, so the lemma is reapplied with shorter
        q-grams, most of which must match. Consecutive candidates on a diagonal form a run, which
        is compared only once.
        """
        items, offsets, positions = candidates
        is_run_start = (np.diff(offsets, prepend=-2) != 1) | (
            np.diff(positions, prepend=-2) != 1
        )
        run_starts = np.flatnonzero(is_run_start)
        padding = self.reach + self._margin
        run_sizes = np.diff(run_starts, append=len(items)) + padding
        buffer_offsets = np.arange(len(items)) + padding * (np.cumsum(is_run_start) - 1)
        texts = codepoints.take(
            _expand_ranges(positions[run_starts] - self._margin, run_sizes), mode="clip"
        )
        shifted_texts = sliding_window_view(texts, len(texts) - 2 * self._margin)
        patterns = self._items.take(
            _expand_ranges(offsets[run_starts], run_sizes), mode="clip"
        )
        char_matches = qgram_matches = (
            shifted_texts == patterns[: shifted_texts.shape[1]]
        )
        q = min(self._q, _SHORT_Q)
        for _ in range(q - 1):
            qgram_matches = qgram_matches[:, :-1] & qgram_matches[:, 1:]

        lengths = self._lengths.take(items, axis=1)
        max_edits = self._budgets.take(items, axis=1)
        in_bounds = offsets + lengths <= self._item_ends[items]
        max_lengths = (lengths * in_bounds).max(0)
        is_exact = (
            _sum_ranges(char_matches[self._margin], buffer_offsets, max_lengths)
            == max_lengths
        )
        shared_counts = _sum_ranges(
            qgram_matches.any(0), buffer_offsets, lengths - q + 1
        )
        passes_filter = (
            in_bounds & (shared_counts >= min_shared_qgrams(lengths, max_edits, q))
        ).any(0)
        matches = np.stack(
            [items, positions, positions + max_lengths, np.zeros_like(items)]
        )
        return matches[:, is_exact], candidates[:, passes_filter & ~is_exact]

    def _align(
        self,
        codepoints: np.ndarray,
        items: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return rows of item, start, end and edit distance for passages within their edit limit.

        Alignment is semi-global: the whole passage is aligned, with free end gaps in the text. All
        candidates advance together, each while a longer passage at its offset could still match.
        """
        width = 2 * self._margin + 1
        stops = distinct(self._lengths[:, distinct(items)].ravel())
        # Each edit costs ``width``, so ``cost % width`` encodes where the alignment started.
        initial_costs = np.arange(
            width, dtype=np.min_scalar_type(width * (self.reach + 2))
        )
        costs = np.tile(initial_costs[:, None], len(items))
        band_starts = positions - self._margin
        matches = []
        for start, stop in pairwise([0, *stops.tolist()]):
            rows = np.arange(start, stop + width)[:, None]
            patterns = self._items.take(offsets + rows[:-width], mode="clip")
            _update_banded_costs(
                costs, codepoints.take(band_starts + rows, mode="clip"), patterns
            )
            edits, start_deltas = np.divmod(costs.min(0), width)
            lengths = self._lengths.take(items, axis=1)
            is_viable = edits <= self._budgets.take(items, axis=1)
            is_viable &= offsets + lengths <= self._item_ends[items]
            passages = np.stack(
                [
                    items,
                    band_starts + start_deltas,
                    band_starts + stop + costs.argmin(0),
                    edits,
                ]
            )
            matches.append(passages[:, (is_viable & (lengths == stop)).any(0)])
            is_active = (is_viable & (lengths > stop)).any(0)
            items = items[is_active]
            offsets = offsets[is_active]
            band_starts = band_starts[is_active]
            costs = costs.compress(is_active, axis=1)
        return np.hstack(matches)


def _update_banded_costs(
    costs: np.ndarray, texts: np.ndarray, patterns: np.ndarray
) -> None:
    """Update the edit ``costs`` (one band per column) in place for each row of ``patterns``."""
    edit_cost = costs.dtype.type(len(costs))
    is_mismatch = np.empty(costs.shape, bool)
    scratch = costs.copy()
    deletion_costs = costs[1:].copy()
    for row, chars in enumerate(patterns):
        np.add(costs[1:], edit_cost, out=deletion_costs)
        np.not_equal(texts[row : row + len(costs)], chars, out=is_mismatch)
        costs += np.multiply(
            is_mismatch.view(np.uint8), edit_cost, out=scratch, dtype=costs.dtype
        )
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        # Doubling steps (1, 2, 4, ...) cover any number of consecutive insertions.
        for step in (1 << bit for bit in range((len(costs) - 1).bit_length())):
            insertion_costs = np.add(
                costs[:-step], step * len(costs), out=scratch[step:]
            )
            np.minimum(costs[step:], insertion_costs, out=costs[step:])


def _mark_duplicate_passages(
    item: np.ndarray, shortest: int, longest: int
) -> np.ndarray:
    """Flag offsets whose passages all occur earlier in the item, so the search can skip them."""
    text = item.tobytes().decode("utf-32-le")
    first_offsets = {}
    is_duplicate = np.zeros(len(text), bool)
    for offset in range(len(text) - shortest + 1):
        first_offset = first_offsets.setdefault(
            text[offset : offset + shortest], offset
        )
        if first_offset < offset:
            is_duplicate[offset] = text.startswith(
                text[offset : offset + longest], first_offset
            )
    return is_duplicate


def _merge_overlapping_matches(matches: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Merge overlapping matches of each item, keeping the lowest edit distance."""
    if not matches.size:
        return []
    items, starts, ends, edits = matches[:, np.argsort((matches[0] << 32) + matches[1])]
    max_ends = np.maximum.accumulate((items << 32) + ends)
    group_starts = np.flatnonzero(
        np.append(True, ((items << 32) + starts)[1:] >= max_ends[:-1])
    )
    ends = np.maximum.reduceat(ends, group_starts)
    edits = np.minimum.reduceat(edits, group_starts)
    return np.stack(
        [items[group_starts], starts[group_starts], ends, edits], axis=1
    ).tolist()


def _sum_ranges(
    values: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the sum of ``values[start : start + count]`` for each start and count."""
    prefix_sums = np.append(0, np.cumsum(values))
    return prefix_sums[starts + counts] - prefix_sums[starts]


def _union_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the distinct integers covered by the ranges ``[start, end)``."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    np.maximum(starts[1:], ends[:-1], out=starts[1:])
    return _expand_ranges(starts, ends - starts)


def _expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts + counts - np.cumsum(counts), counts
    )
