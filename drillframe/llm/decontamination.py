"""Detect benchmark contamination in documents using exact and approximate matching.

The benchmark is the small side of the search. It is sent to the tasks in size-bounded blocks.
Each block requires one scan of the documents, which are never shuffled.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from drillframe.execution import spread
from drillframe.llm.joins import prepare_build_side
from drillframe.llm.phrase_search import PhraseIndex
from drillframe.llm.qgram_search import GAP_SENTINEL, PassageIndex, min_shared_qgrams
from drillframe.llm.texts import TextNormalizer, iter_batch_slices, sanitize_text
from drillframe.sources.storage import materialize

log = logging.getLogger(__name__)

_LEAKS_TYPE = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
)
_LEAK_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_id", "start", "end", "edits")]
)
_SEARCH_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class LeakRule:
    """Matching thresholds that determine whether a document leaks a benchmark item.

    Matching ignores case and punctuation. A passage is any substring of an item with at least
    ``passage_chars`` characters, or the entire item if it is shorter. A document leaks an item if
    it contains a passage with at most ``edit_rate`` edits per character. Items shorter than
    ``min_chars`` are prone to false positives, so they must match exactly, on word boundaries.
    """

    edit_rate: float = 0.1
    passage_chars: int = 64
    min_chars: int = 32
    q: int = 7

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, 2 * self.passage_chars + 1)
        if not 0 < self.min_chars <= self.passage_chars:
            raise ValueError("min_chars must lie between 1 and passage_chars")
        if min_shared_qgrams(lengths, self.budgets(lengths), self.q).min() < 1:
            raise ValueError(
                "so many edits could destroy every q-gram; lower q or edit_rate"
            )

    def budgets(self, lengths: Sequence[int]) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return (np.asarray(lengths) * self.edit_rate + 1e-9).astype(np.int64)

    def passage_lengths(self, item_lengths: Sequence[int]) -> np.ndarray:
        """Return the passage lengths to search, with one column per item.

        If a passage matches within the edit rate, so does one of its halves, as does any substring
        with the same edit budget. It is therefore enough to search the shortest length for each
        budget, among lengths below twice ``passage_chars``.
        """
        lengths = np.arange(self.passage_chars, 2 * self.passage_chars)
        _, first_indices = np.unique(self.budgets(lengths), return_index=True)
        return np.minimum.outer(lengths[first_indices], item_lengths)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Search each document's full ``text`` for benchmark items (``item_id``, ``text``).

    Returns one row per document with ``doc_id`` and ``leaks``, a sorted array with one entry per
    matched item: its ``item_id``, the ``start`` and ``end`` code point offsets spanning its
    matches, and their minimum ``edits``. Null and empty texts never match. Items that are null,
    empty or only punctuation are skipped, and their count is logged as a warning. A benchmark
    larger than ``block_chars`` characters is searched in multiple scans, with the same result.
    """
    texts_df = spread(documents.select("doc_id", "text"), "doc_id")
    blocks = _split_benchmark(benchmark, block_chars)
    if len(blocks) == 1:
        (items,) = _collect_blocks(blocks)
        return texts_df.select(
            "doc_id", _build_leaks_column(items, rule).alias("leaks")
        )
    item_leaks_df = (
        _find_leaks_by_block(texts_df, blocks, rule)
        .select("text_digest", F.inline("leaks"))
        .groupBy("text_digest", "item_id")
        .agg(F.min("start"), F.max("end"), F.min("edits"))
        .toDF("text_digest", *_LEAK_ARROW_TYPE.names)
    )
    text_leaks_df = item_leaks_df.groupBy("text_digest").agg(
        F.sort_array(F.collect_list(F.struct(*_LEAK_ARROW_TYPE.names))).alias("leaks")
    )
    joined_df = documents.select("doc_id", _text_digest()).join(
        materialize(text_leaks_df), "text_digest", "left"
    )
    return joined_df.select(
        "doc_id", F.coalesce("leaks", F.array().cast(_LEAKS_TYPE)).alias("leaks")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Drop documents in which ``find_leaks`` detects a leak, preserving all columns."""
    documents = spread(documents, "doc_id")
    blocks = _split_benchmark(benchmark, block_chars)
    if len(blocks) == 1:
        (items,) = _collect_blocks(blocks)
        return documents.filter(F.size(_build_leaks_column(items, rule)) == 0)
    contaminated_df = (
        _find_leaks_by_block(documents, blocks, rule).select("text_digest").distinct()
    )
    contaminated_df = prepare_build_side(contaminated_df, 32)
    return documents.join(
        contaminated_df, _text_digest() == contaminated_df["text_digest"], "anti"
    )


def _split_benchmark(benchmark: DataFrame, block_chars: int) -> list[DataFrame]:
    """Hash-partition items into blocks that exceed ``block_chars`` by at most one item."""
    items_df = benchmark.select("item_id", sanitize_text("text").alias("text"))
    chars, n_blocks = F.length("text") + 1, 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        sizes_df = items_df.groupBy(block_id).agg(
            (F.sum(chars) - F.max(chars)).alias("load")
        )
        max_size = sizes_df.agg(F.max("load")).first()[0] or 0
        if max_size <= block_chars:
            return [items_df.filter(block_id == i) for i in range(n_blocks)]
        items_df, n_blocks = items_df.distinct(), math.ceil(
            1.1 * n_blocks * max_size / block_chars
        )


def _collect_blocks(blocks: list[DataFrame]) -> Iterator[list[Row]]:
    """Collect blocks one at a time, then warn about items that are empty after normalization."""
    normalizer = TextNormalizer()
    n_blank = 0
    n_items = 0
    for block in blocks:
        items = block.collect()
        n_blank += sum(not len(normalizer.fold(text)[0]) for _, text in items)
        n_items += len(items)
        yield items
    if n_blank:
        log.warning(
            "%d of %d benchmark items hold no words to search for", n_blank, n_items
        )


def _find_leaks_by_block(
    documents: DataFrame, blocks: list[DataFrame], rule: LeakRule
) -> DataFrame:
    """Scan once per block, loading one at a time, and materialize the leaks by text digest."""
    scans = (
        documents.select(
            _text_digest(), _build_leaks_column(items, rule).alias("leaks")
        )
        for items in _collect_blocks(blocks)
    )
    return reduce(
        DataFrame.union, (materialize(scan.filter("size(leaks) > 0")) for scan in scans)
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text("text"), 256)).alias("text_digest")


def _build_leaks_column(items: list[Row], rule: LeakRule) -> Column:
    @F.arrow_udf(_LEAKS_TYPE)
    def find_leaks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = None
        for texts in batches:
            finder = finder or _LeakFinder(items, rule)
            chunks = (
                texts[span].to_pylist()
                for span in iter_batch_slices(texts, _SEARCH_BATCH_BYTES)
            )
            yield pa.array(
                [row for chunk in chunks for row in finder.find(chunk)],
                pa.list_(_LEAK_ARROW_TYPE),
            )

    # Mark as nondeterministic so Spark does not evaluate the UDF twice when filtering on its result.
    return find_leaks_udf.asNondeterministic()(sanitize_text("text"))


class _LeakFinder:
    """Searches a batch of texts, concatenated with sentinel gaps that no alignment can cross."""

    def __init__(self, items: list[Row], rule: LeakRule) -> None:
        self._folder = TextNormalizer()
        ids_by_text: dict[bytes, set[int]] = {}
        for item_id, text in items:
            codes = self._folder.fold(text + " ")[0][:-1]
            ids_by_text.setdefault(codes.tobytes(), set()).add(item_id)
        normalized = [np.frombuffer(item, np.uint32) for item in ids_by_text]
        long_items = [item for item in normalized if len(item) >= rule.min_chars]
        short_items = [item for item in normalized if 0 < len(item) < rule.min_chars]
        self._indexes: list[tuple[PassageIndex | PhraseIndex, list[set[int]]]] = []
        if long_items:
            lengths = rule.passage_lengths(list(map(len, long_items)))
            index = PassageIndex(long_items, rule.budgets(lengths), rule.q, lengths)
            self._indexes.append(
                (index, [ids_by_text[item.tobytes()] for item in long_items])
            )
        if short_items:
            self._indexes.append(
                (
                    PhraseIndex(short_items),
                    [ids_by_text[item.tobytes()] for item in short_items],
                )
            )

    def find(self, texts: list[str]) -> list[list[tuple]]:
        if not self._indexes:
            return [[] for _ in texts]
        gap = np.full(max(index.reach for index, _ in self._indexes), GAP_SENTINEL)
        normalized = [self._folder.fold(text) for text in texts]
        codes = np.concatenate(
            [gap, *(part for doc, _ in normalized for part in (doc, gap))]
        )
        starts = np.cumsum([len(gap), *(len(doc) + len(gap) for doc, _ in normalized)])
        leaks_by_row: list[dict] = [{} for _ in texts]
        matches = (
            (id_sets[item], *match)
            for index, id_sets in self._indexes
            for item, *match in index.search(codes)
        )
        for item_ids, start, end, edits in matches:
            row = np.searchsorted(starts, (start + end) // 2, "right") - 1
            first, last = normalized[row][1].take(
                [start, end - 1] - starts[row], mode="clip"
            )
            for item_id in item_ids:
                prev = leaks_by_row[row].get(item_id, (first, last + 1, edits))
                leaks_by_row[row][item_id] = (
                    min(prev[0], first),
                    max(prev[1], last + 1),
                    min(prev[2], edits),
                )
        return [
            [
                (item_id, *leaks[item_id])
                for item_id in sorted(leaks, key=_nulls_first_key)
            ]
            for leaks in leaks_by_row
        ]


def _nulls_first_key(item_id: int | None) -> float:
    return -math.inf if item_id is None else item_id
