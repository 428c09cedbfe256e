"""Tests for benchmark decontamination. All benchmark items and their edits are synthetic."""

import random

import numpy as np
import pytest

from drillframe.llm import qgram_search, queries
from drillframe.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from drillframe.llm.tables import SCHEMAS
from drillframe.llm.texts import code_points
from drillframe.sources.inline import create_dataframe
from tests.helpers import assert_rows_equal, get_physical_plan, read_stored_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

BENCHMARK_ITEMS = {
    1: generate_text("first", 14),
    2: generate_text("second", 60),
    3: "too short",
    4: None,
    5: "",
}


def benchmark(spark, items):
    return create_dataframe(spark, items, SCHEMAS["benchmark"])


def damaged(text, num_edits, rng, alphabet):
    for _ in range(num_edits):
        pos, (deletions, insertions) = rng.randrange(len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = text[:pos] + rng.choice(alphabet) * insertions + text[pos + deletions :]
    return text


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance from a passage to any substring, using the full DP matrix."""
    columns = np.arange(len(text) + 1)
    costs = np.zeros_like(columns)
    for row, code_point in enumerate(passage, start=1):
        costs = np.append(
            row, np.minimum(costs[:-1] + (text != code_point), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - columns) + columns
    return costs.min()


@pytest.mark.parametrize("alphabet", ["ab", "abcd", "abcdefghijklmnop"])
def test_qgram_filter_and_banded_alignment_match_full_alignment(monkeypatch, alphabet):
    monkeypatch.setattr(qgram_search, "_WINDOW_CHARS", 700)
    monkeypatch.setattr(qgram_search, "_MAX_HITS", 2000)
    rng = random.Random(alphabet)
    passages = [
        "".join(rng.choices(alphabet, k=rng.randint(32, 127))) for _ in range(60)
    ]
    budgets = LeakRule().budgets(list(map(len, passages)))
    edit_counts = [rng.randint(budget - 1, 2 * budget + 2) for budget in budgets]
    text = code_points(
        "".join(damaged(*case, rng, alphabet) for case in zip(passages, edit_counts))
    )
    index = qgram_search.PassageIndex(list(map(code_points, passages)), budgets, 7)
    padding = np.full(index.reach, qgram_search.GAP_SENTINEL)
    actual_costs = {}
    for passage_id, _, _, cost in index.search(
        np.concatenate([padding, text, padding])
    ):
        actual_costs[passage_id] = min(cost, actual_costs.get(passage_id, cost))
    expected_costs = [
        min_substring_edit_distance(code_points(passage), text) for passage in passages
    ]
    assert actual_costs == {
        i: cost for i, cost in enumerate(expected_costs) if cost <= budgets[i]
    }
    assert 5 < len(actual_costs) < len(passages)


def contains_matching_passage(item, text):
    """Check every excerpt of 64 or more characters for a fuzzy match, using the full DP matrix."""
    columns = np.arange(len(text) + 1)
    costs = np.zeros((len(item), len(columns)), int)
    for length in range(1, len(item) + 1):
        last_chars = item[length - 1 :, None]
        costs = costs[: len(last_chars)]
        costs = np.minimum(costs[:, :-1] + (text != last_chars), costs[:, 1:] + 1)
        costs = np.insert(costs, 0, length, axis=1)
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
        if length >= min(64, len(item)) and costs.min() <= length // 10:
            return True
    return False


def test_finds_verbatim_excerpt_at_every_offset(spark):
    rng = random.Random(64)
    items = {
        size: "".join(rng.choices("abcdefgh", k=size))
        for size in (64, 100, 127, 128, 300)
    }
    excerpts = [
        (size, item[start : start + 64])
        for size, item in items.items()
        for start in range(size - 63)
    ]
    texts = [
        f"{'x' * 20}{excerpt[:length]}{'y' * 20}"
        for length in (64, 57)
        for _, excerpt in excerpts
    ]
    result = find_leaks(
        documents(spark, list(enumerate(texts))), benchmark(spark, items.items())
    )
    result = sorted(result.select("doc_id", "leaks.item_id", "leaks.edits").collect())
    expected = [([size], [0]) for size, _ in excerpts] + [([], [])] * len(excerpts)
    assert [row[1:] for row in result] == expected


@pytest.mark.parametrize("alphabet", ["ab", "abcdefghijklmnop"])
def test_edited_excerpts_of_any_length_agree_with_full_alignment(spark, alphabet):
    rng = random.Random(alphabet)
    items = ["".join(rng.choices(alphabet, k=size)) for size in (50, 75, 110, 170)]
    items.append(items[-1][:9] * 12 + items[0][:20])
    texts = []
    for item in items * 12:
        excerpt = item[rng.randrange(max(1, len(item) - 64)) :][: rng.randint(60, 150)]
        texts.append(
            damaged(
                excerpt, rng.randint(len(excerpt) // 10, len(excerpt) // 5), rng, "xyz"
            )
        )
    expected = [
        (
            n,
            [
                i
                for i, item in enumerate(items)
                if contains_matching_passage(*map(code_points, (item, text)))
            ],
        )
        for n, text in enumerate(texts)
    ]
    input_dfs = documents(spark, list(enumerate(texts))), benchmark(
        spark, list(enumerate(items))
    )
    assert_rows_equal(
        find_leaks(*input_dfs).select("doc_id", "leaks.item_id"), expected
    )
    assert 5 < sum(bool(ids) for _, ids in expected) < len(texts) - 5


def test_edit_budget_scales_with_excerpt_length(spark):
    item = "".join(random.Random(70).choices("abcdefgh", k=200))
    excerpt = "".join(
        "x" if pos in range(8, 63, 9) else char for pos, char in enumerate(item[17:87])
    )
    (row,) = find_leaks(
        documents(spark, [(1, excerpt)]), benchmark(spark, [(1, item)])
    ).collect()
    assert list(map(tuple, row.leaks)) == [(1, 0, 70, 7)]


@pytest.mark.parametrize("block_chars", [1_000_000, 40])
def test_finds_reformatted_or_edited_leaks_and_keeps_clean_rows(spark, block_chars):
    first_item = BENCHMARK_ITEMS[1]
    second_item = BENCHMARK_ITEMS[2]
    contaminated = {
        200: (first_item, [1]),
        201: (generate_text(1, 70_000) + " " + first_item, [1]),
        202: ("»" + first_item.upper().replace(" ", ",\n  ") + "«", [1]),
        203: (
            damaged(second_item, len(second_item) // 10, random.Random(1), "xyz"),
            [2],
        ),
        204: (
            f"{generate_text(2, 9)} {second_item[90:250]} {generate_text(3, 9)}",
            [2],
        ),
        205: (f"{second_item} {first_item} {first_item}", [1, 2]),
        302: ("too short", [3]),
    }
    split_item_rows = [(300, first_item[:40]), (301, first_item[40:])]
    clean_rows = make_edge_case_rows() + split_item_rows
    docs_df = documents(
        spark,
        clean_rows + [(i, text) for i, (text, _) in contaminated.items()],
        "text_digest",
    )
    benchmark_df = benchmark(spark, [*BENCHMARK_ITEMS.items(), (1, first_item)])
    leaks_df = find_leaks(docs_df, benchmark_df, block_chars=block_chars).select(
        "doc_id", "leaks.item_id"
    )
    assert_rows_equal(
        leaks_df,
        [(i, []) for i, _ in clean_rows]
        + [(i, ids) for i, (_, ids) in contaminated.items()],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, block_chars=block_chars)
    assert_rows_equal(clean_df, [(*row, "own text_digest") for row in clean_rows])


def test_leak_offsets_refer_to_original_text(spark):
    prefix = "😀 -- Quoted:   "
    docs_df = documents(spark, [(1, f"{prefix}{BENCHMARK_ITEMS[1]}!!! End")])
    (row,) = find_leaks(docs_df, benchmark(spark, BENCHMARK_ITEMS.items())).collect()
    assert list(map(tuple, row.leaks)) == [
        (1, len(prefix), len(prefix) + len(BENCHMARK_ITEMS[1]), 0)
    ]


@pytest.mark.parametrize("block_chars", [1_000_000, 30])
def test_short_items_require_exact_match_on_word_boundaries(spark, caplog, block_chars):
    items = [
        (1, "Who wrote Zorblat?"),
        (2, "月亮有多远？"),
        (3, "Q"),
        (4, " ?! "),
        (5, None),
    ]
    cases = {
        "who wrote zorblat": [(1, 0, 17, 0)],
        "So:😀WHO, wrote Zorblat😀": [(1, 4, 22, 0)],
        "Who wrote Zorblats? Anywho wrote Zorblat. Who wrote Zorblot?": [],
        "请问月亮有多远呢": [(2, 2, 7, 0)],
        "quite q": [(3, 6, 7, 0)],
        " ?! ": [],
    }
    docs_df = documents(spark, list(enumerate(cases)))
    result = sorted(
        find_leaks(docs_df, benchmark(spark, items), block_chars=block_chars).collect()
    )
    assert [list(map(tuple, row.leaks)) for row in result] == list(cases.values())
    assert "2 of 5 benchmark items hold no words" in caplog.text


def test_handles_empty_documents_or_benchmark(spark):
    assert_rows_equal(
        find_leaks(documents(spark, [(1, BENCHMARK_ITEMS[1])]), benchmark(spark, [])),
        [(1, [])],
    )
    assert (
        find_leaks(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS.items())
        ).collect()
        == []
    )


def test_rejects_edit_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError, match="every q-gram"):
        LeakRule(edit_rate=0.2)


def test_query_finds_all_verbatim_leaks_in_one_pass(spark, data_dir):
    items = [row["text"] for row in read_stored_rows(data_dir, "benchmark")]
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result_df = queries.benchmark_leaks(spark, data_dir)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    flagged_ids = {row.doc_id for row in result_df.collect() if row.contaminated}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
