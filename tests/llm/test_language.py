"""Tests for language identification with a string kernel."""

import zlib

import numpy as np
import pytest

from drillframe.llm import queries
from drillframe.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from drillframe.sources.inline import create_dataframe
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    read_stored_rows,
    collect_tuples,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдежз"}
TRAINING_ROWS = [
    (generate_text(n, 25, letters), lang)
    for lang, letters in ALPHABETS.items()
    for n in range(8)
]


def labelled(spark, rows):
    return create_dataframe(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "xx"), ("12", "yy"), ("zz", None)]
    return fit_language_model(labelled(spark, TRAINING_ROWS + invalid_rows))


def kernel(left_texts, right_texts):
    def extract_ngrams(text):
        return {
            f" {text} "[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) + 3 - n)
        }

    left_ngrams = list(map(extract_ngrams, left_texts))
    right_ngrams = list(map(extract_ngrams, right_texts))
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_ngrams]
            for a in left_ngrams
        ]
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, model
):
    train_texts = [text for text, _ in TRAINING_ROWS]
    one_hot = np.array(
        [[lang == name for name in ALPHABETS] for _, lang in TRAINING_ROWS], float
    )
    test_texts = [
        generate_text(f"new {n}", 5 + n, letters)
        for n in range(6)
        for letters in ALPHABETS.values()
    ]
    coefficients = np.linalg.solve(
        kernel(train_texts, train_texts) + 0.01 * np.eye(len(train_texts)), one_hot
    )
    expected_scores = kernel(test_texts, train_texts) @ coefficients
    predictions = sorted(
        collect_tuples(
            identify_languages(documents(spark, enumerate(test_texts)), model)
        )
    )
    assert model.languages == tuple(ALPHABETS)
    assert [lang for _, lang, _ in predictions] == [
        model.languages[i] for i in expected_scores.argmax(1)
    ]
    assert [score for _, _, score in predictions] == pytest.approx(
        expected_scores.max(1).clip(0, 1), abs=0.02
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (200, "12 + 3 = ½"), (201, "𠀀")]
    predictions = collect_tuples(
        identify_languages(documents(spark, rows, "found", "score"), model)
    )
    assert len(predictions) == len(rows)
    assert {doc_id for doc_id, lang, _ in predictions if lang == "und"} == {
        0,
        1,
        2,
        200,
    }
    assert all(0 <= score <= (lang != "und") for _, lang, score in predictions)


def test_long_text_is_not_truncated(spark, model):
    text = "ab " * 200_000 + generate_text(99, 200, ALPHABETS["cc"])
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "cc"
    )


def test_filter_drops_unknown_scripts_in_one_pass_and_preserves_columns(spark, model):
    known_text = generate_text("kept", 30, ALPHABETS["bb"])
    docs_df = documents(
        spark,
        enumerate([known_text, generate_text(1, 30, "αβγδεζ"), "123", None]),
        "score",
    )
    filtered_df = filter_by_language_score(docs_df, model, 0.1)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_rows_equal(filtered_df, [(0, known_text, "own score")])


def test_capped_sample_ignores_row_order_and_duplicates(spark):
    first_model, second_model = (
        fit_language_model(
            labelled(spark, rows), texts_per_language=5, landmarks_per_language=3
        )
        for rows in (TRAINING_ROWS, TRAINING_ROWS[::-1] + TRAINING_ROWS[:1] * 500)
    )
    assert np.array_equal(first_model.grams, second_model.grams)
    assert np.allclose(first_model.weights, second_model.weights, atol=1e-6)


def test_language_with_mostly_invalid_rows_gets_full_sample(spark, model):
    noisy_model = fit_language_model(
        labelled(spark, TRAINING_ROWS + [("12", "aa")] * 5000), 8
    )
    assert np.array_equal(noisy_model.grams, model.grams)
    assert np.allclose(noisy_model.weights, model.weights, atol=1e-6)


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    model = fit_language_model(labelled(spark, []))
    docs_df = documents(spark, [(1, "word"), (2, None)])
    assert_rows_equal(
        identify_languages(docs_df, model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_rows_equal(filter_by_language_score(docs_df, model, 0.1), [(1, "word")])
    assert identify_languages(docs_df.limit(0), model).count() == 0


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(data_dir, "documents")
    }
    predictions = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
