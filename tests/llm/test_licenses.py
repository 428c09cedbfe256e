"""Tests for license lookup by canonical digest."""

import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from drillframe.llm import queries
from drillframe.llm.license_texts import ALL_RIGHTS_RESERVED, SHORT_TEXTS
from drillframe.llm.licenses import (
    canonical_digest,
    build_license_catalogue,
    scan_licenses,
)
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    read_stored_rows,
    collect_tuples,
)
from tests.llm.corpus import documents, make_edge_case_rows

MIT = SHORT_TEXTS["MIT"]
BSD = SHORT_TEXTS["BSD-3-Clause"]


def scan_texts(spark, texts):
    result_df = scan_licenses(
        documents(spark, enumerate(texts)), build_license_catalogue(spark)
    )
    return result_df.orderBy("doc_id").collect()


def test_full_text_match_ignores_only_formatting_copyright_holder_and_spelling(spark):
    bulleted_bsd = re.sub(r"\d\.", "*", BSD)
    # The copyright holders are fictional.
    cases = {
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2019 A. Person\r\n{MIT}": "MIT",
        "© 2020 Some Firm\n"
        + MIT.upper().replace("SUBLICENSE", "SUB-\nLICENCE"): "MIT",
        textwrap.indent("(C) 2001 Someone\n" + textwrap.fill(MIT, 37), " * "): "MIT",
        MIT.replace('"', "“").replace(" and ", " & "): "MIT",
        "Copyright <YEAR> <OWNER>\nAll rights reserved.\n"
        + bulleted_bsd: "BSD-3-Clause",
        BSD.replace("COPYRIGHT HOLDER", "COPYRIGHT OWNER"): "BSD-3-Clause",
        MIT.replace("free of charge", "for a fee"): None,
        MIT + "The Software shall be used for good.": None,
        **{text: license_id for license_id, text in SHORT_TEXTS.items()},
    }
    assert [row.license_id for row in scan_texts(spark, cases)] == list(cases.values())


def test_notices_match_whole_lines_or_paragraphs_and_strictest_terms_apply(spark):
    cases = {
        "text\nReleased under the MIT Licence.\nmore": (["MIT"], "permissive"),
        "a\n\nLicensed under the Apache\nLicense 2.0.\n\nb": (
            ["Apache-2.0"],
            "permissive",
        ),
        "// SPDX-License-Identifier: MIT\nAll rights reserved.": (
            [ALL_RIGHTS_RESERVED, "MIT"],
            "reserved",
        ),
        "It was never released under the MIT License.": ([], "unknown"),
    }
    result = scan_texts(spark, cases)
    assert [(row.licenses, row.terms) for row in result] == list(cases.values())
    assert {row.license_id for row in result} == {None}


def test_stored_digests_match_published_license_texts(spark):
    filenames = {"Apache-2.0": "Apache-2.0", "GPL-3.0": "GPL-3", "MPL-2.0": "MPL-2.0"}
    paths = [Path("/usr/share/common-licenses", name) for name in filenames.values()]
    if not all(map(Path.exists, paths)):
        pytest.skip("this system does not ship the licence texts")
    assert [
        row.license_id for row in scan_texts(spark, map(Path.read_text, paths))
    ] == list(filenames)


def test_catalogue_digests_are_unique_and_all_licenses_have_terms(spark):
    rows = set(collect_tuples(build_license_catalogue(spark)))
    assert len({digest for digest, _, _ in rows}) == len(rows)
    assert all(terms for _, _, terms in rows)


def test_digest_is_sha256_of_normalized_text(spark):
    docs_df = documents(
        spark, enumerate([None, "", " ,", "Copyright 1999 X\n 1. Öl,  LICENCES!\n"])
    )
    normalized_texts = ["", "", "", "öl licenses"]
    expected = [
        (hashlib.sha256(text.encode()).hexdigest(),) for text in normalized_texts
    ]
    assert_rows_equal(docs_df.select(canonical_digest("text")), expected)


def test_edge_case_rows_and_empty_input_yield_no_licenses(spark):
    docs_df = documents(spark, make_edge_case_rows(), "lines", "digest", "license_id")
    result_df = scan_licenses(docs_df, build_license_catalogue(spark)).drop(
        "text_digest"
    )
    assert_rows_equal(
        result_df,
        [(doc_id, None, [], "unknown") for doc_id in dict(make_edge_case_rows())],
    )
    assert scan_texts(spark, []) == []


def test_query_finds_sample_notices_in_one_scan_without_python_udfs(spark, data_dir):
    result_df = queries.document_licenses(spark, data_dir)
    plan = get_physical_plan(result_df)
    assert plan.count("FileScan") == 1 and not re.search("Python|Arrow|RDD", plan)
    notice = "Licensed under CC BY-NC 4.0."
    rows = read_stored_rows(data_dir, "documents")
    expected = [(row["doc_id"],) for row in rows if notice in row["text"].split("\n")]
    assert expected
    assert_rows_equal(
        result_df.filter("array_contains(licenses, 'CC-BY-NC-4.0')").select("doc_id"),
        expected,
    )
