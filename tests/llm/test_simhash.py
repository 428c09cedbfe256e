"""Test SimHash, the anchor-point join and connected components against brute-force results."""

import random
import re
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from drillframe.llm import queries, simhash
from drillframe.llm.anchors import find_hamming_pairs
from drillframe.llm.components import connected_components
from drillframe.sources.inline import create_dataframe
from tests.helpers import assert_rows_equal, read_stored_rows, collect_tuples
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_groups(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, hash_a), (id_b, hash_b) in combinations(fingerprints, 2):
        if (hash_a ^ hash_b).bit_count() <= 2:
            low, high = sorted([group_ids[id_a], group_ids[id_b]])
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [(doc_id, value, group_ids[doc_id]) for doc_id, value in fingerprints]


@pytest.mark.parametrize(
    ("distance", "max_residents"), [(0, 1024), (2, 1024), (2, 3), (3, 20)]
)
def test_hamming_pairs_match_brute_force(spark, distance, max_residents):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(1200):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(rng.choice(values) ^ flip_mask)
    df = create_dataframe(
        spark, [(signed(value),) for value in set(values)], "fingerprint bigint"
    )
    actual = set(
        map(frozenset, collect_tuples(find_hamming_pairs(df, distance, max_residents)))
    )
    expected = (
        (a, b)
        for a, b in combinations(set(values), 2)
        if (a ^ b).bit_count() <= distance
    )
    assert actual == {frozenset(map(signed, pair)) for pair in expected}


def test_connected_components_label_chains_and_stars_with_min_node(spark):
    chain = random.Random(8).sample(range(-100, 200), 300)
    star = [(900, leaf) for leaf in range(500, 700)]
    edges = [*pairwise(chain), *star, *star, (1000, 1000), (None, 1001)]
    actual = connected_components(
        create_dataframe(spark, edges, "left bigint, right bigint")
    )
    expected = [(node, -100) for node in range(-99, 200)]
    assert_rows_equal(
        actual, expected + [(node, 500) for node in [900, *range(501, 700)]]
    )


def test_edge_case_and_near_duplicate_groups_match_brute_force(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(simhash, "_PORTION_BYTES", 3)
    base = generate_text("base", 400)
    rows = make_edge_case_rows() + [
        (300 - n, f"{base} {generate_text(n, 1 + n % 3)}") for n in range(40)
    ]
    expected = reference_groups(rows)
    assert len({group_id for *_, group_id in expected}) < len(
        {value for _, value, _ in expected}
    )
    df = documents(spark, rows, "fingerprint", "row")
    actual = simhash.group_near_duplicates(df)
    assert_rows_equal(
        actual,
        [(doc_id, signed(value), group_id) for doc_id, value, group_id in expected],
    )
    expected_deduped = [
        (group_id, dict(rows)[group_id], "own fingerprint", "own row")
        for *_, group_id in expected
    ]
    assert_rows_equal(simhash.drop_near_duplicates(df), set(expected_deduped))


def test_dedup_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_copy_groups_query_matches_reference(spark, small_data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(small_data_dir, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_groups(rows)
    ]
    assert_rows_equal(queries.near_copy_groups(spark, small_data_dir), expected)


def test_dedup_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d, e = (generate_text(seed, 40) for seed in "abcde")
    rows = [
        (1, a),
        (1, b),
        (2, b),
        (2, c),
        (None, d),
        (None, d),
        (None, e),
        (3, e),
        (3, e),
    ]
    deduped_df = simhash.drop_near_duplicates(
        documents(spark, rows, "id", "own", "row", "fingerprint")
    )
    assert deduped_df.columns == ["doc_id", "text", "id", "own", "row", "fingerprint"]
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(1, a), (1, b), (2, c), (None, d), (3, e)]
    )


def test_dedup_supports_map_columns(spark):
    df = documents(spark, [(1, "same words here"), (1, "same words here")])
    deduped_df = simhash.drop_near_duplicates(
        df.withColumn("meta", F.expr("map('crawl', 7)"))
    )
    assert [tuple(row) for row in deduped_df.collect()] == [
        (1, "same words here", {"crawl": 7})
    ]
