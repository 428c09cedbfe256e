"""Hamming-distance similarity join for 64-bit fingerprints, using anchor points as join keys.

Implements the anchor-point join of Afrati et al., "Fuzzy joins using MapReduce" (2012). The anchors
are the 2 ** 26 codewords of the length-31 Hamming code, which covers a 31-bit field with radius 1.
The build side keys each fingerprint by the unique anchor within 1 bit of its field. The probe side
replicates it to every anchor within ``1 + max_distance`` bits. By the triangle inequality, every
pair within ``max_distance`` then shares a join key.

Anchors over all 64 bits would need four times as many probe rows. The second field is therefore
added to the join key only for skewed anchors, such as those of a large near-duplicate cluster. This
limits each key to 4,096 build rows regardless of the data.
"""

import operator
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillframe.execution import get_shuffle_partitions
from drillframe.sources.inline import create_dataframe
from drillframe.sources.storage import materialize

COVERING_RADIUS = 1
# Probe fan-out grows about sevenfold per bit: 156 anchors at distance 2 and 6,449 at distance 4.
MAX_DISTANCE = 4

_FIELD_BITS = 31
_CHECK_BITS = 5


def find_hamming_pairs(
    fingerprints_df: DataFrame, max_distance: int, skew_threshold: int = 1024
) -> DataFrame:
    """Return ``left``/``right`` pairs of ``fingerprint`` values within ``max_distance`` bits.

    Fingerprints must be distinct. A pair may appear in one or both orders, and the matches per
    fingerprint are bounded by the number of ways to flip up to ``max_distance`` bits. Anchors with
    more than ``skew_threshold`` build rows count as skewed; this affects the plan, not the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    build_df = fingerprints_df.select(
        _nearest_codeword("fingerprint", 0).alias("anchor"),
        F.col("fingerprint").alias("left"),
    )
    probe_df = fingerprints_df.select(F.col("fingerprint").alias("right"))
    # Repartition before the fan-out, since one split of this narrow table holds millions of rows.
    probe_df = probe_df.repartition(
        get_shuffle_partitions(fingerprints_df.sparkSession), "right"
    )
    # A pair only needs to match once, so probe from the side with the lower nearest anchor (home).
    probe_df = (
        _explode_probe_anchors(probe_df, 0, max_distance, "anchor")
        .filter("anchor >= home")
        .drop("home")
    )

    skewed_keys_df = (
        build_df.groupBy("anchor").count().filter(F.col("count") > skew_threshold)
    )
    skewed_keys_df = materialize(skewed_keys_df.select("anchor"))
    if skewed_keys_df.isEmpty():
        return _join_within_distance(build_df, probe_df, ["anchor"], max_distance)
    non_skewed_df = _join_within_distance(
        build_df.join(skewed_keys_df, "anchor", "anti"),
        probe_df,
        ["anchor"],
        max_distance,
    )
    build_df = build_df.join(skewed_keys_df, "anchor", "semi").withColumn(
        "second", _nearest_codeword("left", 1)
    )
    probe_df = _explode_probe_anchors(
        probe_df.join(skewed_keys_df, "anchor", "semi"), 1, max_distance, "second"
    )
    return non_skewed_df.union(
        _join_within_distance(build_df, probe_df, ["anchor", "second"], max_distance)
    )


def _join_within_distance(
    build_df: DataFrame, probe_df: DataFrame, join_keys: list[str], max_distance: int
) -> DataFrame:
    candidates_df = probe_df.join(build_df.hint("shuffle_hash"), join_keys)
    distance = F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
    return candidates_df.filter(distance.between(1, max_distance)).select(
        "left", "right"
    )


def _explode_probe_anchors(
    df: DataFrame, field_index: int, max_distance: int, output_col: str
) -> DataFrame:
    """Replicate each row for every anchor within the probe radius of a bit field of ``right``.

    Flipping bits of a word yields a codeword if and only if their 1-based positions XOR to the
    word's syndrome. The lookup table of flip masks depends only on ``max_distance``.
    """
    flip_masks = [
        (
            reduce(operator.xor, positions, 0),
            sum(1 << (position - 1) for position in positions),
        )
        for num_flips in range(COVERING_RADIUS + max_distance + 1)
        for positions in combinations(range(1, _FIELD_BITS + 1), num_flips)
    ]
    flip_masks = create_dataframe(
        df.sparkSession, flip_masks, "syndrome int, flips int"
    )
    word = _extract_bit_field("right", field_index)
    return (
        df.withColumns(
            {
                "syndrome": _syndrome(word),
                "home": _nearest_codeword("right", field_index),
            }
        )
        .join(F.broadcast(flip_masks), "syndrome")
        .withColumn(output_col, word.bitwiseXOR(F.col("flips")))
        .drop("syndrome", "flips")
    )


def _nearest_codeword(fingerprint_col: str, field_index: int) -> Column:
    """Return a bit field's nearest codeword; the syndrome is the position of the bit to flip."""
    word = _extract_bit_field(fingerprint_col, field_index)
    error_mask = F.shiftrightunsigned(
        F.call_function("shiftleft", F.lit(1), _syndrome(word)), 1
    )
    return word.bitwiseXOR(error_mask)


def _extract_bit_field(fingerprint_col: str, field_index: int) -> Column:
    shifted = F.shiftrightunsigned(fingerprint_col, field_index * _FIELD_BITS)
    return shifted.bitwiseAND((1 << _FIELD_BITS) - 1).cast("int")


def _syndrome(word: Column) -> Column:
    parity_bits = []
    for check_bit in range(_CHECK_BITS):
        mask = sum(1 << bit for bit in range(_FIELD_BITS) if (bit + 1) >> check_bit & 1)
        parity_bits.append(
            F.shiftleft(F.bit_count(word.bitwiseAND(mask)).bitwiseAND(1), check_bit)
        )
    return reduce(operator.add, parity_bits)
