"""Locality-sensitive text fingerprints: similar texts produce similar fingerprints.

Based on Oliver, Cheng and Chen, "TLSH: a locality sensitive hash" (2013), with a custom hash
function. Byte triplets from a sliding window are counted in 128 buckets, and each bucket's count
is quantized to its quartile. A fingerprint consists of 72 hex digits:

====== ===========================================================
digits meaning
====== ===========================================================
4      checksum, to distinguish near-duplicates from exact ones
2      length in bytes, on a logarithmic scale
2      ratios of the first and second quartiles to the third
64     two bits per bucket
====== ===========================================================
"""

import math
import operator
import zlib
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillframe.execution import spread
from drillframe.llm.texts import (
    HASH_MULTIPLIER,
    sanitize_text,
    iter_overlapping_windows,
)

# Distances are capped at this value, at which two texts are considered unrelated.
MAX_FINGERPRINT_DISTANCE = 400

_BUCKET_BITS = 7
_NUM_BUCKETS = 1 << _BUCKET_BITS
_WINDOW_SIZE = 5
# Each triplet combines the window's last byte with two earlier bytes, identified by their lags.
_TRIPLETS = tuple(combinations(range(1, _WINDOW_SIZE), 2))
_LENGTH_STEP = 1.3
_PORTION_BYTES = 1 << 15
_HEADER_DIGITS = 8
_FAR_STEP_COST = 12


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` of each document's full ``text``."""
    texts_df = spread(documents.select("doc_id", "text"), "doc_id")
    return texts_df.select("doc_id", fingerprint("text").alias("fingerprint"))


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of the full text, treating null as empty.

    There is no minimum text length, and identical texts have identical fingerprints.
    """

    @F.arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py()) for text in texts], pa.string()
        )

    return fingerprint_udf(sanitize_text(text).cast("binary"))


def fingerprint_distance(left: Column | str, right: Column | str) -> Column:
    """Return a distance from 0 (equal) to ``MAX_FINGERPRINT_DISTANCE``; null if either is null.

    Each bucket adds 1, 2 or 6 for a difference of one, two or three quartiles. The length and
    quartile ratios each add 1 for the first step of difference and 12 per additional step. A
    checksum mismatch adds 1.
    """

    def parse_fields(start: int, digits: int) -> list[Column]:
        hex_fields = (F.substring(side, start + 1, digits) for side in (left, right))
        return [F.conv(hex_field, 16, 10).cast("bigint") for hex_field in hex_fields]

    costs = [operator.ne(*parse_fields(0, 4)).cast("bigint")]
    for field in ((4, 2), (6, 1), (7, 1)):
        steps = F.abs(operator.sub(*parse_fields(*field)))
        costs.append(
            F.when(steps > 1, 1 + (steps - 1) * _FAR_STEP_COST).otherwise(steps)
        )
    offsets = range(_HEADER_DIGITS, _HEADER_DIGITS + _NUM_BUCKETS // 2, 8)
    total = reduce(
        operator.add, [*costs, *(_bucket_costs(*parse_fields(i, 8)) for i in offsets)]
    )
    # ``least`` ignores nulls, so add ``0 * total`` to propagate them. A CASE expression would also
    # work, but inside one Spark re-parses the hex digits on every reference.
    return F.least(total, F.lit(MAX_FINGERPRINT_DISTANCE)) + 0 * total


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return a similarity from 0 to 1 (equal); null if either fingerprint is null."""
    return 1 - fingerprint_distance(left, right) / MAX_FINGERPRINT_DISTANCE


def _bucket_costs(left: Column, right: Column) -> Column:
    """Sum the costs of 16 packed two-bit buckets using bitwise operations."""
    low_mask = 0x55555555
    diff = left.bitwiseXOR(right)
    low = diff.bitwiseAND(low_mask)
    high = F.shiftright(diff, 1).bitwiseAND(low_mask)
    both = low.bitwiseAND(high)
    # Both bits differ between quartiles 0 and 3, but also between adjacent quartiles 1 and 2.
    adjacent = both.bitwiseAND(left.bitwiseXOR(F.shiftright(left, 1)))
    weighted_bits = (low, 1), (high, 2), (both, 3), (adjacent, -5)
    return reduce(
        operator.add, (F.bit_count(bits) * weight for bits, weight in weighted_bits)
    )


def _compute_fingerprint(data: bytes) -> str:
    counts = _bucket_counts(data)
    quartiles = np.sort(counts)[_NUM_BUCKETS // 4 - 1 : -1 : _NUM_BUCKETS // 4]
    body = np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)
    q1, q2, q3 = quartiles.tolist()
    log_length = int(math.log(len(data) + 1, _LENGTH_STEP))
    ratios = 15 * q1 // max(q3, 1), 15 * q2 // max(q3, 1)
    header = (
        f"{zlib.crc32(data) & 0xFFFF:04x}{log_length:02x}{ratios[0]:x}{ratios[1]:x}"
    )
    return header + body.astype(np.uint8).tobytes().hex()


def _bucket_counts(data: bytes) -> np.ndarray:
    """Count the triplets ending at each byte by hash bucket, left-padding the input with zeros."""
    overlap = _WINDOW_SIZE - 1
    counts = np.zeros(_NUM_BUCKETS, np.int64)
    for chunk in iter_overlapping_windows(
        np.frombuffer(bytes(overlap) + data, np.uint8), _PORTION_BYTES, overlap
    ):
        low = chunk.astype(np.uint32)
        middle, high = low << 8, low << 16
        keys = np.empty((len(_TRIPLETS), len(chunk) - overlap), np.uint32)
        for row, (lag1, lag2) in zip(keys, _TRIPLETS, strict=True):
            np.add(
                middle[overlap - lag1 : -lag1], high[overlap - lag2 : -lag2], out=row
            )
        keys += low[overlap:]
        keys += np.arange(1, len(_TRIPLETS) + 1, dtype=np.uint32)[:, None] << 24
        keys *= HASH_MULTIPLIER
        keys ^= keys >> 15
        keys *= HASH_MULTIPLIER
        keys >>= 32 - _BUCKET_BITS
        counts += np.bincount(keys.ravel(), minlength=_NUM_BUCKETS)
    return counts
