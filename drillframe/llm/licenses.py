"""Detect licenses by the digest of their normalized text, using only native Spark expressions.

Copies of a license differ only in case, punctuation, line breaks, list numbering, the copyright
line and a few spellings. After normalization they share a digest, so a scan reduces to a hash
join. Text with any other change in wording intentionally does not match.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drillframe.llm.license_texts import LONG_TEXT_DIGESTS, TERMS, iter_license_variants

# Maps spelling variants to their canonical form. Variants are matched as word prefixes, so
# plurals and participles are normalized too.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organis": "organiz",
    "per cent": "percent",
    "programme": "program",
    "recognis": "recogniz",
    "sub licens": "sublicens",
    "sublicenc": "sublicens",
    "whilst": "while",
    "wilful": "willful",
}

_PUNCTUATION_PATTERN = r"[^\p{L}\p{N}\n]"
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[])|(?<=\()c\)[ \t]*+(?:\d{4}|copyright)|©)[^\n]*+"
    rf"(?:\n{_PUNCTUATION_PATTERN}*+all rights reserved)?"
)
_LIST_NUMBER_PATTERN = r"(?:\d{1,2}|[a-z])[.)](?=[ \t])"
_LINE_PREFIX_PATTERN = (
    rf"\n[^\p{{L}}\p{{N}}\n©]*+(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})"
)
# Skip single spaces: they are by far the most common separator and are already normalized.
_PUNCTUATION_RUN_PATTERN = (
    rf"[^\p{{L}}\p{{N}}\n ]{_PUNCTUATION_PATTERN}*+| {_PUNCTUATION_PATTERN}++"
)


def canonical_digest(text: Column | str) -> Column:
    """Return the hex SHA-256 digest of the normalized text. Null is treated as an empty string."""
    return _passage_digest(_normalize_spelling(_normalize_lines(text)))


def build_license_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in ``digest``, ``license_id`` and ``terms`` of common licenses and notices.

    To detect more licenses, add rows with the ``canonical_digest`` of their texts.
    """
    variants_df = _create_literal_table(spark, iter_license_variants(), "text")
    digests_df = variants_df.select(
        "license_id", canonical_digest("text").alias("digest")
    ).union(_create_literal_table(spark, LONG_TEXT_DIGESTS.items(), "digest"))
    terms = F.coalesce(
        *(F.when(F.col("license_id").isin(*TERMS[name]), name) for name in TERMS)
    )
    return digests_df.select("digest", "license_id", terms.alias("terms"))


def scan_licenses(documents: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each full ``text``, and each of its paragraphs and lines, against the catalogue.

    Returns one row per document:

    - ``text_digest``: the canonical digest of the full text;
    - ``license_id``: the license matching the full text, or null;
    - ``licenses``: all licenses matching the full text, a paragraph or a line, sorted;
    - ``terms``: the most restrictive terms among them, or ``unknown`` if nothing matches.

    Null or empty text gets the digest of the empty string and no license. Rows with the same
    ``doc_id`` and normalized text are deduplicated. Joins and shuffles carry digests, never text.
    """
    lines_df = documents.select("doc_id", _normalize_lines("text").alias("lines"))
    lines_df = lines_df.select(
        "doc_id", _normalize_spelling(F.col("lines")).alias("lines")
    )
    lines_df = lines_df.select(
        "*", _passage_digest(F.col("lines")).alias("text_digest")
    )
    paragraphs = F.split("lines", r"\n ?\n")
    passages = F.concat(
        F.array(F.lit(None).cast("string")),
        F.split("lines", r"\n"),
        F.when(F.col("lines").rlike(r"\n ?\n"), paragraphs).otherwise(F.array()),
    )
    is_full_text = F.col("passage").isNull()
    digests_df = lines_df.select(
        "doc_id", "text_digest", F.explode(passages).alias("passage")
    ).select(
        "doc_id",
        "text_digest",
        is_full_text.alias("is_entire"),
        F.when(is_full_text, F.col("text_digest"))
        .otherwise(_passage_digest(F.col("passage")))
        .alias("digest"),
    )
    lookup_df = catalogue.select("digest", "license_id", "terms")
    matches_df = digests_df.join(lookup_df, "digest", "left").filter(
        "is_entire OR license_id IS NOT NULL"
    )
    strictness = F.array_position(F.lit(list(TERMS)), F.col("terms"))
    return matches_df.groupBy("doc_id", "text_digest").agg(
        F.min(F.when(F.col("is_entire"), F.col("license_id"))).alias("license_id"),
        F.sort_array(F.collect_set("license_id")).alias("licenses"),
        F.coalesce(F.max_by("terms", strictness), F.lit("unknown")).alias("terms"),
    )


def _normalize_lines(text: Column | str) -> Column:
    """Normalize text to lines of lowercase words, removing copyright lines and list numbering."""
    lines = F.regexp_replace(
        F.lower(F.concat_ws("", F.lit("\n"), text)), r"\r\n?", "\n"
    )
    lines = F.regexp_replace(lines, _LINE_PREFIX_PATTERN, "\n")
    return F.regexp_replace(
        F.regexp_replace(lines, "&", " and "), _PUNCTUATION_RUN_PATTERN, " "
    )


def _normalize_spelling(lines: Column) -> Column:
    patterns = {
        old.replace(" ", r"[ \n]++"): new for old, new in EQUIVALENT_SPELLINGS.items()
    }
    normalized = lines
    for pattern, spelling in patterns.items():
        normalized = F.regexp_replace(normalized, rf"([ \n]){pattern}", f"$1{spelling}")
    return F.when(lines.rlike(rf"[ \n](?:{'|'.join(patterns)})"), normalized).otherwise(
        lines
    )


def _passage_digest(lines: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(lines, r" ?\n[ \n]*+", " ")), 256)


def _create_literal_table(
    spark: SparkSession, rows: Iterable[tuple[str, str]], value_col: str
) -> DataFrame:
    """Create a DataFrame with ``license_id`` and one value column from package constants."""
    pairs = F.explode(
        F.from_json(F.lit(json.dumps(list(rows))), "array<array<string>>")
    )
    df = spark.range(1, numPartitions=1).select(pairs.alias("pair"))
    return df.select(
        F.col("pair")[0].alias("license_id"), F.col("pair")[1].alias(value_col)
    )
