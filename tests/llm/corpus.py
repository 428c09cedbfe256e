"""Small test corpora. All texts, pages and conversations in these tests are synthetic."""

import random
import string

from pyspark.sql import functions as F

from drillframe.sources.inline import create_dataframe


def generate_text(seed, num_words, alphabet=string.ascii_lowercase):
    """Generate space-separated random words from the letters of an alphabet."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "nul\x00 line break no\xa0break  ÄÖÜ İß 漢字 😀 é",
    "it's <|endoftext|> twice<|endoftext|>  \n ",
    "again " * 3000,
    "x" * 5000,
    generate_text("very long", 60_000),
]


def documents(spark, rows, *extra_columns):
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows, plus placeholder columns."""
    df = create_dataframe(spark, list(rows), "doc_id bigint, text string").repartition(
        3
    )
    return with_placeholder_columns(df, *extra_columns)


def with_placeholder_columns(df, *column_names):
    return df.withColumns({name: F.lit(f"own {name}") for name in column_names})


def make_edge_case_rows():
    """Enumerate the edge-case texts, then add a duplicate text with a new id and a duplicate row."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, EDGE_CASE_TEXTS[4]),
        (3, EDGE_CASE_TEXTS[3]),
    ]
