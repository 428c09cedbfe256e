"""String normalization, matching, splitting and CSV quoting."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_NEEDS_QUOTES_PATTERN = r'["\r\n]'


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_white_space(text: Column) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` alone would leave tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def name_key(text: Column) -> Column:
    """Normalize a name for comparison by trimming spaces and lowercasing ASCII letters.

    ``lower`` would also map some non-ASCII characters, such as the Kelvin sign, to ASCII letters.
    """
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def extract_header_line(text: Column) -> Column:
    """Return the first line of a string with LF or CRLF line endings."""
    return F.split(text, r"\r?\n", 2)[0]


def extract_record_lines(text: Column) -> Column:
    """Return an array of the non-empty lines after the header."""
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.filter(lines, lambda line, index: (index > 0) & (line != ""))


def count_fields(line: Column) -> Column:
    """Count the fields of an unquoted comma-separated line without splitting it."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1


def split_csv_line(line: Column) -> Column:
    """Split a CSV line of any width; quoted fields may contain commas and doubled quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def quote_csv_line(line: Column) -> Column:
    """Convert an unquoted comma-separated line to CSV, quoting only the fields that need it."""
    quoted = F.array_join(F.transform(F.split(line, ","), _quote), ",")
    return F.when(line.rlike(_NEEDS_QUOTES_PATTERN), quoted).otherwise(line)


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _quote(field: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(field.rlike(_NEEDS_QUOTES_PATTERN), quoted).otherwise(field)
