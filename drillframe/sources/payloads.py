"""Validate and parse JSON message payloads.

``from_json`` ignores trailing content after the first object. To detect it, the payload is wrapped
in an array and is valid only if a sentinel parses as the second and last element.
The sentinel is randomly generated per process, so producers cannot forge it.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = f"end_{secrets.token_hex(8)}"


def with_json_numbers(
    df: DataFrame, payload_col: str, field_names: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct column with the given top-level fields of each payload, parsed as doubles.

    The struct is null unless the payload is valid UTF-8 containing exactly one JSON object.
    A missing or non-numeric field is null and does not affect the others.
    """
    text = F.col(payload_col).cast("string")
    fields = [f"`{name}` double" for name in field_names]
    # The explode stops Spark from inlining the parse into every filter that uses it.
    df = df.withColumn(
        output_col, F.explode(F.array(_parse_wrapped_json(text, fields)))
    )
    # The parser reports type mismatches like syntax errors, so reparse the few rows that fail.
    numeric_struct = (
        F.when(~F.is_valid_utf8(text), None)
        .when(
            _is_single_object(F.col(output_col)),
            F.col(output_col)["items"][0].dropFields(_END_SENTINEL),
        )
        .when(
            F.exists(F.array(_parse_wrapped_json(text, [])), _is_single_object),
            F.from_json(text, ", ".join(fields), _STRICT_JSON_OPTIONS),
        )
    )
    return df.withColumn(output_col, numeric_struct)


def _parse_wrapped_json(text: Column, fields: Sequence[str]) -> Column:
    wrapped_json = F.concat(
        F.lit('{"items":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    item_schema = ", ".join([*fields, f"{_END_SENTINEL} boolean"])
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}
    return F.from_json(
        wrapped_json, f"items array<struct<{item_schema}>>, error string", options
    )


def _is_single_object(parsed: Column) -> Column:
    items = parsed["items"]
    has_valid_wrapper = (F.array_size(items) == 2) & F.get(items, 1)[_END_SENTINEL]
    return parsed["error"].isNull() & has_valid_wrapper & F.get(items, 0).isNotNull()
