"""Strict, typed parsing of JSON request bodies."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    substring_index,
    when,
    xxhash64,
)

from docketry.functions.columns import all_of, prevent_pushdown

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

# Matches a key whose value is an array or object. In valid JSON, this can't match inside a string.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_NESTED_VALUE_KEY_PATTERN = rf'([{{,]{_WHITESPACE_PATTERN}"[A-Za-z\\][\w\\]*+(?<!\\)"{_WHITESPACE_PATTERN}:)(?={_WHITESPACE_PATTERN}[\[{{])'

_MAX_LONG = 2**63 - 1


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, fields: Iterable[str]
) -> DataFrame:
    """Parse the top-level ``fields`` of ``json_col`` into ``output_col``, a struct of variants.

    The struct is null unless the text is exactly one well-formed JSON object. Spark's parser stops
    after the first value and ignores trailing content, so the text is wrapped in an array, where it
    must be the only element between two sentinels. Each sentinel holds the hash of the text, so the
    input cannot forge one.

    Fields holding an array or object are returned as null. Their values are moved to an unused key,
    where they are only syntax-checked, because a variant rejects duplicate keys and very deep
    nesting.
    """
    digest = xxhash64(json_col).cast("string")
    sentinel = concat(lit('{"_seal":"'), digest, lit('"}'))
    masked_json = regexp_replace(json_col, _NESTED_VALUE_KEY_PATTERN, '$1null,"":')
    wrapped_json = concat(
        lit('{"items":['), concat_ws(",", sentinel, masked_json, sentinel), lit("]}")
    )
    item_schema = ", ".join(
        [*(f"`{field}` variant" for field in fields), "_seal string"]
    )
    parsed = from_json(
        wrapped_json,
        f"items array<struct<{item_schema}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    items = col(f"{output_col}.items")
    is_valid = all_of(
        [
            isnull(f"{output_col}.corrupt"),
            size(items) == 3,
            *(get(items, index)["_seal"] == digest for index in (0, 2)),
        ]
    )
    return df.withColumn(output_col, prevent_pushdown(parsed)).withColumn(
        output_col, when(is_valid, get(items, 1))
    )


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, else null. No other JSON type casts to binary."""
    return value.try_cast("binary").cast("string")


def json_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, else null."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_non_negative_long(value: Column) -> Column:
    """Return a finite JSON number truncated and clamped to ``[0, _MAX_LONG]``, else null."""
    type_name = substring_index(schema_of_variant(value), "(", 1)
    number = value.try_cast("double")
    clamped = when(number < 0, 0).otherwise(
        coalesce(value.try_cast("bigint"), lit(_MAX_LONG))
    )
    return when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE") & (F.abs(number) < float("inf")),
        clamped,
    )
