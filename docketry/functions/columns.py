"""Small general-purpose helpers for building expressions."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    struct,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def or_default(value: ColumnOrName, default: Any) -> Column:
    return coalesce(value, lit(default))


def translate(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``value`` in a small constant mapping using a CASE WHEN expression."""
    value = column(value)
    (first_key, first_result), *remaining_items = mapping.items()
    case_expr = when(value == first_key, first_result)
    for key, result in remaining_items:
        case_expr = case_expr.when(value == key, result)
    return case_expr.otherwise(default)


def make_struct(**fields: Any) -> Column:
    """Build a struct from the given fields. Non-column values become literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_records(*records: Column) -> Column:
    """Explode structs into one row each, with their fields as columns."""
    return inline(array(*records))


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM as one JSON string instead of element by element."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small constant DataFrame that needs no Python worker. Missing fields are null."""
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )


def prevent_pushdown(expression: Column) -> Column:
    """Prevent predicate pushdown from duplicating an expensive expression in downstream filters.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot push a filter below the generator that produces the value.
    """
    return explode(array(expression))
