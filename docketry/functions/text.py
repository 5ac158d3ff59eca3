"""Text normalization and wildcard pattern helpers for queue search."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
    when,
)

from docketry.functions.columns import ColumnOrName, column

# Characters that browsers treat as whitespace.
_WHITESPACE_PATTERN = r"[\x09-\x0D\u2028\u2029\uFEFF\p{Zs}]"

# A run of literal (non-wildcard or escaped) characters in a search pattern.
_LITERAL_RUN = r"(?:\\.|[^%_\\])++"


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = column(text)
    return when(text != "", text)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace in linear time."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def slugify(label: ColumnOrName) -> Column:
    """Convert a label to a tag name: ``Pending Info`` becomes ``pending-info``."""
    return regexp_replace(lower(label), f"{_WHITESPACE_PATTERN}+", "-")


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name and normalize its whitespace for comparison."""
    return lower(trim(regexp_replace(name, f"{_WHITESPACE_PATTERN}+", " ")))


def search_pattern(search_text: ColumnOrName) -> Column:
    """Build a lowercase ``LIKE``-style pattern from the search text.

    ``%`` matches any sequence of characters and ``_`` matches a single character. A backslash
    escapes the next character, including the trailing ``%`` added here.
    """
    return lower(concat(lit("%"), search_text, lit("%")))


def pattern_to_regex(pattern: ColumnOrName) -> Column:
    """Convert a search pattern to an equivalent regular expression.

    Each ``%`` opens an atomic group, which avoids the catastrophic backtracking that a pattern
    with many wildcards would cause under ``LIKE``.
    """
    quoted = regexp_replace(pattern, r"(?s)\\(.)|([^%_])", r"\\Q$1$2\\E")
    underscores_replaced = regexp_replace(quoted, r"_(?!\\E)", ".")
    regex_body = regexp_replace(underscores_replaced, r"%++(?!\\E)", ")(?>.*?")
    return concat(lit(r"(?s)\A(?>"), regex_body, lit(r"\z)"))


def pattern_literals(pattern: ColumnOrName) -> Column:
    """Extract the literal substrings that every match of the pattern must contain."""
    literals = regexp_extract_all(pattern, lit(f"(?s){_LITERAL_RUN}"), 0)
    return transform(
        literals, lambda literal: regexp_replace(literal, r"(?s)\\(.)", "$1")
    )


def is_substring_pattern(pattern: ColumnOrName) -> Column:
    """Return whether the pattern is a plain substring search with at most one literal."""
    return column(pattern).rlike(rf"(?s)\A%++(?:{_LITERAL_RUN}%++)?\z")
