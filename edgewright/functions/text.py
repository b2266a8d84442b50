"""String cleaning: whitespace, null tokens, integers, labels and names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    translate,
    upper,
)

from edgewright.functions.sql_text import identifier

# The 29 characters that Python's str.isspace accepts. Spark's own trim removes only U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Whole-field values that represent null in exported files: the pandas default NA markers.
NULL_TOKENS = (
    "None",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Fill value for missing strings in output edges.
PLACEHOLDER = "_"

_INTEGER_TEXT = rf"\A[{WHITESPACE}]*+([+-]?[0-9]++)(?:\.0*+)?[{WHITESPACE}]*+\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def clean_text(column: str) -> Column:
    """Strip a value, returning null if the input is empty or the result is a null token.

    Not idempotent: whitespace-only input becomes an empty string, so apply this only once.
    """
    cleaned = _strip_and_nullify_sql(column, NULL_TOKENS)
    return expr(f"CASE WHEN {identifier(column)} != '' THEN {cleaned} END")


def stated_value(column: str) -> Column:
    """Strip a value, returning null if the result is empty or a null token."""
    return expr(_strip_and_nullify_sql(column, ("", *NULL_TOKENS)))


def _strip_and_nullify_sql(column: str, null_tokens: Sequence[str]) -> str:
    stripped = f"btrim({identifier(column)}, '{WHITESPACE}')"
    tokens_sql = ", ".join(f"'{token}'" for token in null_tokens)
    return f"CASE WHEN {stripped} NOT IN ({tokens_sql}) THEN {stripped} END"


def fold(text: Column | str) -> Column:
    """Strip and lowercase text for comparisons that ignore padding and case."""
    return lower(strip(text))


def upper_label(text: Column | str) -> Column:
    """Strip and uppercase text to match the export format of node labels."""
    return upper(strip(text))


def sanitize_rel_type(text: Column | str) -> Column:
    """Replace hyphens with underscores so graph queries can use the type without quoting."""
    return translate(text, "-", "_")


def sanitize_name(text: Column | str) -> Column:
    """Replace each `;;` and each remaining `;` with `:`, as importers split on semicolons."""
    return regexp_replace(text, ";;?", ":")


def extract_integer_digits(text: Column | str) -> Column:
    """Extract the sign and digits from text such as ` 12 ` or `12.0`; empty for any other text."""
    return regexp_extract(text, _INTEGER_TEXT, 1)


def coerce_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse text such as ` 12 ` or `12.0`; null if it is invalid or overflows `data_type`.

    There is no intermediate cast to double, so ids keep full 64-bit precision.
    """
    return extract_integer_digits(text).try_cast(data_type)


def distinct_string_agg(column: str) -> Column:
    """Concatenate a group's distinct non-null values in code-point order, separated by `, `.

    The result keeps the column's name, and is null if there are no values. `collect_set` is
    partially aggregated before the shuffle, and multiple calls share one aggregation, whereas each
    `listagg(DISTINCT ...)` would make Spark add another copy of every input row.
    """
    name = identifier(column)
    joined = f"array_join(sort_array(collect_set({name})), ', ')"
    return expr(f"CASE WHEN size(collect_set({name})) > 0 THEN {joined} END AS {name}")
