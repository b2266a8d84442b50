"""Format and parse pipe-delimited records in the quoted and plain dialects.

Quoted dialect: a field starting with `"` may contain pipes and line breaks, and escapes quotes by
doubling them. Other quotes and all backslashes are literal. Null is written as an empty field.

Plain dialect: nothing is quoted or escaped, and null is written as `None`.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_count, split, when
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from edgewright.functions.sql_text import identifier

SEPARATOR = "|"
QUOTE = '"'
PLAIN_NULL = "None"

_NEEDS_QUOTES = r'[|"\r\n]'
_UNSAFE_WHEN_PLAIN = r'\A"|[|\r\n]'

# Possessive quantifiers keep matching linear and avoid stack overflows on fields of any length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'"{_QUOTED_TEXT}"|(?!")[^|\r\n]*+'
_RECORD = rf"\A(?:{_FIELD})(?:\|(?:{_FIELD}))*+\z"
_UNCLOSED_RECORD = rf'\A(?:(?:{_FIELD})\|)*+"{_QUOTED_TEXT}\z'


def build_string_schema(field_names: Sequence[str]) -> StructType:
    """Build an all-string schema with the fields in the given order."""
    return StructType([StructField(name, StringType()) for name in field_names])


def fields_as_string_sql(schema: StructType) -> list[str]:
    """Return SQL casting each column to string, with arrays as `[10, None, 20]`. Keeps nulls."""
    exprs = []
    for field in schema:
        name = identifier(field.name)
        if isinstance(field.dataType, ArrayType):
            elements = (
                f"array_join(CAST({name} AS ARRAY<STRING>), ', ', '{PLAIN_NULL}')"
            )
            exprs.append(f"concat('[', {elements}, ']')")
        else:
            exprs.append(f"CAST({name} AS STRING)")
    return exprs


def format_quoted_record(schema: StructType) -> Column:
    """Format a row in the quoted dialect, quoting only the fields that need it."""
    field_exprs = [
        (
            f"IF({expr} RLIKE r'{_NEEDS_QUOTES}', {_quote_field_sql(expr)}, {expr})"
            if isinstance(field.dataType, StringType)
            else expr
        )
        for field, expr in zip(schema, fields_as_string_sql(schema))
    ]
    return _join_fields(field_exprs, null="")


def format_plain_record(schema: StructType) -> Column:
    """Format a row in the plain dialect."""
    return _join_fields(fields_as_string_sql(schema), null=PLAIN_NULL)


def is_unsafe_unquoted(schema: StructType) -> Column:
    """Check for a separator, line break or leading quote that could be misparsed if unquoted."""
    conditions = [
        f"{identifier(field.name)} RLIKE r'{_UNSAFE_WHEN_PLAIN}'"
        for field in schema
        if isinstance(field.dataType, StringType)
    ]
    return F.expr(f"({' OR '.join(conditions) or 'false'}) IS TRUE")


def is_well_quoted(column: str) -> Column:
    """Check that every quoted field ends with its closing quote and all line breaks are quoted."""
    return col(column).rlike(_RECORD)


def ends_inside_quotes(column: str) -> Column:
    """Check whether the text is a valid record prefix that ends inside a quoted field."""
    return col(column).rlike(_UNCLOSED_RECORD)


def count_separators(column: str) -> Column:
    """Count the unquoted separators in a valid record or record prefix."""
    return regexp_count(column, lit(rf"\G(?:{_FIELD})\|"))


def split_plain(column: str) -> Column:
    """Split a plain-dialect record into fields."""
    return split(column, r"\|")


def split_quoted(column: str) -> Column:
    """Split a quoted-dialect record into unquoted fields; null if its quoting is malformed.

    Most records contain no quotes and use the plain split as a fast path.
    """
    terminated = f"concat({identifier(column)}, '{SEPARATOR}')"
    tokens = rf"regexp_extract_all({terminated}, r'\G({_FIELD})\|')"
    unquoted = f"replace(substr(token, 2, length(token) - 2), '{QUOTE * 2}', '{QUOTE}')"
    fields = f"transform({tokens}, token -> IF(startswith(token, '{QUOTE}'), {unquoted}, token))"
    is_plain = ~col(column).rlike(r'["\r\n]')
    return when(is_plain, split_plain(column)).when(
        is_well_quoted(column), F.expr(fields)
    )


def _quote_field_sql(expr: str) -> str:
    return f"concat('{QUOTE}', replace({expr}, '{QUOTE}', '{QUOTE * 2}'), '{QUOTE}')"


def _join_fields(field_exprs: Sequence[str], null: str) -> Column:
    return F.expr(
        f"array_join(array({', '.join(field_exprs)}), '{SEPARATOR}', '{null}')"
    )
