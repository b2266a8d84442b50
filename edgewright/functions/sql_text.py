"""Helpers for building expressions as SQL strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def identifier(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def map_columns(columns: Iterable[str], template: str) -> list[Column]:
    """Apply a SQL template to each column, keeping its name. `{0}` is the column placeholder."""
    return [expr(f"{template.format(column)} AS {column}") for column in columns]
