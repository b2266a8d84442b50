"""Unoptimized reference implementations of the queries in plain DuckDB SQL.

Each statement is stored in the `sql` folder next to its query's code, and the tests compare their
results. In a statement, `$whitespace`, `$missing` and `$properties` expand to the corresponding
lists, and any other `$name` expands to the statement of that name as a subquery.
"""

from pathlib import Path
from string import Template

from edgewright.functions.text import NULL_TOKENS, WHITESPACE
from edgewright.schemas import PROPERTIES

_SQL_FRAGMENTS = {
    "whitespace": "("
    + " || ".join(f"chr({ord(character)})" for character in WHITESPACE)
    + ")",
    "missing": ", ".join(f"'{token}'" for token in NULL_TOKENS),
    "properties": "[" + ", ".join(f"'{name}'" for name in PROPERTIES) + "]",
}


def plain_sql(name: str) -> str:
    """Render the named SQL template. The statement expects views named after the input tables."""
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise KeyError(f"Expected one statement named {name}, found {len(paths)}")
    template = Template(paths[0].read_text(encoding="utf-8"))
    substitutions = {
        key: _SQL_FRAGMENTS.get(key) or f"(\n{plain_sql(key)})"
        for key in template.get_identifiers()
    }
    return template.substitute(substitutions)
