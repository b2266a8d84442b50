"""Column expressions for parsing URLs and extracting visible text from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    regexp_extract,
    regexp_replace,
    split,
    translate,
    trim,
)

from edgewright.llm.expressions import null_to_empty

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# HTML elements that start a new line.
BLOCK_ELEMENTS = (
    "address article aside blockquote body br dd div dl dt figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr li main nav ol p pre section table td th title tr ul"
).split()

_NON_VISIBLE_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))"
_BLOCK_TAG_PATTERN = rf"(?i)</?(?:{'|'.join(BLOCK_ELEMENTS)})\b[^<>]*>"


def _url_part(url: Column | str, group_index: int) -> Column:
    return regexp_extract(null_to_empty(url), _URL_PATTERN, group_index)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host (first `://` up to `/`, `?` or `#`); empty if absent."""
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if absent."""
    return _url_part(url, 2)


def url_query(url: Column | str) -> Column:
    """Extract the query string (between `?` and `#`); empty if absent."""
    return _url_part(url, 3)


def extract_visible_text(html: Column | str) -> Column:
    """Extract visible text with one line per block element. HTML entities are not decoded."""
    with_newlines = regexp_replace(
        regexp_replace(html, _NON_VISIBLE_PATTERN, ""), _BLOCK_TAG_PATTERN, "\n"
    )
    lines = split(regexp_replace(with_newlines, "<[!/]?[A-Za-z][^<>]*>", ""), "\n")
    return array_join(F.filter(lines, lambda line: trim(line) != ""), "\n")
