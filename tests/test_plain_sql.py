"""Check that each query with a plain SQL equivalent returns exactly the same rows as that SQL."""

from pathlib import Path

import pytest

import edgewright
from edgewright.catalog import QUERIES
from edgewright.plain_sql import plain_sql
from tests.support import assert_tables_equal, run_sql

STATEMENTS = {
    path.stem for path in Path(edgewright.__file__).parent.glob("*/sql/*.sql")
}


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
def test_query_matches_plain_sql(spark, awkward, name):
    actual = QUERIES[name](spark, awkward.path).toArrow()
    assert_tables_equal(actual, run_sql(plain_sql(name), awkward.path))
    assert actual.num_rows > 0


def test_unknown_query_raises_key_error():
    with pytest.raises(KeyError, match="no_such_query"):
        plain_sql("no_such_query")
