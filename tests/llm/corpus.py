"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from edgewright.llm.tables import DOCUMENT_SCHEMA
from tests.support import get_physical_plan, table

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key row group id lot site size words template hash kept part count host path features "
    "prediction boilerplate n_words payload digest _salt _block dotted.name"
).split()


def generate_words(count: int, seed: object) -> list[str]:
    """Generate random words, so that texts with different seeds share no word sequences."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=3)) for _ in range(count)]


def generate_text(count: int, seed: object) -> str:
    """Generate synthetic text with twelve words per line."""
    words = generate_words(count, seed)
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, count, 12)
    )


# Covers nulls in every column, empty and very long texts, a duplicate row and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (-1, None, None, None),
    (-2, "", "en", "web"),
    (-3, " \t\r\n\x0b\x0c", "en", None),
    (-4, "\U0001f9ec\u00a0é İ\x00 \u2028", None, "web"),
    (-5, generate_text(60_000, "long"), "en", "web"),
    (-6, "x" * 300_000, "en", "web"),
    (-7, generate_text(70, "twice"), "en", "web"),
    (-7, generate_text(70, "twice"), "en", "web"),
    (-7, generate_text(70, "same id"), "en", "web"),
    (None, generate_text(70, "no id"), "en", "web"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows that may omit trailing columns."""
    return table(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_no_python_udfs_or_cartesian(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not any(
        operator in plan for operator in ("Python", "InPandas", "InArrow", "Cartesian")
    )
