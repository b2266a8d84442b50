import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from edgewright.operators.edges import build_edge_table
from edgewright.operators.tables import cast_columns, drop_incomplete, filter_equals
from edgewright.runtime.jobs import JobError
from tests.support import to_multiset, make_evidence_df, make_relations_df, table

ROWS = [(2**63 - 1, "a"), (2**63 - 2, None), (None, "b")]


@pytest.mark.parametrize(
    ("column", "value", "match"), [("id", 2**63 - 1, 0), ("name", None, 1)]
)
def test_filter_equals_and_its_negation_are_complementary(spark, column, value, match):
    df = table(spark, "id bigint, name string", ROWS)
    assert to_multiset(filter_equals(df, column, value)) == to_multiset([ROWS[match]])
    assert to_multiset(filter_equals(df, column, value, negate=True)) == to_multiset(
        ROWS
    ) - to_multiset([ROWS[match]])


def test_drop_incomplete_checks_only_required_columns(spark):
    df = table(spark, "id bigint, name string", ROWS)
    assert to_multiset(drop_incomplete(df, ["id"])) == to_multiset(ROWS[:2])


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("text", "to"), [(str(2**63), "bigint"), ("3000000000", "int"), ("x", "int")]
)
def test_invalid_cast_raises_regardless_of_ansi_mode(spark, configure, ansi, text, to):
    configure("spark.sql.ansi.enabled", ansi)
    valid_df = table(spark, "n string", [("-12",), (None,)])
    assert to_multiset(cast_columns(valid_df, {"n": to})) == to_multiset(
        [(-12,), (None,)]
    )
    with pytest.raises(PySparkException, match=f"{text} does not fit the type of n"):
        cast_columns(table(spark, "n string", [(text,)]), {"n": to}).collect()


def test_ambiguous_or_missing_property_is_named_in_error(spark):
    relations = make_relations_df(spark)
    evidence = make_evidence_df(spark)
    with pytest.raises(JobError, match="organ is on both"):
        build_edge_table(relations.withColumn("organ", lit("skin")), evidence)
    with pytest.raises(JobError, match="phase is on neither"):
        build_edge_table(relations, evidence.drop("phase"))
