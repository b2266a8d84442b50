"""Check the built-in corpus queries on the sample tables against SQL and Python references."""

import pytest

from edgewright.llm import boilerplate, queries
from edgewright.llm.tables import CLEAN_PROSE, JUNK, CorpusFolder
from edgewright.llm.web import url_host, extract_visible_text
from edgewright.plain_sql import plain_sql
from tests.llm.test_boilerplate import reference_remove_boilerplate
from tests.llm.test_near_duplicates import reference_duplicate_clusters
from tests.support import assert_tables_equal, to_multiset, data_folder, run_sql


@pytest.fixture(scope="module")
def corpus(spark):
    return CorpusFolder(spark, data_folder("sf0.01"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_rules, "base_quality_counts"),
        (queries.warc_round_trip, "warc_round_trip"),
        (queries.license_scan, "license_names"),
    ],
)
def test_query_matches_reference_sql(spark, corpus, query, statement):
    expected = run_sql(plain_sql(statement), corpus.path)
    assert_tables_equal(
        query(spark, corpus.path).select(expected.column_names).toArrow(), expected
    )


def test_source_mix_meets_targets(spark, corpus):
    expected = (
        run_sql(plain_sql("source_targets"), corpus.path).sort_by("doc_id").to_pandas()
    )
    actual = queries.source_mix(spark, corpus.path).orderBy("doc_id").toPandas()
    assert actual[expected.columns].to_numpy() == pytest.approx(
        expected.to_numpy(), rel=1e-12
    )
    assert (
        actual.groupby("source").taken.transform("sum") - actual.target
    ).abs().max() <= 0.5
    assert (actual.taken <= 2 * actual["size"]).all()


@pytest.mark.parametrize("query", [queries.quality_rules, queries.quality_grades])
def test_quality_filters_drop_junk_and_keep_clean_prose(spark, corpus, query):
    evaluated = query(spark, corpus.path).join(corpus.ratings, "doc_id").toPandas()
    keep_rate = evaluated.groupby("grade").kept.mean()
    assert keep_rate[JUNK] <= 0.02 and keep_rate[CLEAN_PROSE] >= 0.93


def test_site_line_dedup_matches_reference_implementation(spark, corpus):
    pages = (
        corpus.pages.orderBy("page_id")
        .select(url_host("url"), extract_visible_text("html"))
        .collect()
    )
    actual = queries.site_line_dedup(spark, corpus.path).orderBy("page_id").collect()
    expected = reference_remove_boilerplate(
        pages, boilerplate.MAX_SHARE, boilerplate.MIN_PAGES
    )
    assert [row.text for row in actual] == expected
    assert any(row.chars_after < row.chars_before for row in actual)


def test_jaccard_join_matches_brute_force(spark, corpus):
    expected = reference_duplicate_clusters(corpus.documents.collect())
    assert to_multiset(queries.jaccard_join(spark, corpus.path)) == to_multiset(
        expected
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, corpus):
    benchmark_items = [row.text.upper() for row in corpus.benchmark.collect()]
    contaminated_ids = {
        row.doc_id
        for row in corpus.documents.collect()
        if any(item in row.text.upper() for item in benchmark_items)
    }
    flagged = queries.benchmark_leaks(spark, corpus.path).where("contaminated")
    assert (
        contaminated_ids
        and {row.doc_id for row in flagged.collect()} == contaminated_ids
    )
