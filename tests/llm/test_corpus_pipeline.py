"""Tests for the corpus pipeline, using a synthetic corpus with one case injected per stage."""

import pytest

import corpus_pipeline
from edgewright.llm.tables import BENCHMARK_SCHEMA, DOCUMENT_COLUMNS, LABEL_SCHEMA
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table

CLEAN, JUNK = range(60), range(100, 140)
COPY, NEAR_COPY, LEAK = 200, 201, 202
FOOTER = "subscribe to our letter"
ITEM = generate_text(24, "item")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {n: f"{generate_text(150, n)}\n{FOOTER}" for n in CLEAN}
    texts |= {n: generate_text(150, n).upper().replace(" ", "!! ") for n in JUNK}
    texts |= {
        COPY: texts[1],
        NEAR_COPY: f"more {texts[2]}",
        LEAK: f"{generate_text(99, LEAK)} {ITEM}",
    }
    rows = [(n, text, "en", f"source {n % 2}", len(text)) for n, text in texts.items()]
    labels = [(n, int(n in CLEAN), 0) for n in [*CLEAN, *JUNK] if n % 4]
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": table(spark, LABEL_SCHEMA, labels),
        "benchmark": table(spark, BENCHMARK_SCHEMA, [(1, ITEM)]),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_consumes_previous_stage_output(spark, folder, tmp_path):
    mix = corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
    quality_filtered, stripped, deduplicated, decontaminated = (
        {row.doc_id: row for row in spark.read.parquet(f"{tmp_path}/{name}").collect()}
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert quality_filtered.keys() == stripped.keys() == {*CLEAN, COPY, NEAR_COPY, LEAK}
    assert all(stripped[n].text == generate_text(150, n) for n in CLEAN)
    assert all(row.n_chars == len(row.text) for row in stripped.values())
    assert deduplicated.keys() == {*CLEAN, LEAK}
    assert decontaminated.keys() == {chunk.doc_id for chunk in mix} == set(CLEAN)
    assert sum(len(chunk.text.split()) for chunk in mix) == 1.5 * 150 * len(CLEAN)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    result = stage(
        spark,
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS)),
        folder,
    )
    assert {-5, -7, None} <= {row.doc_id for row in result.collect()}
    assert name == "source_mixing" or tuple(result.columns) == DOCUMENT_COLUMNS
    assert stage(spark, make_documents_df(spark, []), folder).collect() == []
