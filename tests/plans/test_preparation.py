"""Tests for import preparation, using synthetic extracts with some deliberately corrupt records."""

import pytest

from edgewright.operators.edges import build_edge_table
from edgewright.operators.nodes import node_table
from edgewright.plans.building import build_edges, build_through_files
from edgewright.plans.loading import load
from edgewright.plans.preparation import prepare, prepare_in_stages
from edgewright.runtime.jobs import JobError
from edgewright.sources.import_files import EDGE_FILE, NODE_FILE
from edgewright.sources.stages import COMPLETION_MARKER, StageStore
from tests.support import to_multiset, make_evidence_df, relation, make_relations_df

EXTRACTS = {
    "directed": "1|10|Binding|||2|20|1||||||||||\nx|10|Binding|||2|20|1||||||||||\n",
    "undirected": "2||[10, 99]|Binding||||1||2||||||||\n",
    "attribute": "3|10|3|is-a|20\n4|too short\n",
    "node": '10|"a|b"|Drug\n20|c|Protein\n',
}
EDGES = [(1, 10, "BINDING", 20), (2, 10, "BINDING", 99), (3, 10, "IS_A", 20)]


@pytest.fixture
def raw_dir(tmp_path):
    (tmp_path / "raw").mkdir()
    for dataset, text in EXTRACTS.items():
        (tmp_path / "raw" / dataset).write_text(text)
    return tmp_path / "raw"


def collect_edge_keys(edges_df):
    return to_multiset(edges_df.select("rel_id", "src", "rel_type", "dst"))


def test_rerun_overwrites_output_and_load_skips_dangling_edges(
    spark, raw_dir, tmp_path
):
    out_dir = str(tmp_path / "import")
    prepare(spark, str(raw_dir), out_dir)
    prepare(spark, str(raw_dir), out_dir)
    assert to_multiset(
        spark.read.parquet(f"{out_dir}/quarantine/*").drop("file")
    ) == to_multiset(
        [
            (2, "x|10|Binding|||2|20|1||||||||||", "bad_id"),
            (2, "4|too short", "malformed"),
        ]
    )
    graph = load(spark, out_dir, str(tmp_path / "graph"))
    assert to_multiset(graph.nodes) == to_multiset(
        [(10, "a|b", "DRUG"), (20, "c", "PROTEIN")]
    )
    assert collect_edge_keys(graph.edges) + collect_edge_keys(
        graph.skipped_edges
    ) == to_multiset(EDGES)
    assert to_multiset(graph.skipped_edges.select("rel_id", "reason")) == to_multiset(
        [(2, "no_end")]
    )


def test_custom_named_crlf_files_preserve_quarantined_text(spark, tmp_path):
    extracts = {
        **EXTRACTS,
        "node": '1|"a"b|Drug\n2|"open|Drug\n10|sound|Drug\nx|"a"|b\n',
    }
    for dataset, text in extracts.items():
        (tmp_path / f"{dataset}.txt").write_bytes(text.replace("\n", "\r\n").encode())
    out_dir = str(tmp_path / "import")
    prepare(
        spark, {dataset: f"{tmp_path}/{dataset}.txt" for dataset in extracts}, out_dir
    )
    assert to_multiset(NODE_FILE.read(spark, out_dir)) == to_multiset(
        [(10, "sound", "DRUG")]
    )
    assert to_multiset(
        EDGE_FILE.read(spark, out_dir).select("tissue", "phase")
    ) == to_multiset([("_", "_")] * 3)
    assert to_multiset(
        spark.read.parquet(f"{out_dir}/quarantine/node").drop("file", "reason")
    ) == to_multiset([(1, '1|"a"b|Drug'), (2, '2|"open|Drug'), (4, 'x|"a"|b')])


def test_recomputes_only_incomplete_and_stale_stages(spark, raw_dir, tmp_path):
    out_dir = str(tmp_path / "import")

    def run_and_list_recomputed() -> list[str]:
        stages = prepare_in_stages(
            StageStore(spark, str(tmp_path / "stages")), str(raw_dir), out_dir
        )
        return [stage.name for stage in stages if not stage.reused]

    assert run_and_list_recomputed() == [
        "directed",
        "undirected",
        "attribute",
        "relations",
        "nodes",
    ]
    assert run_and_list_recomputed() == []
    (tmp_path / "stages" / "nodes" / COMPLETION_MARKER).unlink()
    (raw_dir / "attribute").write_text("3|10|3|is-a|20\n5|20|5|part-of|10\n")
    assert run_and_list_recomputed() == ["attribute", "relations", "nodes"]
    assert collect_edge_keys(EDGE_FILE.read(spark, out_dir)) == to_multiset(
        [*EDGES, (5, 20, "PART_OF", 10)]
    )


def test_error_names_missing_extract(spark, raw_dir, tmp_path):
    (raw_dir / "undirected").unlink()
    with pytest.raises(JobError, match="Could not read .*undirected"):
        prepare(spark, str(raw_dir), str(tmp_path / "import"))


def test_file_based_build_matches_direct_build(spark, awkward, tmp_path):
    build_through_files(awkward.source, str(tmp_path))
    edges_df = EDGE_FILE.read(spark, f"{tmp_path}/import")
    assert to_multiset(edges_df) == to_multiset(
        build_edge_table(awkward.relations, awkward.evidence)
    )
    assert to_multiset(NODE_FILE.read(spark, f"{tmp_path}/import")) == to_multiset(
        node_table(awkward.entities)
    )


def test_quarantines_cited_relations_with_short_key_list(spark, tmp_path):
    relations_df = make_relations_df(
        spark, relation(1, inoutkey=[5]), relation(2, inoutkey=[5])
    )
    assert build_edges(
        relations_df, make_evidence_df(spark, {"id": 1}), str(tmp_path)
    ).isEmpty()
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/edges")
    assert to_multiset(quarantined_df.select("id", "reason")) == to_multiset(
        [(1, "short_key")]
    )
