from edgewright.plans import exports
from edgewright.sources.tables import Source
from tests.support import (
    to_multiset,
    make_entities_df,
    make_evidence_df,
    get_physical_plan,
    relation,
    make_relations_df,
)


def test_organ_filter_prunes_partitions_for_edge_case_names(spark, tmp_path):
    organs = ["../up", "a/b=c%20", "x\ny", "__hive_default_partition__", "é" * 400]
    evidence = make_evidence_df(
        spark, *[{"id": 1, "organ": organ, "tissue": organ} for organ in organs]
    )
    relations = make_relations_df(spark, relation(1, 10, 20))
    exports.export_organ_subgraphs(
        relations, make_evidence_df(spark, {"id": 1, "organ": "old"}), str(tmp_path)
    )
    exports.export_organ_subgraphs(relations, evidence, str(tmp_path))
    assert exports.read_organ_subgraphs(spark, str(tmp_path)).count() == len(organs)
    for organ in organs:
        subgraph = exports.read_organ_subgraphs(spark, str(tmp_path), organ.upper())
        assert "PartitionFilters: [isnotnull(organ_key" in get_physical_plan(subgraph)
        assert to_multiset(subgraph.select("organ", "tissue")) == to_multiset(
            [(organ, organ)]
        )


def test_isolated_and_duplicate_nodes_get_one_dense_id_each(spark, tmp_path):
    source = Source(
        make_relations_df(spark, relation(1, 9, -5), relation(2, 9, 404)),
        make_evidence_df(spark, {"id": 1}, {"id": 2}),
        make_entities_df(spark, *[(id, "name", "Drug") for id in (9, 9, 0, -5)]),
    )
    assert to_multiset(exports.export_dense_ids(source, str(tmp_path))) == to_multiset(
        [(1, 2, "BINDING", 0, 1)]
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/node_index")) == to_multiset(
        [(-5, 0), (0, 1), (9, 2)]
    )
