import pytest

from edgewright.operators.tables import empty_table
from edgewright.runtime.jobs import JobError
from edgewright.schemas import EDGE_SCHEMA
from edgewright.sources.import_files import EDGE_FILE, NODE_FILE
from tests.support import to_multiset, table


def test_writes_header_for_empty_table(spark, tmp_path):
    EDGE_FILE.write(empty_table(spark, EDGE_SCHEMA), str(tmp_path))
    assert (tmp_path / "relations_header").read_text() == (
        "msrc_id|:START_ID|type:TYPE|effect|mechanism|ref_count:int|:END_ID|biomarkertype|"
        "celllinename|celltype|changetype|organ|organism|quantitativetype|tissue|nct_id|phase\n"
    )
    assert EDGE_FILE.read(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("inline", "start"), [(False, ""), (True, ":ID|name|:LABEL\n")]
)
def test_part_files_include_header_only_when_requested(spark, tmp_path, inline, start):
    nodes_df = table(spark, "label string, id bigint, name string", [("DRUG", 1, "NA")])
    NODE_FILE.write(nodes_df.coalesce(1), str(tmp_path), inline_header=inline)
    (part_file,) = (tmp_path / "nodes").glob("part-*")
    assert part_file.read_text() == start + "1|NA|DRUG\n"


def test_header_determines_column_order_roles_and_types(spark, tmp_path):
    (tmp_path / "relations_header").write_text(
        "to:END_ID|weight:double|:TYPE|:START_ID|note\n"
    )
    (tmp_path / "relations").write_text("-9007199254740993|0.5|BINDS|2|\n")
    edges_df = EDGE_FILE.read(spark, str(tmp_path))
    assert edges_df.columns == ["dst", "weight", "rel_type", "src", "note"]
    assert to_multiset(edges_df) == to_multiset(
        [(-9007199254740993, 0.5, "BINDS", 2, "")]
    )


@pytest.mark.parametrize(
    ("file", "header", "complaint"),
    [
        (NODE_FILE, "name|:LABEL", ":ID"),
        (EDGE_FILE, ":END_ID|:TYPE", ":START_ID"),
        (EDGE_FILE, ":START_ID|:TYPE", ":END_ID"),
        (EDGE_FILE, ":START_ID|:END_ID", ":TYPE"),
        (EDGE_FILE, ":START_ID|:END_ID|rel_type", ":TYPE"),
        (NODE_FILE, ":ID|other:ID", ":ID"),
        (NODE_FILE, ":ID|size:huge", "size:huge"),
    ],
)
def test_rejects_invalid_header(file, header, complaint):
    with pytest.raises(JobError, match=complaint):
        file.parse_header(header)
