import pytest

from edgewright.cli import main
from edgewright.operators.steps import loadable_edges
from edgewright.runtime.files import list_names
from edgewright.runtime.scratch import scratch_root
from tests.support import to_multiset


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("edgewright.cli.build_session", lambda: spark)


def test_extract_prepare_load_produces_loadable_edges(spark, awkward, tmp_path):
    assert main(["extract", "--tables", awkward.path, "--out", f"{tmp_path}/raw"]) == 0
    prepare_args = ["prepare", "--raw", f"{tmp_path}/raw", "--out", f"{tmp_path}/files"]
    assert main([*prepare_args, "--inline-header"]) == 0
    load_args = ["load", "--files", f"{tmp_path}/files", "--out", f"{tmp_path}/graph"]
    assert main([*load_args, "--inline-header"]) == 0
    loaded_df = spark.read.parquet(f"{tmp_path}/graph/edges")
    assert to_multiset(loaded_df) == to_multiset(loadable_edges(spark, awkward.path))


def test_query_writes_result_under_query_name(spark, awkward, tmp_path):
    query_args = ["query", "source_table_profile", "--tables", awkward.path]
    assert main([*query_args, "--out", str(tmp_path)]) == 0
    assert spark.read.parquet(f"{tmp_path}/source_table_profile").count() == 24


def test_query_keeps_job_output_and_cleans_up_scratch_tables(spark, awkward, tmp_path):
    scratch_before = list_names(spark, scratch_root(spark))
    assert (
        main(
            [
                "query",
                "dense_id_export",
                "--tables",
                awkward.path,
                "--out",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert len(list((tmp_path / "dense_id_export_files").iterdir())) == 2
    assert list_names(spark, scratch_root(spark)) == scratch_before


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "node_pagerank: The importance of every node" in capsys.readouterr().out


def test_missing_source_table_logs_error_and_exits_nonzero(tmp_path, caplog):
    assert (
        main(["extract", "--tables", f"{tmp_path}/absent", "--out", str(tmp_path)]) == 1
    )
    assert "Could not read the table kg_control" in caplog.text
