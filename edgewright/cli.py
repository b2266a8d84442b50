"""Command-line interface: `extract`, `prepare`, `build`, `load`, `query` and `list`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from edgewright.catalog import QUERIES
from edgewright.plans import building, extraction, loading, preparation
from edgewright.runtime.jobs import JobError
from edgewright.runtime.scratch import save_table, scratch_scope
from edgewright.schemas import RAW_LAYOUTS
from edgewright.session import build_session
from edgewright.sources.database import DEFAULT_PORTIONS, Database, fetch_source
from edgewright.sources.stages import StageStore, stage_report
from edgewright.sources.tables import Source, TableFolder

MAX_DISPLAY_ROWS = 50

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, release its scratch tables, and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        with scratch_scope():
            arguments.run(arguments)
    except JobError as error:
        if error.__cause__:
            log.error("Spark reported:", exc_info=error.__cause__)
        log.error("%s", error)
        return 1
    return 0


def _extract(arguments: argparse.Namespace) -> None:
    """Write the four raw extracts of the source tables."""
    extraction.extract(_source(arguments), arguments.out)


def _prepare(arguments: argparse.Namespace) -> None:
    """Convert the four raw extracts into bulk import files."""
    paths = {name: getattr(arguments, name) for name in RAW_LAYOUTS}
    if not (arguments.raw or all(paths.values())):
        raise JobError("Give --raw, or the path of each of the four extracts")
    options = {
        "raw": {
            name: path or f"{arguments.raw}/{name}" for name, path in paths.items()
        },
        "out_dir": arguments.out,
        "inline_header": arguments.inline_header,
    }
    if arguments.stages:
        stage_store = StageStore(build_session(), arguments.stages)
        _show(stage_report(preparation.prepare_in_stages(stage_store, **options)))
    else:
        preparation.prepare(build_session(), **options)


def _build(arguments: argparse.Namespace) -> None:
    """Build import files from the source tables and report the counts."""
    build = (
        building.build_with_repair if arguments.repair else building.build_through_files
    )
    _show(build(_source(arguments), arguments.out))


def _load(arguments: argparse.Namespace) -> None:
    """Load import files into typed tables, quarantining dangling edges."""
    loading.load(
        build_session(), arguments.files, arguments.out, arguments.inline_header
    )


def _query(arguments: argparse.Namespace) -> None:
    """Run a built-in query and show or save its result."""
    query, options = QUERIES[arguments.name], {}
    if arguments.out and "out_dir" in inspect.signature(query).parameters:
        options["out_dir"] = f"{arguments.out}/{arguments.name}_files"
    result = query(build_session(), arguments.tables, **options)
    if arguments.out:
        save_table(result, f"{arguments.out}/{arguments.name}")
    else:
        _show(result)


def _list(arguments: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {_get_docstring_summary(query)}")


def _source(arguments: argparse.Namespace) -> Source:
    if arguments.tables:
        return TableFolder(build_session(), arguments.tables).source
    database = Database.from_environment()
    return fetch_source(
        build_session(), database, arguments.db_schema, arguments.portions
    )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="edgewright")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        command.set_defaults(run=handler)
        return command

    extract = add_command("extract", _extract)
    prepare = add_command("prepare", _prepare)
    build = add_command("build", _build)
    load = add_command("load", _load)
    query = add_command("query", _query)
    add_command("list", _list)

    for command in (extract, build):
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--tables", help="folder of the source tables, as Parquet"
        )
        source_group.add_argument(
            "--db-schema", help="schema of the source tables in PostgreSQL"
        )
        command.add_argument(
            "--portions",
            type=int,
            default=DEFAULT_PORTIONS,
            help="parallel database reads",
        )
    build.add_argument("--repair", action="store_true", help="recover swallowed nodes")
    prepare.add_argument(
        "--raw", help="folder that holds the raw extracts under their names"
    )
    for name in RAW_LAYOUTS:
        prepare.add_argument(f"--{name}", help=f"file or folder of the {name} extract")
    prepare.add_argument(
        "--stages", help="folder in which to save stages, or to resume from"
    )
    load.add_argument("--files", required=True, help="folder of the import files")
    for command in (prepare, load):
        command.add_argument(
            "--inline-header",
            action="store_true",
            help="every data file starts with the header",
        )
    for command in (extract, prepare, build, load):
        command.add_argument("--out", required=True, help="folder to write into")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--tables", required=True, help="folder of the input tables, as Parquet"
    )
    query.add_argument(
        "--out", help="folder for the whole result, and for the files it writes"
    )
    return parser
