"""Command-line interface. Every command exits with 0 on success and 1 if it aborts."""

import argparse
import inspect
import json
import logging
import warnings
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from idloom.errors import LoadError, LoadSkipped
from idloom.jobs import (
    archive,
    ingest,
    learning,
    linking,
    profiles,
    refresh,
    review,
    steps,
    streams,
    tangles,
    upkeep,
)
from idloom.jobs.inputs import read_name_tables
from idloom.operators.catalog import search_catalog
from idloom.operators.names import NameBook, namespace
from idloom.plans.intake import read_bulk_files, read_response_files
from idloom.plans.load import Load, Step
from idloom.plans.maintenance import append_lines, drop_namespace, export_registry
from idloom.plans.rollback import rollback_load
from idloom.schemas import FEED, REGISTRY, TABLES
from idloom.session import build_session
from idloom.settings import DEFAULT_SETTINGS, CatalogSearch, LoadSettings, ReportWording
from idloom.sources.database import Database, DatabaseRegistry, TableNames
from idloom.sources.registry import StoredRegistry, validate_row_keys
from idloom.sources.stored_table import StoredTable, read_published
from idloom.sources.text import read_id_list

log = logging.getLogger(__name__)

_JOB_MODULES = (
    ingest,
    linking,
    refresh,
    steps,
    upkeep,
    review,
    archive,
    tangles,
    profiles,
    learning,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        print(_describe_jobs(args.job))
        return 0
    try:
        args.handler(spark or build_session(), args)
    except (LoadError, PySparkException) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0


def _describe_jobs(job_name: str | None) -> str:
    docstrings = {name: inspect.getdoc(job) for name, job in all_jobs().items()}
    if job_name:
        return docstrings[job_name]
    return "\n".join(
        f"{name:<28} {docstring.splitlines()[0]}"
        for name, docstring in docstrings.items()
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = all_jobs()[args.job]
    available_kwargs = {
        "settings": _build_load_settings(args),
        "output_dir": args.output,
    }
    with warnings.catch_warnings(
        record=True, action="always", category=LoadSkipped
    ) as caught_warnings:
        result = job(
            spark,
            args.tables,
            **{name: available_kwargs[name] for name in job.__kwdefaults__ or {}},
        )
    table = StoredTable(spark, f"{args.output}/result", result.schema)
    table.overwrite(result)
    log.info("The result is in %s", *table.folders())
    for warning in caught_warnings:
        if warning.category is LoadSkipped:
            raise LoadError(warning.message)
        log.warning("%s", warning.message)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.jdbc_url:
        database = Database(
            spark,
            args.jdbc_url,
            args.jdbc_options,
            args.jdbc_connections,
            args.jdbc_layout,
        )
        registry = DatabaseRegistry(database)
        name_resolver = NameBook(database.read_table)
    elif args.names:
        registry = _open_existing_registry(spark, args)
        name_resolver = read_name_tables(spark, args.names)
    else:
        raise LoadError("--registry needs --names")
    stop_after = Step[args.stop_after.upper()] if args.stop_after else None
    settings = replace(_build_load_settings(args), min_link_share=args.min_link_share)
    load = Load(registry, name_resolver, args.output, settings, stop_after=stop_after)
    if args.run_id:
        load = replace(load, run_id=args.run_id)

    if args.xml_files:
        load.run_from_responses(
            read_response_files(spark, args.xml_files, args.date.date())
        )
    elif args.responses:
        load.run_from_responses(
            spark.read.schema(TABLES["search_responses"]).parquet(args.responses)
        )
    elif args.catalog:
        catalog = spark.read.schema(TABLES["gene_catalog"]).parquet(args.catalog)
        load.run(search_catalog(catalog, settings.search))
    elif args.id_list:
        load.run(read_id_list(spark, args.id_list))
    else:
        load.run(spark.read.schema(FEED).parquet(args.feed))


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    is_stored = StoredTable(spark, args.rows, REGISTRY).version
    rows = (
        read_published(spark, args.rows)
        if is_stored
        else spark.read.schema(REGISTRY).parquet(args.rows)
    )
    validate_row_keys(rows)
    StoredRegistry.create(rows, args.registry)


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    append_lines(
        read_bulk_files(spark, args.files),
        _open_existing_registry(spark, args),
        args.output,
    )


def _delete(spark: SparkSession, args: argparse.Namespace) -> None:
    drop_namespace(
        _open_existing_registry(spark, args),
        read_name_tables(spark, args.names),
        args.namespace,
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    exported = export_registry(_open_existing_registry(spark, args).read(), args.output)
    log.info("The bulk files are in %s", *exported.folders())


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    _open_existing_registry(spark, args).restore(args.version)


def _undo(spark: SparkSession, args: argparse.Namespace) -> None:
    rollback_load(
        _open_existing_registry(spark, args),
        *read_name_tables(spark, args.names).keys(namespace(args.target)),
    )


def _open_existing_registry(
    spark: SparkSession, args: argparse.Namespace
) -> StoredRegistry:
    registry = StoredRegistry(spark, args.registry)
    if not registry.version:
        raise LoadError(
            f"There is no stored registry at {args.registry}; import one first"
        )
    return registry


def _build_load_settings(args: argparse.Namespace) -> LoadSettings:
    return LoadSettings(
        source_name=args.source,
        target_name=args.target,
        type_name=args.type,
        user_name=args.user,
        load_date=args.date.date(),
        load_time=args.date.time(),
        max_lost_share=args.max_lost_share,
        bulk_date_format=args.bulk_date_format,
        search=CatalogSearch(args.db, args.organism, args.tag),
        wording=ReportWording(**args.wording),
    )


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _layout_file(path: str) -> dict[str, TableNames]:
    return {name: TableNames(**layout) for name, layout in _json_file(path).items()}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="idloom", description="Reconcile ID feeds with a registry."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    settings_parser = _build_settings_parser()
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="folder for everything that the command writes"
    )
    registry_parser = argparse.ArgumentParser(add_help=False)
    registry_parser.add_argument(
        "--registry", required=True, help="folder of the stored registry"
    )

    def add_command(
        name: str,
        handler: Callable | None,
        help_text: str,
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    jobs_parser = add_command("jobs", None, "list the ready-made jobs, or describe one")
    jobs_parser.add_argument("job", nargs="?", choices=all_jobs(), metavar="JOB")
    run_parser = add_command(
        "run",
        _run_job,
        "run a ready-made job on a folder of tables",
        settings_parser,
        output_parser,
    )
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )

    _add_load_arguments(
        add_command(
            "load",
            _load,
            "replace a namespace by the links of a feed",
            settings_parser,
            output_parser,
        )
    )

    import_parser = add_command(
        "import",
        _import,
        "store a registry so that it can be loaded into",
        registry_parser,
    )
    import_parser.add_argument(
        "--rows", required=True, help="Parquet table of registry rows, or a job's copy"
    )
    append_parser = add_command(
        "append",
        _append,
        "append bulk files to a stored registry",
        registry_parser,
        output_parser,
    )
    append_parser.add_argument(
        "--files", required=True, help="bulk file or folder of bulk files"
    )
    delete_parser = add_command(
        "delete",
        _delete,
        "delete one namespace from a stored registry",
        registry_parser,
    )
    delete_parser.add_argument(
        "--names", required=True, help="folder of the three name tables"
    )
    delete_parser.add_argument(
        "--namespace", required=True, help="exact name of the namespace"
    )
    add_command(
        "export",
        _export,
        "dump a stored registry as bulk files",
        registry_parser,
        output_parser,
    )
    restore_parser = add_command(
        "restore",
        _restore,
        "undo changes by going back to an earlier version",
        registry_parser,
    )
    restore_parser.add_argument(
        "--version",
        type=int,
        required=True,
        help="number of a file in the registry's commits folder",
    )
    undo_parser = add_command(
        "undo",
        _undo,
        "take back the last load into a namespace, and only that",
        registry_parser,
    )
    undo_parser.add_argument(
        "--names", required=True, help="folder of the three name tables"
    )
    undo_parser.add_argument(
        "--target",
        default=DEFAULT_SETTINGS.target_name,
        help="namespace that the load replaced",
    )
    return parser


def _build_settings_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--source",
        default=DEFAULT_SETTINGS.source_name,
        help="namespace that feed IDs are looked up in",
    )
    parser.add_argument(
        "--target",
        default=DEFAULT_SETTINGS.target_name,
        help="namespace that holds the links",
    )
    parser.add_argument(
        "--type",
        default=DEFAULT_SETTINGS.type_name,
        help="type of the entities to link",
    )
    parser.add_argument(
        "--user",
        default=DEFAULT_SETTINGS.user_name,
        help="user that new links are stamped with",
    )
    parser.add_argument(
        "--date",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="ISO date; default now",
    )
    parser.add_argument(
        "--db",
        default=DEFAULT_SETTINGS.search.db,
        help="database of the catalog search",
    )
    parser.add_argument(
        "--organism",
        default=DEFAULT_SETTINGS.search.organism,
        help="organism of the catalog search",
    )
    parser.add_argument(
        "--tag", default=DEFAULT_SETTINGS.search.tag, help="tag of the catalog search"
    )
    parser.add_argument(
        "--wording",
        type=_json_file,
        default={},
        help="JSON file of other texts for the report",
    )
    parser.add_argument(
        "--max-lost-share",
        type=float,
        help="stop if more than this share of the links would go",
    )
    parser.add_argument(
        "--bulk-date-format",
        help="Spark pattern for the dates of the bulk file; default ISO",
    )
    return parser


def _add_load_arguments(parser: argparse.ArgumentParser) -> None:
    feed_group = parser.add_mutually_exclusive_group(required=True)
    feed_group.add_argument(
        "--id-list", help="text file or folder with one ID per line"
    )
    feed_group.add_argument("--feed", help="Parquet table with the column ext_id")
    feed_group.add_argument(
        "--catalog", help="Parquet catalog to search by --db, --organism and --tag"
    )
    feed_group.add_argument(
        "--xml-files", help="downloaded XML search response or folder of them"
    )
    feed_group.add_argument("--responses", help="Parquet table of XML search responses")
    registry_group = parser.add_mutually_exclusive_group(required=True)
    registry_group.add_argument("--registry", help="folder of the stored registry")
    registry_group.add_argument(
        "--jdbc-url", help="database that holds the registry and the three name tables"
    )
    parser.add_argument(
        "--names", help="folder of the three name tables, with --registry"
    )
    parser.add_argument(
        "--jdbc-options",
        type=_json_file,
        help="JSON file of connection options, such as the password",
    )
    parser.add_argument(
        "--jdbc-layout",
        type=_layout_file,
        help="JSON file of the database's table and column names",
    )
    parser.add_argument(
        "--jdbc-connections",
        type=int,
        default=8,
        help="most connections to use at once; default 8",
    )
    parser.add_argument(
        "--min-link-share",
        type=float,
        default=0.0,
        help="stop if links shrink below this share",
    )
    parser.add_argument(
        "--run-id", help="name of this run; give it again to restart the run"
    )
    parser.add_argument(
        "--stop-after",
        choices=[step.name.lower() for step in Step],
        help="halt at this step",
    )
