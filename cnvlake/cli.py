"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import dataclasses
import importlib
import inspect
import pkgutil
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cnvlake import queries
from cnvlake.jobs import (
    audit,
    cohort,
    databases,
    freeze,
    intake,
    linking,
    maintenance,
    merging,
    models,
    release,
    reports,
    resources,
    searching,
)
from cnvlake.session import build_session
from cnvlake.sources.tables import write_table
from cnvlake.streaming import calls, monitors, validations
from cnvlake.streaming.portions import Inbox


def dataset_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the built-in queries in `cnvlake.queries` and return them keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query on a dataset directory."""
    available_queries = dataset_queries()
    if name not in available_queries:
        raise ValueError(
            f"Unknown query {name!r}; expected one of {', '.join(sorted(available_queries))}"
        )
    return available_queries[name](spark, data_dir)


JOBS = (
    cohort.annotate_cohort,
    audit.audit_runs,
    intake.ingest_calls,
    intake.reconcile_deliveries,
    intake.validate_calls,
    intake.export_variants,
    intake.ingest_effects,
    intake.convert_table,
    intake.publish_database,
    databases.build_cnv_db,
    databases.add_region_overlaps,
    databases.annotate_effects,
    databases.build_gene_db,
    databases.annotate_recurrent,
    databases.build_call_gene_table,
    linking.link_databases,
    linking.join_linked_databases,
    searching.compact_store,
    searching.search_store,
    freeze.freeze_calls,
    reports.constraint_report,
    reports.report_from_call_genes,
    reports.describe_table,
    merging.merge_cohort_databases,
    release.build_resource_release,
    resources.choose_canonical_transcripts,
    resources.ingest_gene_model,
    resources.ingest_population,
    resources.ingest_tracks,
    resources.build_region_catalog,
    resources.export_region_sets,
    resources.build_transcript_db,
    resources.export_loci,
    resources.select_locus_genes,
    resources.build_genesets,
    maintenance.upsert_cnv_db,
    maintenance.extend_gene_db,
    maintenance.refresh_region_overlap,
    maintenance.extend_recurrent_catalog,
    maintenance.remove_withdrawn_samples,
    models.learn_confirmation,
    models.score_calls,
    models.project_samples,
    models.sketch_carriers,
    models.estimate_carriers,
    calls.stream_cnv_db,
    calls.stream_dead_letters,
    calls.stream_variant_registry,
    monitors.stream_daily_quality,
    monitors.stream_recurrent_counts,
    validations.stream_call_validations,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options["job"]
    try:
        result = job(build_session(), **_build_arguments(job, options))
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif options.get("result"):
            write_table(result, options["result"])
        elif job in (query, audit.audit_runs, searching.search_store):
            result.show(truncate=False)
    except (ValueError, FileNotFoundError) as error:
        sys.exit(f"cnvlake: {error}")
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        sys.exit(f"cnvlake: {error.getMessageParameters()['errorMessage']}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cnvlake", description="Annotate and analyse copy-number calls on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_doc_summary(job),
            description=inspect.getdoc(job),
            epilog=_format_query_list() if job is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--result", help="where to store the rows that the job returns"
            )
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _format_query_list() -> str:
    entries = (
        f"  {name}\n      {_get_doc_summary(function)}"
        for name, function in dataset_queries().items()
    )
    return "\n".join(["queries:", *entries])


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(function).parameters.values()
        if parameter.name != "spark"
    ]


def _is_option_group(parameter: inspect.Parameter) -> bool:
    return (
        dataclasses.is_dataclass(parameter.annotation)
        and parameter.annotation is not Inbox
    )


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        flag = "--" + parameter.name.replace("_", "-")
        types = (parameter.annotation, *typing.get_args(parameter.annotation))
        is_required = parameter.default is parameter.empty
        if _is_option_group(parameter):
            _add_options(parser, parameter.annotation)
        elif bool in types:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag,
                type=(
                    Inbox.parse
                    if Inbox in types
                    else next((t for t in (int, float) if t in types), str)
                ),
                nargs="+" if Sequence[str] in types else None,
                required=is_required,
                default=None if is_required else parameter.default,
                help=(
                    None
                    if is_required or not parameter.default
                    else "default: %(default)s"
                ),
            )


def _build_arguments(
    function: Callable, options: dict[str, object]
) -> dict[str, object]:
    return {
        parameter.name: (
            parameter.annotation(**_build_arguments(parameter.annotation, options))
            if _is_option_group(parameter)
            else options[parameter.name]
        )
        for parameter in _get_cli_parameters(function)
    }
