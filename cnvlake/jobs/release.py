"""Build a consistent release of all the resources required by a cohort run."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cnvlake.genome import BUILDS, check_build
from cnvlake.jobs import resources
from cnvlake.jobs.cohort import Resources
from cnvlake.plans.audits import transcript_overview
from cnvlake.plans.genes import constraint_scores
from cnvlake.plans.population import with_site_columns
from cnvlake.session import run_concurrently
from cnvlake.sources.catalogs import read_genesets, read_loci
from cnvlake.sources.genome_files import read_constraints, read_population_records
from cnvlake.sources.tables import (
    Source,
    require_existing_paths,
    read_table,
    write_table,
)


@dataclass(frozen=True)
class Release:
    """The directory layout of a resource release."""

    folder: str

    def resources(self, build: str) -> Resources:
        """Return the resource paths for a cohort run on the given build."""
        return Resources(
            regions=f"{self.folder}/regions.tsv",
            gene_model=f"{self.folder}/{check_build(build)}/gene_model.parquet",
            constraints=f"{self.folder}/constraints.parquet",
            genesets=f"{self.folder}/genesets.tsv",
            population=f"{self.folder}/{build}/population.parquet",
        )

    def transcripts(self, build: str) -> str:
        return f"{self.folder}/{build}/transcripts.parquet"

    def overview(self, spark: SparkSession) -> DataFrame:
        """Summarize the stored resources per transcript; see `audits.transcript_overview`."""
        shared_paths = self.resources(BUILDS[0])
        return transcript_overview(
            reduce(
                DataFrame.union,
                (read_table(spark, self.transcripts(build)) for build in BUILDS),
            ),
            reduce(
                DataFrame.union,
                (
                    read_table(spark, self.resources(build).population)
                    for build in BUILDS
                ),
            ),
            read_table(spark, shared_paths.constraints),
            read_genesets(spark, shared_paths.genesets),
        )


def build_resource_release(
    spark: SparkSession,
    tracks: Sequence[str],
    gene_models: Sequence[str],
    populations: Sequence[str],
    constraints: Source,
    loci: Source,
    output: str,
) -> DataFrame:
    """Build regions, transcripts, gene sets, population sites and constraint scores from raw downloads.

    Pass `tracks` as `build:track:file`, and `gene_models` and `populations` as `build:file` for both
    builds. Transcript and gene set overlaps are computed against the new regions. All inputs are validated
    before anything is written, and overwritten resources are backed up. `Release(output)` provides the
    output paths. Returns the release overview.
    """
    gene_model_files = _group_files_by_build(spark, gene_models)
    population_files = _group_files_by_build(spark, populations)
    track_lines = resources.read_tracks(spark, tracks)
    loci_df = read_loci(spark, loci)
    constraint_metrics = read_constraints(spark, constraints)
    release = Release(output)
    paths = {build: release.resources(build) for build in BUILDS}
    shared_paths = paths[BUILDS[0]]

    def write_population(build: str) -> None:
        write_table(
            with_site_columns(
                read_population_records(spark, population_files[build], build)
            ),
            paths[build].population,
        )

    def write_transcripts(build: str) -> None:
        resources.build_transcript_db(
            spark,
            paths[build].gene_model,
            shared_paths.regions,
            build,
            release.transcripts(build),
        )

    run_concurrently(
        spark,
        partial(
            resources.build_region_catalog, spark, track_lines, shared_paths.regions
        ),
        partial(
            write_table,
            constraint_scores(constraint_metrics, "lof_oe_ci_upper"),
            shared_paths.constraints,
        ),
        *(
            partial(
                resources.ingest_gene_model,
                spark,
                gene_model_files[build],
                build,
                paths[build].gene_model,
            )
            for build in BUILDS
        ),
        *(partial(write_population, build) for build in BUILDS),
    )
    gene_model_paths = paths["GRCh37"].gene_model, paths["GRCh38"].gene_model
    run_concurrently(
        spark,
        partial(
            resources.build_genesets,
            spark,
            loci_df,
            *gene_model_paths,
            shared_paths.regions,
            shared_paths.genesets,
        ),
        *(partial(write_transcripts, build) for build in BUILDS),
    )
    return release.overview(spark)


def _group_files_by_build(
    spark: SparkSession, file_specs: Sequence[str]
) -> dict[str, list[str]]:
    files = {build: [] for build in BUILDS}
    for build, _, path in (spec.partition(":") for spec in file_specs):
        files[check_build(build)] += require_existing_paths(spark, path)
    if not all(files.values()):
        raise ValueError(
            f"Expected build:file for each of {', '.join(BUILDS)}, got {file_specs}"
        )
    return files
