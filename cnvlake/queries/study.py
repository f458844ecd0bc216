"""A dataset extended with the intermediate results that many queries share."""

from functools import cached_property

from pyspark.sql import DataFrame

from cnvlake.operators.coverage import Coverage
from cnvlake.operators.lookup import Lookup
from cnvlake.plans.calls import call_database, region_coverage, with_cnv_id
from cnvlake.plans.effects import annotatable_variants, annotate_effects
from cnvlake.plans.gene_model import transcript_database
from cnvlake.plans.genes import gene_database, cast_effects, with_loeuf
from cnvlake.plans.recurrent import flag_calls, recurrent_flags
from cnvlake.session import run_concurrently, new_scratch_path
from cnvlake.sources.dataset import Dataset

# A dataset's `variant_effects` table is an external annotator's report on this build's variants.
REPORTED_BUILD = "GRCh38"
# This build has no external report, so its variants use the built-in annotator.
UNREPORTED_BUILD = "GRCh37"


class Study(Dataset):
    """A dataset and its derived tables. Methods without a `build` parameter use `REPORTED_BUILD`."""

    @cached_property
    def scratch(self) -> str:
        """Scratch directory for this query's outputs."""
        return new_scratch_path(self.spark)

    @cached_property
    def coverage(self) -> Coverage:
        """Problematic-region coverage for both builds."""
        return region_coverage(self.table("genome_regions"))

    @cached_property
    def flags(self) -> Lookup:
        return recurrent_flags(
            self.gene_rows(), self.table("recurrent_genesets"), REPORTED_BUILD
        )

    def calls(self) -> DataFrame:
        return self.table("cnv_calls", REPORTED_BUILD)

    def samples(self) -> DataFrame:
        return self.table("cohort_samples", REPORTED_BUILD)

    def cnv_db(self) -> DataFrame:
        """Return the CNV database without recurrent flags."""
        return call_database(self.calls(), self.coverage)

    def finished_cnv_db(self) -> DataFrame:
        """The call database with recurrent flags."""
        return flag_calls(
            *run_concurrently(self.spark, self.cnv_db, lambda: self.flags)
        )

    def flagged_calls(self) -> DataFrame:
        """The calls with ids and recurrent flags, for queries that need no region overlap."""
        return flag_calls(with_cnv_id(self.calls()), self.flags)

    def gene_rows(self) -> DataFrame:
        """Return the gene database columns derived from the variant effects report alone."""
        return cast_effects(self.table("variant_effects"))

    def scored_gene_rows(self) -> DataFrame:
        return with_loeuf(self.gene_rows(), self.table("gene_constraints"))

    def gene_db(self) -> DataFrame:
        transcripts = self.transcript_db(REPORTED_BUILD)
        return gene_database(
            self.table("variant_effects"), self.table("gene_constraints"), transcripts
        )

    def transcript_db(self, build: str) -> DataFrame:
        return transcript_database(self.table("gene_features", build), self.coverage)

    def variants(self, build: str) -> DataFrame:
        return annotatable_variants(self.table("cnv_calls", build))

    def own_effects(self, build: str) -> DataFrame:
        """Compute a build's variant effects with the built-in annotator."""
        return annotate_effects(
            self.variants(build),
            self.table("gene_features"),
            self.table("population_svs"),
            build,
        )

    def own_flagged_calls(self, build: str) -> DataFrame:
        """A build's calls with ids, and with recurrent flags from the built-in annotator's report."""
        flags = recurrent_flags(
            cast_effects(self.own_effects(build)),
            self.table("recurrent_genesets"),
            build,
        )
        return flag_calls(with_cnv_id(self.table("cnv_calls", build)), flags)
