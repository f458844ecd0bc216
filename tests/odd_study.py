"""Generate a small synthetic study dense with edge cases.

All positions are within one base of a coarse grid that spans bin and tile boundaries, so intervals often
touch, nest, tie or overlap by exactly a threshold. The data includes duplicate rows and many unusual values.
"""

import math
import random
from datetime import UTC, datetime, timedelta

from cnvlake.genome import BUILDS, FREQUENCY_FIELDS
from tests.builders import (
    EDGE_CASE_CALLS,
    make_call,
    make_catalog_entry,
    make_effect,
    region,
    score,
    table,
    transcript,
)

GENES = range(24)
SAMPLES = [*(f"{i:03}" for i in range(150)), "7", "007 ", "é"]
START = datetime(2024, 4, 1, tzinfo=UTC)


def write_edge_case_study(spark, output_dir, seed=0):
    rng = random.Random(seed)

    def random_span(max_kb=12):
        start = 2**20 + 1000 * rng.randrange(-60, 60)
        end = start + 1000 * rng.randrange(1, max_kb) - 1
        return tuple(position + rng.choice([-1, 0, 0, 1]) for position in (start, end))

    def random_call():
        start, end, cnv_type = rng.choice(variants[: rng.choice([5, len(variants)])])
        return make_call(
            rng.choice(SAMPLES[: rng.choice([2, len(SAMPLES), len(SAMPLES)])]),
            start,
            rng.choice([end] * 30 + [start]),
            cnv_type,
            chrom=rng.choice(["chr1"] * 6 + ["chrX", "chr2"]),
            genome_version=rng.choice(BUILDS),
            cohort_tag=rng.choice(["01", "b c"]),
            batch_id=rng.randrange(3),
            two_algorithm_overlap=rng.choice(
                [None, math.nan, -0.0, 0.3, 0.5, 0.7, 1.0]
            ),
            confidence=rng.choice([None, math.inf, 1e-9, 30.0]),
            note=rng.choice([None, '"', " a,b\\", "NA"]),
            called_at=rng.choice([None, START + timedelta(days=rng.randrange(60))]),
        )

    def random_transcript(gene, build):
        edges = sorted(
            {
                position
                for _ in range(rng.randrange(1, 4))
                for position in random_span(3)
            }
        )
        exons = [
            (start, end)
            for start, end in zip(edges[::2], edges[1::2])
            if not {start - 1, start - 2} & set(edges)
        ]
        exons = [exon for exon in exons if exon[0] < exons[0][0] + 15_000]
        cds = [(start, end) for start, end in exons if rng.random() < 0.6]
        return transcript(
            gene, exons, rng.choice("+-"), cds, build, canonical=gene % 5 > 0
        )

    def random_effect(start, end, cnv_type, gene):
        fields = {
            "exon": rng.choice(["-", "1/3", "2-3/3"]),
            "overlap_pc": rng.choice(["-", "100", "50.00", "50.01"]),
            "canonical": rng.choice(["YES", "YES", "-"]),
            "gnomad_af_afr": rng.choice(["-", "-", "0.01", "1e-05,.", "0,0.3"]),
        }
        return make_effect(
            start,
            end,
            gene,
            "deletion" if cnv_type == "DEL" else "duplication",
            **fields,
        )

    def random_site(index, build):
        (start, end), field = random_span(), rng.choice(
            list(FREQUENCY_FIELDS[build].values())
        )
        info = f"END={end};SVTYPE={rng.choice(['DEL', 'DUP', 'INV'])};{field}={rng.choice(['.', '0.50', '2e-3'])}"
        return (
            rng.choice(["1", "chr1"]),
            start - 1,
            f"{build}_{index}",
            "N",
            "<CNV>",
            ".",
            ".",
            info,
            build,
        )

    def random_validation(validation_id, call):
        cnv_id = "{chrom}_{start_pos}_{end_pos}_{cnv_type}".format(**call)
        tested_at = START + timedelta(days=rng.randrange(90))
        return (
            validation_id,
            call["sample_id"],
            cnv_id,
            "qpcr",
            rng.choice([None, True, False]),
            tested_at,
        )

    def random_locus():
        return "1:{}-{}".format(*random_span(40))

    def random_genes():
        return ", ".join(
            f"ENSG{gene}" for gene in rng.choices(GENES[:8], k=rng.randrange(1, 4))
        )

    variants = sorted(
        {(*random_span(), rng.choice(["DEL", "DUP"])) for _ in range(400)}
    )
    rng.shuffle(variants)
    calls = [random_call() for _ in range(1500)]
    labels = ["problematic_regions"] * 3 + ["PAR1", "XTR"]
    tables = {
        "cnv_calls": calls + calls[:200] + EDGE_CASE_CALLS,
        "variant_effects": [
            random_effect(*variant, gene)
            for variant in variants[:350]
            for gene in rng.sample(GENES[: rng.choice([8, 24])], rng.randrange(1, 5))
        ],
        "cohort_samples": [
            (
                sample,
                *map(
                    rng.choice,
                    ("xy", BUILDS, ["F", "m", "M", None], "n", [True, False, None]),
                ),
                withdrawn_at,
            )
            for sample in [*SAMPLES[1:], "uncalled"]
            for withdrawn_at in [rng.choice([None, None, START])]
        ],
        "call_validations": [
            random_validation(i, rng.choice(calls[:150])) for i in range(300)
        ]
        * 2,
        "gene_features": [
            row
            for build in BUILDS
            for gene in GENES
            for row in random_transcript(gene, build)
        ],
        "gene_constraints": [
            score(gene, rng.choice(["NA", 0, 0.2, 0.6, "1e0", 1.7]))
            for gene in GENES[2:]
        ],
        "population_svs": [
            random_site(i, build) for build in BUILDS for i in range(150)
        ],
        "genome_regions": [
            region(
                *random_span(),
                rng.choice(labels),
                rng.choice(["chr1", "chrX"]),
                rng.choice(BUILDS),
            )
            for _ in range(70)
        ],
        "region_tracks": [
            (
                rng.choice(["segmental_dups", "exclusions", "PAR1"]),
                "chr1\t{}\t{}".format(*random_span(5)),
                build,
            )
            for build in BUILDS
            for _ in range(30)
        ],
        "recurrent_genesets": [
            make_catalog_entry(name, random_genes(), random_locus())
            for name in ("a", "B", "a_del", "c")
        ],
        "candidate_loci": [
            (name, random_locus(), random_locus(), None)
            for name in ("a", "n", "n", "m", None)
        ],
        "published_rates": [
            ("a", "DEL", None, 0, 10),
            ("B", "DUP", "s", 2, 10),
            ("c", "DUP", "s", 1, 0),
        ]
        * 2,
    }
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
