"""Human genome build constants shared by all jobs."""

BUILDS = ("GRCh37", "GRCh38")
CHROMOSOMES = tuple(f"chr{name}" for name in (*range(1, 23), "X", "Y"))
CNV_TYPES = ("DEL", "DUP")

# Region classes in the catalog: unreliable sequence, and the chrX regions homologous to chrY.
PROBLEMATIC = "problematic_regions"
X_REGIONS = ("PAR1", "PAR2", "XTR")

# Allele frequency INFO keys in the population catalogs, by build and population.
FREQUENCY_FIELDS = {
    "GRCh37": {name: f"{name.upper()}_AF" for name in ("afr", "amr", "eas", "eur")},
    "GRCh38": {
        name: f"AF_{name}" for name in ("nfe", "afr", "amr", "fin", "sas", "eas", "asj")
    },
}


def check_build(build: str) -> str:
    """Return `build`, raising ValueError if it is not a supported genome version."""
    if build not in BUILDS:
        raise ValueError(
            f"Unknown genome version {build!r}; expected one of {', '.join(BUILDS)}"
        )
    return build
