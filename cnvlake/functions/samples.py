"""SQL expressions for sample registry columns."""

# Normalize sex, since registries use inconsistent casing and several placeholders for unknown values.
SEX = "CASE WHEN sex IN ('F', 'f') THEN 'F' WHEN sex IN ('M', 'm') THEN 'M' ELSE 'unknown' END"
