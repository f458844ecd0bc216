"""Row-level Spark SQL expression strings for `where`, `selectExpr` and `F.expr`.

Arguments are also SQL strings, so they can be column names or arbitrary expressions.
"""
