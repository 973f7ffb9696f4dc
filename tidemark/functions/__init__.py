"""Column-level functions.

Most take and return Spark SQL expression strings, for use in `selectExpr`, `where` and `F.expr`. This sends
the whole expression to the JVM in one call and keeps it inside whole-stage code generation.
"""
