"""Builders for scalar Spark SQL expression strings.

Each function takes SQL expressions and returns one, so the result works with `selectExpr`, `where` and
`spark.sql`, and a complex expression is sent to the JVM in a single call.
"""
