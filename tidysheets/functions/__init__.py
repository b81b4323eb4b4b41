"""Scalar functions for cells, labels, periods and measures.

These take and return Spark SQL expression strings, for use in `selectExpr`, `where`, `expr` or `spark.sql`.
Most are applied to 12 or 13 columns at once. With SQL strings that takes a single JVM call, whereas building
`Column` objects would take thousands.
"""
