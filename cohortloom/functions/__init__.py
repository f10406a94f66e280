"""Scalar expressions built as Spark SQL strings.

Each function takes and returns SQL fragments for use with `selectExpr` or `pyspark.sql.functions.expr`.
These expressions are repeated per feature and per centroid. Building them as `Column` objects would
cost one JVM call per operator, about half a second for a single distance formula. A SQL string needs
only one call, and Catalyst compiles it to the same code.
"""
