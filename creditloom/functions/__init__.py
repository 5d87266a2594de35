"""Row-level expressions.

Most are Spark SQL strings for ``selectExpr`` and ``expr``. They can be composed with f-strings, and a wide
projection takes a single JVM call instead of one call per operator.
"""
