"""Row-level expression builders that use only built-in Spark SQL functions.

Every function takes SQL expressions (usually column names) and returns a SQL expression, so calls
can be nested and passed directly to ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``.
"""
