"""Row-level rules, written as Spark SQL expressions.

The helpers take and return SQL strings. These compose easily, work in ``selectExpr``, ``where``
and ``spark.sql``, and need only one JVM call regardless of the expression's size.
"""
