"""Spark SQL expression builders.

Each function takes a SQL string, usually a column name, and returns a SQL string for ``selectExpr``,
``where`` or ``spark.sql``. All expressions run in the JVM; there are no Python UDFs.
"""
