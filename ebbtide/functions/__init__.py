"""Spark SQL expression builders.

They take and return SQL strings, which are composable and reach the JVM in one call regardless of
table width. They produce only built-in expressions, with no UDFs.
"""
