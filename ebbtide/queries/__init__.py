"""Predefined queries over an extract of the payments database taken on 2025-07-01.

Each query takes ``(spark, data_dir)`` and returns a DataFrame, where ``data_dir`` contains one
``<table>.parquet`` per table. Queries that write data use a new warehouse in the shared folder and
do not modify the extract. The queries also serve as usage examples for the library.

A query's ``*_SQL`` constant is an independent reference implementation in DuckDB SQL.
"""
