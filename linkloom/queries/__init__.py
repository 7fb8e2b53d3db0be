"""Predefined queries over a directory of wiki tables.

Each query is a function of ``(spark, tables_dir)`` that returns a DataFrame. Queries that also publish files,
tables or models take an ``output_dir``, which defaults to a new scratch directory. Each ``*_sql`` module
expresses the results of its companion module in DuckDB SQL.
"""
