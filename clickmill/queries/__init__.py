"""The library's jobs and reports, ready to run on the team's tables.

Each query takes a SparkSession and the folder containing the input tables, and returns a DataFrame.
Queries that write files use a new path under the checkpoint folder. Each module has a companion
``_sql`` module with the equivalent DuckDB SQL; the tests compare their results.
"""
