"""Analyses, organised as one package per subject area.

Each package implements its logic as DataFrame transformations. Alongside them, `jobs` reads sources
and publishes results, `queries` runs each analysis on a directory of tables, and `duckdb_sql`
provides independent reference queries for the tests.
"""
