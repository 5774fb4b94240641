"""Batch jobs and reports, one package per domain.

In each package, ``queries`` runs the reports on the tables in a data directory, and ``sql`` defines
the equivalent DuckDB reference queries that the tests compare them against.
"""
