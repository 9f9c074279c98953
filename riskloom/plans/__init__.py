"""The bank's batch jobs, with one package per domain.

In each package, the domain modules contain DataFrame transformations and the jobs that write their results,
``queries`` runs them on a directory of the bank's Parquet tables, and ``sql`` provides equivalent DuckDB SQL for tests.
"""
