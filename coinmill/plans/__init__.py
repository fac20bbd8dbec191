"""Batch jobs, grouped by domain. Each job's ``.sql`` file contains the equivalent DuckDB query."""
