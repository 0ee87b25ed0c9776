"""Batch jobs and reports, organized by domain.

Each domain's modules contain DataFrame transformations. Its `queries` module connects them to a source
location, and its `sql` directory holds plain SQL reference queries that give the exact results for the tests.
"""
