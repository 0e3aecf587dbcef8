"""Batch jobs, grouped by domain.

In each package, the modules define DataFrame transformations, ``queries`` applies them to the tables
in a data directory, and ``sql`` provides independent reference implementations for tests.
"""
