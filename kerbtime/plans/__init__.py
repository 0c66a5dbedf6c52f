"""Analyses implemented as DataFrame transformations, organised by subject area.

Each subject area has a `queries` module that applies its transformations to a directory of input
tables. An adjacent `.sql` file defines the DuckDB equivalent, and tests check that results match.
"""
