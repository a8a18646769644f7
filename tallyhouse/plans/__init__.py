"""Jobs and reports, with one package per domain.

Each package's modules contain transformations that take DataFrames and output to DataFrames or a ``Store``. ``queries``
runs them on a directory of input tables, and ``sql`` has the equivalent DuckDB SQL that the tests use as a reference.
"""
