"""PySpark jobs that load users, route daily payment files and reconcile two copies of a table."""

__version__ = "0.1.0"
