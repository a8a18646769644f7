"""Row counts and key constraint reports for a directory of input tables. They are read-only and never block a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import reshape
from tallyhouse.operators.constraints import find_primary_key_violations, find_orphans
from tallyhouse.plans.payments.schemas import DELIVERIES, LINES, PRODUCTION
from tallyhouse.plans.reconciliation.schemas import (
    EXPORT_LINES,
    GCP,
    KEY,
    LOCAL,
    TABLES,
)
from tallyhouse.plans.users.schemas import COMPANIES, RESPONSES, USERS

INPUTS = [
    RESPONSES,
    USERS,
    COMPANIES,
    DELIVERIES,
    LINES,
    PRODUCTION,
    *TABLES.values(),
    EXPORT_LINES,
]

# Tables whose primary key is not enforced.
PRIMARY_KEYS = {TABLES[LOCAL]: KEY, TABLES[GCP]: KEY, PRODUCTION: "payment_id"}

# Tables that reference the users table, mapped to (foreign key, primary key).
USER_FOREIGN_KEYS = {
    COMPANIES: ("usuario_id", "id"),
    PRODUCTION: ("user_id", "payment_id"),
}


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each input table."""
    return reshape.count_rows(
        {table.name: table.scan(spark, data_dir) for table in INPUTS}
    )


def key_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys, which would fan out comparisons or inflate totals."""
    reports = {
        table.name: find_primary_key_violations(table.scan(spark, data_dir), key)
        for table, key in PRIMARY_KEYS.items()
    }
    return reshape.union_labelled(reports, "table_name")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user IDs that are referenced by companies or payments but missing from the users table."""
    users = USERS.scan(spark, data_dir)
    reports = {
        table.name: find_orphans(
            table.scan(spark, data_dir), users, foreign_key, "id", primary_key
        )
        for table, (foreign_key, primary_key) in USER_FOREIGN_KEYS.items()
    }
    return reshape.union_labelled(reports, "child_table").withColumnRenamed(
        "key_value", "user_id"
    )
