"""Maintenance of the company table, to which every load appends one row per record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_name
from tallyhouse.operators.keyed import max_row_per_key
from tallyhouse.operators.ordered import assign_surrogate_key, collapse_runs
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.plans.users.schemas import JOB_DETAIL_COLUMNS
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Store, Table


def get_current_jobs(companies: DataFrame, *columns: str) -> DataFrame:
    """Return ``usuario_id`` and the given columns from each user's most recently loaded company row."""
    return max_row_per_key(
        companies.select("usuario_id", "id", *columns), ["usuario_id"], ["id"]
    ).drop("id")


def join_users(companies: DataFrame, users: DataFrame, *columns: str) -> DataFrame:
    """Inner join company rows to their users, adding the given user columns."""
    user_details = users.select(F.col("id").alias("usuario_id"), *columns)
    return skew_aware_join(companies, user_details, ["usuario_id"]).withColumnRenamed(
        "id", "empresa_id"
    )


def with_clean_name(companies: DataFrame) -> DataFrame:
    """Drop rows with a null or blank company name and add ``clean_name``, normalized for case and spacing."""
    return companies.filter(F.trim("nome_empresa") != "").withColumn(
        "clean_name", normalize_name("nome_empresa")
    )


def deduplicate_consecutive_rows(companies: DataFrame) -> DataFrame:
    """Keep the first of each user's consecutive duplicate company rows, with the run length in ``copies``."""
    return collapse_runs(companies, ["usuario_id"], ["id"], JOB_DETAIL_COLUMNS).select(
        "id",
        "usuario_id",
        *JOB_DETAIL_COLUMNS,
        F.col("run_length").alias("copies"),
        F.isnull("next_run").alias("is_current"),
    )


def compact_companies(companies: DataFrame, store: Store) -> Table:
    """Write the company rows without the consecutive duplicates appended by reloads.

    The result goes to a separate table because the IT indicator counts the duplicates.
    """
    table = Table(store, "empresas_compact")
    table.replace(deduplicate_consecutive_rows(companies))
    return table


def get_distinct_companies(companies: DataFrame) -> DataFrame:
    """Return one row per company, using its most common spelling as the display name.

    Surrogate keys are assigned in order of first appearance, so later rows never change an existing ``company_key``.
    """
    by_spelling = ["clean_name", "nome_empresa"]
    by_user = ["clean_name", "usuario_id"]
    group_stats = (
        with_clean_name(companies)
        .groupingSets([by_spelling, by_user], *by_spelling, "usuario_id")
        .agg(F.count("*").alias("rows"), F.min("id").alias("first_id"))
    )
    is_spelling = F.isnotnull("nome_empresa")
    sort_key = F.struct(-F.col("rows"), "first_id", "nome_empresa")
    company_stats = group_stats.groupBy("clean_name").agg(
        F.min(F.when(is_spelling, sort_key))["nome_empresa"].alias("display_name"),
        F.sum(F.when(is_spelling, F.col("rows"))).alias("company_rows"),
        F.count("usuario_id").alias("users"),
        F.min("first_id").alias("first_id"),
    )
    dimension = assign_surrogate_key(stage(company_stats), "company_key", ["first_id"])
    return dimension.select(
        "company_key", "clean_name", "display_name", "company_rows", "users"
    )


def build_company_dimension(companies: DataFrame, store: Store) -> Table:
    """Write the company dimension table, with one row per distinct company."""
    table = Table(store, "company_dimension")
    table.replace(get_distinct_companies(companies))
    return table
