"""Department reports: IT indicator breakdowns, demographics and transitions between departments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percentage, ratio
from tallyhouse.functions.text import contains_any, contains_word
from tallyhouse.operators.ordered import lag_struct, with_window_columns
from tallyhouse.operators.skew import with_group_aggregates
from tallyhouse.plans.users.companies import get_current_jobs, join_users
from tallyhouse.plans.users.indicators import (
    IT_KEYWORDS,
    in_it_department,
    is_woman,
    is_young,
)
from tallyhouse.plans.users.schemas import JOB_DETAIL_COLUMNS
from tallyhouse.sources.scratch import stage


def get_it_staff(users: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the company rows in IT departments, joined to their users, with the first matching keyword."""
    staff = join_users(companies.filter(in_it_department()), users, "nome", "idade")
    matched_keyword = F.coalesce(
        *[F.when(contains_any("departamento", [word]), word) for word in IT_KEYWORDS]
    )
    return staff.select(
        "empresa_id",
        "usuario_id",
        "nome",
        "idade",
        *JOB_DETAIL_COLUMNS,
        matched_keyword.alias("keyword"),
        is_young().eqNullSafe(True).alias("under_40"),
    )


def audit_it_keywords(users: DataFrame, companies: DataFrame) -> DataFrame:
    """Report each IT department's weight in the indicator and whether a keyword matches as a whole word."""
    staff = join_users(companies.filter(in_it_department()), users, "idade")
    department_stats = stage(
        staff.groupBy("departamento").agg(
            F.count("*").alias("company_rows"),
            F.count_distinct("usuario_id").alias("users"),
            F.count_if(is_young()).alias("under_40_rows"),
        )
    )
    return department_stats.select(
        "departamento",
        contains_word("departamento", IT_KEYWORDS).alias("whole_word"),
        "company_rows",
        "users",
        "under_40_rows",
        ratio(
            "company_rows", department_stats.agg(F.sum("company_rows")).scalar()
        ).alias("weight"),
    )


def compute_demographics(users: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute headcount, mean age and percentage of women by current department and age band, with all subtotals."""
    age_band = (
        F.when(is_young(), "under_40").when(~is_young(), "40_plus").otherwise("unknown")
    )
    users_with_band = users.withColumnRenamed("id", "usuario_id").withColumn(
        "age_band", age_band
    )
    grain = F.lit(["department_band", "department", "band", "all"])[
        F.grouping_id().cast("int")
    ]
    cube = (
        users_with_band.join(
            get_current_jobs(companies, "departamento"), "usuario_id", "left"
        )
        .cube("departamento", "age_band")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("users"),
            F.avg("idade").alias("media_idade"),
            percentage(F.count_if(is_woman()), F.count("*")).alias(
                "percentual_mulheres"
            ),
        )
    )
    return cube.select(
        "grain",
        "departamento",
        "age_band",
        "users",
        "media_idade",
        "percentual_mulheres",
    )


def count_department_transitions(companies: DataFrame) -> DataFrame:
    """Count transitions per department pair, with each pair's share of all departures from the origin department."""
    assignments = companies.dropna(subset="departamento").select(
        "usuario_id", "id", "departamento"
    )
    department_pairs = with_window_columns(
        assignments, ["usuario_id"], ["id"], before=lag_struct("departamento")
    ).select(
        "usuario_id",
        F.col("before.departamento").alias("from_department"),
        F.col("departamento").alias("to_department"),
    )
    transitions = (
        department_pairs.filter(F.col("from_department") != F.col("to_department"))
        .groupBy("from_department", "to_department")
        .agg(F.count("*").alias("moves"), F.count_distinct("usuario_id").alias("users"))
    )
    with_departures = with_group_aggregates(
        stage(transitions), ["from_department"], {"departures": F.sum("moves")}
    )
    return with_departures.select(
        *transitions.columns, ratio("moves", "departures").alias("share")
    )
