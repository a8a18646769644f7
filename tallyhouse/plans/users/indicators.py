"""The four business indicators: overall, per company and per day.

* ``percentual_ti_menos_40``: the percentage of company rows in IT departments whose user is under 40.
* ``media_idade``: the mean of non-null ages.
* ``total_departamentos_unicos``: the number of distinct departments.
* ``percentual_mulheres``: the percentage of users who are women.

Unknown ages and genders count in the percentage denominators. All four are derived from sums, so the same
definitions serve a full refresh, a backfill and a stream, where a user's old values are retracted with weight -1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percentage, ratio, total
from tallyhouse.functions.text import contains_any, equals_ignoring_case
from tallyhouse.operators.keyed import max_row_per_key
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.users.companies import join_users
from tallyhouse.plans.users.load import UserTables, load_users
from tallyhouse.plans.users.schemas import LOAD_ORDER
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Table

# A department counts as IT if its name contains any of these substrings, so "Security" and "Audit" also match.
IT_KEYWORDS = ("tech", "it", "engineering")
AGE_LIMIT = 40
FEMALE_GENDER = "female"

SUM_COLUMNS = [
    "users",
    "women",
    "known_ages",
    "age_total",
    "it_rows",
    "young_it_rows",
    "departments",
]


def in_it_department() -> Column:
    """Return whether ``departamento`` contains an IT keyword."""
    return contains_any("departamento", IT_KEYWORDS)


def is_young() -> Column:
    """Return whether ``idade`` is below ``AGE_LIMIT``, or null if the age is unknown."""
    return F.col("idade") < AGE_LIMIT


def is_woman() -> Column:
    """Return whether ``genero`` equals ``FEMALE_GENDER``, ignoring case."""
    return equals_ignoring_case("genero", FEMALE_GENDER)


def build_contribution_columns(weight: Column | int = 1) -> list[Column]:
    """Build a user's weighted contribution to ``SUM_COLUMNS`` from ``idade``, ``genero`` and the ``it_rows`` count."""
    contributions = {
        "users": F.lit(1),
        "women": is_woman().cast("int"),
        "known_ages": F.isnotnull("idade").cast("int"),
        "age_total": F.col("idade").cast("decimal(20,0)"),
        "it_rows": F.col("it_rows"),
        "young_it_rows": F.when(is_young(), F.col("it_rows")),
        "departments": F.lit(0),
    }
    return [(value * weight).alias(name) for name, value in contributions.items()]


def sum_contributions(contributions: list[DataFrame], *group_keys: str) -> DataFrame:
    """Union the DataFrames and sum ``SUM_COLUMNS`` by ``group_keys``. Each input may hold a subset of the columns."""
    return (
        union_all(contributions)
        .groupBy(*group_keys)
        .agg(*[total(name).alias(name) for name in SUM_COLUMNS])
    )


def _indicator_columns() -> dict[str, Column]:
    return {
        "percentual_ti_menos_40": percentage("young_it_rows", "it_rows"),
        "media_idade": ratio("age_total", "known_ages"),
        "total_departamentos_unicos": F.col("departments"),
        "percentual_mulheres": percentage("women", "users"),
    }


def _select_wide_indicators(sums: DataFrame, key: str) -> DataFrame:
    return sums.select(
        key,
        "users",
        *[value.alias(name) for name, value in _indicator_columns().items()],
    )


def stack_indicators(sums: DataFrame) -> DataFrame:
    """Convert one row of ``SUM_COLUMNS`` to four name/value rows, rounded to two decimals and null if undefined."""
    rounded = [
        F.round(value.cast("double"), 2).alias(name)
        for name, value in _indicator_columns().items()
    ]
    return sums.select(*rounded).unpivot([], None, "nm_indicador", "vlr_indicador")


def count_it_rows_per_user(companies: DataFrame) -> DataFrame:
    """Return ``(id, it_rows)``. Pre-aggregating leaves one row per user to join, however often a user was loaded."""
    it_rows = companies.filter(in_it_department())
    return it_rows.groupBy(F.col("usuario_id").alias("id")).agg(
        F.count("*").alias("it_rows")
    )


def compute_indicator_sums(users: DataFrame, companies: DataFrame) -> DataFrame:
    """Aggregate both tables into a single row of ``SUM_COLUMNS``."""
    per_user = users.join(count_it_rows_per_user(companies), "id", "left").select(
        *build_contribution_columns()
    )
    return sum_contributions(
        [per_user, companies.agg(F.count_distinct("departamento").alias("departments"))]
    )


def compute_indicators(users: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the overall indicators. The result always has four rows, even for empty tables."""
    return stack_indicators(compute_indicator_sums(users, companies))


def refresh_indicators(
    users: DataFrame, companies: DataFrame, indicators: Table
) -> DataFrame:
    """Overwrite the indicator table, creating it if needed, and return its rows sorted by name."""
    indicators.replace(compute_indicators(users, companies))
    return list_indicators(indicators)


def list_indicators(indicators: Table) -> DataFrame:
    """Return the stored indicators sorted by name."""
    return indicators.read().orderBy("nm_indicador")


def load_and_refresh(responses: DataFrame, tables: UserTables) -> DataFrame:
    """Run the user job end to end: load the responses, then rebuild the indicators from the written tables."""
    load_users(responses, tables)
    return refresh_indicators(
        tables.users.read(), tables.companies.read(), tables.indicators
    )


def compute_indicators_per_company(users: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute unrounded indicators per ``nome_empresa``. Users are deduplicated per company; company rows are not."""
    staff = join_users(companies, users, "idade", "genero").withColumn(
        "in_it", in_it_department()
    )
    by_user = ["nome_empresa", "usuario_id", "idade", "genero"]
    by_department = ["nome_empresa", "departamento"]
    group_stats = staff.groupingSets(
        [by_user, by_department], *by_user, "departamento"
    ).agg(F.count_if("in_it").alias("it_rows"))
    contributions = group_stats.select(
        "nome_empresa",
        "departamento",
        *build_contribution_columns(F.isnotnull("usuario_id").cast("int")),
    )
    contributions = contributions.withColumn(
        "departments", F.isnotnull("departamento").cast("int")
    )
    return _select_wide_indicators(
        sum_contributions([contributions], "nome_empresa"), "nome_empresa"
    )


def compute_indicators_per_day(records: DataFrame) -> DataFrame:
    """Compute unrounded indicators as of the end of each day with records, starting from empty tables.

    The computation is incremental: each user-day adds the user's new state and retracts the previous one, and the
    daily deltas are then accumulated in a running sum. Both windows hold at most one row per calendar day.
    """
    as_of_date = F.to_date("fetched_at").alias("as_of_date")
    records = stage(
        records.select("id", as_of_date, *LOAD_ORDER, "idade", "genero", "departamento")
    )
    user_days = max_row_per_key(
        records,
        ["id", "as_of_date"],
        LOAD_ORDER,
        it_rows=F.count_if(in_it_department()),
    )
    user_window = Window.partitionBy("id").orderBy("as_of_date")
    state = F.struct(
        "idade", "genero", F.sum("it_rows").over(user_window).alias("it_rows")
    )
    states = user_days.withColumn("state", state).withColumn(
        "before", F.lag("state").over(user_window)
    )
    state_by_sign = F.create_map(F.lit(1), "state", F.lit(-1), "before")
    changes = (
        states.select("as_of_date", F.explode(state_by_sign).alias("sign", "state"))
        .dropna()
        .select("*", "state.*")
    )

    department_first_seen = (
        records.dropna(subset="departamento")
        .groupBy("departamento")
        .agg(F.min("as_of_date").alias("as_of_date"))
    )
    daily_deltas = sum_contributions(
        [
            changes.select("as_of_date", *build_contribution_columns(F.col("sign"))),
            department_first_seen.select("as_of_date", F.lit(1).alias("departments")),
        ],
        "as_of_date",
    )
    cumulative_window = Window.orderBy("as_of_date")
    return _select_wide_indicators(
        daily_deltas.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in SUM_COLUMNS}
        ),
        "as_of_date",
    )
