"""Entry points that run the user jobs and reports on a directory of input tables. Writes go to a scratch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.users import (
    census,
    companies,
    departments,
    duplicates,
    history,
    indicators,
    responses,
)
from tallyhouse.plans.users.load import (
    UserTables,
    append_companies,
    load_users,
    with_company_row_count,
)
from tallyhouse.plans.users.schemas import (
    COMPANIES,
    RESPONSES,
    USER_DETAIL_COLUMNS,
    USERS,
)
from tallyhouse.plans.users.title_model import score_it_segment
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Store


def _read_accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.extract_accepted_records(RESPONSES.scan(spark, data_dir))


def _read_stored_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [USERS.scan(spark, data_dir), COMPANIES.scan(spark, data_dir)]


def users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses on top of the stored tables and return each user with their company row count."""
    tables = UserTables(Store.scratch(spark)).ensure(
        *_read_stored_tables(spark, data_dir)
    )
    load_users(RESPONSES.scan(spark, data_dir), tables)
    return with_company_row_count(tables.users.read(), tables.companies.read())


def companies_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one row per accepted record, with sequential ids, and return the company table."""
    table = UserTables(Store.scratch(spark)).companies
    table.ensure(COMPANIES.scan(spark, data_dir))
    append_companies(stage(_read_accepted_records(spark, data_dir)), table)
    return table.read()


def indicators_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four indicators from the stored tables."""
    return indicators.refresh_indicators(
        *_read_stored_tables(spark, data_dir),
        UserTables(Store.scratch(spark)).indicators,
    )


def users_load_then_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw responses into empty tables and compute the four indicators."""
    return indicators.load_and_refresh(
        RESPONSES.scan(spark, data_dir), UserTables(Store.scratch(spark))
    )


def scan_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every element of every parseable response as JSON text, including invalid records."""
    return responses.extract_raw_records(RESPONSES.scan(spark, data_dir)).withColumn(
        "raw", F.to_json("raw")
    )


def user_records_flattened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of accepted responses, flattened into the user and company table columns."""
    return _read_accepted_records(spark, data_dir)


def join_parent_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each company row to its stored user."""
    return companies.join_users(
        COMPANIES.scan(spark, data_dir),
        USERS.scan(spark, data_dir),
        *USER_DETAIL_COLUMNS,
    )


def user_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each response's validation outcome, any rejection reason, and its record count."""
    return responses.audit_responses(RESPONSES.scan(spark, data_dir))


def user_required_fields_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every required-field violation that prevents a record from loading."""
    return responses.check_required_fields(RESPONSES.scan(spark, data_dir))


def user_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the records' keys and JSON types, including when each was first seen."""
    return census.profile_json_fields(RESPONSES.scan(spark, data_dir))


def users_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change feed of incoming records against the stored users."""
    return history.build_change_feed(
        _read_accepted_records(spark, data_dir), USERS.scan(spark, data_dir)
    )


def user_employment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's employment periods with their validity ranges."""
    return history.build_employment_history(_read_accepted_records(spark, data_dir))


def indicators_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the indicators as of the end of each day's loads."""
    return indicators.compute_indicators_per_day(
        _read_accepted_records(spark, data_dir)
    )


def indicators_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the indicators for each company."""
    return indicators.compute_indicators_per_company(
        *_read_stored_tables(spark, data_dir)
    )


def it_staff_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staff counted in the IT indicator."""
    return departments.get_it_staff(*_read_stored_tables(spark, data_dir))


def it_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the departments that match the IT keywords and their weights in the indicator."""
    return departments.audit_it_keywords(*_read_stored_tables(spark, data_dir))


def department_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize headcount, age and gender by department and age band."""
    return departments.compute_demographics(*_read_stored_tables(spark, data_dir))


def department_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user transitions between departments."""
    return departments.count_department_transitions(COMPANIES.scan(spark, data_dir))


def companies_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company table without the consecutive duplicates appended by reloads."""
    return companies.compact_companies(
        COMPANIES.scan(spark, data_dir), Store.scratch(spark)
    ).read()


def company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company dimension: one row per company, with a surrogate key."""
    return companies.build_company_dimension(
        COMPANIES.scan(spark, data_dir), Store.scratch(spark)
    ).read()


def user_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users that are transitively connected by shared emails or phone numbers."""
    return duplicates.cluster_users_by_contact(USERS.scan(spark, data_dir))


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster company names that are transitively connected by single-character edits."""
    return duplicates.cluster_company_names(COMPANIES.scan(spark, data_dir))


def it_segment_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each company row is in IT from its job title."""
    scored, _ = score_it_segment(COMPANIES.scan(spark, data_dir))
    return scored
