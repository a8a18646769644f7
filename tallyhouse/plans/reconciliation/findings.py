"""Build findings: one per row whose key is missing from the other side, and one per differing pair of same-key rows.

The two comparison variants intentionally give different results. ``whole_row`` compares every column and formats
both rows as JSON. ``columns`` compares six columns, ignores null vs. non-null differences in five of them, and
formats selected values as a pipe-delimited string.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import named
from tallyhouse.functions.evidence import delimited_payload, row_json
from tallyhouse.functions.numbers import format_decimal, wide_product
from tallyhouse.functions.text import null_default
from tallyhouse.operators.compare import (
    KeyRange,
    ComparisonRule,
    align_types,
    find_differing_pairs,
    find_missing_rows,
    copies_upper_bound,
    is_key_on_both_sides,
    summarize_keys,
    find_mismatch_candidates,
)
from tallyhouse.operators.pair_counts import count_matching_pairs
from tallyhouse.operators.reshape import repeat_rows
from tallyhouse.plans.reconciliation.schemas import (
    DESCRIPTIONS,
    DIVERGENT,
    FINDING_KEY,
    FINDING_TYPE,
    INCOME,
    KEY,
    MISSING_IN_SOURCE,
    MISSING_IN_TARGET,
)

COLUMN_RULE = ComparisonRule(
    if_both_known=(
        "code_gender",
        INCOME,
        "days_birth",
        "flag_own_car",
        "flag_own_realty",
    ),
    null_as_empty=("occupation_type",),
)

EvidenceFormatter = Callable[[Column], Column]


@dataclass(frozen=True)
class Comparison:
    """Mismatch candidates with their comparison rule and evidence formatters. Evidence is always formatted last."""

    unsettled: DataFrame
    key: str
    rule: ComparisonRule
    of_missing: EvidenceFormatter
    of_divergent: EvidenceFormatter

    def distinct_findings(self) -> DataFrame:
        """Return the findings with their occurrence counts in ``copies``."""
        return self._worded(lambda differences: differences)

    def findings(self) -> DataFrame:
        """Return one row per finding, including duplicates."""
        max_copies = copies_upper_bound(self.unsettled)
        return self._worded(
            lambda differences: repeat_rows(differences, "copies", at_most=max_copies)
        ).drop("copies")

    def counts(self) -> DataFrame:
        """Count findings per type and key as ``total``, without materializing row pairs, even for hot keys."""
        match_counts = count_matching_pairs(
            self.unsettled.filter(is_key_on_both_sides()), self.key, self.rule
        )
        key_summary = summarize_keys(self.unsettled, self.key).join(
            match_counts, self.key, "left"
        )
        unequal_pairs = (
            wide_product("source_rows", "target_rows") - F.zeroifnull("pairs")
        ).cast("bigint")
        return count_findings(
            key_summary.withColumn("unequal_pairs", unequal_pairs), self.key
        )

    def leading_findings(self, limit: int) -> DataFrame:
        """Return a superset of the first ``limit`` findings by type and key, pairing rows only for the keys needed."""
        keys, finding_count = [], 0
        for _, key, total in (
            self.counts().orderBy(FINDING_TYPE, FINDING_KEY).take(limit)
        ):
            if finding_count < limit:
                keys.append(key)
                finding_count += total
        filtered = replace(
            self, unsettled=self.unsettled.filter(F.col(self.key).isin(keys))
        )
        capped_findings = filtered.distinct_findings().withColumn(
            "copies", F.least("copies", F.lit(limit))
        )
        return repeat_rows(capped_findings, "copies", at_most=limit).drop(
            "copies", "copy_no"
        )

    def _worded(self, expand: Callable[[DataFrame], DataFrame]) -> DataFrame:
        def to_findings(
            differences: DataFrame, format_evidence: EvidenceFormatter
        ) -> DataFrame:
            source, target = F.col("source"), F.col("target")
            finding_type = classify_finding(source.isNotNull(), target.isNotNull())
            return expand(differences).select(
                finding_type.alias(FINDING_TYPE),
                F.col(self.key).alias(FINDING_KEY),
                describe_finding(finding_type, F.col(self.key)).alias("descricao"),
                F.when(source.isNotNull(), format_evidence(source)).alias(
                    "dados_local"
                ),
                F.when(target.isNotNull(), format_evidence(target)).alias("dados_gcp"),
                "copies",
            )

        missing = to_findings(
            find_missing_rows(self.unsettled, self.key), self.of_missing
        )
        return missing.union(
            to_findings(
                find_differing_pairs(self.unsettled, self.key, self.rule),
                self.of_divergent,
            )
        )


def compare_whole_rows(
    source: DataFrame, target: DataFrame, key: str = KEY, bounds: KeyRange = KeyRange()
) -> Comparison:
    """Compare any two tables on all columns. If column names or order differ, every pair is a mismatch."""
    if source.columns == target.columns and _has_plain_columns(source):
        return Comparison(
            find_mismatch_candidates(source, target, key, bounds),
            key,
            ComparisonRule(source.columns),
            row_json,
            row_json,
        )
    json_dfs = [_as_json(df, key) for df in align_types(source, target)]
    get_json = itemgetter("json")
    return Comparison(
        find_mismatch_candidates(*json_dfs, key, bounds),
        key,
        ComparisonRule(["json"]),
        get_json,
        get_json,
    )


def compute_whole_row_findings(
    source: DataFrame, target: DataFrame, key: str = KEY
) -> DataFrame:
    """Return whole-row findings with their occurrence counts in ``copies``."""
    return compare_whole_rows(source, target, key).distinct_findings()


def _has_plain_columns(df: DataFrame) -> bool:
    """Return whether rows can be compared column by column. Map types and unsafe names require comparing as JSON."""
    unsafe_name = re.compile(
        r"[.`*]|\A(source|target)_(copies|variants|block)\Z", re.IGNORECASE
    )
    return not any(
        unsafe_name.search(name) or "map<" in data_type for name, data_type in df.dtypes
    )


def _as_json(df: DataFrame, key: str) -> DataFrame:
    """Return each row's key and JSON. Adding zero normalizes -0.0 to 0.0 so that both serialize identically."""
    normalized = {
        name: named(name) + F.lit(0).cast(dtype)
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    }
    return df.withColumns(normalized).select(key, row_json(F.struct("*")).alias("json"))


def compare_columns(
    source: DataFrame, target: DataFrame, key: str = KEY, bounds: KeyRange = KeyRange()
) -> Comparison:
    """Compare two tables using ``COLUMN_RULE``."""

    def format_missing(row: Column) -> Column:
        return delimited_payload(
            [row["code_gender"], format_decimal(row[INCOME]), row["name_income_type"]]
        )

    def format_divergent(row: Column) -> Column:
        occupation = null_default(row["occupation_type"], "NULL")
        return delimited_payload(
            [
                row["code_gender"],
                format_decimal(row[INCOME]),
                row["days_birth"],
                occupation,
            ]
        )

    required_columns = [key, *COLUMN_RULE.columns, "name_income_type"]
    candidates = find_mismatch_candidates(
        source.select(required_columns), target.select(required_columns), key, bounds
    )
    return Comparison(candidates, key, COLUMN_RULE, format_missing, format_divergent)


VARIANTS = {"whole_row": compare_whole_rows, "columns": compare_columns}


def classify_finding(in_source: Column, in_target: Column) -> Column:
    """Return the finding type based on which sides contain the key, assuming the key has findings."""
    return (
        F.when(~in_target, MISSING_IN_TARGET)
        .when(~in_source, MISSING_IN_SOURCE)
        .otherwise(DIVERGENT)
    )


def describe_finding(finding_type: Column, key: Column) -> Column:
    """Build the human-readable description of a finding."""
    suffixes = F.create_map(
        *[F.lit(text) for pair in DESCRIPTIONS.items() for text in pair]
    )
    return F.concat_ws(
        " ", F.lit("Registro ID"), key.cast("string"), suffixes[finding_type]
    )


def add_audit_columns(df: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Add a single run timestamp (the current time by default) and its UTC date."""
    run_ts = (as_of or dt.datetime.now()).astimezone(dt.UTC)
    return df.withColumns(
        {"data_validacao": F.lit(run_ts.date()), "data_processamento": F.lit(run_ts)}
    )


def count_findings(key_summary: DataFrame, key: str = KEY) -> DataFrame:
    """Count whole-row findings per type and key as ``total``, given the output of ``summarize_keys``."""
    in_source = F.col("source_rows") > 0
    in_target = F.col("target_rows") > 0
    total = F.when(in_source & in_target, F.col("unequal_pairs")).otherwise(
        F.greatest("source_rows", "target_rows")
    )
    counts = key_summary.select(
        classify_finding(in_source, in_target).alias(FINDING_TYPE),
        F.col(key).alias(FINDING_KEY),
        total.alias("total"),
    )
    return counts.filter(F.col("total") > 0)
