"""Data quality checks for row rules, uniqueness and referential integrity, with a common report."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from wellbook.errors import require
from wellbook.functions.numbers import zero_if_null
from wellbook.functions.reshape import explode_variants
from wellbook.functions.rules import all_of, is_not_true, first_matching_label


@dataclass(frozen=True)
class Rule:
    """A named data quality check; ``failures`` is an aggregate that counts its violations."""

    name: str
    failures: Column
    severity: str = "error"


def all_rows_rule(name: str, condition: Column, severity: str = "error") -> Rule:
    """Require every row to satisfy ``condition``; a null result is a failure."""
    return Rule(name, count_if(is_not_true(condition)), severity)


def no_rows_rule(name: str, condition: Column, severity: str = "error") -> Rule:
    """Require that no row satisfies ``condition``; a null result passes."""
    return Rule(name, count_if(condition), severity)


def not_null_rule(name: str, *columns: str) -> Rule:
    """Require all of the columns to be non-null."""
    return all_rows_rule(name, all_of(col(column).isNotNull() for column in columns))


def unique_rule(name: str, *columns: str) -> Rule:
    """Require the columns to form a unique key; nulls compare as equal."""
    return Rule(name, count("*") - count_distinct(struct(*columns)))


def check_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run all rules in one pass and report rule, severity, checked_rows, failures and status."""
    counts = rows.agg(
        count("*").alias("checked_rows"),
        *[rule.failures.cast("bigint").alias(rule.name) for rule in rules],
    )
    results = explode_variants(
        {"rule": rule.name, "severity": rule.severity, "failures": col(rule.name)}
        for rule in rules
    )
    status = first_matching_label(
        {"pass": col("failures") == 0, "warn": col("severity") == "warn"},
        otherwise="fail",
    )
    return counts.select("checked_rows", results).select(
        "rule", "severity", "checked_rows", "failures", status.alias("status")
    )


def count_by(rows: DataFrame, column: str, values: Sequence[str]) -> dict[str, int]:
    """Return the row count for each of the given ``values`` of ``column``, for reporting."""
    counts = [count_if(col(column) == value).alias(value) for value in values]
    return rows.agg(*counts).first().asDict()


def find_duplicate_keys(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with row_count and excess_rows."""
    key_counts = rows.groupBy(*key_cols).agg(count("*").alias("row_count"))
    return key_counts.filter(col("row_count") > 1).withColumn(
        "excess_rows", col("row_count") - 1
    )


def require_unique(rows: DataFrame, key_cols: Sequence[str]) -> dict:
    """Raise unless ``key_cols`` form a unique key; return the row count for the audit record."""
    key_counts = rows.groupBy(*key_cols).count()
    row_count, distinct_count = key_counts.agg(
        zero_if_null(F.sum("count")), count("*")
    ).first()
    require(
        row_count == distinct_count,
        f"{row_count - distinct_count} rows repeat the key {list(key_cols)}",
    )
    return {"row_count": row_count}


def require_row_count(rows: DataFrame, expected: int) -> dict:
    """Raise unless there are ``expected`` rows; return both counts for the audit record."""
    row_count = rows.count()
    require(
        row_count == expected,
        f"{row_count} rows were written, {expected} were expected",
    )
    return {"row_count": row_count, "expected_rows": expected}


def with_orphan_flag(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Add ``is_orphan``, true if the foreign key is non-null and has no match in ``parents``."""
    parent_keys = parents.select(key, lit(True).alias("_known")).distinct()
    is_orphan = col(key).isNotNull() & col("_known").isNull()
    return (
        rows.join(parent_keys, key, "left")
        .withColumn("is_orphan", is_orphan)
        .drop("_known")
    )
