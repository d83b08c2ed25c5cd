"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from wellbook.session import max_broadcast_rows, max_group_rows
from wellbook.storage.scratch import materialize

# Hot keys are tracked by hash slot, which bounds the size of their list however many there are.
_SALT_SLOTS = 1 << 22


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    count: int | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a narrow lookup table with few rows per key.

    Unless ``count`` is given, the table is counted, so it should be stored or materialized. A small
    table is broadcast, and a large one uses :func:`salted_join`. ``where`` is an optional extra
    join condition.
    """
    if (table.count() if count is None else count) <= max_broadcast_rows(
        rows.sparkSession
    ):
        return _join(rows, broadcast(table), on, how, where)
    return salted_join(rows, table, on, how, where)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Shuffle join both sides, salting each hot key of ``rows`` in proportion to its row count.

    Every key above the group size limit is salted, including keys with nulls. Only the table rows
    in the hash slots of those keys are replicated. ``how`` must be an inner or any left join.
    """
    spark, on = rows.sparkSession, list(on)
    key_hash = xxhash64(*[col(name).cast(rows.schema[name].dataType) for name in on])
    slot = pmod(key_hash, lit(_SALT_SLOTS)).alias("_slot")
    salts_per_key = (
        ceil(F.count("*") / max_group_rows(spark)).cast("int").alias("_salts")
    )
    hot_keys = rows.groupBy(*on).agg(salts_per_key).filter(col("_salts") > 1)
    hot_slots = broadcast(
        materialize(hot_keys.groupBy(slot).agg(F.max("_salts").alias("_salts")))
    )
    num_salts = coalesce("_salts", lit(1))
    # Salting by input partition spreads even identical rows, and is deterministic on task retry.
    salted = rows.select("*", slot).join(hot_slots, "_slot", "left")
    salted = salted.withColumn("_salt", spark_partition_id() % num_salts).drop(
        "_slot", "_salts"
    )
    all_salts = explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    replicated = (
        table.select("*", slot)
        .join(hot_slots, "_slot", "left")
        .select(*table.columns, all_salts)
    )
    # Size estimates ignore exploded rows, so force a sort-merge join to prevent a broadcast.
    return _join(salted, replicated.hint("merge"), [*on, "_salt"], how, where).drop(
        "_salt"
    )


def _join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, where: Column | None
) -> DataFrame:
    if where is None:
        return rows.join(table, list(on), how)
    key_aliases = {name: f"_table_{name}" for name in on}
    key_conditions = [col(name) == col(key_aliases[name]) for name in on]
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), [*key_conditions, where], how
    )
    return joined.drop(*key_aliases.values())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prepend_literal_columns(rows: DataFrame, **literals: str) -> DataFrame:
    """Prepend literal columns to a DataFrame, to identify its rows after a union."""
    return rows.select(
        *[lit(value).alias(name) for name, value in literals.items()], "*"
    )
