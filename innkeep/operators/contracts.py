"""Data contracts: queries whose rows are violations, and the gate that acts on them.

Checks that group a column pre-aggregate before they shuffle, so a hot value
(one listing with a third of all bookings) is combined map-side. Anti-joins
run on the distinct values, not on every row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``table_name, column_name, null_rows``, in a single scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows"))
        for c in columns]))
    return counts.select(F.lit(table_name).alias("table_name"), stacked.alias("s")) \
        .select("table_name", "s.column_name", "s.null_rows")


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur in more than one row, with their count."""
    return (df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull())
            .groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def unexpected_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Values outside ``accepted`` with their row count; NULL passes."""
    return (df.select(F.col(column).alias("value"))
            .filter(F.col("value").isNotNull() & ~F.col("value").isin(*accepted))
            .groupBy("value").agg(F.count(F.lit(1)).alias("occurrences")))


def orphans(child: DataFrame, column: str, parent: DataFrame, field: str,
            by: Sequence[Column] = ()) -> DataFrame:
    """Non-NULL values of ``child.column`` without an exact parent, with their row count.

    ``by`` adds grouping expressions (for example a month) to the count.
    """
    counted = (child.filter(F.col(column).isNotNull())
               .groupBy(F.col(column).alias("value"), *by)
               .agg(F.count(F.lit(1)).alias("occurrences")))
    keys = parent.select(F.col(field).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return counted.join(keys, "value", "left_anti")


def violations(df: DataFrame, predicate: Column, columns: Sequence[str]) -> DataFrame:
    """Rows for which ``predicate`` is true; NULL counts as passing."""
    return df.filter(F.coalesce(predicate, F.lit(False))).select(*columns)


def observed(df: DataFrame, rules: Mapping[str, Column]) -> tuple[DataFrame, Observation]:
    """``df`` with a count of the rows that break each rule, taken while it is written.

    The observation's ``get`` returns the counts by rule once the first action on
    the returned DataFrame has run, so these checks need no scan of their own.
    """
    seen = Observation()
    return df.observe(seen, *[F.count_if(broken).alias(name) for name, broken in rules.items()]), seen


def packed(df: DataFrame, column: str) -> list[Column]:
    """``column`` as two grouping columns that tell values apart just as well but take less room.

    Hashed keys do not compress, and as hexadecimal text they are twice as long as
    their bytes. Text that is not lower-case hexadecimal stays as it is.
    """
    value = F.col(column)
    if df.schema[column].dataType != StringType():
        return [F.lit(None).cast("binary").alias("_bytes"), value.alias("_value")]
    is_hex = F.coalesce(F.lower(F.hex(F.unhex(value))) == value, F.lit(False))
    return [F.when(is_hex, F.unhex(value)).alias("_bytes"), F.when(~is_hex, value).alias("_value")]


def table_audit(df: DataFrame, rules: Mapping[str, Column],
                unique: tuple[str, str] | None = None) -> DataFrame:
    """``check_name, violations`` of all ``rules`` of one table, in a single scan.

    ``unique`` names a further check and its column: it counts the rows whose
    non-NULL value occurs more than once.
    """
    counts = [F.count_if(broken).alias(f"_{i}") for i, broken in enumerate(rules.values())]
    names = list(rules)
    if unique:
        names.append(unique[0])
        per_value = df.groupBy(*packed(df, unique[1])).agg(F.count(F.lit(1)).alias("_n"), *counts)
        repeated = (F.col("_bytes").isNotNull() | F.col("_value").isNotNull()) & (F.col("_n") > 1)
        df = per_value
        counts = [F.sum(f"_{i}").alias(f"_{i}") for i in range(len(rules))]
        counts.append(F.sum(F.when(repeated, F.col("_n"))).alias(f"_{len(rules)}"))
    rows = F.array(*[F.struct(F.lit(name).alias("check_name"),
                              F.coalesce(F.col(f"_{i}"), F.lit(0)).cast("bigint").alias("violations"))
                     for i, name in enumerate(names)])
    return df.agg(*counts).select(F.inline(rows))


def unknown_keys(child: DataFrame, parents: Mapping[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """``check_name, violations``: rows of ``child`` with a non-NULL key that its parent table lacks.

    ``parents`` gives, per check, the child's column, the parent table and its
    column. The child is read once for all checks, and its keys are counted
    before they are compared.
    """
    keys = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(column).cast("string").alias("key"))
                     for name, (column, _, _) in parents.items()])
    counted = (child.select(F.inline(keys)).filter(F.col("key").isNotNull())
               .groupBy("check_name", "key").agg(F.count(F.lit(1)).alias("rows")))
    known = None
    for name, (_, parent, field) in parents.items():
        own = parent.select(F.lit(name).alias("check_name"), F.col(field).cast("string").alias("key"))
        known = own if known is None else known.unionByName(own)
    missing = (counted.join(known, ["check_name", "key"], "left_anti")
               .groupBy("check_name").agg(F.sum("rows").alias("_n")))
    names = F.explode(F.array(*[F.lit(name) for name in parents])).alias("check_name")
    return (child.sparkSession.range(1).select(names).join(missing, "check_name", "left")
            .select("check_name", F.coalesce("_n", F.lit(0)).cast("bigint").alias("violations")))


class ContractFailed(RuntimeError):
    """At least one contract found violations; nothing was published."""


def assert_passed(counts: Mapping[str, int]) -> None:
    """Raise ``ContractFailed`` if any check has violations."""
    failed = {name: n for name, n in counts.items() if n}
    if failed:
        raise ContractFailed(f"contract violations: {failed}")
