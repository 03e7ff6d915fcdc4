"""Counting, shares, ordering and rule checks over DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per key; NULL is a group of its own.  Partial counts are combined map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined to ``groups``, a table aggregated by ``key``, such that a hot key can be split.

    Spark only splits a crowded partition whose two sides were shuffled for the
    join itself.  An aggregate by the same key would be reused as it lies, so the
    key's hash joins as well; the small aggregate then moves once more.
    """
    with_hash = [df.withColumn("_key_hash", F.xxhash64(key)) for df in (rows, groups)]
    return with_hash[0].join(with_hash[1], [key, "_key_hash"], how).drop("_key_hash")


def top_k(df: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    """Sort by ``order`` and keep the first ``k`` rows (all when ``k`` is None).

    ``orderBy`` followed by ``limit`` plans as a top-k per partition, never a
    full sort of the input.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def round_half_up(c: Column, scale: int) -> Column:
    """Round a double half up, as Spark's ``round`` does (via its decimal value)."""
    return F.round(c, scale)


def shares(counts: DataFrame, count_col: str = "count", name: str = "pct") -> DataFrame:
    """Add each group's percentage of all rows: ``100 / total * count``, rounded to 2 places.

    Division comes first, in doubles, so shares need not add up to 100.  The
    total is a scalar subquery (one number, computed once from the partial
    counts), so the groups themselves are never moved to one partition and
    nothing is joined.  Empty input gives no rows.
    """
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.select(
        *[F.col(c) for c in counts.columns],
        round_half_up(F.lit(100.0) / total * F.col(count_col), 2).alias(name),
    )


def with_reasons(df: DataFrame, rules: list[tuple[str, Column]], name: str = "reasons") -> DataFrame:
    """Rows breaking at least one rule, with the names of the rules broken, in rule order."""
    return flag_reasons(df, rules, name).where(F.size(F.col(name)) > 0)


def flag_reasons(df: DataFrame, rules: list[tuple[str, Column]], name: str = "reasons") -> DataFrame:
    """All rows, with the names of the rules each breaks, in rule order; an empty list if none.

    A rule whose condition is NULL counts as passed.
    """
    flagged = F.filter(
        F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]),
        lambda r: r.isNotNull(),
    )
    return df.withColumn(name, flagged)
