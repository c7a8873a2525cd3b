"""Relational operators the models share.

Top-1-per-key is written as an aggregation of ``min(struct(order, row))``
rather than a ``row_number`` window. The aggregation combines partial results
inside each map task before the shuffle, so a key that holds a large share of
the rows (a NULL name, a test device, a payroll sender) is reduced to one row
per task instead of being sorted whole inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)


@dataclass(frozen=True)
class Order:
    """One sort key: a column name or expression, direction and NULL placement."""

    expr: Column | str
    descending: bool = False
    nulls_first: bool | None = None  # default: first when ascending, last when descending

    def column(self) -> Column:
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr


def asc(expr: Column | str, nulls_first: bool = True) -> Order:
    return Order(expr, False, nulls_first)


def desc(expr: Column | str, nulls_first: bool = False) -> Order:
    return Order(expr, True, nulls_first)


def _ascending_form(df: DataFrame, order: Order, i: int) -> list[Column]:
    """Columns whose ascending struct order equals the requested order."""
    col = order.column()
    nulls_first = (not order.descending) if order.nulls_first is None else order.nulls_first
    dtype = df.select(col).schema.fields[0].dataType
    key = col
    if order.descending:
        if isinstance(dtype, (TimestampType, TimestampNTZType)):
            key = -F.unix_micros(col.cast("timestamp"))
        elif isinstance(dtype, DateType):
            key = -F.unix_date(col)
        elif isinstance(dtype, BooleanType):
            key = ~col
        elif isinstance(dtype, NumericType):
            key = -col
        elif isinstance(dtype, StringType):
            raise ValueError("descending order on text is not supported by top1_per_key; order by another key")
        else:
            raise ValueError(f"cannot order descending by {dtype}")
    # A leading flag places NULLs: in ascending struct order false < true.
    flag = col.isNotNull() if nulls_first else col.isNull()
    return [flag.alias(f"_n{i}"), key.alias(f"_k{i}")]


def top1_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Order],
    columns: Sequence[str] | None = None,
    unique: str | None = None,
) -> DataFrame:
    """The first row per key under ``order``; NULL keys form one group.

    Returns ``keys`` followed by ``columns`` (default: all other columns).
    Equivalent to ``row_number() over (partition by keys order by ...) = 1``
    with the order made total by the caller.

    For wide rows, pass ``unique``, a column no two rows share: the winner is
    then chosen on the narrow (key, order, id) projection, ties broken by the
    id, and the wide rows are kept by a semi join on the id, so wide rows
    are never sorted by the aggregation.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [df.select(k).columns[0] for k in key_cols]
    if columns is None:
        columns = [c for c in df.columns if c not in key_names]
    if unique is not None:
        narrow_order = list(order) + [asc(unique)]
        order_cols = [o.expr for o in narrow_order if isinstance(o.expr, str)]
        narrow = df.select(*key_cols, *[c for c in dict.fromkeys(order_cols) if c not in key_names])
        winners = top1_per_key(narrow, key_names, narrow_order, columns=[unique])
        ids = winners.select(F.col(unique).alias("_winner"))
        kept = df.join(ids, df[unique] == ids["_winner"], "left_semi")
        return kept.select(*key_cols, *[F.col(c) for c in columns if c not in key_names])
    order_parts: list[Column] = []
    for i, o in enumerate(order):
        order_parts.extend(_ascending_form(df, o, i))
    packed = F.struct(F.struct(*order_parts).alias("o"), F.struct(*[F.col(c) for c in columns]).alias("r"))
    best = df.groupBy(*key_cols).agg(F.min(packed).alias("_best"))
    return best.select(*[F.col(k) for k in key_names], *[F.col("_best.r." + c).alias(c) for c in columns])


def spread_null_key(key: Column, *spread: Column) -> Column:
    """``key`` as text, or for a NULL key a marker that matches nothing and differs from row to row.

    Rows whose join key is NULL can never match, but a hash join would still
    send all of them to one partition. Replacing the NULL by a marker plus a
    hash of other columns spreads them over all partitions; joins built on it
    keep an explicit ``IS NOT NULL`` test so a marker never matches. The
    hash is only evaluated for rows whose key is NULL.
    """
    if not spread:
        raise ValueError("spread_null_key needs at least one column to hash")
    return F.coalesce(key.cast("string"), F.concat(F.lit("\u0000"), F.xxhash64(*spread).cast("string")))


def left_join_nullable(left: DataFrame, right: DataFrame, left_key: Column, right_key: str) -> DataFrame:
    """``left`` left-joined to ``right`` on ``left_key = right[right_key]``; a NULL key never matches.

    NULL keys are spread over partitions (see :func:`spread_null_key`), so a
    large share of NULL keys does not land in one task. Only the first few
    columns of ``left`` are hashed for that, so the others stay unread unless
    they are used. The right key column is dropped from the result.
    """
    spread = spread_null_key(left_key, *[F.col(c) for c in left.columns[:3]])
    joined = left.withColumn("_jk", spread).join(
        right, (F.col("_jk") == right[right_key].cast("string")) & left_key.isNotNull(), "left"
    )
    return joined.drop("_jk", right_key)


def limit_rows(df: DataFrame, n: int, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ascending order of ``order`` (default: every column), NULLs first.

    Sort plus limit plans as a top-k: each task keeps ``n`` rows, so only
    ``n`` rows per task cross the network.
    """
    cols = list(order) if order else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)
