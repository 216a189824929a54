"""Relational building blocks of the export: latest rows per key, cursor filters, wide joins.

Without a cursor, latest rows are those of rank 1 per key: Spark drops lower ranks in every input
partition before the shuffle, so one scan and one shuffle of about a row per key are enough, and a
customer holding a large share of a table sends only its latest rows. With a cursor, a grouped maximum
is joined back on (key, date) instead: the cursor filter is pushed into the scan of the joined table
while the maxima are still taken over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telefeat.functions.columns import cursor_literal


def not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def max_per_key(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Maximum non-NULL ``col`` per non-NULL key."""
    return (
        df.where(not_null(*keys, col))
        .groupBy(*keys)
        .agg(F.max(col).alias(alias or col))
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Rows whose ``order_col`` equals their key's maximum over the whole table.

    Ties all survive, and so do exact repeats. Rows with a NULL key or date never qualify.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.desc(order_col))
    return (
        df.where(not_null(*keys, order_col))
        .withColumn("_rank", F.rank().over(newest_first)).where("_rank = 1").drop("_rank")
    )


def changed_since(df: DataFrame, since: str | None, ts_col: str = "updated_at") -> DataFrame:
    """Rows updated strictly after the cursor; a NULL update time never passes. None: no filter."""
    if since is None:
        return df
    return df.where(F.col(ts_col) > cursor_literal(since))


def latest_changed(df: DataFrame, keys: Sequence[str], order_col: str, since: str | None,
                   ts_col: str = "updated_at") -> DataFrame:
    """Latest rows per key, then the cursor test on the winners (never the other way round)."""
    if since is None:
        return latest_per_key(df, keys, order_col)
    maxima = max_per_key(df, keys, order_col)
    return changed_since(df, since, ts_col).join(maxima, on=[*keys, order_col], how="left_semi")


def project_features(df: DataFrame, mapping: Sequence[tuple[str, str]],
                     key: str | None = "customer_id") -> DataFrame:
    """Select and rename columns, in the given order, after an optional key column."""
    cols = [F.col(key)] if key else []
    cols += [F.col(src).alias(dst) for src, dst in mapping]
    return df.select(*cols)


def drop_control_columns(df: DataFrame, cols: Sequence[str] = ("updated_at",)) -> DataFrame:
    """Remove columns that steer a run (the cursor column) before the rows are published."""
    return df.drop(*cols)


def attach(base: DataFrame, others: Sequence[DataFrame], on: str = "customer_id") -> DataFrame:
    """Left-join each frame onto the base on one key; matches multiply, misses give NULLs.

    All joins share the key, so each input is shuffled once and the chain keeps one partitioning.
    """
    out = base
    for other in others:
        out = out.join(other, on=on, how="left")
    return out


def attach_spread(base: DataFrame, others: Sequence[DataFrame], shares: int, on: str = "customer_id") -> DataFrame:
    """The rows of :func:`attach`, with the matches of one key spread over tasks.

    The rows that a key has in a frame are dealt into up to ``shares`` shares by their content. Each combination of
    shares that really hold rows then acts as a key of its own in all joins, so a key whose matches multiply into most
    of the result never meets in one task. Use it where some keys have very many tied rows; it costs further joins.
    """
    names = [f"_share{i}" for i in range(len(others))]
    dealt = [o.withColumn(n, F.pmod(F.xxhash64(*o.columns), F.lit(shares)).cast("int")) for o, n in zip(others, names)]
    combinations = base.select(on).distinct()
    for rows, name in zip(dealt, names):
        combinations = combinations.join(rows.select(on, name).distinct(), on, "left").fillna(-1, [name])
    out = base.join(combinations, on, "left")
    for rows, name in zip(dealt, names):
        out = out.join(combinations.join(rows, [on, name]), [on, *names], "left")
    return out.drop(*names)


def order_by_update(df: DataFrame, ts_col: str = "updated_at") -> DataFrame:
    """Ascending by update time, NULLs last (a range-partitioned sort, no single task)."""
    return df.orderBy(F.asc_nulls_last(ts_col))


def distinct_keys(df: DataFrame, col: str, alias: str = "customer_id") -> DataFrame:
    """Distinct non-NULL values of one column (combined map-side before the shuffle)."""
    return df.where(F.col(col).isNotNull()).select(F.col(col).alias(alias)).distinct()


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
