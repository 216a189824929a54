"""Whole histories: every period of a subscriber side by side, and subscribers whose history stopped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.operators.relational import distinct_keys, max_per_key, not_null, project_features, union_all
from telefeat.sources.tables import SourceTables, load_sources
from telefeat.specs import CURSOR_COLUMN, FEATURE_LAYOUT, PERIOD_TABLES, SNAPSHOT_FEATURES

PERIOD_FEATURES = tuple(
    name for name, table, _ in FEATURE_LAYOUT
    if table in {s.name for s in PERIOD_TABLES} and name != CURSOR_COLUMN
)


def month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def stale_customers(tables: SourceTables, periods: int = 3) -> DataFrame:
    """Subscribers whose newest row in a history table is ``periods`` months or more behind the table's newest."""
    subscribers = distinct_keys(tables["subscriber"], "id")
    parts = []
    for spec in PERIOD_TABLES:
        newest = tables[spec.name].agg(F.max(spec.date_col)).scalar()
        behind = (month_number(newest) - month_number(F.col("last_date"))).cast("int")
        parts.append(
            max_per_key(tables[spec.name], ["customer_id"], spec.date_col, "last_date")
            .join(subscribers, "customer_id", "left_semi")
            .select(
                F.lit(spec.name).alias("table_name"), "customer_id",
                F.trunc("last_date", "month").alias("last_period"), F.trunc(newest, "month").alias("newest_period"),
                behind.alias("periods_behind"),
            )
            .where(F.col("periods_behind") >= periods)
        )
    return union_all(parts)


def customer_period_history(tables: SourceTables) -> DataFrame:
    """Billing, usage and call features of each subscriber and date; absent tables give NULLs, ties multiply."""
    keys = ["customer_id", "period_date"]
    out = None
    for spec in PERIOD_TABLES:
        features = [f for f in SNAPSHOT_FEATURES[spec.name] if f[1] != CURSOR_COLUMN]
        rows = project_features(tables[spec.name].where(not_null(*keys)), [("period_date", "period_date"), *features])
        out = rows if out is None else out.join(rows, keys, "full")
    return out.join(distinct_keys(tables["subscriber"], "id"), "customer_id", "left_semi").select(*keys, *PERIOD_FEATURES)


def stale_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stale_customers(load_sources(spark, base_dir))


def customer_period_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_period_history(load_sources(spark, base_dir))
