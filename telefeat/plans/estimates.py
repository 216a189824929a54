"""Fast estimates: distinct customers by HyperLogLog++ and value quantiles by a streaming sketch.

Both aggregate map-side into small fixed-size buffers, so they cost one pass and no large
shuffle whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.operators.relational import changed_since, latest_per_key, union_all
from telefeat.plans.features import AUDIT_CURSOR
from telefeat.sources.tables import SourceTables, load_sources
from telefeat.specs import PERIOD_TABLES, SOURCE_TABLES

# Relative standard deviation of the distinct-count sketch (about 0.4%, 2^16 registers).
DISTINCT_RSD = 0.005
# Quantile sketch accuracy: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_changed_customers(tables: SourceTables, since: str = AUDIT_CURSOR) -> DataFrame:
    return union_all([
        changed_since(tables[s.name], since).agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(F.col(s.customer_col), DISTINCT_RSD).cast("double").alias("customers_estimate"),
        ).select(F.lit(s.name).alias("table_name"), "rows", "customers_estimate")
        for s in SOURCE_TABLES
    ])


def approx_customers_per_period(tables: SourceTables) -> DataFrame:
    return union_all([
        tables[s.name].where(F.col("period_date").isNotNull())
        .groupBy(F.trunc("period_date", "month").alias("period_month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("customers_estimate"),
        )
        .select(F.lit(s.name).alias("table_name"), "period_month", "rows", "customers_estimate")
        for s in PERIOD_TABLES
    ])


def approx_latest_quantiles(tables: SourceTables) -> DataFrame:
    """Quantiles of monthly minutes and revenue over every customer's latest rows."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    parts = []
    for metric, table in (("monthly_minutes", "usage_minutes"), ("monthly_revenue", "billing")):
        latest = latest_per_key(tables[table], ["customer_id"], "period_date")
        parts.append(
            latest.where(F.col(metric).isNotNull())
            .agg(F.percentile_approx(F.col(metric).cast("double"), qs, QUANTILE_ACCURACY).alias("v"))
            .select(F.lit(metric).alias("metric"),
                    F.posexplode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("i", "z"))
            .select("metric", F.col("z.q").alias("q"), F.col("z.value").cast("double").alias("value"))
        )
    return union_all(parts)


def approx_changed_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_changed_customers(load_sources(spark, base_dir))


def approx_customers_per_period_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_customers_per_period(load_sources(spark, base_dir))


def approx_usage_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_latest_quantiles(load_sources(spark, base_dir))
