"""Audits of the export: what it multiplies, misses, repeats or zero-fills, and what is pending.

Each audit is an aggregation over the source tables. Counts are combined map-side before any
shuffle, and the export's fan-out is computed from per-customer match counts instead of
materialising the multiplied rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.functions.columns import cursor_literal
from telefeat.operators.relational import (
    changed_since,
    distinct_keys,
    latest_changed,
    latest_per_key,
    max_per_key,
    union_all,
)
from telefeat.plans.features import AUDIT_CURSOR
from telefeat.plans.ledger import read_cursor
from telefeat.sources.tables import SourceTables, load_sources, read_table
from telefeat.specs import HISTORY_TABLES, INCREMENTAL_JOB, PERIOD_TABLES, SOURCE_TABLES, SPECS


def _tagged(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), "*")


def subscriber_ids(tables: SourceTables) -> DataFrame:
    return distinct_keys(tables["subscriber"], "id")


def kept_rows(tables: SourceTables, name: str, since: str | None) -> DataFrame:
    spec = SPECS[name]
    return latest_changed(tables[name], ["customer_id"], spec.date_col, since)


def tied_latest_rows(tables: SourceTables) -> DataFrame:
    """Customers with two or more latest rows in a table (every demographics row counts)."""
    def ties(df: DataFrame, name: str) -> DataFrame:
        return (
            df.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("latest_rows"), F.count_distinct("id").alias("distinct_ids"))
            .where(F.col("latest_rows") >= 2)
            .select(F.lit(name).alias("table_name"), "customer_id", "latest_rows", "distinct_ids")
        )

    parts = [ties(tables["demographics"].where(F.col("customer_id").isNotNull()), "demographics")]
    for spec in HISTORY_TABLES:
        parts.append(ties(latest_per_key(tables[spec.name], ["customer_id"], spec.date_col), spec.name))
    return union_all(parts)


def latest_kept_counts(df: DataFrame, date_col: str, since: str | None) -> DataFrame:
    """Per customer: how many latest rows are kept at the cursor, and the newest kept update.

    Two map-side-combined aggregations instead of a join back to the maxima: rows are first
    counted per (customer, date), then each customer keeps the counts of its greatest date.
    """
    kept = F.col("updated_at") > cursor_literal(since) if since is not None else F.lit(True)
    per_date = (
        df.where(F.col("customer_id").isNotNull() & F.col(date_col).isNotNull())
        .groupBy("customer_id", date_col)
        .agg(F.count_if(kept).alias("kept"), F.max(F.when(kept, F.col("updated_at"))).alias("newest"))
    )
    # One max_by per value keeps the aggregation buffers fixed-width (hash aggregation).
    return per_date.groupBy("customer_id").agg(
        F.max_by("kept", date_col).alias("kept"), F.max_by("newest", date_col).alias("newest")
    )


def export_fanout(tables: SourceTables, since: str | None = AUDIT_CURSOR) -> DataFrame:
    """Export rows per subscriber id: subscriber rows times the product of max(1, matches)."""
    return _fanout_factors(tables, since).select("customer_id", "export_rows")


def _fanout_factors(tables: SourceTables, since: str | None) -> DataFrame:
    """Per subscriber id: export rows, and the newest kept usage update among them."""
    out = tables["subscriber"].groupBy(F.col("id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    dem = (
        tables["demographics"].where(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_demographics"))
    )
    out = out.join(dem, "customer_id", "left")
    rows = F.col("_n") * F.greatest(F.lit(1), F.coalesce(F.col("_demographics"), F.lit(0)))
    for spec in HISTORY_TABLES:
        stats = latest_kept_counts(tables[spec.name], spec.date_col, since).select(
            "customer_id", F.col("kept").alias(f"_{spec.name}"), F.col("newest").alias(f"_newest_{spec.name}")
        )
        out = out.join(stats, "customer_id", "left")
        rows = rows * F.greatest(F.lit(1), F.coalesce(F.col(f"_{spec.name}"), F.lit(0)))
    newest = F.when(F.col("_usage_minutes") > 0, F.col("_newest_usage_minutes"))
    return out.select("customer_id", rows.cast("bigint").alias("export_rows"), newest.alias("newest_usage"))


def run_totals(tables: SourceTables, since: str | None) -> DataFrame:
    """One row: records a run at ``since`` exports, and the newest usage update among them."""
    return _fanout_factors(tables, since).agg(
        F.coalesce(F.sum("export_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.max("newest_usage").alias("newest"),
    )


def ignored_corrections(tables: SourceTables, since: str = AUDIT_CURSOR) -> DataFrame:
    """Rows changed after the cursor that are not their customer's latest, so never exported."""
    parts = []
    for spec in HISTORY_TABLES:
        df = tables[spec.name]
        maxima = max_per_key(df, ["customer_id"], spec.date_col, "latest_date")
        changed = changed_since(df, since).where(F.col("customer_id").isNotNull())
        parts.append(
            changed.join(maxima, "customer_id", "left")
            .where(F.col(spec.date_col).isNull() | (F.col(spec.date_col) < F.col("latest_date")))
            .select(
                F.lit(spec.name).alias("table_name"), "id", "customer_id",
                F.col(spec.date_col).alias("row_date"), "latest_date", "updated_at",
            )
        )
    return union_all(parts)


def next_cursor_after(tables: SourceTables, since: str) -> "F.Column":
    """The cursor a run at ``since`` would store: the greater of it and its kept usage times."""
    usage = kept_rows(tables, "usage_minutes", since).join(
        subscriber_ids(tables), "customer_id", "left_semi"
    )
    return F.greatest(cursor_literal(since), usage.agg(F.max("updated_at")).scalar())


def repeat_export_rows(tables: SourceTables, since: str = AUDIT_CURSOR) -> DataFrame:
    """Kept billing, call and device rows newer than the next cursor, hence exported again."""
    nxt = next_cursor_after(tables, since)
    subs = subscriber_ids(tables)
    parts = []
    for name in ("billing", "call_details", "device"):
        kept = kept_rows(tables, name, since).join(subs, "customer_id", "left_semi")
        parts.append(
            kept.where(F.col("updated_at") > nxt).select(
                F.lit(name).alias("table_name"), "id", "customer_id", "updated_at",
                nxt.alias("next_cursor"),
            )
        )
    return union_all(parts)


def unmatched_devices(tables: SourceTables) -> DataFrame:
    """Subscribers whose devices all lack an activation date."""
    per_customer = (
        tables["device"].where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("devices"), F.count("activation_date").alias("_dated"))
        .where(F.col("_dated") == 0)
    )
    return per_customer.join(subscriber_ids(tables), "customer_id", "left_semi").select(
        "customer_id", "devices"
    )


def _history_ids(tables: SourceTables) -> DataFrame:
    return union_all(
        [tables[s.name].select("customer_id") for s in HISTORY_TABLES]
    ).where(F.col("customer_id").isNotNull())


def customers_without_history(tables: SourceTables) -> DataFrame:
    """Subscribers with no device, billing, usage or call row at all."""
    with_history = _history_ids(tables).distinct()
    has_dem = distinct_keys(tables["demographics"], "customer_id").withColumn(
        "has_demographics", F.lit(True)
    )
    return (
        subscriber_ids(tables)
        .join(with_history, "customer_id", "left_anti")
        .join(has_dem, "customer_id", "left")
        .select("customer_id", F.coalesce(F.col("has_demographics"), F.lit(False)).alias("has_demographics"))
    )


def zero_filled_subscribers(tables: SourceTables, since: str = AUDIT_CURSOR) -> DataFrame:
    """Subscribers with history rows of which none is kept at the cursor."""
    history = _history_ids(tables).groupBy("customer_id").agg(F.count(F.lit(1)).alias("history_rows"))
    kept = union_all(
        [kept_rows(tables, s.name, since).select("customer_id") for s in HISTORY_TABLES]
    ).distinct()
    return (
        history.join(subscriber_ids(tables), "customer_id", "left_semi")
        .join(kept, "customer_id", "left_anti")
        .select("customer_id", "history_rows")
    )


def _customer_col(name: str) -> F.Column:
    return F.col(SPECS[name].customer_col).alias("customer_id")


def pending_changes(tables: SourceTables, cursor: str) -> DataFrame:
    """Rows and customers changed in each source table since the cursor."""
    parts = []
    for spec in SOURCE_TABLES:
        changed = changed_since(tables[spec.name], cursor)
        parts.append(
            changed.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.col(spec.customer_col)).alias("customers"),
                F.min("updated_at").alias("oldest"),
                F.max("updated_at").alias("newest"),
            ).select(F.lit(spec.name).alias("table_name"), "*")
        )
    return union_all(parts)


def late_rows_missed(tables: SourceTables, cursor: str) -> DataFrame:
    """Rows inserted after the cursor passed their back-dated update time."""
    c = cursor_literal(cursor)
    parts = []
    for spec in SOURCE_TABLES:
        df = tables[spec.name]
        parts.append(
            df.where(F.col("updated_at").isNotNull() & (F.col("updated_at") <= c) & (F.col("created_at") > c))
            .select(F.lit(spec.name).alias("table_name"), "id", _customer_col(spec.name),
                    "created_at", "updated_at")
        )
    return union_all(parts)


def period_grain_violations(tables: SourceTables) -> DataFrame:
    """Customer periods held by two or more distinct ids."""
    parts = []
    for spec in PERIOD_TABLES:
        parts.append(
            tables[spec.name].where(F.col("customer_id").isNotNull() & F.col("period_date").isNotNull())
            .groupBy("customer_id", "period_date")
            .agg(F.count_distinct("id").alias("ids"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("ids") >= 2)
            .select(F.lit(spec.name).alias("table_name"), "customer_id", "period_date", "ids", "rows")
        )
    return union_all(parts)


def latest_period_per_customer(tables: SourceTables) -> DataFrame:
    """Each customer's latest date per history table and how many rows share it."""
    parts = []
    for spec in HISTORY_TABLES:
        latest = latest_per_key(tables[spec.name], ["customer_id"], spec.date_col)
        parts.append(
            latest.groupBy("customer_id", F.col(spec.date_col).alias("latest_date"))
            .agg(F.count(F.lit(1)).alias("rows_at_latest"))
            .select(F.lit(spec.name).alias("table_name"), "customer_id", "latest_date", "rows_at_latest")
        )
    return union_all(parts)


def changed_rows(tables: SourceTables, since: str = AUDIT_CURSOR) -> DataFrame:
    """Every source row updated strictly after the cursor."""
    return union_all([
        changed_since(tables[s.name], since).select(
            F.lit(s.name).alias("table_name"), "id", _customer_col(s.name), "updated_at"
        )
        for s in SOURCE_TABLES
    ])


def source_high_water_marks(tables: SourceTables) -> DataFrame:
    """Latest update and insert times per table, with NULL update times counted."""
    return union_all([
        tables[s.name].agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("updated_at").alias("max_updated_at"),
            F.max("created_at").alias("max_created_at"),
            F.count_if(F.col("updated_at").isNull()).alias("null_updated_at"),
        ).select(F.lit(s.name).alias("table_name"), "rows", "max_updated_at", "max_created_at",
                 "null_updated_at")
        for s in SOURCE_TABLES
    ])


def audit_time_anomalies(tables: SourceTables) -> DataFrame:
    """Rows with no update time, or an update time before their insert time."""
    problem = (
        F.when(F.col("updated_at").isNull(), F.lit("no_update_time"))
        .when(F.col("updated_at") < F.col("created_at"), F.lit("updated_before_created"))
    )
    return union_all([
        tables[s.name].withColumn("problem", problem).where(F.col("problem").isNotNull())
        .select(F.lit(s.name).alias("table_name"), "id", "problem", "created_at", "updated_at")
        for s in SOURCE_TABLES
    ])


# Entry points over a base folder of tables.

def tied_latest_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tied_latest_rows(load_sources(spark, base_dir))


def export_fanout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_fanout(load_sources(spark, base_dir))


def ignored_corrections_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ignored_corrections(load_sources(spark, base_dir))


def repeat_export_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeat_export_rows(load_sources(spark, base_dir))


def unmatched_devices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unmatched_devices(load_sources(spark, base_dir))


def customers_without_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers_without_history(load_sources(spark, base_dir))


def zero_filled_subscribers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return zero_filled_subscribers(load_sources(spark, base_dir))


def pending_changes_per_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = load_sources(spark, base_dir)
    cursor = read_cursor(tables["export_ledger"], INCREMENTAL_JOB)
    return pending_changes(tables, cursor)


def late_rows_missed_by_cursor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    cursor = read_cursor(_ledger(spark, base_dir), INCREMENTAL_JOB)
    return late_rows_missed(load_sources(spark, base_dir), cursor)


def _ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "export_ledger")


def period_grain_violations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return period_grain_violations(load_sources(spark, base_dir))


def latest_period_per_customer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_period_per_customer(load_sources(spark, base_dir))


def changed_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return changed_rows(load_sources(spark, base_dir))


def source_high_water_marks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_high_water_marks(load_sources(spark, base_dir))


def audit_time_anomalies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_time_anomalies(load_sources(spark, base_dir))
