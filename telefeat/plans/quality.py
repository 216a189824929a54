"""Table hygiene: validated copies with quarantines, and rule-violation reports.

The rules are those the source declared: required columns, text length limits, a unique id per
row, and child rows that reference an existing subscriber.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.operators.relational import distinct_keys, union_all
from telefeat.operators.rules import (
    any_null,
    any_over_length,
    check_foreign_key,
    check_not_null,
    check_primary_key,
    flag_parent,
    over_length,
    repeated_keys,
    validate,
)
from telefeat.session import work_dir
from telefeat.sources.tables import SourceTables, load_sources
from telefeat.specs import SOURCE_TABLES, SPECS, TableSpec


def table_rules(spec: TableSpec, has_parent: Column | None) -> list[tuple[str, Column]]:
    """(rule name, row breaks it) in priority order for one source table."""
    rules = [(f"missing_{c}", F.col(c).isNull()) for c in spec.required]
    if has_parent is not None:
        rules.append(("unknown_customer", ~has_parent))
    rules += [
        (f"too_long_{c}", F.coalesce(F.length(F.col(c)) > n, F.lit(False)))
        for c, n in spec.text_limits.items()
    ]
    return rules


def validate_table(tables: SourceTables, name: str) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine) for one source table; the quarantine names the broken rule."""
    spec = SPECS[name]
    df = tables[name]
    if spec.is_child:
        flagged = flag_parent(df, distinct_keys(tables["subscriber"], "id"))
        valid, rejected = validate(flagged.select(*spec.columns, "_has_parent"),
                                   table_rules(spec, F.col("_has_parent")), repeated=repeated_keys(df))
        return valid.drop("_has_parent"), rejected.drop("_has_parent")
    return validate(df, table_rules(spec, None))


def write_validated(tables: SourceTables, name: str, out_dir: str) -> tuple[str, str]:
    """Write the validated table and its quarantine; returns their paths."""
    valid, rejected = validate_table(tables, name)
    valid_path = f"{out_dir.rstrip('/')}/{name}"
    quarantine_path = f"{out_dir.rstrip('/')}/{name}_quarantine"
    valid.write.mode("overwrite").parquet(valid_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return valid_path, quarantine_path


def clean_table(spark: SparkSession, base_dir: str, name: str, out_dir: str | None = None,
                    ) -> DataFrame:
    """Validate one table, write it and its quarantine, and return the stored validated rows."""
    out_dir = out_dir or work_dir(spark, f"clean/{name}")
    valid_path, _ = write_validated(load_sources(spark, base_dir), name, out_dir)
    return spark.read.schema(SPECS[name].schema).parquet(valid_path)


def clean_subscriber_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_table(spark, base_dir, "subscriber")


def clean_demographics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_table(spark, base_dir, "demographics")


def clean_device_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_table(spark, base_dir, "device")


def clean_billing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_table(spark, base_dir, "billing")


def clean_usage_minutes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_table(spark, base_dir, "usage_minutes")


def clean_call_details_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_table(spark, base_dir, "call_details")


def string_length_violations(tables: SourceTables) -> DataFrame:
    return union_all([
        over_length(tables[s.name], s.text_limits, s.name) for s in SOURCE_TABLES if s.text_limits
    ])


def missing_required_values(tables: SourceTables) -> DataFrame:
    return union_all([check_not_null(tables[s.name], s.required, s.name) for s in SOURCE_TABLES])


def duplicate_ids(tables: SourceTables) -> DataFrame:
    return union_all([
        check_primary_key(tables[s.name], "id").select(
            F.lit(s.name).alias("table_name"), "id", "copies", "versions"
        )
        for s in SOURCE_TABLES
    ])


def orphan_child_rows(tables: SourceTables) -> DataFrame:
    subs = distinct_keys(tables["subscriber"], "id")
    return union_all([
        check_foreign_key(tables[s.name], subs).select(
            F.lit(s.name).alias("table_name"), "id", "customer_id"
        )
        for s in SOURCE_TABLES if s.is_child
    ])


def data_quality_report(tables: SourceTables) -> DataFrame:
    """One row per table counting each kind of rule violation; repeated rows count each time."""
    subs = distinct_keys(tables["subscriber"], "id")
    parts = []
    for spec in SOURCE_TABLES:
        df = tables[spec.name]
        if spec.is_child:
            df = flag_parent(df, subs)
            orphan = F.col("customer_id").isNotNull() & ~F.col("_has_parent")
        else:
            orphan = F.lit(False)
        over = any_over_length(spec.text_limits) if spec.text_limits else F.lit(False)
        flags = df.select(
            "id",
            any_null(spec.required).cast("int").alias("_missing"),
            orphan.cast("int").alias("_orphan"),
            over.cast("int").alias("_over"),
            F.col("updated_at").isNull().cast("int").alias("_null_upd"),
        )
        # Group by id first: the same pass yields distinct and duplicated ids.
        per_id = flags.groupBy("id").agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("_missing").alias("_missing"),
            F.sum("_orphan").alias("_orphan"),
            F.sum("_over").alias("_over"),
            F.sum("_null_upd").alias("_null_upd"),
        )
        zero = F.lit(0).cast("bigint")
        parts.append(
            per_id.agg(
                F.coalesce(F.sum("_n"), zero).cast("bigint").alias("rows"),
                F.count("id").alias("distinct_ids"),
                F.count_if(F.col("id").isNotNull() & (F.col("_n") >= 2)).alias("duplicated_ids"),
                F.coalesce(F.sum("_missing"), zero).cast("bigint").alias("missing_required_rows"),
                F.coalesce(F.sum("_orphan"), zero).cast("bigint").alias("orphan_rows"),
                F.coalesce(F.sum("_over"), zero).cast("bigint").alias("over_length_rows"),
                F.coalesce(F.sum("_null_upd"), zero).cast("bigint").alias("null_updated_at"),
            ).select(F.lit(spec.name).alias("table_name"), "*")
        )
    return union_all(parts)


def string_length_violations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return string_length_violations(load_sources(spark, base_dir))


def missing_required_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_required_values(load_sources(spark, base_dir))


def duplicate_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_ids(load_sources(spark, base_dir))


def orphan_child_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_child_rows(load_sources(spark, base_dir))


def data_quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return data_quality_report(load_sources(spark, base_dir))
