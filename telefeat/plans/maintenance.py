"""Table maintenance: cascading deletes, upserts by id, and columnar snapshots.

Parquet has no DELETE or MERGE. A change is written as a new version of each table, and a
version becomes current only when a commit record for it is appended after all of its tables
are written; readers resolve the newest committed version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from telefeat.operators.relational import distinct_keys, union_all
from telefeat.operators.rules import cascade_delete, repeated_keys
from telefeat.session import work_dir
from telefeat.sources.files import Files
from telefeat.sources.tables import SourceTables, load_sources
from telefeat.specs import SOURCE_TABLES, SPECS

_COMMITS = "_commits"


def deletion_ids(requests: DataFrame) -> DataFrame:
    """Distinct customer ids requested for deletion (repeats and NULLs fall away)."""
    return distinct_keys(requests, "customer_id")


def cascade_delete_preview(tables: SourceTables) -> DataFrame:
    """Per requested customer: requests, whether it is known, and rows each table would lose."""
    requests = (
        tables["deletion_requests"].where(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("requests"))
    )
    ids = requests.select("customer_id")
    out = requests
    labels = {
        "subscriber": "subscriber_rows", "demographics": "demographics_rows", "device": "device_rows",
        "billing": "billing_rows", "usage_minutes": "usage_rows", "call_details": "call_rows",
    }
    for spec in SOURCE_TABLES:
        col = spec.customer_col
        counts = (
            tables[spec.name].join(ids.withColumnRenamed("customer_id", col), col, "left_semi")
            .groupBy(F.col(col).alias("customer_id")).agg(F.count(F.lit(1)).alias(labels[spec.name]))
        )
        out = out.join(counts, "customer_id", "left")
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in labels.values()]
    return out.select(
        "customer_id", "requests", (F.coalesce(F.col("subscriber_rows"), F.lit(0)) > 0).alias("known"),
        *filled,
    )


def committed_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed table version under ``root`` (None before the first commit)."""
    if not Files(spark).exists(f"{root}/{_COMMITS}"):
        return None
    return spark.read.parquet(f"{root}/{_COMMITS}").agg(F.max_by("version", "committed_at")).first()[0]


def read_version(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    version = version or committed_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.schema(SPECS[name].schema).parquet(f"{root}/{version}/{name}")


def cascade_delete_customers(tables: SourceTables, root: str) -> DataFrame:
    """Write new versions of the six tables without the requested customers, then commit.

    Subscriber rows with a requested id and child rows referencing one are removed; rows with a
    NULL customer stay. Returns rows before, removed and after per table, counted by the write
    itself, so that each table is read once.
    """
    spark = tables.spark
    version = f"v{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    ids = deletion_ids(tables["deletion_requests"])

    def rewrite(spec) -> tuple[str, int, int, int]:
        counts = Observation()
        kept = cascade_delete(tables[spec.name], ids, spec.customer_col, counts)
        kept.write.mode("overwrite").parquet(f"{root}/{version}/{spec.name}")
        before, after = counts.get["before"], counts.get["after"]
        return spec.name, before, before - after, after

    with ThreadPoolExecutor(max_workers=len(SOURCE_TABLES)) as pool:
        rewritten = list(pool.map(rewrite, SOURCE_TABLES))
    spark.createDataFrame(
        [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "version string, committed_at timestamp_ntz",
    ).write.mode("append").parquet(f"{root}/{_COMMITS}")
    return spark.createDataFrame(rewritten, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def merge_versions(df: DataFrame, key: str = "id", ts_col: str = "updated_at") -> DataFrame:
    """Upsert by key: each key ends with its newest version.

    Exact repeats are one version; a NULL time is older than any time. When two or more different
    versions share the newest time the winner is undefined and the key is left out. Rows whose key
    occurs once pass without a shuffle.
    """
    repeated = repeated_keys(df, key)
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    w = Window.partitionBy(key)
    ranked = df.join(repeated, same, "left_semi").dropDuplicates().withColumn(
        "_rank", F.rank().over(w.orderBy(F.col(ts_col).desc_nulls_last()))
    ).where(F.col("_rank") == 1)
    merged = (
        ranked.withColumn("_winners", F.count(F.lit(1)).over(w))
        .where(F.col("_winners") == 1)
        .drop("_rank", "_winners")
    )
    return df.join(repeated, same, "left_anti").unionByName(merged)


def write_merged_billing(tables: SourceTables, path: str) -> DataFrame:
    """Write the merged billing table to ``path`` (a rerun writes the same rows) and read it."""
    merge_versions(tables["billing"]).write.mode("overwrite").parquet(path)
    return tables.spark.read.schema(SPECS["billing"].schema).parquet(path)


def source_snapshot(tables: SourceTables, root: str, threads: int = 6) -> DataFrame:
    """Copy the six tables with their declared schemas, concurrently, and report the copies."""
    def copy(name: str) -> str:
        path = f"{root}/{name}"
        tables[name].write.mode("overwrite").parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=threads) as pool:
        paths = dict(zip([s.name for s in SOURCE_TABLES],
                         pool.map(copy, [s.name for s in SOURCE_TABLES])))
    spark = tables.spark
    return union_all([
        spark.read.schema(SPECS[name].schema).parquet(path).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.max("updated_at").alias("max_updated_at"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_ids", "max_updated_at")
        for name, path in paths.items()
    ])


def cascade_delete_preview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cascade_delete_preview(load_sources(spark, base_dir))


def cascade_delete_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cascade_delete_customers(load_sources(spark, base_dir), work_dir(spark, "cascade_delete"))


def merge_billing_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_dir(spark, "merge_billing_versions")
    return write_merged_billing(load_sources(spark, base_dir), f"{out}/billing")


def source_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_snapshot(load_sources(spark, base_dir), work_dir(spark, "source_snapshot"))
