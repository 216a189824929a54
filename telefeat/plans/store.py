"""Set up the declared store: create its tables and load the rows that keep every declared rule."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from telefeat.operators.rules import create_tables
from telefeat.plans.quality import validate_table
from telefeat.session import work_dir
from telefeat.sources.tables import SourceTables, load_sources
from telefeat.specs import SOURCE_TABLES

LOADED = "table_name string, rows_read bigint, repeats bigint, rows_rejected bigint, rows_loaded bigint"


def create_and_load_tables(tables: SourceTables, namespace: str, location: str) -> DataFrame:
    """Create the six tables and load them, subscriber first, so that a rejected subscriber's rows go too.

    Rejected rows are kept under ``<location>/quarantine/<table>`` with the rule they break. Returns the
    rows read, surplus copies, and the distinct rows rejected and loaded per table.
    """
    spark = tables.spark
    names = create_tables(spark, namespace, location, SOURCE_TABLES)
    counts = []
    for spec, name in zip(SOURCE_TABLES, names):
        valid, rejected = validate_table(tables, spec.name)
        valid.select(*spec.columns).write.insertInto(name)
        quarantine = f"{location}/quarantine/{spec.name}"
        rejected.distinct().write.parquet(quarantine)
        read, loaded, broken = tables[spec.name].count(), spark.table(name).count(), spark.read.parquet(quarantine).count()
        counts.append((spec.name, read, read - loaded - broken, broken, loaded))
        if not spec.is_child:
            tables = tables.with_frames(**{spec.name: spark.table(name)})
    return spark.createDataFrame(counts, LOADED)


def create_and_load_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load a new, separate store."""
    location = work_dir(spark, "create_and_load_tables")
    return create_and_load_tables(load_sources(spark, base_dir), f"telefeat_{uuid.uuid4().hex}", location)
