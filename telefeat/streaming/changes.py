"""Continuously count, per customer, the source rows updated after a cursor.

A stateful streaming aggregation keyed by customer id; its state lives in the checkpoint, and
each micro-batch publishes only the customers whose counts changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telefeat.functions.columns import cursor_literal
from telefeat.operators.relational import union_all
from telefeat.plans.features import AUDIT_CURSOR
from telefeat.session import state_folder
from telefeat.specs import SOURCE_TABLES
from telefeat.streaming.io import latest_publication, table_stream, trigger_options, write_batch


def changed_customer_counts(spark: SparkSession, base_dir: str, since: str = AUDIT_CURSOR,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming aggregate: changes and last update per customer across the six tables."""
    rows = union_all([
        table_stream(spark, base_dir, s.name, max_files_per_trigger)
        .select(F.col(s.customer_col).alias("customer_id"), "updated_at")
        for s in SOURCE_TABLES
    ])
    return (
        rows.where(F.col("customer_id").isNotNull() & (F.col("updated_at") > cursor_literal(since)))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("changes"), F.max("updated_at").alias("last_update"))
    )


def track_changed_customers(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str,
                            since: str = AUDIT_CURSOR, available_now: bool = True,
                            interval: str | None = None) -> StreamingQuery:
    return (
        changed_customer_counts(spark, base_dir, since)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, out_dir, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def streaming_changed_customers_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    root = state_folder(spark, "streaming_changed_customers", state_dir)
    query = track_changed_customers(spark, base_dir, f"{root}/counts", f"{root}/checkpoint")
    query.awaitTermination()
    return latest_publication(spark, f"{root}/counts").select("customer_id", "changes", "last_update")
