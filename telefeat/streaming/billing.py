"""Streaming billing jobs: typing the feed as files land, and keeping latest billing rows.

The feed stream types each micro-batch with the same rules as the batch job and writes
conforming rows and quarantined lines per batch. The latest-rows stream keeps, per customer, the
newest period seen and all rows on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telefeat.plans.landing import CONFORMED_COLUMNS, parse_lines
from telefeat.session import state_folder
from telefeat.specs import BILLING
from telefeat.streaming.io import table_stream, trigger_options, write_batch
from telefeat.streaming.latest import LatestRows, source_rows

LATEST_COLUMNS = (
    "id", "customer_id", "period_date", "monthly_revenue", "total_recurring_charge",
    "perc_change_revenues", "updated_at",
)


def ingest_feed_stream(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str,
                       available_now: bool = True, interval: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Type feed lines as they land: ``out_dir/conformed`` and ``out_dir/quarantine`` per batch."""
    lines = parse_lines(table_stream(spark, base_dir, "billing_landing", max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.where(F.col("problem").isNull()).select(*CONFORMED_COLUMNS),
                        f"{out_dir}/conformed", batch_id)
            write_batch(batch.where(F.col("problem").isNotNull()).select(
                "line_id", "feed_file", "column_name", "problem", "raw_value"),
                f"{out_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return (
        lines.writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def maintain_latest_billing(spark: SparkSession, base_dir: str, state: str, checkpoint: str,
                            available_now: bool = True, interval: str | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge new billing rows into the latest rows stored under ``state``."""
    store = LatestRows(spark, state, [BILLING])

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch_id)

    return (
        source_rows(spark, base_dir, [BILLING], max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def latest_billing_rows(spark: SparkSession, state: str) -> DataFrame:
    store = LatestRows(spark, state, [BILLING])
    return store.table(store.newest(), "billing").select(*LATEST_COLUMNS)


def streaming_billing_ingest_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    root = state_folder(spark, "streaming_billing_ingest", state_dir)
    query = ingest_feed_stream(spark, base_dir, f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out/conformed").select(*CONFORMED_COLUMNS)


def streaming_latest_billing_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    root = state_folder(spark, "streaming_latest_billing", state_dir)
    maintain_latest_billing(spark, base_dir, f"{root}/latest", f"{root}/checkpoint").awaitTermination()
    return latest_billing_rows(spark, f"{root}/latest")
