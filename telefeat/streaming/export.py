"""Continuous export: republish complete records of every subscriber touched by new rows.

The six tables are read as streams of new files. Each micro-batch is merged into the stored latest rows,
and the complete, zero-filled records of its customers are built from those alone and published under its
batch id. A customer's current records are those of its newest publication. There is no cursor to move
backwards, and a late row is picked up by the batch that reads its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from telefeat.functions.columns import fill_zero
from telefeat.plans.features import customer_features
from telefeat.session import state_folder
from telefeat.sources.tables import SourceTables
from telefeat.specs import CURSOR_COLUMN, SOURCE_TABLES
from telefeat.streaming.io import latest_publication, trigger_options, write_batch
from telefeat.streaming.latest import LatestRows, source_rows


def continuous_export(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str, state: str,
                      available_now: bool = True, interval: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the export stream; each micro-batch publishes to ``out_dir/batch_id=<n>``.

    ``checkpoint`` and ``state`` (the latest rows) belong together: keep both or neither.
    """
    store = LatestRows(spark, state, SOURCE_TABLES)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = store.merge(batch, batch_id)
        tables = SourceTables.of(spark, **{s.name: store.table(rows, s.name) for s in SOURCE_TABLES})
        feats = customer_features(tables, None).drop(CURSOR_COLUMN)
        write_batch(fill_zero(feats, keep=("customer_id",)), out_dir, batch_id)

    return (
        source_rows(spark, base_dir, SOURCE_TABLES, max_files_per_trigger)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def continuous_export_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Drain the stream once and return every customer's current published records."""
    root = state_folder(spark, "continuous_export", state_dir)
    continuous_export(spark, base_dir, f"{root}/published", f"{root}/checkpoint", f"{root}/latest").awaitTermination()
    return latest_publication(spark, f"{root}/published")
