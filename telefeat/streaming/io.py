"""Stream sources and idempotent per-batch sinks.

Source tables are read as file streams: each micro-batch holds only files not seen before, and
the checkpoint records which. Sinks write each micro-batch to its own ``batch_id=<n>`` folder
with overwrite, so a batch replayed after a failure replaces its own output instead of adding to
it; a reader keeps, per key, the rows of the newest batch that published it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.specs import SPECS


def stream_path(base_dir: str, name: str) -> str:
    """A glob matching ``<name>.parquet``, whether it is a folder of parts or a single file."""
    return f"{base_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table as an append-only stream with its declared schema."""
    reader = spark.readStream.schema(SPECS[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(base_dir, name))


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output, replacing any earlier attempt at the same batch."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def latest_publication(spark: SparkSession, root: str, key: str = "customer_id") -> DataFrame:
    """Per key, the rows of the newest batch that published it (all of that batch's rows)."""
    published = spark.read.parquet(root)
    newest = published.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return published.join(newest, [key, "batch_id"], "left_semi").drop("batch_id")


def trigger_options(available_now: bool = True, interval: str | None = None) -> dict:
    """``availableNow`` drains what is there and stops; an interval keeps running."""
    if interval:
        return {"processingTime": interval}
    return {"availableNow": available_now}
