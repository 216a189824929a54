"""The run ledger: where incremental exports remember their cursor.

The ledger is an append-only table ``(job, run_ts, path, rows, cursor_in, cursor_out)``. A job's
stored cursor is the greatest ``cursor_out`` among its rows that reads as ISO-8601 (a date alone
is midnight); NULL, ``0`` or other text is ignored, and a job with no readable cursor starts at
the epoch. Taking the greatest value means a recorded reset can never move a job backwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.functions.columns import cursor_literal, format_iso, parse_cursor
from telefeat.sources.tables import read_table
from telefeat.specs import EPOCH, INCREMENTAL_JOB, LEDGER_SCHEMA


def stored_cursors(ledger: DataFrame) -> DataFrame:
    """One row per job: its cursor, the cursor as ISO text, and counts of runs and problems."""
    parsed = ledger.withColumn("_parsed", parse_cursor(F.col("cursor_out")))
    cursor = F.coalesce(F.max("_parsed"), cursor_literal(EPOCH))
    return (
        parsed.groupBy("job")
        .agg(
            cursor.alias("cursor"),
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("path").isNull()).alias("failed_runs"),
            F.count_if(F.col("cursor_out").isNotNull() & F.col("_parsed").isNull()).alias("unparsed"),
        )
        .select("job", "cursor", format_iso(F.col("cursor")).alias("cursor_text"),
                "runs", "failed_runs", "unparsed")
    )


def read_cursor(ledger: DataFrame, job: str = INCREMENTAL_JOB) -> str:
    """A job's stored cursor as ISO text (one scalar to the driver)."""
    row = (
        ledger.where(F.col("job") == job)
        .agg(F.max(parse_cursor(F.col("cursor_out"))).alias("c"))
        .select(format_iso(F.coalesce(F.col("c"), cursor_literal(EPOCH))).alias("c"))
        .first()
    )
    return row["c"]


def cursor_regressions(ledger: DataFrame) -> DataFrame:
    """Successful runs whose recorded cursor is unreadable or earlier than the one they started from."""
    out_ts = parse_cursor(F.col("cursor_out"))
    in_ts = parse_cursor(F.col("cursor_in"))
    problem = (
        F.when(out_ts.isNull(), F.lit("unparsed"))
        .when(in_ts.isNotNull() & (out_ts < in_ts), F.lit("backwards"))
    )
    return (
        ledger.where(F.col("path").isNotNull())
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("job", "run_ts", "cursor_in", "cursor_out", "problem")
    )


def export_cursor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored cursor of every job in the base folder's run ledger."""
    return stored_cursors(read_table(spark, base_dir, "export_ledger"))


def cursor_regressions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows whose cursor went backwards or cannot be read."""
    return cursor_regressions(read_table(spark, base_dir, "export_ledger"))
