"""The store's scheduled cycle: ingest the billing feed, carry out deletions, export.

All that a cycle hands to the next one lies under its state folder: the table versions, the appended
feed lines and the run ledger. A cycle that failed, after whichever step, is repeated with its own ``run_ts``;
feed lines that the stored tables already hold are not added to them again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.plans.exports import ExportLedger, incremental_export
from telefeat.plans.landing import ingest
from telefeat.plans.maintenance import cascade_delete_customers, committed_version, read_version
from telefeat.session import state_folder
from telefeat.sources.tables import SourceTables, load_sources, table_path
from telefeat.specs import BILLING, INCREMENTAL_JOB, SOURCE_TABLES

CYCLE = "run int, appended bigint, removed bigint, records bigint, cursor_in string, cursor_out string"


def stored_tables(tables: SourceTables, root: str) -> SourceTables:
    """The newest committed version of the six tables; before the first one, the given tables."""
    version = committed_version(tables.spark, root)
    if version is None:
        return tables
    return tables.with_frames(**{s.name: read_version(tables.spark, root, s.name, version) for s in SOURCE_TABLES})


def refresh(tables: SourceTables, ledger: ExportLedger, state: str, run_ts: dt.datetime) -> tuple:
    """One cycle: (rows appended, rows removed, records exported, cursor before, cursor after)."""
    versions = f"{state}/tables"
    current = stored_tables(tables, versions)
    appended = ingest(current, f"{state}/billing_appended", f"{state}/quarantine", run_ts)
    lines, first_id = appended.agg(F.count(F.lit(1)), F.min("id")).first()
    if lines:
        # Only a repeated cycle finds its lines stored. New ids are the greatest, so the scan skips all older rows.
        stored = current["billing"].where(F.col("id") >= first_id).select("id")
        new = appended.select(*BILLING.columns).join(stored, "id", "left_anti").select(*BILLING.columns)
        current = current.with_frames(billing=current["billing"].unionByName(new))
    removed = cascade_delete_customers(current, versions).agg(F.sum("rows_removed")).first()[0]
    run = incremental_export(stored_tables(tables, versions), ledger, f"{state}/exports", run_ts).first()
    cursor = None if run else ledger.cursor(INCREMENTAL_JOB)
    return (lines, removed, *((run["rows"], run["cursor_in"], run["cursor_out"]) if run else (0, cursor, cursor)))


def scheduled_refresh_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Two cycles in a row; the second knows the first only by what it stored."""
    state = state_folder(spark, "scheduled_refresh", state_dir)
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    runs = []
    for n in (1, 2):
        ledger = ExportLedger(spark, f"{state}/ledger", [table_path(base_dir, "export_ledger")])
        runs.append((n, *refresh(load_sources(spark, base_dir), ledger, state, start + dt.timedelta(seconds=n))))
    return spark.createDataFrame(runs, CYCLE)
