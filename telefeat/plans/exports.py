"""Publishing training records: incremental runs from a stored cursor, full refreshes, replays.

A run is one distributed write. The record count and the newest usage update time come back
from the write itself through an :class:`~pyspark.sql.Observation`, so the records are computed
once. The ledger row is appended only after the export is written: a failed write raises and
leaves the cursor where it was. The next cursor is the greater of the old one and the newest
usage update time among the published records, so an idle run keeps its cursor.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from telefeat.functions.columns import cursor_literal, fill_zero
from telefeat.plans.audits import run_totals
from telefeat.plans.features import AUDIT_CURSOR, customer_features, training_records
from telefeat.plans.ledger import read_cursor
from telefeat.plans.replay import replay_in_one_pass
from telefeat.session import state_folder, work_dir
from telefeat.sources.csv_export import export_path, read_csv_text, write_csv, write_csv_file
from telefeat.sources.files import Files
from telefeat.sources.tables import SourceTables, load_sources, table_path
from telefeat.specs import (
    CURSOR_COLUMN,
    EPOCH,
    EXPORT_COLUMNS,
    FULL_JOB,
    INCREMENTAL_JOB,
    LEDGER_SCHEMA,
    SOURCE_TABLES,
)


def iso_text(ts: dt.datetime | None) -> str | None:
    """yyyy-MM-ddTHH:mm:ss, with .ffffff only when the microseconds are not zero."""
    if ts is None:
        return None
    return ts.isoformat(timespec="microseconds" if ts.microsecond else "seconds")


def parse_iso(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


class ExportLedger:
    """An append-only run ledger: earlier runs (read-only) plus runs this ledger appends.

    ``seed_paths`` are existing ledger tables; appended rows go to ``path``.
    """

    def __init__(self, spark: SparkSession, path: str, seed_paths: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.seed_paths = list(seed_paths)

    def frame(self) -> DataFrame:
        frames = [self.spark.read.schema(LEDGER_SCHEMA).parquet(p) for p in self.seed_paths]
        if Files(self.spark).exists(self.path):
            frames.append(self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path))
        if not frames:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def cursor(self, job: str) -> str:
        return read_cursor(self.frame(), job)

    def run_row(self, job: str, run_ts: dt.datetime) -> dict | None:
        """The newest row of a successful run; failed runs have no path and don't count."""
        rows = (
            self.frame()
            .where((F.col("job") == job) & (F.col("run_ts") == F.lit(run_ts.isoformat()).cast("timestamp_ntz"))
                   & F.col("path").isNotNull())
            .orderBy(F.desc("cursor_out"), F.desc("rows"))
            .limit(1)
            .collect()
        )
        return rows[0].asDict() if rows else None

    def record(self, row: dict) -> DataFrame:
        """Append a finished run, unless a retry gave what is already recorded."""
        if self.run_row(row["job"], row["run_ts"]) == row:
            return self.spark.createDataFrame([row], LEDGER_SCHEMA)
        return self.append(row)

    def append(self, row: dict) -> DataFrame:
        df = self.spark.createDataFrame([row], LEDGER_SCHEMA)
        df.write.mode("append").parquet(self.path)
        return df


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def publish_records(records: DataFrame, path: str, single_file: bool = False) -> tuple[int, dt.datetime | None]:
    """Write records (with the usage ``updated_at`` still attached) as CSV without it, in parts or as one file.

    Returns the number of records written and their newest usage update time.
    """
    obs = Observation("export")
    observed = records.observe(
        obs, F.count(F.lit(1)).alias("rows"), F.max(CURSOR_COLUMN).alias("newest")
    )
    write = write_csv_file if single_file else write_csv
    write(fill_zero(observed.drop(CURSOR_COLUMN)), path)
    metrics = obs.get
    return int(metrics["rows"]), metrics["newest"]


def incremental_export(tables: SourceTables, ledger: ExportLedger, export_root: str,
                       run_ts: dt.datetime | None = None, job: str = INCREMENTAL_JOB, single_file: bool = False) -> DataFrame:
    """One scheduled run: records since the stored cursor, published, then recorded.

    Returns the appended ledger row, or no row when the subscriber table is empty (then nothing
    is written). A retry of a successful run, known by its ``run_ts``, starts from that run's cursor,
    overwrites its export and is recorded only if its outcome differs. A failed run leaves no trace.
    With ``single_file`` the export is one file instead of a folder of parts.
    """
    spark = tables.spark
    run_ts = run_ts or _now()
    if tables["subscriber"].isEmpty():
        return spark.createDataFrame([], LEDGER_SCHEMA)
    previous = ledger.run_row(job, run_ts)
    cursor_in = previous["cursor_in"] if previous else ledger.cursor(job)
    path = export_path(export_root, job, run_ts)
    records = customer_features(tables, cursor_in, keep_key=False)
    rows, newest = publish_records(records, path, single_file)
    cursor_out = max(parse_iso(cursor_in), newest) if newest else parse_iso(cursor_in)
    row = {
        "job": job, "run_ts": run_ts, "path": path, "rows": rows,
        "cursor_in": cursor_in, "cursor_out": iso_text(cursor_out),
    }
    return ledger.record(row)


def full_export(tables: SourceTables, ledger: ExportLedger, export_root: str,
                run_ts: dt.datetime | None = None, job: str = FULL_JOB, single_file: bool = False) -> DataFrame:
    """Full refresh: every latest row whatever its update time, published and recorded.

    The incremental job's cursor is not touched; this run's ``cursor_out`` records the newest
    usage update time it published.
    """
    run_ts = run_ts or _now()
    path = export_path(export_root, job, run_ts)
    rows, newest = publish_records(customer_features(tables, None, keep_key=False), path, single_file)
    row = {
        "job": job, "run_ts": run_ts, "path": path, "rows": rows,
        "cursor_in": None, "cursor_out": iso_text(newest),
    }
    return ledger.record(row)


def run_statistics(tables: SourceTables, cursor: str) -> tuple[int, dt.datetime | None]:
    """Record count and newest kept usage time of a run at ``cursor``, without building records."""
    row = run_totals(tables, cursor).first()
    return int(row["rows"]), row["newest"]


# Columns a replay run reads from each table.
_REPLAY_COLUMNS = {
    "subscriber": ("id", "created_at"),
    "demographics": ("customer_id", "created_at"),
    "device": ("customer_id", "activation_date", "created_at", "updated_at"),
    "billing": ("customer_id", "period_date", "created_at", "updated_at"),
    "usage_minutes": ("customer_id", "period_date", "created_at", "updated_at"),
    "call_details": ("customer_id", "period_date", "created_at", "updated_at"),
}


def replay_exports(tables: SourceTables, first_day: dt.date, last_day: dt.date,
                   first_cursor: str = EPOCH) -> DataFrame:
    """Backfill run by run: one run per midnight from ``first_day`` to ``last_day``, in order.

    The direct form of :func:`telefeat.plans.replay.replay_in_one_pass`, which gives the same
    rows in one pass. Run T sees only rows inserted at or before T and starts from the previous run's cursor. The
    runs depend on each other through the cursor, so they execute one after another; each is a
    single aggregation job. The columns the runs read, of rows visible to the last run, are
    persisted once (memory, spilling to disk) so that the runs do not rescan the sources.
    """
    spark = tables.spark
    last_run = dt.datetime.combine(last_day, dt.time()).isoformat()
    narrow = {
        name: tables[name].select(*cols)
        .where(F.col("created_at") <= cursor_literal(last_run))
        .persist(StorageLevel.MEMORY_AND_DISK)
        for name, cols in _REPLAY_COLUMNS.items()
    }
    source = tables.with_frames(**narrow)
    out = []
    cursor = parse_iso(first_cursor)
    day = first_day
    try:
        while day <= last_day:
            run_ts = dt.datetime.combine(day, dt.time())
            visible = source.mapped(
                lambda _n, df, t=run_ts: df.where(F.col("created_at") <= cursor_literal(t.isoformat())),
                list(_REPLAY_COLUMNS),
            )
            rows, newest = run_statistics(visible, iso_text(cursor))
            cursor_out = max(cursor, newest) if newest else cursor
            out.append((run_ts, cursor, cursor_out, rows))
            cursor = cursor_out
            day += dt.timedelta(days=1)
    finally:
        for df in narrow.values():
            df.unpersist()
    return spark.createDataFrame(
        out, "run_ts timestamp_ntz, cursor_in timestamp_ntz, cursor_out timestamp_ntz, rows bigint"
    )


def export_text(tables: SourceTables, path: str, since: str | None = AUDIT_CURSOR) -> DataFrame:
    """Write the training records as CSV and read them back as text."""
    write_csv(training_records(tables, since), path)
    return read_csv_text(tables.spark, path, EXPORT_COLUMNS)


# Entry points over a base folder of tables; outputs go to a new folder under the session's
# shared checkpoint folder.

def incremental_export_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    out = state_folder(spark, "incremental_export", state_dir)
    ledger = ExportLedger(spark, f"{out}/ledger", [table_path(base_dir, "export_ledger")])
    return incremental_export(load_sources(spark, base_dir), ledger, f"{out}/exports")


def published_files(spark: SparkSession, folder: str) -> DataFrame:
    """`file_name`, `header` and number of `records` of every CSV file in a folder, hidden ones left out."""
    found = []
    for name in Files(spark).names(folder):
        if not name.startswith("."):
            path = f"{folder}/{name}"
            header = spark.read.text(path, lineSep="\n").first()
            found.append((name, header and header[0], read_csv_text(spark, path, EXPORT_COLUMNS).count()))
    return spark.createDataFrame(found, "file_name string, header string, records bigint")


def single_file_export_job(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                           run_ts: dt.datetime = dt.datetime(2025, 1, 10)) -> DataFrame:
    """Publish an incremental run as one CSV file, retry it, and list what a reader then finds."""
    out = state_folder(spark, "single_file_export", state_dir)
    tables = load_sources(spark, base_dir)
    for _ in range(2):
        ledger = ExportLedger(spark, f"{out}/ledger", [table_path(base_dir, "export_ledger")])
        incremental_export(tables, ledger, f"{out}/exports", run_ts, single_file=True)
    return published_files(spark, f"{out}/exports/{INCREMENTAL_JOB}")


def full_export_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    out = state_folder(spark, "full_export", state_dir)
    ledger = ExportLedger(spark, f"{out}/ledger", [table_path(base_dir, "export_ledger")])
    return full_export(load_sources(spark, base_dir), ledger, f"{out}/exports")


def daily_runs(first_day: dt.date, last_day: dt.date) -> list[dt.datetime]:
    return [dt.datetime.combine(first_day + dt.timedelta(days=i), dt.time())
            for i in range((last_day - first_day).days + 1)]


def replay_exports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily runs at each midnight from 2024-12-01 to 2025-01-10, computed in one pass."""
    runs = daily_runs(dt.date(2024, 12, 1), dt.date(2025, 1, 10))
    return replay_in_one_pass(load_sources(spark, base_dir), runs)


def training_records_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_dir(spark, "training_records_text")
    return export_text(load_sources(spark, base_dir), f"{out}/training_records.csv")
