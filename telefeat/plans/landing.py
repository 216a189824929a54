"""The raw billing feed: typing, quarantine and appending to billing.

Feed lines arrive as text. A line conforms when its required fields (customer_id, period_date)
are present and every present field parses and fits billing's declared type. Conforming lines
are appended to billing with new gap-free ids in line order; the others are quarantined with the
first failing field and the reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.functions.parsing import (
    BIGINT_FIELD,
    DATE_FIELD,
    TIMESTAMP_FIELD,
    Field,
    decimal_field,
    first_problem,
    parse_fields,
)
from telefeat.operators.relational import distinct_keys
from telefeat.operators.rules import assign_ids, stamp_audit_columns
from telefeat.session import state_folder, work_dir
from telefeat.sources.files import Files
from telefeat.sources.tables import SourceTables, load_sources, read_table

# Feed fields in the order their problems are reported, with billing's declared types.
FIELDS = (
    Field("customer_id", BIGINT_FIELD, required=True),
    Field("period_date", DATE_FIELD, required=True),
    Field("monthly_revenue", decimal_field(10, 2)),
    Field("total_recurring_charge", decimal_field(10, 2)),
    Field("perc_change_revenues", decimal_field(5, 2)),
    Field("updated_at", TIMESTAMP_FIELD),
)
CONFORMED_COLUMNS = ("line_id", *[f.name for f in FIELDS])


def parse_lines(landing: DataFrame) -> DataFrame:
    """Every line with its typed fields, the first failing field, its problem and raw text."""
    parsed = parse_fields(landing, FIELDS, keep=("line_id", "feed_file"))
    column_name, problem, raw_value = first_problem(FIELDS)
    return parsed.select(
        "line_id", "feed_file", *[f.name for f in FIELDS],
        column_name.alias("column_name"), problem.alias("problem"), raw_value.alias("raw_value"),
    )


def conform(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conforming typed rows, rejected lines with the first failing field and why)."""
    lines = parse_lines(landing)
    ok = lines.where(F.col("problem").isNull()).select(*CONFORMED_COLUMNS)
    rejects = lines.where(F.col("problem").isNotNull()).select(
        "line_id", "feed_file", "column_name", "problem", "raw_value"
    )
    return ok, rejects


def write_conformed(landing: DataFrame, out_dir: str) -> tuple[str, str]:
    ok, rejects = conform(landing)
    ok_path, quarantine_path = f"{out_dir}/conformed", f"{out_dir}/quarantine"
    ok.write.mode("overwrite").parquet(ok_path)
    rejects.write.mode("overwrite").parquet(quarantine_path)
    return ok_path, quarantine_path


def ingest(tables: SourceTables, appended_path: str, quarantine_path: str,
           run_ts: dt.datetime | None = None) -> DataFrame:
    """Append the feed's valid lines to billing, with new ids and insert-time stamps.

    Valid lines conform and name an existing subscriber. Ids continue from the greatest billing
    id (including rows appended earlier) in ``line_id`` order without gaps. Lines already
    appended by an earlier run are skipped, so rerunning the same feed appends nothing twice.
    A run time names one batch: repeating a finished run returns its rows and changes nothing.
    Returns the rows this run appended (with their ``line_id``).
    """
    spark = tables.spark
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run = f"run={run_ts.strftime('%Y%m%dT%H%M%S%f')}"
    batch = f"{appended_path}/{run}"
    files = Files(spark)
    # A batch counts once its marker is there; what a failed write has left is written anew.
    finished = [r for r in files.names(appended_path) if files.exists(f"{appended_path}/{r}/_SUCCESS")]
    if run in finished:
        return spark.read.parquet(batch)
    ok, rejects = conform(tables["billing_landing"])
    known = distinct_keys(tables["subscriber"], "id")
    valid = ok.join(known, "customer_id", "left_semi")
    orphans = ok.join(known, "customer_id", "left_anti").select(
        "line_id", F.lit("customer_id").alias("column_name"),
        F.lit("unknown_customer").alias("problem"), F.col("customer_id").cast("string").alias("raw_value"),
    )
    ids = tables["billing"].select("id")
    if finished:
        earlier = spark.read.parquet(*[f"{appended_path}/{r}" for r in finished])
        valid = valid.join(earlier.select("line_id"), "line_id", "left_anti")
        ids = ids.unionByName(earlier.select("id"))
    max_id = ids.agg(F.max("id"))
    start = F.coalesce(max_id.scalar(), F.lit(0))
    stamped = stamp_audit_columns(assign_ids(valid, "line_id", start), run_ts.isoformat()).select(
        "id", "customer_id", "period_date", "monthly_revenue", "total_recurring_charge",
        "perc_change_revenues", "created_at", "updated_at", "line_id",
    )
    quarantine = rejects.select("line_id", "column_name", "problem", "raw_value").unionByName(orphans)
    quarantine.write.mode("overwrite").parquet(f"{quarantine_path}/{run}")
    stamped.write.mode("overwrite").parquet(batch)
    return spark.read.parquet(batch)


def conform_billing_landing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_dir(spark, "conform_billing_landing")
    ok_path, _ = write_conformed(read_table(spark, base_dir, "billing_landing"), out)
    return spark.read.parquet(ok_path)


def billing_landing_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform(read_table(spark, base_dir, "billing_landing"))[1]


def ingest_billing_landing_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    out = state_folder(spark, "ingest_billing_landing", state_dir)
    return ingest(load_sources(spark, base_dir), f"{out}/billing_appended", f"{out}/quarantine")
