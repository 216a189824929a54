"""Compare two recorded exports feature by feature, to catch a broken source before a model retrains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from telefeat.plans.features import as_known_at, customer_features
from telefeat.sources.tables import SourceTables, load_sources
from telefeat.specs import EXPORT_COLUMNS, FULL_JOB

REPORT = ("feature string, mean_before double, mean_after double, mean_change double, "
          "zero_share_before double, zero_share_after double, zero_share_change double")


def feature_profile(tables: SourceTables, run_ts: str, suffix: str) -> DataFrame:
    """Per exported feature, the mean and the share of NULLs in a full export of what was stored at ``run_ts``."""
    records = customer_features(as_known_at(tables, run_ts), None, keep_key=False)
    types = {f.name: f.dataType for f in records.schema.fields}
    rows = [
        F.struct(
            F.lit(name).alias("feature"),
            (F.lit(None).cast("double") if isinstance(types[name], StringType)
             else F.avg(F.coalesce(F.col(name).cast("double"), F.lit(0.0)))).alias(f"mean_{suffix}"),
            F.avg(F.col(name).isNull().cast("double")).alias(f"zero_share_{suffix}"),
        )
        for name in EXPORT_COLUMNS
    ]
    return records.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def export_drift_report(tables: SourceTables, ledger: DataFrame, job: str = FULL_JOB) -> DataFrame:
    """Change of mean and zero-filled share between a job's two newest successful runs; no rows if it has fewer."""
    runs = (
        ledger.where((F.col("job") == job) & F.col("path").isNotNull())
        .select(F.col("run_ts").cast("string")).distinct().orderBy(F.desc("run_ts")).limit(2).collect()
    )
    if len(runs) < 2:
        return tables.spark.createDataFrame([], REPORT)
    after, before = (r[0] for r in runs)
    both = feature_profile(tables, before, "before").join(feature_profile(tables, after, "after"), "feature")
    return both.select(
        "feature", "mean_before", "mean_after", F.round(F.expr("mean_after - mean_before"), 6).alias("mean_change"),
        "zero_share_before", "zero_share_after",
        F.round(F.expr("zero_share_after - zero_share_before"), 6).alias("zero_share_change"),
    )


def export_drift_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = load_sources(spark, base_dir)
    return export_drift_report(tables, tables["export_ledger"])
