"""What cancelled subscriptions looked like: records just before the end, and the features that tell them apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from telefeat.functions.columns import fill_zero
from telefeat.plans.churn import churn_training_set
from telefeat.plans.features import customer_features
from telefeat.sources.tables import SourceTables, load_sources
from telefeat.specs import CURSOR_COLUMN, EXPORT_COLUMNS, FEATURE_LAYOUT, SOURCE_TABLES, SPECS


def records_at_cancellation(tables: SourceTables) -> DataFrame:
    """Each cancellation with the subscriber's complete, zero-filled records as known before its day.

    Every cancellation is treated as a customer of its own, whose rows are those that its subscriber had by then.
    So all cancellations are worked out in one pass, each with its own latest dates.
    """
    ended = tables["cancellation"].where("customer_id is not null and cancelled_on is not null").select("cancellation_id", "customer_id", "cancelled_on", "reason")
    moments = ended.select("cancellation_id", F.col("customer_id").alias("_customer"), F.col("cancelled_on").cast("timestamp_ntz").alias("_moment"))

    def as_known(name: str, rows: DataFrame) -> DataFrame:
        key = SPECS[name].customer_col
        known = rows.join(moments, (F.col(key) == F.col("_customer")) & (F.col("created_at") < F.col("_moment")))
        return known.withColumn(key, F.col("cancellation_id")).select(*SPECS[name].columns)

    feats = customer_features(tables.mapped(as_known, [s.name for s in SOURCE_TABLES]), None).drop(CURSOR_COLUMN)
    records = fill_zero(feats, keep=("customer_id",)).withColumnRenamed("customer_id", "cancellation_id")
    return ended.join(records, "cancellation_id").select(*ended.columns, *EXPORT_COLUMNS)


def feature_values(records: DataFrame) -> DataFrame:
    """`feature`, `value` (a number), `churned` and `stayed`: how many records of either kind have each value.

    Flags are 1 or 0. A text's number is the share of churned records among those with exactly this text.
    """
    kinds = {name: SPECS[table].schema[source].dataType for name, table, source in FEATURE_LAYOUT if name in EXPORT_COLUMNS}
    number = lambda c: (F.col(c) == "True").cast("double") if isinstance(kinds[c], BooleanType) else F.col(c).cast("double")
    cells = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("value"), F.col(c).alias("text")) if isinstance(kinds[c], StringType)
        else F.struct(F.lit(c).alias("feature"), number(c).alias("value"), F.lit(None).cast("string").alias("text")) for c in EXPORT_COLUMNS])
    counted = records.select("churned", F.inline(cells)).groupBy("feature", "value", "text").agg(
        F.count_if("churned").alias("churned"), F.count_if(~F.col("churned")).alias("stayed"))
    share = F.col("churned") / (F.col("churned") + F.col("stayed"))
    return (counted.withColumn("value", F.when(F.col("text").isNotNull(), share).otherwise(F.col("value")))
            .groupBy("feature", "value").agg(F.sum("churned").alias("churned"), F.sum("stayed").alias("stayed")))


def churn_drivers(records: DataFrame) -> DataFrame:
    """`feature`, `separation`, `mean_churned`, `mean_stayed` over labelled records.

    `separation` is the chance that a churned record has a greater value than one that stayed, ties counting half. It
    follows from how many records that stayed lie below each value: those of lower ranges, added up over a few thousand
    ranges per feature, and those below within its own range. So no task ever orders all values of a feature.
    """
    band = F.signum("value") * F.floor(F.log1p(F.abs("value")) * 64)  # grows with the value
    values = feature_values(records).withColumn("band", band)
    bands = values.groupBy("feature", "band").agg(F.sum("stayed").alias("held"))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    lower = bands.select("feature", "band", F.coalesce(F.sum("held").over(earlier("feature").orderBy("band")), F.lit(0)).alias("lower"))
    within = F.coalesce(F.sum("stayed").over(earlier("feature", "band").orderBy("value")), F.lit(0))
    placed = values.withColumn("within", within).join(lower, ["feature", "band"])
    wins = F.sum(F.col("churned") * (F.col("lower") + F.col("within") + F.col("stayed") / 2))
    gone, left = F.sum("churned"), F.sum("stayed")
    ratio = lambda a, b: F.when(b > 0, a / b)
    found = placed.groupBy("feature").agg(
        ratio(wins, gone.cast("double") * left).alias("separation"), ratio(F.sum(F.col("value") * F.col("churned")), gone).alias("mean_churned"),
        ratio(F.sum(F.col("value") * F.col("stayed")), left).alias("mean_stayed"))
    names = records.sparkSession.createDataFrame([(c,) for c in EXPORT_COLUMNS], "feature string")
    return names.join(found, "feature", "left")


def records_at_cancellation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return records_at_cancellation(load_sources(spark, base_dir))


def churn_drivers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn_drivers(churn_training_set(load_sources(spark, base_dir)))
