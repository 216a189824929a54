"""Predict which subscribers cancel, from their exported records.

Each remaining subscriber's records as known at a date are labelled with whether it cancelled in the
quarter that follows. A boosted tree model learns from one record per subscriber. Free text is hashed
into a fixed number of slots, so the model's width does not grow with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from telefeat.functions.columns import fill_zero
from telefeat.plans.features import as_known_at, customer_features
from telefeat.session import work_dir
from telefeat.sources.tables import SourceTables, load_sources
from telefeat.specs import CURSOR_COLUMN

QUARTER_START, QUARTER_END = dt.date(2025, 1, 1), dt.date(2025, 3, 31)
TEXT_SLOTS = 64  # that all text values share, however many different ones there are


def churn_training_set(tables: SourceTables, start: dt.date = QUARTER_START, end: dt.date = QUARTER_END) -> DataFrame:
    """Zero-filled records as known at the start of ``start``, with ``churned``: cancelled from start to end.

    Subscribers who cancelled earlier are left out. A subscriber's first cancellation day counts.
    """
    feats = customer_features(as_known_at(tables, f"{start}T00:00:00"), None).drop(CURSOR_COLUMN)
    ends = (
        tables["cancellation"].where("customer_id is not null and cancelled_on is not null")
        .groupBy("customer_id").agg(F.min("cancelled_on").alias("_end"))
    )
    churned = F.coalesce(F.col("_end") <= F.lit(end), F.lit(False))
    remaining = feats.join(ends, "customer_id", "left").where(F.col("_end").isNull() | (F.col("_end") >= F.lit(start)))
    return fill_zero(remaining.withColumn("churned", churned).drop("_end"), keep=("customer_id", "churned"))


def one_per_customer(records: DataFrame) -> DataFrame:
    """One record per subscriber, the greatest in column order, so that reruns choose the same; ``label`` is 0 or 1."""
    chosen = records.groupBy("customer_id").agg(F.max(F.struct(*[c for c in records.columns if c != "customer_id"])).alias("r"))
    return chosen.select("customer_id", "r.*").withColumn("label", F.col("churned").cast("double")).drop("churned")


def churn_pipeline(records: DataFrame) -> Pipeline:
    fields = [f for f in records.schema.fields if f.name not in ("customer_id", "label")]
    text = [f.name for f in fields if isinstance(f.dataType, StringType)]
    numbers = [f.name for f in fields if f.name not in text]
    return Pipeline(stages=[
        FeatureHasher(inputCols=text, outputCol="hashed", numFeatures=TEXT_SLOTS),
        VectorAssembler(inputCols=[*numbers, "hashed"], outputCol="features"),
        GBTClassifier(maxIter=30, maxDepth=3, stepSize=0.1, subsamplingRate=0.8, seed=7),
    ])


def fit_stored(records: DataFrame) -> PipelineModel:
    """Fit, save and load the model: the loaded copy holds no reference to the session."""
    path = f"{work_dir(records.sparkSession, 'churn_model')}/model"
    churn_pipeline(records).fit(records).save(path)
    return PipelineModel.load(path)


def train_churn_model(tables: SourceTables, test_fraction: float = 0.2, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """Fit on most subscribers; returns the model and its metrics on the others as rows (metric, value)."""
    records = one_per_customer(churn_training_set(tables)).persist()
    held_out = F.pmod(F.xxhash64(F.lit(seed), "customer_id"), F.lit(1000)) < int(1000 * test_fraction)
    train, test = records.where(~held_out), records.where(held_out)
    model = fit_stored(train)
    scored = model.transform(test).select("label", "rawPrediction", "prediction").persist()
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    accuracy = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(scored)
    counts = test.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).first()
    metrics = [
        ("heldout_auc", float(auc)), ("heldout_accuracy", float(accuracy)),
        ("heldout_majority_accuracy", float(max(counts["rate"] or 0.0, 1 - (counts["rate"] or 0.0)))),
        ("heldout_rows", float(counts["n"])), ("train_rows", float(train.count())),
    ]
    scored.unpersist()
    records.unpersist()
    return model, tables.spark.createDataFrame(metrics, "metric string, value double")


def churn_scores(tables: SourceTables) -> DataFrame:
    """Each remaining subscriber's risk, 0 to 1, learned from who cancelled in the past quarter."""
    records = one_per_customer(churn_training_set(tables)).persist()
    if records.select("label").distinct().count() < 2:  # nothing to tell apart: everyone's risk is the same
        return records.where("label = 0").select("customer_id", F.lit(0.0).alias("churn_score"))
    scored = fit_stored(records).transform(records.where("label = 0"))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_score"))


def churn_training_set_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn_training_set(load_sources(spark, base_dir))


def churn_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn_scores(load_sources(spark, base_dir))


def churn_model_training_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return train_churn_model(load_sources(spark, base_dir))[1]
