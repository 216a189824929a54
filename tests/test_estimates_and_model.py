"""Estimates stay inside their error bounds; the churn model is measured on held-out rows."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from telefeat.operators.relational import changed_since, latest_per_key
from telefeat.plans.churn import churn_scores, train_churn_model
from telefeat.plans.estimates import approx_changed_customers, approx_customers_per_period, approx_latest_quantiles
from telefeat.sources.tables import load_sources
from telefeat.specs import PERIOD_TABLES, SOURCE_TABLES, SPECS
from tests.conftest import data_dir


def test_distinct_estimates_within_two_percent(spark):
    t = load_sources(spark, data_dir("sf0.1"))
    est = {r["table_name"]: r for r in approx_changed_customers(t).collect()}
    for spec in SOURCE_TABLES:
        changed = changed_since(t[spec.name], "2025-01-01T00:00:00")
        exact = changed.select(F.count_distinct(spec.customer_col)).first()[0]
        assert est[spec.name]["rows"] == changed.count()
        assert abs(est[spec.name]["customers_estimate"] - exact) <= 0.02 * exact
    per_period = approx_customers_per_period(t)
    for spec in PERIOD_TABLES:
        exact = dict(
            t[spec.name].where("period_date IS NOT NULL")
            .groupBy(F.trunc("period_date", "month")).agg(F.count_distinct("customer_id")).collect()
        )
        for r in per_period.where(F.col("table_name") == spec.name).collect():
            assert abs(r["customers_estimate"] - exact[r["period_month"]]) <= 0.02 * exact[r["period_month"]]


def test_quantiles_within_rank_error(spark):
    t = load_sources(spark, data_dir("sf0.01"))
    got = approx_latest_quantiles(t).collect()
    assert len(got) == 6
    for r in got:
        table = "usage_minutes" if r["metric"] == "monthly_minutes" else "billing"
        values = sorted(
            float(x[0]) for x in latest_per_key(t[table], ["customer_id"], SPECS[table].date_col)
            .where(F.col(r["metric"]).isNotNull()).select(r["metric"]).collect()
        )
        n = len(values)
        lo = sum(v < r["value"] for v in values)
        hi = sum(v <= r["value"] for v in values)
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_churn_model_reports_held_out_metrics_after_an_observed_export(spark):
    observation = Observation("any")
    spark.range(3).observe(observation, F.count(F.lit(1)).alias("n")).count()
    assert observation.get["n"] == 3
    _, metrics = train_churn_model(load_sources(spark, data_dir("sf0.1")))
    m = dict(metrics.collect())
    assert m["heldout_auc"] > 0.65
    assert m["train_rows"] > m["heldout_rows"] > 0


def test_churn_scores_rank_later_cancellations_first(spark):
    t = load_sources(spark, data_dir("sf0.1"))
    scores = churn_scores(t).persist()
    assert scores.where("churn_score is null or churn_score not between 0 and 1").isEmpty()
    assert scores.count() == scores.select("customer_id").distinct().count()
    ends = t["cancellation"].groupBy("customer_id").agg(F.min("cancelled_on").alias("end"))
    lost = F.coalesce(F.col("end").between("2025-04-01", "2025-06-30"), F.lit(False)).cast("double").alias("lost")
    ranked = scores.join(ends, "customer_id", "left").select(lost, "churn_score")
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="lost").evaluate(ranked)
    assert auc >= 0.65, auc
