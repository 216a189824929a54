"""Loading a store, scheduled cycles, whole histories and drift, on small tables made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from telefeat.plans.churn import churn_training_set
from telefeat.plans.drift import export_drift_report
from telefeat.plans.exports import ExportLedger
from telefeat.plans.history import customer_period_history, stale_customers
from telefeat.plans.refresh import refresh
from telefeat.plans.store import create_and_load_tables
from telefeat.specs import SPECS
from tests.fixtures import day, edge_tables, frame, ts


def test_load_rejects_children_of_rejected_subscribers(spark, tmp_path):
    t = edge_tables(spark)
    subs = t["subscriber"].unionByName(t["subscriber"].where("id = 2")).withColumn(
        "credit_rating", F.when(F.col("id") == 4, "longer than ten"))
    got = {r[0]: tuple(r)[1:] for r in create_and_load_tables(t.with_frames(subscriber=subs), "telefeat_load", str(tmp_path)).collect()}
    assert got["subscriber"] == (8, 1, 1, 6)
    assert got["billing"] == (8, 0, 2, 6)
    assert {r["rule"] for r in spark.read.parquet(f"{tmp_path}/quarantine/billing").collect()} == {"unknown_customer"}
    spark.sql("INSERT INTO telefeat_load.subscriber (id) VALUES (50)")
    assert spark.table("telefeat_load.subscriber").where("id = 50").first()["created_at"] is not None


def test_second_cycle_continues_from_the_first(spark, tmp_path):
    line = {"feed_file": "f", "received_at": ts("2024-05-01"), "period_date": "2024-03-01", "monthly_revenue": "7.5"}
    t = edge_tables(spark).with_frames(billing_landing=frame(spark, "billing_landing", [
        {"line_id": 1, "customer_id": "1", **line}, {"line_id": 2, "customer_id": "4", **line}, {"line_id": 3, "customer_id": "x", **line}]))
    cycle = lambda n: refresh(t, ExportLedger(spark, f"{tmp_path}/ledger"), str(tmp_path), dt.datetime(2024, 6, n))
    first, second = cycle(1), cycle(2)
    assert first == (2, 6, 7, "1970-01-01T00:00:00", "2024-03-03T00:00:00")
    assert second == (0, 0, 7, "2024-03-03T00:00:00", "2024-03-03T00:00:00")


def test_stale_customers_count_months(spark):
    t = edge_tables(spark)
    late = frame(spark, "billing", [{"id": 90, "customer_id": 1, "period_date": day("2024-05-31")}])
    rows = stale_customers(t.with_frames(billing=t["billing"].unionByName(late))).collect()
    assert sorted((r["table_name"], r["customer_id"], r["periods_behind"]) for r in rows) == [
        ("billing", c, 3) for c in (3, 4, 5, 6)]


def test_period_history_multiplies_ties_and_keeps_lone_rows(spark):
    rows = customer_period_history(edge_tables(spark)).collect()
    per = {}
    for r in rows:
        per[(r["customer_id"], r["period_date"])] = per.get((r["customer_id"], r["period_date"]), 0) + 1
    assert per[(4, day("2024-02-01"))] == 4 and per[(1, day("2024-01-01"))] == 1 and len(rows) == 10


def test_training_set_labels_the_quarter_and_ignores_later_rows(spark):
    notices = [(1, 1, "2025-01-01"), (2, 1, "2025-05-01"), (3, 2, "2024-12-31"), (4, 3, "2025-04-01"), (5, None, "2025-02-01"), (6, 5, None)]
    t = edge_tables(spark)
    later = frame(spark, "subscriber", [{"id": 40, "created_at": ts("2025-01-02")}])
    t = t.with_frames(subscriber=t["subscriber"].unionByName(later), cancellation=frame(spark, "cancellation", [
        {"cancellation_id": i, "customer_id": c, "cancelled_on": d and day(d)} for i, c, d in notices]))
    got = {r["customer_id"]: r["churned"] for r in churn_training_set(t).collect()}
    assert got == {1: True, 3: False, 4: False, 5: False, 6: False, 7: False}


def test_drift_compares_the_two_newest_successful_runs(spark):
    ledger = spark.createDataFrame(
        [("training_records_full", ts(d), p, 1, None, None) for d, p in
         (("2023-01-01", "a"), ("2024-01-02", "b"), ("2024-03-01", "c"), ("2024-04-01", None))], SPECS["export_ledger"].schema)
    t = edge_tables(spark)
    new = frame(spark, "subscriber", [{"id": 41, "months_in_service": 8, "created_at": ts("2024-02-01")}])
    got = {r["feature"]: r for r in export_drift_report(t.with_frames(subscriber=t["subscriber"].unionByName(new)), ledger).collect()}
    months = got["MonthsInService"]
    assert len(got) == 56 and months["zero_share_before"] == 1.0 and months["mean_before"] == 0.0
    assert months["mean_after"] == 8 / 12 and months["zero_share_change"] == -0.083333
    assert got["Occupation"]["mean_after"] is None
    assert export_drift_report(t, ledger.where("path = 'a'")).isEmpty()
