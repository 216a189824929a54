"""Feed ingestion appends each valid line once, with gap-free ids after the existing maximum."""

import datetime as dt

from pyspark.sql import functions as F

from telefeat.plans.landing import conform, ingest
from telefeat.sources.tables import load_sources
from tests.conftest import data_dir


def test_ingest_once_with_gap_free_ids(spark, tmp_path):
    t = load_sources(spark, data_dir("sf0.01"))
    appended, quarantine = str(tmp_path / "appended"), str(tmp_path / "quarantine")
    first = ingest(t, appended, quarantine, dt.datetime(2025, 1, 11))
    rows = first.orderBy("line_id").collect()
    start = t["billing"].agg(F.max("id")).first()[0]
    assert [r["id"] for r in rows] == list(range(start + 1, start + 1 + len(rows)))
    assert all(r["created_at"] == dt.datetime(2025, 1, 11) for r in rows)
    ok, _ = conform(t["billing_landing"])
    known = t["subscriber"].select(F.col("id").alias("customer_id")).distinct()
    assert len(rows) == ok.join(known, "customer_id", "left_semi").count()
    again = ingest(t, appended, quarantine, dt.datetime(2025, 1, 12))
    assert again.count() == 0
    assert spark.read.parquet(appended).count() == len(rows)
