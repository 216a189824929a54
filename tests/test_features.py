"""The wide feature table on hand-built edge cases: ties, corrections, strict cursor, NULLs."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from telefeat.plans.audits import export_fanout, run_totals
from telefeat.plans.features import changed_customer_records, customer_features, latest_snapshot_ordered, training_records
from telefeat.sources.tables import load_sources
from telefeat.specs import BILLING, EXPORT_COLUMNS, FEATURE_NAMES, SNAPSHOT_FEATURES
from tests.conftest import data_dir
from tests.fixtures import edge_tables, ts


def _rows(df, *cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_cursor_keeps_latest_changed_rows_and_multiplies_ties(spark):
    t = edge_tables(spark)
    cf = customer_features(t, "2024-03-01T00:00:00")
    assert cf.columns == ["customer_id", *FEATURE_NAMES]
    got = _rows(cf, "customer_id", "MonthlyRevenue", "MonthlyMinutes", "DroppedBlockedCalls",
                "HandsetPrice", "NotNewCellphoneUser", "Occupation")
    d = Decimal
    assert got == Counter([
        (1, d("20.00"), 200, 9, d("99.99"), False, "Crafts"),
        (2, None, None, None, None, None, None),
        (3, None, None, None, None, True, None),
        (4, d("41.00"), 401, None, None, True, None),
        (4, d("41.00"), 402, None, None, True, None),
        (4, d("42.00"), 401, None, None, True, None),
        (4, d("42.00"), 402, None, None, True, None),
        (5, d("50.00"), None, None, None, True, None),
        (6, None, None, None, None, True, None),
        (7, None, None, None, None, True, "Student"),
        (7, None, None, None, None, True, "Retired"),
    ])
    assert cf.agg(F.max("updated_at")).first()[0] == ts("2024-03-04")


def test_later_cursor_and_no_cursor(spark):
    t = edge_tables(spark)
    later = customer_features(t, "2024-03-04T00:00:00")
    assert later.count() == 8
    assert _rows(later.where("MonthlyRevenue IS NOT NULL"), "customer_id", "MonthlyRevenue") == Counter(
        [(5, Decimal("50.00"))]
    )
    assert later.where("updated_at IS NOT NULL").count() == 0
    full = customer_features(t, "1970-01-01T00:00:00")
    assert full.count() == 11
    assert _rows(full.where("customer_id IN (3, 5)"), "customer_id", "MonthlyRevenue", "MonthlyMinutes") == Counter(
        [(3, Decimal("32.00"), None), (5, Decimal("50.00"), 500)]
    )
    assert full.where("customer_id = 6 AND MonthlyRevenue IS NOT NULL").count() == 0


def test_training_records_fill_every_type(spark):
    t = edge_tables(spark)
    tr = training_records(t, "2024-03-01T00:00:00")
    assert tuple(tr.columns) == EXPORT_COLUMNS
    assert len(tr.columns) == 56
    nulls = tr.select([F.count_if(F.col(c).isNull()).alias(c) for c in tr.columns]).first()
    assert sum(nulls) == 0
    only_zeros = tr.where("NewCellphoneUser = '0'").first()
    assert only_zeros["NotNewCellphoneUser"] == "0"
    assert only_zeros["MonthlyRevenue"] == Decimal("0.00")
    assert only_zeros["Occupation"] == "0"
    assert _rows(tr, "NewCellphoneUser")[("True",)] == 1


def test_fanout_and_totals_agree_with_the_table(spark):
    t = edge_tables(spark)
    for since in ("1970-01-01T00:00:00", "2024-03-01T00:00:00", "2024-03-04T00:00:00"):
        cf = customer_features(t, since)
        per_id = dict(cf.groupBy("customer_id").count().collect())
        fan = dict(export_fanout(t, since).collect())
        assert per_id == fan
        totals = run_totals(t, since).first()
        assert totals["rows"] == cf.count()
        assert totals["newest"] == cf.agg(F.max("updated_at")).first()[0]


@pytest.mark.parametrize("name", ["billing", "usage_minutes", "call_details", "device"])
def test_latest_rows_are_ordered_by_update(spark, name):
    tables = load_sources(spark, data_dir("sf0.01"))
    # The update time travels along under a feature's name, as the report itself drops it.
    source = {"billing": "monthly_revenue", "usage_minutes": "monthly_minutes", "call_details": "dropped_calls", "device": "handsets"}[name]
    marked = tables.mapped(lambda _n, df: df.withColumn(source, F.col("updated_at")), [name])
    feature = dict(SNAPSHOT_FEATURES[name])[source]
    for since in ("2025-01-01T00:00:00", None):
        times = [r[0] for r in latest_snapshot_ordered(marked, name, since).select(feature).collect()]
        assert len(set(times)) > 2 and times == sorted(times, key=lambda t: (t is None, t))


def test_ties_of_one_customer_are_spread(spark):
    """One customer holds most of the tied rows; its records equal those of the plain join but leave one task."""
    tables = edge_tables(spark)
    bills = spark.range(2000).select(*[
        {"id": F.col("id") + 100, "customer_id": F.lit(1), "period_date": F.lit("2024-06-01"), "monthly_revenue": F.col("id")}.get(f.name, F.lit(None))
        .cast(f.dataType).alias(f.name) for f in BILLING.schema])
    tables = tables.with_frames(billing=tables["billing"].unionByName(bills))
    plain, spread = (customer_features(tables, None, shares=n) for n in (1, 16))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        held = lambda df: sorted(r["count"] for r in df.where("customer_id = 1").groupBy(F.spark_partition_id()).count().collect())
        assert held(plain) == [2000]
        assert len(held(spread)) == 4 and sum(held(spread)) == 2000 and held(spread)[-1] < 1200
        assert Counter(map(tuple, plain.collect())) == Counter(map(tuple, spread.collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_changed_records_never_join_whole_histories_with_the_changed_ids(spark):
    plan = changed_customer_records(edge_tables(spark), "2024-03-01T00:00:00")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LeftSemi") == 1
