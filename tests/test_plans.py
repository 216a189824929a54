"""Physical plans: cursor filters reach the scan, only needed columns are read, no Python runs."""

import contextlib
import io
import re

from telefeat.plans.features import customer_features, training_records
from telefeat.sources.tables import load_sources
from tests.conftest import data_dir


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and f"/{table}.parquet" in line]


def _read_columns(scan: str) -> list[str]:
    cols = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
    return [c.split("#")[0] for c in cols.split(",")]


def test_cursor_is_pushed_into_history_scans(spark):
    t = load_sources(spark, data_dir("sf0.01"))
    plan = _plan(customer_features(t, "2025-01-01T00:00:00"))
    for table in ("billing", "usage_minutes", "call_details", "device"):
        scans = _scans(plan, table)
        # One scan reads the changed rows, one reads (customer, date) for the maxima.
        assert len(scans) == 2, table
        assert any("GreaterThan(updated_at,2025-01-01T00:00)" in s for s in scans), table
        for s in scans:
            assert "created_at" not in _read_columns(s), table
        assert any(_read_columns(s) in (["customer_id", "period_date"], ["customer_id", "activation_date"])
                   for s in scans), table


def test_no_python_no_window_no_global_sort(spark):
    t = load_sources(spark, data_dir("sf0.01"))
    plan = _plan(training_records(t))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan
    assert "RangePartitioning" not in plan


def test_without_a_cursor_each_history_table_is_read_and_shuffled_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(customer_features(load_sources(spark, data_dir("sf0.01")), None))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for table in ("billing", "usage_minutes", "call_details", "device"):
        assert len(_scans(plan, table)) == 1, table
    assert plan.count("Exchange hashpartitioning") == 6
    assert plan.count("WindowGroupLimit") == 8  # older rows go before and after the shuffle
