"""Scalar expressions: cursor text, zero filling and the feed's typed parsing."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from telefeat.functions.columns import fill_zero, format_iso, parse_cursor
from telefeat.plans.landing import conform
from telefeat.specs import SPECS


def test_parse_cursor_accepts_iso_only(spark):
    df = spark.createDataFrame(
        [("2024-01-01",), ("1970-01-01T00:00:00",), ("2024-12-31T23:29:00.983250",), ("x",), ("0",),
         ("2024-13-01",), (None,)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_cursor(F.col("t"))).collect()]
    assert got == [
        dt.datetime(2024, 1, 1), dt.datetime(1970, 1, 1), dt.datetime(2024, 12, 31, 23, 29, 0, 983250),
        None, None, None, None,
    ]


def test_format_iso_drops_zero_microseconds(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 1, 1, 3, 4, 5, 120),), (None,)],
        "t timestamp_ntz",
    )
    got = [r[0] for r in df.select(format_iso(F.col("t"))).collect()]
    assert got == ["2024-01-01T00:00:00", "2024-01-01T03:04:05.000120", None]


def test_fill_zero_by_type(spark):
    df = spark.createDataFrame(
        [(None, None, None, None), (5, Decimal("1.50"), "", True), (6, None, " a ", False)],
        "i int, d decimal(10,2), s string, b boolean",
    )
    got = fill_zero(df).collect()
    assert [tuple(r) for r in got] == [
        (0, Decimal("0.00"), "0", "0"), (5, Decimal("1.50"), "", "True"), (6, Decimal("0.00"), " a ", "False"),
    ]
    typed = fill_zero(df, booleans="typed").collect()
    assert typed[0]["b"] is False


def _landing(spark, rows):
    cols = SPECS["billing_landing"].columns
    full = [
        (i + 1, "feed.csv", dt.datetime(2025, 1, 1), *r) for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(full, SPECS["billing_landing"].schema).select(*cols)


def test_feed_lines_conform_or_fail_with_the_first_reason(spark):
    # Feed lines made up for the test, one per kind of fault.
    rows = [
        ("  42 ", "2024-11-01", "1.005", "-1.005", "999.994", "2024-12-02 10:00:00"),
        ("42", "2024-11-01", "12,12", "1", "1", None),
        ("42", "01/11/2024", "1", "1", "1", None),
        ("42", "2024-13-01", "1", "1", "1", None),
        ("", "2024-11-01", "1", "1", "1", None),
        ("C-1", "2024-11-01", "1", "1", "1", None),
        ("42", None, "1", "1", "1", None),
        ("42", "2024-11-01", "123456789.00", "1", "1", None),
        ("42", "2024-11-01", "1", "1", "1000.00", None),
        ("42", "2024-11-01", "1", "1", "1", "yesterday"),
        ("99999999999999999999", "2024-11-01", "1", "1", "1", None),
        ("42", "2024-11-01", "N/A", "  ", "", "2024-12-03"),
    ]
    ok, rejects = conform(_landing(spark, rows))
    good = {r["line_id"]: r for r in ok.collect()}
    assert set(good) == {1}
    assert good[1]["customer_id"] == 42
    assert good[1]["monthly_revenue"] == Decimal("1.01")
    assert good[1]["total_recurring_charge"] == Decimal("-1.01")
    assert good[1]["perc_change_revenues"] == Decimal("999.99")
    assert good[1]["updated_at"] == dt.datetime(2024, 12, 2, 10)
    bad = {r["line_id"]: (r["column_name"], r["problem"], r["raw_value"]) for r in rejects.collect()}
    assert bad == {
        2: ("monthly_revenue", "invalid", "12,12"),
        3: ("period_date", "invalid", "01/11/2024"),
        4: ("period_date", "invalid", "2024-13-01"),
        5: ("customer_id", "missing", ""),
        6: ("customer_id", "invalid", "C-1"),
        7: ("period_date", "missing", None),
        8: ("monthly_revenue", "out_of_range", "123456789.00"),
        9: ("perc_change_revenues", "out_of_range", "1000.00"),
        10: ("updated_at", "invalid", "yesterday"),
        11: ("customer_id", "out_of_range", "99999999999999999999"),
        12: ("monthly_revenue", "invalid", "N/A"),
    }
